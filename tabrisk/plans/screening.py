"""Score new questionnaires, and validate models against later periods and clinical outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, when

from tabrisk.functions.answers import holds, is_scorable
from tabrisk.functions.classes import adjust_for_prevalence, predicted_class
from tabrisk.models.base import Learner
from tabrisk.models.store import SavedModel
from tabrisk.operators import metrics, roc
from tabrisk.operators.cleaning import filter_complete, filter_labelled
from tabrisk.plans.preparation import PreparedData
from tabrisk.plans.training import DEFAULT_CLASSIFIERS, fit_standardised, train_models
from tabrisk.roles import POPULATION_PREVALENCE, Roles
from tabrisk.sources.results import write_result

# Default classifier for screening: of the nine, it tends to produce the fewest false negatives.
RECOMMENDED_MODEL = "gradient_boosting"


def deduplicate_screenings(screenings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per questionnaire; rows that share a ``screening_id`` are duplicates."""
    return screenings.select("screening_id", *columns).dropDuplicates(["screening_id"])


def predict_screenings(
    screenings: DataFrame, saved_model: SavedModel, roles: Roles
) -> DataFrame:
    """Return ``scorable``, ``prob`` and ``predicted`` per questionnaire, batch or streaming. No rows are dropped."""
    scorable = col("scorable")
    # Pass unscorable rows through the model with placeholder values to avoid splitting and recombining the data.
    imputed_cols = {
        name: when(scorable, col(name)).otherwise(0) for name in roles.predictors
    }
    scored_df = saved_model.score(
        screenings.withColumn("scorable", holds(is_scorable(roles))).withColumns(
            imputed_cols
        )
    )
    prob = when(scorable, col("prob"))
    return scored_df.select(
        "screening_id",
        scorable,
        prob.alias("prob"),
        predicted_class(prob).alias("predicted"),
    )


def score_screenings(
    prepared: PreparedData,
    screenings: DataFrame,
    output_dir: str,
    model_name: str = RECOMMENDED_MODEL,
    prevalence: float = POPULATION_PREVALENCE,
) -> DataFrame:
    """Score questionnaires with a saved model, training it first if it does not exist, and write the result.

    ``risk`` is the class-balanced model's probability adjusted for the population prevalence.
    """
    saved_model = train_models(
        prepared, f"{output_dir}/models", {model_name: DEFAULT_CLASSIFIERS[model_name]}
    )[model_name]
    scored_df = predict_screenings(
        deduplicate_screenings(screenings, prepared.roles.predictors),
        saved_model,
        prepared.roles,
    )
    return write_result(
        scored_df.withColumn("risk", adjust_for_prevalence(col("prob"), prevalence)),
        f"{output_dir}/screenings",
    )


def validate_later_periods(
    learner: Learner,
    df: DataFrame,
    roles: Roles,
    ids: Sequence[str],
    period_col: str,
    first_test_period: int,
) -> DataFrame:
    """Run out-of-time validation: fit before ``first_test_period`` and evaluate on each period from then on."""
    saved_model = fit_standardised(
        learner, df.filter(col(period_col) < first_test_period), roles, ids
    )
    scored_df = saved_model.score(
        filter_complete(df.filter(col(period_col) >= first_test_period), roles)
    )
    metric_cols = metrics.exact_metrics("auc", "sensitivity", "specificity")
    return metrics.compute_metric_stats(scored_df, [period_col]).select(
        period_col, "n", "n_yes", "mean_prob", *metric_cols
    )


def validate_on_outcomes(
    saved_model: SavedModel,
    screenings: DataFrame,
    followups: DataFrame,
    roles: Roles,
    prevalence: float = POPULATION_PREVALENCE,
) -> DataFrame:
    """Evaluate a class-balanced model against each screening's latest clinical result.

    The 'balanced' variant uses the raw probabilities, and 'adjusted' corrects them for the prevalence. The
    adjustment is monotonic, so both variants have the same AUC.
    """
    outcomes_df = followups.groupBy("screening_id").agg(
        max_by(roles.label, "followup_id").alias(roles.label)
    )
    scored_df = saved_model.score(
        deduplicate_screenings(screenings.filter(is_scorable(roles)), roles.predictors)
    )
    points_df = roc.operating_points(
        scored_df.join(filter_labelled(outcomes_df, roles), "screening_id"), []
    )
    variants = {
        "balanced": col("threshold"),
        "adjusted": adjust_for_prevalence(col("threshold"), prevalence),
    }
    balanced_df, adjusted_df = (
        metrics.metric_stats_from_points(
            points_df.withColumn("threshold", prob), []
        ).withColumn("variant", lit(name))
        for name, prob in variants.items()
    )
    combined_df = balanced_df.unionByName(adjusted_df).fillna(0, ["n", "n_yes"])
    return combined_df.select(
        "variant", "n", "n_yes", "mean_prob", "brier", *metrics.exact_metrics("auc")
    )
