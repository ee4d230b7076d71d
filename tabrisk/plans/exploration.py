"""Exploratory data analysis: compute the data for ten charts from the training split only."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tabrisk.operators import correlation, density, prevalence, quantiles, trends
from tabrisk.operators.sampling import sample_n
from tabrisk.plans.preparation import PreparedData, prepare
from tabrisk.roles import DEFAULT_SEED, HEALTH_SURVEY, RISK_FACTORS
from tabrisk.runtime import run_concurrently
from tabrisk.sources.results import write_result

# Number of equal-width bins per charted measure, and the sample size for the scatter plot.
CHART_BINS = {"age": 8, "education": 5, "income": 6}
SCATTER_ROWS = 3000


def write_summaries(prepared: PreparedData, output_dir: str) -> dict[str, DataFrame]:
    """Write one table per chart, plus the box plot outliers and scatter plot rows, all in z-scores.

    Charts for a specific measure are skipped if that measure is missing or not standardised.
    """
    roles = prepared.roles
    scaling = prepared.scaling
    raw_df = prepared.raw("train")
    train_df = scaling.apply(raw_df)
    scatter_df = sample_n(train_df, prepared.ids, SCATTER_ROWS, prepared.seed)
    flag_cols = [name for name in RISK_FACTORS if name in roles.flags] or roles.flags

    def summarise_bins(
        summary_fn: Callable[..., DataFrame], measure: str, **options: int
    ) -> DataFrame:
        # Bin the raw codes and standardise only the edges: z-score rounding could move a code across a bin edge.
        bins_df = summary_fn(
            raw_df.filter(scaling.z(measure).isNotNull()),
            measure,
            CHART_BINS[measure],
            **options,
        )
        return bins_df.withColumns(
            {edge: scaling.in_z_units(measure, col(edge)) for edge in ("lo", "hi")}
        )

    builders = {
        "class_balance": lambda: prevalence.class_balance(train_df),
        "correlation_matrix": lambda: correlation.correlation_matrix(raw_df, roles),
    }
    if flag_cols:
        builders["binary_prevalence"] = lambda: prevalence.flag_prevalence(
            train_df, flag_cols
        )
    if scaling.spreads:
        fenced_df = quantiles.fenced_values(train_df, list(scaling.spreads))
        builders["boxplot_stats"] = lambda: quantiles.boxplot_stats(fenced_df)
        builders["boxplot_outliers"] = lambda: quantiles.boxplot_outliers(fenced_df)
    health_col = col("genhlth")
    builders_by_measures = {
        ("bmi",): {
            "density_by_class": lambda: density.density_by_class(train_df, "bmi")
        },
        ("age",): {
            "rate_by_age_bin": lambda: summarise_bins(prevalence.rate_by_bin, "age")
        },
        ("income",): {
            "share_within_bin": lambda: summarise_bins(
                prevalence.share_within_bin, "income"
            )
        },
        ("education",): {
            "rate_by_education_bin": lambda: summarise_bins(
                prevalence.rate_by_bin, "education", percent_places=1
            ),
        },
        ("genhlth",): {
            "rate_by_rounded_value": lambda: prevalence.rate_by_rounded_value(
                train_df, health_col
            ),
            "general_health_curve": lambda: trends.smooth_rate(
                train_df, health_col, min_points=trends.FEWEST_POINTS
            ),
        },
        ("bmi", "genhlth"): {
            "linear_trend_by_class": lambda: trends.linear_trend_by_class(
                scatter_df, "bmi", "genhlth"
            ),
            "scatter_rows": lambda: scatter_df.select(
                "draw_no", *prepared.ids, "label", "bmi", "genhlth"
            ),
        },
    }
    for required_measures, chart_builders in builders_by_measures.items():
        if scaling.spreads.keys() >= set(required_measures):
            builders |= chart_builders
    results = run_concurrently(
        prepared.spark,
        lambda name: write_result(builders[name](), f"{output_dir}/{name}"),
        builders,
    )
    return dict(zip(builders, results))


def explore_survey(
    df: DataFrame, ids: Sequence[str], output_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Prepare the survey, write its summaries, and return the predictors most correlated with the outcome."""
    prepared = prepare(df, HEALTH_SURVEY, ids, seed)
    corr_df = correlation.label_correlations(
        write_summaries(prepared, output_dir)["correlation_matrix"], prepared.roles
    )
    n_train = lit(prepared.stage("train").n_rows).cast("bigint").alias("n_train")
    return correlation.top_label_correlations(corr_df, prepared.roles).select(
        "rank", "feature", "r", n_train
    )
