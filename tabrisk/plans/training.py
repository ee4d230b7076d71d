"""Train a set of classifiers on prepared data, persist the models, and score with them."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, element_at, inline, lit, struct, when

from tabrisk.functions.ranks import position_in_list
from tabrisk.models.base import N_FOLDS, Learner, Model, TrainingSet, score_all
from tabrisk.models.boosting import GradientBoosting, RegularizedBoosting
from tabrisk.models.forest import RandomForest
from tabrisk.models.knn import NearestNeighbours
from tabrisk.models.lasso import Lasso
from tabrisk.models.logistic import LogisticRegression
from tabrisk.models.network import NeuralNetwork
from tabrisk.models.store import SavedModel
from tabrisk.models.svm import LinearSvm
from tabrisk.models.tree import DecisionTree
from tabrisk.operators.cleaning import filter_complete
from tabrisk.operators.metrics import exact_metrics, compute_metric_stats
from tabrisk.operators.scaling import Scaling
from tabrisk.plans.preparation import Part, PreparedData
from tabrisk.roles import DEFAULT_SEED, Roles
from tabrisk.runtime import run_concurrently
from tabrisk.sources.results import write_result

log = logging.getLogger(__name__)


class ModelSpec(NamedTuple):
    """A configured learner and the subset of the prepared data it is trained on."""

    learner: Learner
    part: Part = "train"


ModelSpecs = Mapping[str, ModelSpec]

# The study's classifiers. Their order is the tie-breaker when ranking them.
DEFAULT_CLASSIFIERS: ModelSpecs = {
    "logistic_regression": ModelSpec(LogisticRegression()),
    "lasso_cv": ModelSpec(Lasso()),
    "decision_tree": ModelSpec(DecisionTree()),
    "random_forest": ModelSpec(RandomForest()),
    "gradient_boosting": ModelSpec(GradientBoosting()),
    "regularized_boosting": ModelSpec(RegularizedBoosting()),
    "linear_svm": ModelSpec(LinearSvm(), "subsample"),
    "neural_network": ModelSpec(NeuralNetwork(), "subsample"),
    "knn_classify": ModelSpec(NearestNeighbours(), "subsample"),
}


def build_standardised_training_set(
    df: DataFrame,
    roles: Roles,
    id_cols: Sequence[str],
    seed: int = DEFAULT_SEED,
    n_folds: int = N_FOLDS,
) -> tuple[TrainingSet, Scaling]:
    """Return a training set of all complete rows and its fitted scaling, without deduplication or class balancing."""
    complete_df = filter_complete(df, roles)
    scaling = Scaling.fit(complete_df, roles.measures)
    return (
        TrainingSet.of(
            scaling.model_inputs(complete_df), roles, id_cols, seed, n_folds
        ),
        scaling,
    )


def fit_standardised(
    learner: Learner,
    df: DataFrame,
    roles: Roles,
    id_cols: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> SavedModel:
    """Fit a learner on all complete rows and return a model that can be saved or used to score unscaled input."""
    return SavedModel.fit(
        learner, *build_standardised_training_set(df, roles, id_cols, seed)
    )


def train_models(
    prepared: PreparedData, models_dir: str, specs: ModelSpecs = DEFAULT_CLASSIFIERS
) -> dict[str, SavedModel]:
    """Fit the classifiers concurrently, save each under its name as it finishes, and return the reloaded models.

    A model already saved with the same settings and training data fingerprint is not refitted, so an
    interrupted run resumes with only the remaining models.
    """
    prepared.require_both_classes()
    spark = prepared.spark
    fingerprint = prepared.fingerprint()

    def is_up_to_date(name: str) -> bool:
        saved = SavedModel.find(spark, f"{models_dir}/{name}")
        learner, part = specs[name]
        return saved is not None and (saved.settings, saved.trained_on) == (
            repr(learner),
            f"{part} of {fingerprint}",
        )

    pending = [name for name in specs if not is_up_to_date(name)]
    training_sets = {
        part: prepared.training_set(part)
        for part in {specs[name].part for name in pending}
    }

    def fit_and_save(name: str) -> None:
        start_time = time.monotonic()
        learner, part = specs[name]
        saved = SavedModel.fit(
            learner, training_sets[part], prepared.scaling, f"{part} of {fingerprint}"
        )
        saved.save(spark, f"{models_dir}/{name}")
        log.info("Fitted %s in %.1f s", name, time.monotonic() - start_time)

    run_concurrently(spark, fit_and_save, pending)
    return {name: SavedModel.load(spark, f"{models_dir}/{name}") for name in specs}


def score_models_long(
    inputs: DataFrame, models: Mapping[str, Model], keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Score in a single scan, returning ``model``, ``keep_cols``, ``label`` and ``prob`` per model and input row."""
    models_by_col = {
        f"prob_{index}": model for index, model in enumerate(models.values())
    }
    scores = [
        struct(lit(name).alias("model"), col(c).alias("prob"))
        for name, c in zip(models, models_by_col)
    ]
    long_df = score_all(inputs, models_by_col).select(
        *keep_cols, "label", inline(array(*scores))
    )
    return long_df.select("model", *keep_cols, "label", "prob")


def training_size_column(prepared: PreparedData, specs: ModelSpecs) -> Column:
    """Return a column with the training set size of the model named in the ``model`` column."""
    sizes = lit([prepared.stage(spec.part).n_rows for spec in specs.values()])
    return element_at(sizes, position_in_list("model", list(specs))).cast("bigint")


def training_report(
    prepared: PreparedData, models_dir: str, specs: ModelSpecs = DEFAULT_CLASSIFIERS
) -> DataFrame:
    """Train the classifiers and return each model's AUC on its own training data."""
    models_by_part: dict[Part, dict[str, Model]] = {}
    for name, saved in train_models(prepared, models_dir, specs).items():
        models_by_part.setdefault(specs[name].part, {})[name] = saved.model
    score_dfs = [
        score_models_long(prepared.model_inputs(part), models)
        for part, models in models_by_part.items()
    ]
    return compute_metric_stats(
        reduce(DataFrame.unionByName, score_dfs), ["model"]
    ).select(
        "model",
        position_in_list("model", list(specs)).alias("model_order"),
        col("n").alias("n_train"),
        exact_metrics("auc")[0].alias("train_auc"),
    )


def score_models(
    prepared: PreparedData, output: str, specs: ModelSpecs = DEFAULT_CLASSIFIERS
) -> DataFrame:
    """Write test set scores to ``<output>/scores``, using the models in ``<output>/models`` and training as needed."""
    models = {
        name: saved.model
        for name, saved in train_models(prepared, f"{output}/models", specs).items()
    }
    return write_result(
        score_models_long(prepared.model_inputs("test"), models, prepared.ids),
        f"{output}/scores",
    )


def compare_full_data_training(
    prepared: PreparedData, specs: ModelSpecs = DEFAULT_CLASSIFIERS
) -> DataFrame:
    """Measure the test AUC gain from fitting each subsample-trained classifier on the full training set."""
    prepared.require_both_classes()
    training_sets = {
        part: prepared.training_set(part) for part in ("subsample", "train")
    }

    def fit_and_score(job: tuple[str, Part]) -> DataFrame:
        name, part = job
        scores_df = score_models_long(
            prepared.model_inputs("test"),
            {name: specs[name].learner.fit(training_sets[part])},
        )
        n_train = lit(prepared.stage(part).n_rows).cast("bigint")
        return scores_df.withColumns({"trained_on": lit(part), "n_train": n_train})

    jobs = [
        (name, part)
        for name in specs
        if specs[name].part == "subsample"
        for part in training_sets
    ]
    scores_df = reduce(
        DataFrame.unionByName, run_concurrently(prepared.spark, fit_and_score, jobs)
    )
    keys = ["model", "trained_on", "n_train"]
    metrics_df = compute_metric_stats(scores_df, keys).select(
        *keys, col("n").alias("n_test"), *exact_metrics("auc", "sensitivity")
    )
    baseline_auc = F.max(when(col("trained_on") == "subsample", col("auc"))).over(
        Window.partitionBy("model")
    )
    return metrics_df.withColumn("auc_gain", col("auc") - baseline_auc)
