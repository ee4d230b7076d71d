"""Queries that evaluate the external models in the score log against the ground truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tabrisk.functions.classes import predicted_class
from tabrisk.functions.ratios import format_count, format_ratio
from tabrisk.operators import calibration, density, metrics, roc, scores
from tabrisk.operators.auc_difference import auc_differences
from tabrisk.plans.monitoring import publish_leaderboard
from tabrisk.queries.inputs import responses, score_pairs
from tabrisk.roles import HEALTH_SURVEY, POPULATION_PREVALENCE
from tabrisk.runtime import output_folder
from tabrisk.sources.tables import read_table

_BY_MODEL = ("model_id",)


def _confusion_counts(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.confusion_counts(score_pairs(spark, tables), _BY_MODEL)


def _operating_points(spark: SparkSession, tables: str) -> DataFrame:
    return roc.operating_points(score_pairs(spark, tables), _BY_MODEL)


def _metric_counts(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.compute_metric_stats(score_pairs(spark, tables), _BY_MODEL)


def _leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    return metrics.leaderboard(_metric_counts(spark, tables), "model_id")


def _with_model_details(df: DataFrame, tables: str) -> DataFrame:
    return df.join(read_table(df.sparkSession, tables, "models"), "model_id", "left")


def model_leaderboard(spark: SparkSession, tables: str) -> DataFrame:
    """Publish and return the leaderboard of six metrics per model, ranked by AUC."""
    score_log_df = read_table(spark, tables, "model_scores")
    models_df = read_table(spark, tables, "models")
    return publish_leaderboard(
        score_log_df,
        responses(spark, tables),
        models_df,
        output_folder(spark, "leaderboard"),
    )


def threshold_classify(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest scores with their predicted class: Yes when the probability is at least 0.5."""
    latest_df = scores.get_latest_scores(read_table(spark, tables, "model_scores"))
    return latest_df.withColumn("predicted", predicted_class(col("prob")))


def attach_truth(spark: SparkSession, tables: str) -> DataFrame:
    """Join the latest scores to their ground truth labels, with a status explaining any unusable score."""
    return scores.join_ground_truth(
        read_table(spark, tables, "model_scores"),
        responses(spark, tables),
        HEALTH_SURVEY,
    )


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Return each model's confusion matrix at the 0.5 threshold."""
    return metrics.confusion_table(_confusion_counts(spark, tables), _BY_MODEL)


def classification_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Return each model's unrounded accuracy, sensitivity, specificity, precision and F1 at the 0.5 threshold."""
    return _confusion_counts(spark, tables).select(
        "model_id",
        *metrics.CONFUSION_CELLS,
        *metrics.exact_metrics(*metrics.THRESHOLD_METRICS),
    )


def evaluate_models(spark: SparkSession, tables: str) -> DataFrame:
    """Return all six metrics for each model, rounded to four decimal places."""
    return _metric_counts(spark, tables).select(
        "model_id", *metrics.rounded_metrics(*metrics.METRICS)
    )


def sensitivity_specificity(spark: SparkSession, tables: str) -> DataFrame:
    """Return each model's sensitivity and specificity, rounded to four decimal places."""
    return _confusion_counts(spark, tables).select(
        "model_id", *metrics.rounded_metrics("sensitivity", "specificity")
    )


def false_negative_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank models by false negative rate, since false negatives are the costly error in screening."""
    return metrics.false_negative_ranking(_confusion_counts(spark, tables), "model_id")


def roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Return each model's full ROC curve, with a point at every distinct score."""
    return roc.roc_curve(_operating_points(spark, tables), _BY_MODEL)


def approx_roc_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Return each model's ROC curve downsampled to 200 points for plotting."""
    return roc.approx_roc_curve(score_pairs(spark, tables), _BY_MODEL)


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Return each model's exact ROC AUC and its plot legend text."""
    legend = concat(
        "model_name",
        lit(" ("),
        format_ratio(*metrics.metric_fraction("auc"), 3),
        lit(")"),
    )
    enriched_df = _with_model_details(_metric_counts(spark, tables), tables)
    return enriched_df.select(
        "model_id",
        "n_yes",
        "n_no",
        *metrics.exact_metrics("auc"),
        legend.alias("legend"),
    )


def approx_roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate each model's AUC per survey year to within 0.002."""
    return roc.approx_auc(
        score_pairs(spark, tables, "survey_year"), ["model_id", "survey_year"]
    )


def approx_score_density(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each model's score density per class to show how much the classes overlap."""
    return density.approx_score_density(score_pairs(spark, tables), _BY_MODEL)


def best_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return all scores from the model with the highest AUC."""
    best_model = (
        _leaderboard(spark, tables).filter(col("rank") == 1).select("model_id").first()
    )
    pairs_df = score_pairs(spark, tables).filter(
        col("model_id") == (best_model.model_id if best_model else None)
    )
    return pairs_df.select(
        "response_id",
        "model_id",
        "label",
        "prob",
        predicted_class(col("prob")).alias("predicted"),
    )


def best_model_confusion(spark: SparkSession, tables: str) -> DataFrame:
    """Return the confusion matrix of the model with the highest AUC."""
    best_model_df = _with_model_details(
        _leaderboard(spark, tables).filter(col("rank") == 1), tables
    )
    confusion_df = metrics.confusion_table(best_model_df, ["model_id", "model_name"])
    return confusion_df.select(
        "predicted",
        "actual",
        "model_id",
        "model_name",
        "n",
        format_count(col("n")).alias("n_text"),
    )


def metric_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Return accuracy, F1 and AUC in long format, with models ranked by the mean of the three."""
    return metrics.metric_comparison(
        _metric_counts(spark, tables), "model_id", "model_id"
    )


def auc_gap_to_best(spark: SparkSession, tables: str) -> DataFrame:
    """Return the gap between each model's AUC and the best model's AUC."""
    gaps_df = _with_model_details(
        metrics.auc_gap_to_best(_leaderboard(spark, tables), "model_id"), tables
    )
    return gaps_df.select("model_id", "model_family", "auc", "best_model_id", "gap")


def auc_difference_test(spark: SparkSession, tables: str) -> DataFrame:
    """Test each pair of models for a statistically significant AUC difference on the responses both scored."""
    return auc_differences(score_pairs(spark, tables), "model_id", "response_id")


def metrics_by_site(spark: SparkSession, tables: str) -> DataFrame:
    """Return each model's sensitivity, specificity and AUC per site, along with its overall AUC."""
    return metrics.metrics_by_segment(
        score_pairs(spark, tables, "site_id"), "model_id", "site_id"
    )


def threshold_for_sensitivity(spark: SparkSession, tables: str) -> DataFrame:
    """Find each model's highest threshold that reaches a target sensitivity of 80, 90 or 95%."""
    return roc.threshold_for_sensitivity(_operating_points(spark, tables), _BY_MODEL)


def threshold_by_cost(spark: SparkSession, tables: str) -> DataFrame:
    """Find each model's minimum-cost threshold when a false negative costs 2, 5 or 10 times a false positive."""
    return roc.threshold_by_cost(_operating_points(spark, tables), _BY_MODEL)


def calibrate_sigmoid(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a sigmoid that recalibrates each model's scores to the population prevalence."""
    return calibration.calibrate_sigmoid(
        score_pairs(spark, tables), _BY_MODEL, POPULATION_PREVALENCE
    )


def calibrate_isotonic(spark: SparkSession, tables: str) -> DataFrame:
    """Fit an isotonic regression that recalibrates each model's scores to the population prevalence."""
    return calibration.calibrate_isotonic(
        score_pairs(spark, tables), _BY_MODEL, POPULATION_PREVALENCE
    )
