"""Confusion counts, the six main classification metrics and the model rankings based on them.

Each metric is represented as an integer numerator and denominator until output, so it is exact, and is null
when its denominator is 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bround,
    col,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    first,
    lit,
    try_divide,
    when,
)

from tabrisk.functions.classes import DEFAULT_THRESHOLD
from tabrisk.functions.ranks import report_row_number
from tabrisk.functions.ratios import scaled_ratio, rounded_ratio, widen_count
from tabrisk.operators.roc import operating_points

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")
THRESHOLD_METRICS = ("accuracy", "sensitivity", "specificity", "precision", "f1")
METRICS = (*THRESHOLD_METRICS, "auc")

# Reported metrics are rounded to this many decimal places, and models are ranked on the rounded values.
DECIMAL_PLACES = 4


def metric_fraction(metric: str) -> tuple[Column, Column]:
    """Return a metric's numerator and denominator as expressions over the output of ``compute_metric_stats``."""
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    match metric:
        case "accuracy":
            return tp + tn, tp + fp + fn + tn
        case "sensitivity":
            return tp, tp + fn
        case "specificity":
            return tn, tn + fp
        case "precision":
            return tp, tp + fp
        case "f1":
            return when(tp > 0, 2 * tp), 2 * tp + fp + fn
        case "auc":
            return col("half_wins"), 2 * widen_count(tp + fn) * (fp + tn)
    raise ValueError(f"Unknown metric {metric!r}; choose from {', '.join(METRICS)}")


def exact_metrics(*metrics: str) -> list[Column]:
    """Return one unrounded column per metric, aliased to the metric name."""
    return [
        try_divide(*[part.cast("double") for part in metric_fraction(name)]).alias(name)
        for name in metrics
    ]


def rounded_metrics(*metrics: str) -> list[Column]:
    """Return one column per metric, rounded half to even to four decimal places."""
    return [
        rounded_ratio(*metric_fraction(name), DECIMAL_PLACES).alias(name)
        for name in metrics
    ]


def _with_class_counts(counts_df: DataFrame) -> DataFrame:
    tp, fp, fn, tn = map(col, CONFUSION_CELLS)
    return counts_df.withColumns(
        {"n": tp + fp + fn + tn, "n_yes": tp + fn, "n_no": fp + tn}
    )


def confusion_counts(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the confusion matrix cells, ``n``, ``n_yes`` and ``n_no`` per group. Supports streaming DataFrames."""
    is_flagged = col("prob") >= threshold
    is_positive = col("label") == 1
    conditions = (
        is_flagged & is_positive,
        is_flagged & ~is_positive,
        ~is_flagged & is_positive,
        ~is_flagged & ~is_positive,
    )
    cells = [
        count_if(condition).alias(name)
        for name, condition in zip(CONFUSION_CELLS, conditions)
    ]
    return _with_class_counts(predictions_df.groupBy(*group_cols).agg(*cells))


def metric_stats_from_points(
    points_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the same statistics as ``compute_metric_stats`` from precomputed operating points."""
    yes = col("yes")
    no = col("no")
    prob = col("threshold")
    predicted = (prob >= threshold).cast("int")
    cells = (
        yes * predicted,
        no * predicted,
        yes * (1 - predicted),
        no * (1 - predicted),
    )
    totals_df = points_df.groupBy(*group_cols).agg(
        *[F.sum(cell).alias(name) for name, cell in zip(CONFUSION_CELLS, cells)],
        F.sum(widen_count(yes) * (2 * (col("n_no") - col("fp")) + no)).alias(
            "half_wins"
        ),
        (F.sum((yes + no) * prob) / F.sum(yes + no)).alias("mean_prob"),
        (
            F.sum(yes * (1 - prob) * (1 - prob) + no * prob * prob) / F.sum(yes + no)
        ).alias("brier"),
    )
    return _with_class_counts(totals_df)


def compute_metric_stats(
    predictions_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute the statistics that the metrics are derived from, one row per group.

    Returns the columns of ``confusion_counts`` plus ``mean_prob``, ``brier`` and ``half_wins``. ``half_wins`` is
    twice the Mann-Whitney U statistic: 2 each time a positive row outscores a negative row, and 1 for each tie.
    It is computed as a rank sum, which avoids pairwise comparisons. Its direction is fixed, so a model with
    inverted scores gets an AUC below 0.5.
    """
    return metric_stats_from_points(
        operating_points(predictions_df, group_cols), group_cols, threshold
    )


def confusion_table(counts_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot each row of ``counts_df`` into four rows of ``predicted``, ``actual`` and ``n``, including zeros."""
    stack_expr = (
        "stack(4, 'Yes', 'Yes', tp, 'Yes', 'No', fp, 'No', 'Yes', fn, 'No', 'No', tn)"
    )
    return counts_df.select(*id_cols, expr(f"{stack_expr} AS (predicted, actual, n)"))


def leaderboard(stats_df: DataFrame, tiebreaker: Column | str) -> DataFrame:
    """Add the six rounded metrics and a ``rank`` by descending AUC, with nulls last and ties broken by ``tiebreaker``."""
    metrics_df = stats_df.select("*", *rounded_metrics(*METRICS))
    return metrics_df.withColumn(
        "rank", report_row_number(desc_nulls_last("auc"), tiebreaker)
    )


def auc_gap_to_best(leaderboard_df: DataFrame, model_col: str) -> DataFrame:
    """Add the top-ranked model, as ``best_<model_col>``, and each model's AUC ``gap`` to it."""
    rank_window = Window.orderBy("rank")
    gap = bround(first("auc").over(rank_window) - col("auc"), DECIMAL_PLACES)
    return leaderboard_df.withColumns(
        {f"best_{model_col}": first(model_col).over(rank_window), "gap": gap}
    )


def metric_comparison(
    stats_df: DataFrame, model_col: str, tiebreaker: Column | str
) -> DataFrame:
    """Return accuracy, F1 and AUC in long format. ``position`` orders the models by the ascending mean of the three."""
    titles = ["Accuracy", "F1", "AUC"]
    scaled_df = stats_df.select(
        model_col,
        *[
            scaled_ratio(*metric_fraction(t.lower()), DECIMAL_PLACES).alias(t)
            for t in titles
        ],
    )
    total = sum(map(col, titles))
    ranked_df = scaled_df.select(
        "*",
        (total / (len(titles) * 10.0**DECIMAL_PLACES)).alias("mean_value"),
        report_row_number(total.asc_nulls_last(), tiebreaker).alias("position"),
    )
    long_df = ranked_df.unpivot(
        [model_col, "mean_value", "position"], titles, "metric", "units"
    )
    value = (col("units") / 10.0**DECIMAL_PLACES).alias("value")
    return long_df.select(model_col, "metric", value, "mean_value", "position")


def false_negative_ranking(counts_df: DataFrame, model_col: str) -> DataFrame:
    """Rank models by ascending false negative rate, breaking ties by false negative count and then by model."""
    miss_rates_df = counts_df.select(
        model_col, "n_yes", "fn", try_divide("fn", "n_yes").alias("miss_rate")
    )
    return miss_rates_df.withColumn(
        "rank", report_row_number(asc_nulls_last("miss_rate"), "fn", model_col)
    )


def metrics_by_segment(
    predictions_df: DataFrame, model_col: str, segment_col: str
) -> DataFrame:
    """Compute each model's metrics per segment, including the null segment, along with its ``overall_auc``."""
    exploded_df = predictions_df.withColumn("is_overall", explode(lit([False, True])))
    scoped_df = exploded_df.withColumn(
        segment_col, when(~col("is_overall"), col(segment_col))
    )
    metrics_df = compute_metric_stats(
        scoped_df, [model_col, "is_overall", segment_col]
    ).select(
        model_col,
        segment_col,
        "n",
        "n_yes",
        *exact_metrics("sensitivity", "specificity", "auc"),
        "is_overall",
    )
    overall_auc = F.max(when(col("is_overall"), col("auc"))).over(
        Window.partitionBy(model_col)
    )
    return (
        metrics_df.withColumn("overall_auc", overall_auc)
        .filter(~col("is_overall"))
        .drop("is_overall")
    )
