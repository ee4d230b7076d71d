"""ROC curves and threshold selection. A pair is predicted positive if its score is at or above the threshold."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
    when,
)

from tabrisk.functions.arrays import double_array, with_insertion_index
from tabrisk.functions.classes import DEFAULT_THRESHOLD
from tabrisk.operators.running import running_totals
from tabrisk.runtime import (
    checkpoint_to_storage,
    with_join_hint,
    distribute_package,
    staged,
)


def score_counts(pairs_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count positive (``yes``) and negative (``no``) pairs per group and distinct ``prob``."""
    return pairs_df.groupBy(*by, "prob").agg(
        F.sum("label").alias("yes"), F.sum(1 - col("label")).alias("no")
    )


def operating_points(pairs_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return one row per group and distinct score (``threshold``), ranked in descending order by ``point_no``.

    ``yes`` and ``no`` count the pairs with exactly that score, ``tp`` and ``fp`` those at or above it, and
    ``n_yes`` and ``n_no`` all pairs in the group.
    """
    counts_df = (
        score_counts(pairs_df, by)
        .withColumnRenamed("prob", "threshold")
        .withColumn("points", lit(1))
    )
    totals_df = running_totals(
        counts_df, by, "threshold", ["yes", "no", "points"], descending=True
    )
    renames = {
        "yes_running": "tp",
        "no_running": "fp",
        "yes_total": "n_yes",
        "no_total": "n_no",
    }
    point_no = col("points_running").alias("point_no")
    return totals_df.select(
        *by, point_no, "threshold", "yes", "no", *renames
    ).withColumnsRenamed(renames)


def _with_origin(points_df: DataFrame) -> DataFrame:
    """Add each group's ROC origin: point 0, with a null threshold and no predicted positives."""
    is_origin = explode(
        when(col("point_no") == 1, lit([True, False])).otherwise(lit([False]))
    )
    origin = {
        "threshold": None,
        **dict.fromkeys(("point_no", "yes", "no", "tp", "fp"), 0),
    }
    overrides = {
        name: when(col("is_origin"), value).otherwise(col(name))
        for name, value in origin.items()
    }
    return (
        points_df.withColumn("is_origin", is_origin)
        .withColumns(overrides)
        .drop("is_origin")
    )


def _coordinates() -> list[Column]:
    return [
        try_divide("tp", "n_yes").alias("sensitivity"),
        try_divide(col("n_no") - col("fp"), "n_no").alias("specificity"),
    ]


def roc_curve(points_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build the full ROC curve, including the origin, from the output of ``operating_points``."""
    return _with_origin(points_df).select(*by, "point_no", "threshold", *_coordinates())


def approx_roc_curve(
    pairs_df: DataFrame, by: Sequence[str], steps: int = 200, rank_error: float = 0.001
) -> DataFrame:
    """Return ``steps`` ROC points for each group with both classes, without sorting or shuffling the scores.

    A quantile sketch selects observed scores at evenly spaced ranks, to within ``rank_error``, as thresholds. A
    second pass computes exact counts for each threshold, so every point lies on the true curve.
    """
    keyed_df = staged(pairs_df.select(struct(*by).alias("key"), "label", "prob"))
    quantile_levels = double_array(1 - step / steps for step in range(1, steps + 1))
    sketches_df = keyed_df.groupBy("key").agg(
        F.sum("label").alias("n_yes"),
        F.sum(1 - col("label")).alias("n_no"),
        percentile_approx("prob", quantile_levels, math.ceil(2 / rank_error)).alias(
            "thresholds"
        ),
    )
    groups_df = checkpoint_to_storage(sketches_df.filter("n_yes > 0 AND n_no > 0"))
    edges_df = with_join_hint(
        groups_df.select("key", "thresholds"), groups_df.count() * steps
    )
    binned_df = with_insertion_index(
        keyed_df.join(edges_df, "key"),
        "index",
        "thresholds",
        steps,
        "prob",
        descending=True,
    )
    counts_df = binned_df.groupBy("key", "index").agg(
        F.sum("label").alias("yes"), F.sum(1 - col("label")).alias("no")
    )

    running_window = Window.partitionBy("key").orderBy("index")
    points_df = (
        groups_df.select(
            "key", "n_yes", "n_no", posexplode("thresholds").alias("index", "threshold")
        )
        .join(counts_df, ["key", "index"], "left")
        .fillna(0, ["yes", "no"])
        .withColumns(
            {
                "tp": F.sum("yes").over(running_window),
                "fp": F.sum("no").over(running_window),
            }
        )
        .withColumns({"step": col("index") + 1, "n": col("n_yes") + col("n_no")})
    )
    return points_df.select("key.*", "step", "n", "threshold", *_coordinates())


def threshold_for_sensitivity(
    points_df: DataFrame,
    by: Sequence[str],
    target_percents: Sequence[int] = (80, 90, 95),
) -> DataFrame:
    """Return the highest threshold whose sensitivity reaches each target percentage."""
    per_target_df = points_df.withColumn(
        "target_pct", explode(lit(list(target_percents)))
    )
    required = col("target_pct") * col("n_yes")
    selected_df = per_target_df.filter(
        (col("tp") * 100 >= required) & ((col("tp") - col("yes")) * 100 < required)
    )
    n_flagged = (col("tp") + col("fp")).alias("n_flagged")
    return selected_df.select(
        *by, "target_pct", "threshold", n_flagged, *_coordinates()
    )


def threshold_by_cost(
    points_df: DataFrame, by: Sequence[str], miss_costs: Sequence[int] = (2, 5, 10)
) -> DataFrame:
    """Return the minimum-cost threshold when a false negative costs ``miss_cost`` times a false positive.

    Ties are broken by the fewest predicted positives.
    """
    per_cost_df = _with_origin(points_df).withColumn(
        "miss_cost", explode(lit(list(miss_costs)))
    )
    fn = col("n_yes") - col("tp")
    cost = col("miss_cost") * fn + col("fp")
    flagged_by_default = col("threshold") >= DEFAULT_THRESHOLD
    default_cost = when(flagged_by_default, col("no")).otherwise(
        col("miss_cost") * col("yes")
    )
    min_cost_df = per_cost_df.groupBy(*by, "miss_cost").agg(
        F.min(
            struct(cost.alias("cost"), "point_no", "threshold", fn.alias("fn"), "fp")
        ).alias("best"),
        F.sum(default_cost).alias("default_cost"),
    )
    best_cols = [f"best.{name}" for name in ("threshold", "fn", "fp", "cost")]
    return min_cost_df.select(*by, "miss_cost", *best_cols, "default_cost")


def _auc_from_quantiles(yes_quantiles: pa.Array, no_quantiles: pa.Array) -> pa.Array:
    def compute_auc(pos: list[float] | None, neg: list[float] | None) -> float | None:
        if pos is None or neg is None:
            return None
        return (
            np.searchsorted(neg, pos, "left") + np.searchsorted(neg, pos, "right")
        ).mean() / (2 * len(neg))

    return pa.array(
        map(compute_auc, yes_quantiles.to_pylist(), no_quantiles.to_pylist()),
        pa.float64(),
    )


def approx_auc(
    pairs_df: DataFrame, by: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Estimate each group's AUC to within ``max_error`` in one aggregation, without sorting the scores.

    Each class is summarised by evenly spaced quantiles. The AUC error is bounded by the sum of the two
    summaries' rank errors, even for tied or skewed scores. Per class, the quantile spacing contributes up to a
    quarter of ``max_error`` and the sketch up to a tenth.
    """
    distribute_package(pairs_df.sparkSession)
    n_quantiles = math.ceil(2 / max_error)
    accuracy = math.ceil(10 / max_error)
    quantile_levels = double_array(
        (step + 0.5) / n_quantiles for step in range(n_quantiles)
    )
    pos_prob, neg_prob = (when(col("label") == label, col("prob")) for label in (1, 0))
    summaries_df = pairs_df.groupBy(*by).agg(
        count(pos_prob).alias("n_yes"),
        count(neg_prob).alias("n_no"),
        percentile_approx(pos_prob, quantile_levels, accuracy).alias("yes"),
        percentile_approx(neg_prob, quantile_levels, accuracy).alias("no"),
    )
    auc = arrow_udf(_auc_from_quantiles, "double")("yes", "no")
    return summaries_df.select(*by, "n_yes", "n_no", auc.alias("auc"))
