"""Recalibration of scores to a population prevalence, fitted for all groups at once.

Within each group, positive rows are weighted to sum to the prevalence and negative rows to its complement, so
that an oversampled survey is representative of the population.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    floor,
    last,
    sequence,
    struct,
    try_divide,
    when,
)

from tabrisk.operators.roc import score_counts
from tabrisk.operators.running import ValueRanges
from tabrisk.runtime import (
    checkpoint_to_storage,
    with_join_hint,
    distribute_package,
    staged,
)

log = logging.getLogger(__name__)

_MAX_NEWTON_STEPS = 100

# Number of adjacent score ranges whose pools are merged by one task at each level of the isotonic fit.
POOLING_FAN_IN = 64


def _newton_step(counts_df: DataFrame, fits_df: DataFrame) -> DataFrame:
    """Evaluate each group's candidate sigmoid in one pass, then take a Newton step, or backtrack halfway if worse.

    A candidate has log-odds ``a + b (prob - centre)``. The ``kept_*`` columns hold the best candidate so far.
    """
    state_cols = [
        "key",
        "n",
        "weight_yes",
        "weight_no",
        "centre",
        "a",
        "b",
        "kept_a",
        "kept_b",
        "kept_loss",
    ]
    terms_df = counts_df.join(fits_df, "key").selectExpr(
        *state_cols,
        "prob",
        "yes * weight_yes AS w_yes",
        "no * weight_no AS w_no",
        "prob - centre AS x",
        "a + b * x AS log_odds",
        "1 / (1 + exp(-log_odds)) AS p",
        "w_yes * (1 - p) - w_no * p AS residual",
        "(w_yes + w_no) * p * (1 - p) AS curvature",
    )
    sum_exprs = {
        "loss": "(w_yes + w_no) * (greatest(log_odds, 0) + log1p(exp(-abs(log_odds)))) - w_yes * log_odds",
        "g_a": "residual",
        "g_b": "residual * x",
        "h_aa": "curvature",
        "h_ab": "curvature * x",
        "h_bb": "curvature * x * x",
        "brier_before": "w_yes * (1 - prob) * (1 - prob) + w_no * prob * prob",
        "brier_after": "w_yes * (1 - p) * (1 - p) + w_no * p * p",
    }
    sums_df = terms_df.groupBy(*state_cols).agg(
        *[F.expr(f"sum({term}) AS {name}") for name, term in sum_exprs.items()]
    )
    steps_df = sums_df.selectExpr(
        "*",
        "try_divide(h_bb * g_a - h_ab * g_b, h_aa * h_bb - h_ab * h_ab) AS step_a",
        "try_divide(h_aa * g_b - h_ab * g_a, h_aa * h_bb - h_ab * h_ab) AS step_b",
        "loss <= kept_loss + 1e-12 AND h_aa * h_bb > h_ab * h_ab AS improved",
    )
    update_exprs = {
        "a": "if(improved, a + step_a, (a + kept_a) / 2)",
        "b": "if(improved, b + step_b, (b + kept_b) / 2)",
        "kept_a": "if(improved, a, kept_a)",
        "kept_b": "if(improved, b, kept_b)",
        "kept_loss": "if(improved, loss, kept_loss)",
        "settled": "loss IS NULL OR (improved AND g_a * step_a + g_b * step_b < 1e-18)",
    }
    updated_df = steps_df.withColumns(
        {name: F.expr(expr) for name, expr in update_exprs.items()}
    )
    return updated_df.select(*state_cols, "settled", "brier_before", "brier_after")


def calibrate_sigmoid(
    predictions_df: DataFrame, group_cols: Sequence[str], prevalence: float
) -> DataFrame:
    """Fit Platt scaling per group, returning the slope, the intercept and the Brier score before and after.

    The results are null if no finite maximum-likelihood estimate exists: with a single class, or separable classes.
    """
    # Use a struct as the join key: its null fields compare equal, so groups with null keys survive the join.
    counts_df = staged(
        score_counts(predictions_df, group_cols).select(
            struct(*group_cols).alias("key"), "prob", "yes", "no"
        )
    )
    positive_prob, negative_prob = (
        when(col(count_col) > 0, col("prob")) for count_col in ("yes", "no")
    )
    has_overlap = (F.min(positive_prob) < F.max(negative_prob)) & (
        F.min(negative_prob) < F.max(positive_prob)
    )
    row_count = col("yes") + col("no")
    base_log_odds = math.log(prevalence / (1 - prevalence))
    initial_state = {
        "a": base_log_odds,
        "b": 0.0,
        "kept_a": base_log_odds,
        "kept_b": 0.0,
        "kept_loss": math.inf,
    }
    fits_df = counts_df.groupBy("key").agg(
        F.sum(row_count).alias("n"),
        (prevalence / when(has_overlap, F.sum("yes"))).alias("weight_yes"),
        ((1 - prevalence) / when(has_overlap, F.sum("no"))).alias("weight_no"),
        (F.sum(row_count * col("prob")) / F.sum(row_count)).alias("centre"),
        *[
            when(has_overlap, value).alias(name)
            for name, value in initial_state.items()
        ],
    )
    n_groups = fits_df.count()
    for _ in range(_MAX_NEWTON_STEPS):
        fits_df = checkpoint_to_storage(
            _newton_step(counts_df, with_join_hint(fits_df, n_groups))
        )
        if fits_df.filter(~col("settled")).isEmpty():
            break
    else:
        log.warning("Some sigmoids had not converged after %d steps", _MAX_NEWTON_STEPS)
    intercept = (col("a") - col("b") * col("centre")).alias("intercept")
    return fits_df.select(
        "key.*", "n", col("b").alias("slope"), intercept, "brier_before", "brier_after"
    )


def _pool_adjacent_violators(pools: pa.Table) -> pa.Table:
    """Merge adjacent pools until their positive rates strictly increase. Each pool is keyed by its lowest score."""
    pools = pools.sort_by("prob")
    n_yes = pools["yes"].to_numpy()
    n_no = pools["no"].to_numpy()
    starts = np.arange(len(pools))
    while True:
        boundaries = np.flatnonzero(np.diff(n_yes / (n_yes + n_no), prepend=-1.0) > 0)
        if len(boundaries) == len(starts):
            break
        n_yes = np.add.reduceat(n_yes, boundaries)
        n_no = np.add.reduceat(n_no, boundaries)
        starts = starts[boundaries]
    first_rows = pools.take(starts)
    last_range = pools["last_range"].take(np.append(starts[1:], len(pools)) - 1)
    merged_cols = {"yes": n_yes, "no": n_no, "last_range": last_range}
    return pa.table(
        {name: merged_cols.get(name, first_rows[name]) for name in pools.column_names}
    )


def calibrate_isotonic(
    predictions_df: DataFrame, group_cols: Sequence[str], prevalence: float
) -> DataFrame:
    """Fit isotonic regression per group and return the calibrated value for each distinct ``prob``.

    Scores that are pooled within a score range are also pooled in the global fit. Ranges are therefore pooled
    in parallel, and only the resulting pools, which are few because their positive rates are distinct, are merged
    at the next level. Class weights preserve the order of the rates, so they can be applied after pooling.
    Groups with only one class produce no rows.
    """
    distribute_package(predictions_df.sparkSession)
    counts_df = staged(score_counts(predictions_df, group_cols))
    ranges = ValueRanges.fit(counts_df, "prob")
    points_df = ranges.assign(counts_df, "prob")

    def merge_pools(pools: DataFrame) -> DataFrame:
        return pools.groupBy(*group_cols, "section").applyInArrow(
            _pool_adjacent_violators, pools.schema.toNullable()
        )

    pools = merge_pools(
        points_df.withColumns(
            {"last_range": col("range_no"), "section": col("range_no")}
        )
    )
    last_section = len(ranges.edges)
    while last_section:
        pools = merge_pools(
            pools.withColumn("section", floor(col("section") / POOLING_FAN_IN))
        )
        last_section //= POOLING_FAN_IN

    group_window = Window.partitionBy(*group_cols)
    weighted_yes = prevalence * try_divide("yes", F.sum("yes").over(group_window))
    weighted_no = (1 - prevalence) * try_divide("no", F.sum("no").over(group_window))
    spanned_ranges = explode(sequence("range_no", "last_range")).alias("range_no")
    steps_df = pools.withColumn(
        "level", weighted_yes / (weighted_yes + weighted_no)
    ).select(*group_cols, spanned_ranges, "prob", "level")

    # In every range a pool spans, its level sorts just before its first score and is then forward-filled.
    scores_df = points_df.select(
        *group_cols, "range_no", "prob", (col("yes") + col("no")).alias("n")
    )
    fill_window = Window.partitionBy(*group_cols, "range_no").orderBy(
        "prob", asc_nulls_first("n")
    )
    calibrated = last("level", ignorenulls=True).over(fill_window).alias("calibrated")
    filled_df = scores_df.unionByName(steps_df, allowMissingColumns=True).select(
        *group_cols, "prob", "n", calibrated
    )
    return filled_df.filter(col("n").isNotNull() & col("calibrated").isNotNull())
