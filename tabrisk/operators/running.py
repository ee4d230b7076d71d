"""Running totals over groups of any size.

A window partitioned only by group would sort all of a model's scores, or all of a class's values, in one
task. Instead, values are range-partitioned into similarly sized buckets. Each range is summed independently
and offset by the total of the preceding ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, first, lag, lit

from tabrisk.functions.arrays import double_array, with_insertion_index
from tabrisk.runtime import staged

ROWS_PER_RANGE = 100_000
_MAX_RANGES = 20_000
_SAMPLE_PER_RANGE = 100


@dataclass(frozen=True)
class ValueRanges:
    """Range partition boundaries. They affect only how work is distributed, never the result."""

    edges: tuple[float, ...]

    @classmethod
    def fit(cls, counts_df: DataFrame, value_col: str) -> ValueRanges:
        """Compute boundaries from sample quantiles, so that ranges stay balanced for skewed values."""
        n_rows = counts_df.count()
        n_ranges = min(math.ceil(n_rows / ROWS_PER_RANGE), _MAX_RANGES)
        if n_ranges <= 1:
            return cls(())
        sample = (
            counts_df.select(value_col)
            .sample(min(_SAMPLE_PER_RANGE * n_ranges / n_rows, 1.0), seed=0)
            .toArrow()
        )
        edges = np.quantile(
            sample[value_col].to_numpy(), np.arange(1, n_ranges) / n_ranges
        )
        return cls(tuple(np.unique(edges).tolist()))

    def assign(self, df: DataFrame, value_col: str) -> DataFrame:
        """Add ``range_no``, a zero-based range index that is non-decreasing in ``value_col``."""
        with_edges = df.withColumn("range_edges", double_array(self.edges))
        return with_insertion_index(
            with_edges, "range_no", "range_edges", len(self.edges), value_col
        ).drop("range_edges")


def running_totals(
    counts_df: DataFrame,
    by: Sequence[str],
    value_col: str,
    weight_cols: Sequence[str],
    *,
    descending: bool = False,
    ranges: ValueRanges | None = None,
) -> DataFrame:
    """Compute cumulative sums of ``weight_cols`` within each group, ordered by ``value_col``.

    ``counts_df`` must have one row per group and value. For each weight column w, adds ``w_running``, its sum up
    to and including the current row, and ``w_total``, its sum over the group. ``previous`` is the value in the
    preceding row. If ``ranges`` is omitted, it is fitted on ``counts_df``.
    """
    if ranges is None:
        counts_df = staged(counts_df)
        ranges = ValueRanges.fit(counts_df, value_col)
    sort_order, last_value_agg = (desc, F.min) if descending else (asc, F.max)
    df = ranges.assign(counts_df, value_col).withColumn("is_opening", lit(False))
    range_window = Window.partitionBy(*by, "range_no").orderBy(
        desc("is_opening"), sort_order(value_col)
    )
    running_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = (Window.unboundedPreceding, Window.unboundedFollowing)

    if ranges.edges:
        # Prepend an offset row to each range with the total of the preceding ranges, which avoids a join.
        subtotals_df = df.groupBy(*by, "range_no").agg(
            last_value_agg(value_col).alias(value_col),
            *[F.sum(weight).alias(weight) for weight in weight_cols],
        )
        group_window = Window.partitionBy(*by).orderBy(sort_order("range_no"))
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        offsets_df = subtotals_df.select(
            *by,
            "range_no",
            lit(True).alias("is_opening"),
            lag(value_col).over(group_window).alias(value_col),
            *[F.sum(w).over(preceding_window).alias(w) for w in weight_cols],
            *[
                F.sum(w).over(group_window.rowsBetween(*full_frame)).alias(f"{w}_total")
                for w in weight_cols
            ],
        )
        df = df.unionByName(offsets_df, allowMissingColumns=True)
        totals = [
            first(f"{weight}_total").over(running_window) for weight in weight_cols
        ]
    else:
        totals = [
            F.sum(weight).over(range_window.rowsBetween(*full_frame))
            for weight in weight_cols
        ]

    cumulative_df = df.select(
        *counts_df.columns,
        "is_opening",
        lag(value_col).over(range_window).alias("previous"),
        *[
            F.sum(weight).over(running_window).alias(f"{weight}_running")
            for weight in weight_cols
        ],
        *[total.alias(f"{weight}_total") for weight, total in zip(weight_cols, totals)],
    )
    return cumulative_df.filter(~col("is_opening")).drop("is_opening")
