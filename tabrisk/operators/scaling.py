"""Z-score standardisation. Fit and apply are separate steps, so new rows get the scaling used in training."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, stddev_samp, when

from tabrisk.functions.answers import finite_or_null
from tabrisk.runtime import create_small_df


def sample_sd(col: Column | str) -> Column:
    """Aggregate the sample standard deviation; exactly 0 for a constant, however partial aggregates are merged."""
    is_constant = (count(col) > 1) & (F.min(col) == F.max(col))
    return when(is_constant, 0.0).otherwise(stddev_samp(col))


class ColumnStats(NamedTuple):
    """Statistics of one column's finite values; ``None`` where there are too few."""

    mean: float | None
    sd: float | None
    min_value: float | None
    max_value: float | None


@dataclass(frozen=True)
class Scaling:
    """Per-column statistics used for standardisation."""

    spreads: Mapping[str, ColumnStats]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaling:
        """Compute statistics for the given columns in a single aggregation."""
        if not columns:
            return cls({})
        finite_df = df.select(
            *[finite_or_null(name).cast("double").alias(name) for name in columns]
        )
        agg_exprs = [
            array(avg(name), sample_sd(name), F.min(name), F.max(name))
            for name in columns
        ]
        return cls(
            {
                name: ColumnStats(*stats)
                for name, stats in zip(columns, finite_df.agg(*agg_exprs).first())
            }
        )

    def varies(self, name: str) -> bool:
        return bool(self.spreads[name].sd)

    def in_z_units(self, name: str, value: Column) -> Column:
        """Standardise ``value`` using the statistics of column ``name``; null if that column had no variance."""
        if not self.varies(name):
            return lit(None).cast("double")
        return (value - self.spreads[name].mean) / self.spreads[name].sd

    def z(self, name: str) -> Column:
        """Return the column's z-score; null for missing values, and for all rows if the column had no variance."""
        return self.in_z_units(name, finite_or_null(name))

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column with its z-score."""
        return df.withColumns({name: self.z(name) for name in self.spreads})

    def model_inputs(self, df: DataFrame) -> DataFrame:
        """Standardise rows that have no missing values. Zero-variance columns become 0, which models ignore."""
        return df.withColumns(
            {
                name: (
                    self.in_z_units(name, F.col(name))
                    if self.varies(name)
                    else lit(0.0)
                )
                for name in self.spreads
            }
        )

    def count_outside(self) -> Column:
        """Count each row's finite raw values that fall outside the range seen during fitting."""
        out_of_range_flags = [
            when(
                ~finite_or_null(name).between(stats.min_value, stats.max_value), 1
            ).otherwise(0)
            for name, stats in self.spreads.items()
            if stats.min_value is not None
        ]
        return sum(out_of_range_flags, lit(0))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the statistics as one row per column, to be restored with ``from_table``."""
        rows = [(name, *stats) for name, stats in self.spreads.items()]
        schema = (
            "feature string, mean double, sd double, min_value double, max_value double"
        )
        return create_small_df(spark, rows, schema)

    @classmethod
    def from_table(cls, stats_df: DataFrame) -> Scaling:
        rows = stats_df.select("feature", *ColumnStats._fields).collect()
        return cls({feature: ColumnStats(*stats) for feature, *stats in rows})
