"""Data quality checks to run before modelling: missing and invalid values, drift and duplicates."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    first,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from tabrisk.functions.answers import finite_or_null, valid_answer_or_null
from tabrisk.functions.ranks import name_at
from tabrisk.operators.cleaning import unpivot_by_position
from tabrisk.operators.scaling import sample_sd
from tabrisk.roles import Roles
from tabrisk.runtime import create_small_df

# 2^19 HyperLogLog registers give a relative standard error of 0.14%, so a 1% error is seven standard errors.
_SKETCH_BITS = 19


def column_profile(df: DataFrame, roles: Roles) -> DataFrame:
    """Profile each answer column: count missing values and codes other than 0 and 1, and summarise valid values."""
    grouped_measures = unpivot_by_position(
        df, [], [finite_or_null(name) for name in roles.measures]
    ).groupBy((col("position") + len(roles.coded)).alias("position"))
    measure_stats_df = grouped_measures.agg(
        (count("*") - count("value")).alias("n_missing"),
        count("value").alias("n_valid"),
        count_distinct("value").alias("n_distinct"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean"),
        sample_sd("value").alias("sd"),
    )
    code_stats_df = _aggregate_by_position(
        df.groupBy(), [_code_profile(finite_or_null(name)) for name in roles.coded]
    )
    stats_df = code_stats_df.unionByName(measure_stats_df, allowMissingColumns=True)
    role_names = [
        "label",
        *["flag"] * len(roles.flags),
        *["measure"] * len(roles.measures),
    ]
    columns_df = create_small_df(
        df.sparkSession,
        zip(range(len(role_names)), roles.answers, role_names),
        "position int, feature string, role string",
    )
    profile_df = columns_df.join(stats_df, "position", "left").drop("position")
    return profile_df.fillna(0, ["n_missing", "n_off_level", "n_valid", "n_distinct"])


def predictor_drift(df: DataFrame, roles: Roles, period_col: str) -> DataFrame:
    """Compute each predictor's mean per period and its ``shift`` from the first, in first-period standard deviations."""
    flag_moments = [
        _code_moments(valid_answer_or_null(name, roles)) for name in roles.flags
    ]
    measure_moments = [
        (count(x), avg(x), sample_sd(x))
        for x in (valid_answer_or_null(name, roles) for name in roles.measures)
    ]
    summaries = [
        struct(n.alias("n"), mean.alias("mean"), sd.alias("sd"))
        for n, mean, sd in flag_moments + measure_moments
    ]
    moments_df = _aggregate_by_position(
        df.filter(col(period_col).isNotNull()).groupBy(period_col), summaries
    )
    period_window = Window.partitionBy("position").orderBy(period_col)
    shift = try_divide(
        col("mean") - first("mean").over(period_window), first("sd").over(period_window)
    )
    feature = name_at("position", roles.predictors).alias("feature")
    return moments_df.select(
        period_col, feature, "n", "mean", "sd", shift.alias("shift")
    )


def approx_distinct_answers(
    df: DataFrame, roles: Roles, period_col: str, scope: str
) -> DataFrame:
    """Estimate, to within 1%, the row count after deduplication, per period and overall.

    Only one fixed-size HyperLogLog sketch per task and period is shuffled. The overall row, with scope 'all',
    merges the per-period sketches, so a combination that occurs in several periods is counted once.
    """
    # xxhash64 skips nulls, which would hide which column is missing, so use NaN as a placeholder.
    row_hash = xxhash64(
        *[coalesce(finite_or_null(name), lit(math.nan)) for name in roles.answers]
    )
    sketches_df = (
        df.select(period_col, row_hash.alias("fingerprint"))
        .groupBy(period_col)
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("fingerprint", _SKETCH_BITS).alias("sketch"),
        )
    )
    overall_df = sketches_df.agg(
        lit("all").alias("scope"),
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        hll_union_agg("sketch").alias("sketch"),
    )
    combined_df = sketches_df.withColumn("scope", lit(scope)).unionByName(
        overall_df, allowMissingColumns=True
    )
    estimate = least(hll_sketch_estimate("sketch"), col("n_rows"))
    return combined_df.select(
        "scope", period_col, "n_rows", estimate.alias("n_distinct")
    )


def _aggregate_by_position(
    grouped: GroupedData, summaries: Sequence[Column]
) -> DataFrame:
    """Aggregate one struct per column first, then explode the structs into rows indexed by ``position``."""
    wide_df = grouped.agg(array(*summaries).alias("summaries"))
    long_df = wide_df.select("*", posexplode("summaries").alias("position", "summary"))
    return long_df.select(*wide_df.columns[:-1], "position", "summary.*")


def _code_moments(code: Column) -> tuple[Column, Column, Column]:
    """Return aggregate expressions for the count, mean and sample standard deviation of the 0/1 values."""
    n_zeros = count_if(code == 0)
    n_ones = count_if(code == 1)
    mean = try_divide(n_ones, n_zeros + n_ones)
    return (
        n_zeros + n_ones,
        mean,
        sqrt(try_divide(mean * n_zeros, n_zeros + n_ones - 1)),
    )


def _code_profile(code: Column) -> Column:
    n_valid, mean, sd = _code_moments(code)
    return struct(
        (count("*") - count(code)).alias("n_missing"),
        (count(code) - n_valid).alias("n_off_level"),
        n_valid.alias("n_valid"),
        (ceil(mean) - floor(mean) + 1).alias("n_distinct"),
        floor(mean).cast("double").alias("min_value"),
        ceil(mean).cast("double").alias("max_value"),
        mean.alias("mean"),
        sd.alias("sd"),
    )
