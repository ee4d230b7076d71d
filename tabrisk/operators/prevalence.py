"""Outcome prevalence: overall, by measure, by flag and by site.

All functions expect a 0/1 ``label`` column, as produced by ``cleaning.filter_labelled``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    grouping,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tabrisk.functions.answers import is_finite, level
from tabrisk.functions.classes import CLASS_NAMES, class_name
from tabrisk.functions.ranks import position_in_list, report_row_number
from tabrisk.functions.ratios import format_count, format_percent, round_half_even
from tabrisk.operators.binning import fit_bins

# Rates computed from fewer rows than this are too noisy to report.
MIN_SUPPORT = 50


def class_balance(rows: DataFrame, label_col: str = "label") -> DataFrame:
    """Return each class's count and share, always as two rows. Other labels count only towards ``n_unlabelled``."""
    class_counts = [
        count_if(col(label_col) == code).alias(name)
        for code, name in enumerate(CLASS_NAMES)
    ]
    totals_df = rows.agg(
        *class_counts,
        count(level(label_col)).alias("n_labelled"),
        count("*").alias("n_rows"),
    )
    n, n_labelled = col("n"), col("n_labelled")
    return totals_df.unpivot(
        ["n_labelled", "n_rows"], list(CLASS_NAMES), "label", "n"
    ).select(
        "label",
        "n",
        try_divide(n, n_labelled).alias("share"),
        format_count(n).alias("n_text"),
        format_percent(n, n_labelled, 1).alias("share_text"),
        (col("n_rows") - n_labelled).alias("n_unlabelled"),
    )


def rate_by(
    rows: DataFrame, group_col: Column | str, min_support: int = 1
) -> DataFrame:
    """Compute ``n``, ``n_yes`` and the positive ``rate`` for each group with at least ``min_support`` rows."""
    counts_df = rows.groupBy(group_col).agg(
        count("*").alias("n"), F.sum("label").alias("n_yes")
    )
    return counts_df.filter(col("n") >= min_support).withColumn(
        "rate", col("n_yes") / col("n")
    )


def rate_by_bin(
    rows: DataFrame, measure: str, n_bins: int, percent_places: int = 0
) -> DataFrame:
    """Compute the positive rate in each non-empty equal-width bin of ``measure``."""
    rows = rows.filter(is_finite(measure))
    bins = fit_bins(rows, {measure: n_bins})[measure]
    rate_text = format_percent(col("n_yes"), col("n"), percent_places).alias(
        "rate_text"
    )
    rates_df = rate_by(rows, bins.number().alias("bin"))
    return rates_df.select("bin", *bins.bounds(col("bin")), "n", "rate", rate_text)


def rate_by_rounded_value(
    rows: DataFrame, value: Column, places: int = 1, min_support: int = MIN_SUPPORT
) -> DataFrame:
    """Compute the positive rate per rounded value ``g``, for groups with at least ``min_support`` rows."""
    rounded_df = rows.select("label", round_half_even(value, places).alias("g")).filter(
        col("g").isNotNull()
    )
    return rate_by(rounded_df, "g", min_support).select("g", "n", "rate")


def share_within_bin(rows: DataFrame, measure: str, n_bins: int) -> DataFrame:
    """Compute each class's share ``pct`` of the rows in each equal-width bin of ``measure``."""
    rows = rows.filter(is_finite(measure))
    bins = fit_bins(rows, {measure: n_bins})[measure]
    counts_df = rows.groupBy(bins.number().alias("bin"), "label").agg(
        count("*").alias("n")
    )
    return counts_df.select(
        "bin",
        class_name(col("label")).alias("label"),
        *bins.bounds(col("bin")),
        "n",
        (col("n") / F.sum("n").over(Window.partitionBy("bin"))).alias("pct"),
    )


def flag_prevalence(rows: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Compute each flag's prevalence per class, among the rows where the flag is 0 or 1."""
    flag_counts = [
        struct(
            lit(flag).alias("feature"),
            count(level(flag)).alias("n"),
            count_if(col(flag) == 1).alias("n_with"),
        )
        for flag in flags
    ]
    per_class_df = rows.groupBy("label").agg(array(*flag_counts).alias("tallies"))
    long_df = per_class_df.select(
        class_name(col("label")).alias("label"), inline("tallies")
    )
    return long_df.withColumn("rate", try_divide("n_with", "n"))


def prevalence_gap(rows: DataFrame, flags: Sequence[str]) -> DataFrame:
    """Rank flags by the absolute difference in their prevalence between the classes."""

    def count_by_class(flag: str) -> Column:
        counts = []
        for code, suffix in enumerate(("no", "yes")):
            flag_value = when(col("label") == code, level(flag))
            counts += [
                count(flag_value).alias(f"n_{suffix}"),
                count_if(flag_value == 1).alias(f"with_{suffix}"),
            ]
        return struct(lit(flag).alias("feature"), *counts)

    counts_df = rows.agg(array(*map(count_by_class, flags)).alias("tallies")).select(
        inline("tallies")
    )
    # Divide once instead of subtracting two ratios, so that equal gaps give identical doubles and tie in the ranking.
    gap = expr(
        "try_divide(double(with_yes) * n_no - double(with_no) * n_yes, double(n_yes) * n_no)"
    )
    gaps_df = counts_df.select(
        "feature",
        try_divide("with_no", "n_no").alias("rate_no"),
        try_divide("with_yes", "n_yes").alias("rate_yes"),
        gap.alias("gap"),
    )
    rank = report_row_number(
        F.abs("gap").desc_nulls_last(), position_in_list("feature", flags)
    )
    return gaps_df.withColumn("rank", rank)


def prevalence_by_site(rows: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Compute the positive rate per site, per district and overall. Rows are aggregated before joining ``sites_df``."""
    per_site_df = rate_by(rows, "site_id").join(
        sites_df.select("site_id", "district"), "site_id", "left"
    )
    rollup_level = when(grouping("district") == 1, "all").when(
        grouping("site_id") == 1, "district"
    )
    totals_df = per_site_df.rollup("district", "site_id").agg(
        rollup_level.otherwise("site").alias("level"),
        F.sum("n").alias("n"),
        F.sum("n_yes").alias("n_yes"),
    )
    return totals_df.select(
        "level",
        "district",
        "site_id",
        "n",
        "n_yes",
        (col("n_yes") / col("n")).alias("rate"),
        (col("n") / F.sum("n").over(Window.partitionBy("level"))).alias("share"),
    )
