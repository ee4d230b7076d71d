"""Candidate split thresholds for tree ensembles, and binning of predictors into one byte per value."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql.functions import col, collect_list, count, expr, lit, when

from tabrisk.models.base import TrainingSet
from tabrisk.operators.cleaning import unpivot_by_position
from tabrisk.operators.running import running_totals

MAX_BINS = 64

# Up to this many thresholds, a linear scan is faster than a binary search.
_MAX_CUTS_COMPARED = 16


def candidate_thresholds(training: TrainingSet, max_bins: int = MAX_BINS) -> np.ndarray:
    """Return one row of ascending split thresholds per predictor, padded with infinity.

    A measure is split between all its distinct values if there are at most ``max_bins``, and otherwise at exact
    quantiles. Both use value counts over all rows, so the thresholds do not depend on table size or partitioning.
    """
    if not 2 <= max_bins <= 255:
        raise ValueError(f"max_bins must lie between 2 and 255, not {max_bins}")
    return training.shared(
        ("thresholds", max_bins), lambda: _compute_thresholds(training, max_bins)
    )


def _compute_thresholds(training: TrainingSet, max_bins: int) -> np.ndarray:
    roles = training.roles
    thresholds = np.full((len(roles.predictors), max_bins - 1), np.inf)
    thresholds[: len(roles.flags), 0] = 0.5
    long_df = unpivot_by_position(
        training.rows, [], [col(name) for name in roles.measures]
    )
    counts_df = long_df.groupBy("position", "value").agg(
        count("*").alias("n"), lit(1).alias("values")
    )
    # Sort in descending order so that ``previous`` holds the next larger value.
    ranked_df = running_totals(
        counts_df, ["position"], "value", ["n", "values"], descending=True
    )
    bins_up_to, bins_below = (
        expr(f"(n_total - n_running + {offset}) * {max_bins} div n_total")
        for offset in ("n", 0)
    )
    is_below_frequent_max = (col("values_running") == 2) & (bins_up_to < max_bins - 1)
    is_cut = (
        (col("values_total") <= max_bins)
        | (bins_up_to > bins_below)
        | is_below_frequent_max
    )
    midpoint = (col("value") + col("previous")) / 2
    cut = when(midpoint < col("previous"), midpoint).otherwise(col("value"))
    cuts_df = (
        ranked_df.filter(is_cut & col("previous").isNotNull())
        .groupBy("position")
        .agg(collect_list(cut))
    )
    for position, values in cuts_df.collect():
        thresholds[len(roles.flags) + position, : len(values)] = sorted(values)
    return thresholds


def bin_counts(thresholds: np.ndarray) -> np.ndarray:
    return np.isfinite(thresholds).sum(axis=1) + 1


def to_bins(thresholds: np.ndarray, inputs: Sequence[np.ndarray]) -> np.ndarray:
    """Return the bin index for each predictor and row: the number of thresholds the value exceeds."""
    return np.array(
        [
            _count_exceeded_cuts(cuts[np.isfinite(cuts)], x)
            for cuts, x in zip(thresholds, inputs)
        ],
        np.uint8,
    )


def _count_exceeded_cuts(cuts: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count the cut points that each value exceeds. NaN is treated as greater than every cut point."""
    if len(cuts) > _MAX_CUTS_COMPARED:
        return np.searchsorted(cuts, values)
    counts = np.full(len(values), len(cuts), np.uint8)
    values = np.asarray(values, float)
    for cut in cuts:
        counts -= (values <= cut).view(np.uint8)
    return counts


def bundle_features(n_bins: Sequence[int], max_codes: int) -> list[list[int]]:
    """Greedily bundle features so that each multi-feature bundle has at most ``max_codes`` bin combinations."""
    bundles: list[list[int]] = []
    for feature in sorted(range(len(n_bins)), key=lambda index: -n_bins[index]):
        candidates = [
            bundle
            for bundle in bundles
            if math.prod(n_bins[i] for i in (*bundle, feature)) <= max_codes
        ]
        if candidates:
            candidates[0].append(feature)
        else:
            bundles.append([feature])
    return bundles


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[..., indices]`` for indices known to be valid. Skipping the bounds check halves the run time."""
    return values.take(indices, axis=-1, mode="wrap")
