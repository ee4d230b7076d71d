"""Partial dependence (Friedman, 2001): a model's mean risk when one predictor is fixed at a value in every row."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tabrisk.models.base import TrainingSet
from tabrisk.models.blocks import Block
from tabrisk.models.boosting.model import BoostedModel, add_trees
from tabrisk.models.logistic import LogisticModel, expit
from tabrisk.models.thresholds import to_bins
from tabrisk.operators.cleaning import unpivot_by_position
from tabrisk.runtime import create_small_df

MAX_GRID_POINTS = 100_000


def partial_dependence(
    training: TrainingSet, models: Mapping[str, LogisticModel | BoostedModel]
) -> DataFrame:
    """Return the mean P(Yes) per ``feature`` and integer ``value``, in one column named after each model.

    ``n`` is the number of rows whose feature rounds down to ``value``. All grid values of all predictors are
    evaluated on all rows in one pass, without duplicating or shuffling any rows.
    """
    predictors = training.roles.predictors
    long_df = unpivot_by_position(training.rows, [], [col(name) for name in predictors])
    counts_df = long_df.groupBy(
        "position", expr("rint(value) - int(rint(value) > value)")
    ).count()
    points = sorted(counts_df.limit(MAX_GRID_POINTS + 1).collect())
    if len(points) > MAX_GRID_POINTS:
        raise ValueError(
            f"The predictors span more than {MAX_GRID_POINTS} whole values; use larger units."
        )
    grids = [
        np.array([value for index, value, _ in points if index == position])
        for position in range(len(predictors))
    ]
    means = training.blocks.total(
        partial(_sum_probabilities, list(models.values()), grids)
    ) / max(training.size, 1)
    rows = [
        (predictors[position], value, n, *risks)
        for (position, value, n), risks in zip(points, means.T)
    ]
    schema = ", ".join(
        [
            "feature string, value double, n bigint",
            *(f"{name} double" for name in models),
        ]
    )
    return create_small_df(training.rows.sparkSession, rows, schema)


def _sum_probabilities(
    models: Sequence[LogisticModel | BoostedModel],
    grids: list[np.ndarray],
    block: Block,
) -> np.ndarray:
    sum_fn_by_type = {
        LogisticModel: _linear_probability_sums,
        BoostedModel: _boosted_probability_sums,
    }
    return np.array(
        [list(sum_fn_by_type[type(model)](model, grids, block)) for model in models]
    )


def _linear_probability_sums(
    model: LogisticModel, grids: list[np.ndarray], block: Block
) -> Iterator[float]:
    log_odds = model.coefficients @ block.design
    for weight, feature_values, grid in zip(
        model.coefficients[1:], block.design[1:], grids
    ):
        base_log_odds = log_odds - weight * feature_values
        yield from (expit(base_log_odds + weight * value).sum() for value in grid)


def _boosted_probability_sums(
    model: BoostedModel, grids: list[np.ndarray], block: Block
) -> Iterator[float]:
    """Sum probabilities per grid value, re-evaluating only the trees that split on the predictor, once per bin."""
    bins = to_bins(model.thresholds, block.inputs)
    trees = model.trees()
    zeros = np.zeros(len(block.label))
    log_odds = add_trees(zeros + model.start, trees, bins)
    for feature, grid in enumerate(grids):
        affected_trees = [
            tree
            for tree in trees
            if any(
                feature == split_feature for split_feature, _ in tree.splits.values()
            )
        ]
        base_log_odds = log_odds - add_trees(zeros, affected_trees, bins)
        modified_bins = bins.copy()
        sums_by_bin = {}
        for bin_index in np.searchsorted(model.thresholds[feature], grid):
            if bin_index not in sums_by_bin:
                modified_bins[feature] = bin_index
                sums_by_bin[bin_index] = expit(
                    add_trees(base_log_odds, affected_trees, modified_bins)
                ).sum()
            yield sums_by_bin[bin_index]
