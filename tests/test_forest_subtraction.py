"""Tests for histogram subtraction (counting only the smaller child of each split) against counting every node."""

import numpy as np
import pytest

from tabrisk.models import forest
from tabrisk.models.base import TrainingSet
from tabrisk.models.blocks import Block, Blocks
from tests.made_up import SMALL_ROLES, make_synthetic_rows


@pytest.mark.parametrize(
    ("rows_per_node", "max_depth", "n_subtracted"), [(0, 9, 9), (300, 3, 2)]
)
def test_histogram_subtraction_grows_identical_trees_despite_cache_eviction(
    spark, monkeypatch, rows_per_node, max_depth, n_subtracted
):
    training = TrainingSet.of(
        spark.createDataFrame(make_synthetic_rows(1500)), SMALL_ROLES, ["id"]
    )
    learner = forest.RandomForest(n_trees=4, n_tried=2, max_depth=max_depth)
    (expected,) = learner.fit_each(training, [1])
    calls, original_count = [], Blocks.count_onwards

    def count_with_cache_eviction(*args, **kwargs):
        calls.append(1)
        if len(calls) == 4:
            for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
                rdd.unpersist(True)
        return original_count(*args, **kwargs)

    monkeypatch.setattr(Blocks, "count_onwards", count_with_cache_eviction)
    monkeypatch.setattr(forest, "MIN_ROWS_TO_SUBTRACT", 0)
    monkeypatch.setattr(forest, "MIN_ROWS_PER_NODE", rows_per_node)
    (model,) = learner.fit_each(training, [1])
    assert len(calls) == n_subtracted
    for attr in ("features", "splits", "votes", "impurity_decrease"):
        np.testing.assert_array_equal(getattr(model, attr), getattr(expected, attr))


def test_histogram_excludes_rows_of_larger_child():
    n_bins = np.array([2, 10])
    rng = np.random.default_rng(0)
    bins = rng.integers(0, n_bins, (2000, 2), np.uint8).T
    labels = rng.integers(0, 2, 2000, np.uint8)
    block = Block(
        bins, labels, np.zeros(2000, np.int8), rng.integers(0, 1 << 32, 2000, np.uint32)
    )
    features, splits = np.array([[[0, 1]], [[0, 8]]], np.uint8)
    level = forest._ForestLevel(
        features,
        splits,
        np.ones((1, 2), bool),
        np.array([[False, True]]),
        n_bins,
        2,
        7,
        None,
    )
    ((_, counts),) = level.count_lighter([block])
    weights = forest.bootstrap_counts(7, 0, block) * (bins[1] > 8)
    expected = [
        np.bincount(2 * values + labels, weights, 2 * n)
        for values, n in zip(bins, n_bins)
    ]
    np.testing.assert_array_equal(counts.ravel(), np.concatenate(expected))
