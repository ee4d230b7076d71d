"""Tests for permutation importance, using a full rescore of every permuted row as the reference."""

import numpy as np

from tabrisk.models import forest


def test_only_rows_rerouted_by_permutation_are_rescored(monkeypatch):
    rng = np.random.default_rng(0)
    n_features, n_rows, n_nodes = 12, 500, 1 << 6
    features, splits, votes = (
        rng.integers(0, n, (1, n_nodes), np.uint8) for n in (n_features, 4, 2)
    )
    model = forest.ForestModel(
        (),
        np.tile(np.arange(4) + 0.5, (n_features, 1)),
        features,
        splits,
        votes > 0,
        None,
        0,
    )
    rows = rng.integers(0, 5, (n_rows, n_features), np.uint8)
    labels = rng.integers(0, 2, n_rows, np.uint8)
    permuted = rng.permutation(rows)

    def count_correct(inputs):
        return (model.predict(inputs.T) == labels).sum()

    expected = [
        count_correct(rows)
        - count_correct(np.where(np.arange(n_features) == i, permuted, rows))
        for i in range(n_features)
    ]
    batch_sizes, descend = [], forest.descend
    monkeypatch.setattr(
        forest,
        "descend",
        lambda *args: batch_sizes.append(len(args[3])) or descend(*args),
    )
    assert model._lost_by_tree(0, rows, permuted, labels).tolist() == expected and any(
        expected
    )
    assert sum(batch_sizes) < (rows != permuted).sum() / 3
    assert not model._lost_by_tree(0, rows[:0], permuted[:0], labels[:0]).any()


def test_rerouted_rows_of_wide_table_are_rescored_in_one_bit_packed_batch(monkeypatch):
    rng = np.random.default_rng(1)
    n_features, n_rows, n_nodes = 30, 300, 1 << 9
    features, splits, votes = (
        rng.integers(0, n, (1, n_nodes), np.uint8) for n in (n_features, 20, 2)
    )
    model = forest.ForestModel(
        (),
        np.tile(np.arange(20) + 0.5, (n_features, 1)),
        features,
        splits,
        votes > 0,
        None,
        0,
    )
    rows = rng.integers(0, 21, (n_rows, n_features), np.uint8)
    labels = rng.integers(0, 2, n_rows, np.uint8)
    permuted = rng.permutation(rows)
    permuted_by_feature = [
        np.where(np.arange(n_features) == i, permuted, rows) for i in range(n_features)
    ]
    correct_before, *correct_after = (
        (model.predict(inputs.T) == labels).sum()
        for inputs in (rows, *permuted_by_feature)
    )
    batches, descend = [], forest.descend
    monkeypatch.setattr(
        forest, "descend", lambda *args: batches.append(args[1]) or descend(*args)
    )
    assert model._lost_by_tree(0, rows, permuted, labels).tolist() == [
        correct_before - n_correct for n_correct in correct_after
    ]
    assert [len(words) for words in batches] == [3]
