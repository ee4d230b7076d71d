"""Tests for vectorised tree traversal, using row-by-row traversal as the reference."""

import numpy as np
import pytest

from tabrisk.models.descent import BinnedRows

N_BINS = np.array([1, 2, 2, 7, 255])


def traverse_tree(features, splits, row):
    node = 1
    while node < len(features):
        node = 2 * node + int(row[features[node]] > splits[node])
    return node - len(features)


@pytest.mark.parametrize("depth", [0, 1, 7, 10])
@pytest.mark.parametrize("n_rows", [0, 64, 333])
def test_bit_packed_traversal_matches_row_by_row_traversal(depth, n_rows):
    rng = np.random.default_rng(depth)
    bins = rng.integers(0, N_BINS, (n_rows, len(N_BINS))).astype(np.uint8)
    features = rng.integers(0, len(N_BINS), 1 << depth, np.uint8)
    splits = np.where(
        rng.random(1 << depth) < 0.1, 255, rng.integers(0, N_BINS[features])
    ).astype(np.uint8)
    binned_rows = BinnedRows(bins.T, N_BINS)
    expected = [traverse_tree(features, splits, row) for row in bins]
    assert binned_rows.leaves(features, splits).tolist() == expected
    assert (
        binned_rows.leaves(features, splits, np.arange(0, n_rows, 3)).tolist()
        == expected[::3]
    )
