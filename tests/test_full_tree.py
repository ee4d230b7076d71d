"""Tests for growing a subtree to full depth, using node-by-node growth as the reference."""

import numpy as np
import pytest
from tabrisk.models.words import BitPacking, exceeds_threshold


def reference_vote_counts(inputs, neg_counts, pos_counts, max_features, rng):
    votes = np.zeros(len(neg_counts), np.uint8)
    tie_break = rng.choice([-0.5, 0.5])
    counts = neg_counts + pos_counts
    level = [np.arange(len(neg_counts))]
    while level:
        nodes = zip(level, rng.random((len(inputs), len(level))).T.argsort())
        level = []
        for rows, feature_order in nodes:
            total = counts[rows].sum()
            total_pos = pos_counts[rows].sum()
            best_split = (-1, None)
            votes[rows] = 2 * total_pos + tie_break > total
            for n_evaluated, values in enumerate(
                inputs[feature_order][:, rows] if 0 < total_pos < total else []
            ):
                if n_evaluated >= max_features and best_split[0] >= 0:
                    break
                distinct = np.unique(values[counts[rows] > 0])
                for left_mask in (
                    values <= (distinct[:-1] / 2 + distinct[1:] / 2)[:, None]
                ):
                    left_total = left_mask @ counts[rows]
                    left_pos = left_mask @ pos_counts[rows]
                    gain = (left_pos * total - total_pos * left_total) ** 2 / (
                        left_total * (total - left_total)
                    )
                    best_split = (
                        (gain, left_mask) if gain >= best_split[0] else best_split
                    )
            level += (
                [rows[best_split[1]], rows[~best_split[1]]]
                if best_split[0] >= 0
                else []
            )
    return votes


@pytest.mark.parametrize("sizes", [[1, 2, 256, 5], [4] * 29, [2] * 59, [1 << 20] * 9])
def test_bit_packed_threshold_comparison_matches_unpacked(sizes):
    rng = np.random.default_rng(0)
    sizes = np.array(sizes)
    rows = np.minimum(rng.integers(0, 3 * sizes, (2000, len(sizes))), sizes - 1)
    rows[::2] = sizes - 1
    features = rng.integers(0, len(sizes), 2000)
    packing = BitPacking(sizes)
    values = rows[np.arange(2000), features]
    thresholds = np.maximum(values + rng.integers(-1, 2, 2000), 0)
    np.testing.assert_array_equal(
        exceeds_threshold(packing.pack(rows.T), packing.tests(features, thresholds)),
        values > thresholds,
    )
