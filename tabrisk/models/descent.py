"""Vectorised tree traversal for binned rows. Node i has children 2i and 2i + 1; rows above its split bin go right."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property, lru_cache

import numpy as np

from tabrisk.models.thresholds import take_unchecked
from tabrisk.models.words import BitPacking, exceeds_threshold

# Up to this depth, testing 64 rows at a time at every node with bitmasks is cheaper than a per-row node lookup.
_MASKED_LEVELS = 6

# Each level's nodes, with all left children before all right ones, so that a left child reuses its parent's index.
_NODE_ORDER = [
    np.arange(1 << level, 2 << level).reshape([2] * level).T.ravel()
    for level in range(_MASKED_LEVELS + 1)
]


class BinLayout:
    """The bit layout of binned rows packed into words. ``fields`` holds each predictor's bitmask for every word."""

    def __init__(self, n_bins: tuple[int, ...]):
        self.packing = packing = BitPacking(n_bins)
        sizes = np.array(n_bins)
        self.fields = (packing.word == np.arange(packing.word[-1] + 1)[:, None]) * (
            packing.mask << packing.shift
        )
        features, splits = np.divmod(np.arange(len(sizes) << 8), 1 << 8)
        self._tests = packing.tests(features, splits)
        self._numbers = (np.cumsum(sizes) - sizes)[features] + np.minimum(
            splits, sizes[features] - 1
        )

    def words(self, rows: np.ndarray) -> np.ndarray:
        """Return one column of packed words per row. ``rows`` may hold bins or already packed words."""
        return rows.T if rows.dtype == np.uint64 else self.packing.pack(rows.T)

    def tests(self, features: np.ndarray, splits: np.ndarray) -> np.ndarray:
        return take_unchecked(self._tests, features.astype(np.intp) << 8 | splits)

    def numbers(self, features: np.ndarray, splits: np.ndarray) -> np.ndarray:
        """Return each split's flat index into the bins of all predictors."""
        return take_unchecked(self._numbers, features.astype(np.intp) << 8 | splits)


get_bin_layout = lru_cache(maxsize=8)(BinLayout)


def descend(
    tests: np.ndarray, words: np.ndarray, n_moving: Iterable[int], node: np.ndarray
) -> np.ndarray:
    """Traverse a tree and return each row's leaf index, counted from the left of the last level.

    Each row starts at its ``node``, and rows must be ordered by starting depth, shallowest first. ``n_moving`` gives
    the number of rows that advance at each step.
    """
    node = node.astype(np.min_scalar_type(2 * len(tests) - 1))
    for n_rows in n_moving:
        active_nodes = node[:n_rows]
        goes_right = exceeds_threshold(
            words[:, :n_rows], take_unchecked(tests, active_nodes)
        )
        active_nodes += active_nodes
        active_nodes += goes_right.view(np.uint8)
    node -= len(tests)
    return node


class BinnedRows:
    """Bit-packed rows, plus a bitmap for every possible split that marks the rows going right."""

    def __init__(self, bins_by_predictor: np.ndarray, n_bins: np.ndarray):
        self._by_predictor = bins_by_predictor
        self._n_rows = bins_by_predictor.shape[1]
        self._layout = get_bin_layout(tuple(n_bins.tolist()))
        padded = np.pad(bins_by_predictor, ((0, 0), (0, -self._n_rows % 64)))
        split_bitmaps = [
            np.packbits(bins > split)
            for bins, n in zip(padded, n_bins)
            for split in range(n)
        ]
        self._above = np.array(split_bitmaps).view(np.uint64)

    @cached_property
    def bins(self) -> np.ndarray:
        """The bins in row-major order, with shape ``(n_rows, n_predictors)``."""
        return np.ascontiguousarray(self._by_predictor.T)

    @cached_property
    def _words(self) -> np.ndarray:
        return self._layout.packing.pack(self._by_predictor)

    def leaves(
        self, features: np.ndarray, splits: np.ndarray, rows: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf index of each of ``rows`` (default: all), counted from the left of the last level."""
        depth = len(features).bit_length() - 1
        node, _ = self._nodes_at(min(depth, _MASKED_LEVELS), features, splits)
        node = node if rows is None else take_unchecked(node, rows)
        if depth <= _MASKED_LEVELS:
            return node - len(features)
        words = self._words if rows is None else take_unchecked(self._words, rows)
        return descend(
            self._layout.tests(features, splits),
            words,
            [len(node)] * (depth - _MASKED_LEVELS),
            node,
        )

    def reaching(
        self,
        features: np.ndarray,
        splits: np.ndarray,
        leaf_mask: np.ndarray,
        row_mask: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and leaf indices of the rows in ``row_mask`` that reach a leaf in ``leaf_mask``."""
        depth = len(features).bit_length() - 1
        if depth <= _MASKED_LEVELS:
            node, bitmaps = self._nodes_at(depth, features, splits)
            selected = bitmaps.compress(
                leaf_mask[_NODE_ORDER[depth] - len(features)], axis=0
            )
            (rows,) = (row_mask & self._in_any(selected).view(bool)).nonzero()
            return rows, take_unchecked(node, rows) - len(features)
        (rows,) = row_mask.nonzero()
        leaves = self.leaves(features, splits, rows)
        (selected,) = take_unchecked(leaf_mask, leaves).nonzero()
        return take_unchecked(rows, selected), take_unchecked(leaves, selected)

    def _in_any(self, bitmaps: np.ndarray) -> np.ndarray:
        return np.unpackbits(
            np.bitwise_or.reduce(bitmaps).view(np.uint8), count=self._n_rows
        )

    def _nodes_at(
        self, depth: int, features: np.ndarray, splits: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's node at ``depth``, and a row membership bitmap for each node in ``_NODE_ORDER``."""
        split_indices = self._layout.numbers(
            features[: 1 << depth], splits[: 1 << depth]
        )
        node = np.ones(self._n_rows, np.uint8)
        bitmaps = np.empty((1 << depth, self._above.shape[1]), np.uint64)
        bitmaps[0] = ~np.uint64(0)
        for nodes in _NODE_ORDER[:depth]:
            parents = bitmaps[: len(nodes)]
            right = bitmaps[len(nodes) : 2 * len(nodes)]
            self._above.take(split_indices[nodes], axis=0, out=right, mode="wrap")
            right &= parents
            parents ^= right
            node += node
            node += self._in_any(right)
        return node, bitmaps
