"""Bit-packing of predictors into 64-bit words, so that a tree can evaluate a split on any predictor with one lookup.

The ``words`` array has one column per table row and, for most tables, a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# The lowest bits of an encoded split hold the shift amount, and the bits above them hold the word index.
# Packed words leave both ranges unused.
_SHIFT_BITS = 6
_SHIFT_MASK = np.uint64((1 << _SHIFT_BITS) - 1)

# Rows are packed in slices that fit in the CPU cache.
_ROWS_PER_SLICE = 1 << 14


class BitPacking:
    """Bit layout: each predictor's ``word``, ``shift`` and unshifted ``mask``. Values must be less than its size."""

    def __init__(self, sizes: Sequence[int]):
        widths = [max(int(size - 1).bit_length(), 1) for size in sizes]
        self._n_empty = (
            _SHIFT_BITS + (sum(widths) > 64 - _SHIFT_BITS) * len(widths).bit_length()
        )
        bit_fields, word, shift = [], 0, self._n_empty
        for width in widths:
            if shift + width > 64:
                word, shift = word + 1, self._n_empty
            bit_fields.append((word, shift, (1 << width) - 1, width))
            shift += width
        word_indices, self.shift, self.mask, self._width = np.array(
            bit_fields, np.uint64
        ).T.copy()
        self.word = word_indices.astype(np.intp)
        self._address = word_indices << _SHIFT_BITS | 64 - self.shift - self._width

    def pack(self, predictor_values: Sequence[np.ndarray]) -> np.ndarray:
        words = np.zeros((self.word[-1] + 1, len(predictor_values[0])), np.uint64)
        for start in range(0, words.shape[1], _ROWS_PER_SLICE):
            row_slice = slice(start, start + _ROWS_PER_SLICE)
            for values, word, shift in zip(predictor_values, self.word, self.shift):
                words[word, row_slice] |= values[row_slice].astype(np.uint64) << shift
        return words

    def tests(self, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Encode each split condition ``feature > threshold`` as an integer for ``exceeds_threshold``."""
        lower_bounds = np.minimum(thresholds.astype(np.uint64), self.mask[features]) + 1
        return (lower_bounds << 64 - self._width[features]) - (
            1 << self._n_empty
        ) | self._address[features]


def exceeds_threshold(words: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Evaluate one encoded split per row. The field is shifted to the highest bits so it dominates the comparison."""
    row_words = words[0]
    if len(words) > 1:
        word_indices = splits >> _SHIFT_BITS & (1 << (len(words) - 1).bit_length()) - 1
        row_words = words[word_indices.view(np.int64), np.arange(len(splits))]
    shifts = splits & _SHIFT_MASK
    return np.left_shift(row_words, shifts, out=shifts) > splits
