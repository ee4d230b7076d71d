"""Array helpers for processing Arrow batches on executors."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ROW_OVERHEAD_BYTES = 256


def chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int, *columns: str
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``max_bytes`` of text to bound memory usage. Rows are never split."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[column]).to_numpy().astype(np.int64)
            for column in columns
        )
        offsets = lengths_to_offsets(row_sizes + _ROW_OVERHEAD_BYTES)
        start = 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item in a contiguous buffer, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def flatten_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array; the inverse of ``flatten_strings``. ``offsets`` count elements of ``data``, not bytes."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data).ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def rows_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialise each row of a matrix as one binary value."""
    return to_binary_array(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64, a bijection in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def extract_letter_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of the lowercased texts and the offset of each text.

    Texts are NFC-normalised first. Non-letters become 0, and every text is padded with a 0 at both ends.
    """
    padded = [
        f" {unicodedata.normalize('NFC', text).lower()} " for text in texts.to_pylist()
    ]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    lookup_table = np.bincount(code_points).astype(np.uint32)
    distinct_codes = np.flatnonzero(lookup_table)
    lookup_table[distinct_codes] = [
        code if chr(code).isalpha() else 0 for code in distinct_codes.tolist()
    ]
    return lookup_table[code_points], lengths_to_offsets([len(text) for text in padded])


class HashedWords:
    """Words (runs of non-zero symbols) in concatenated texts, with 64-bit hashes of the words and their prefixes."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        in_word = symbols != 0
        continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])[
            : len(symbols) + 1
        ]
        continues_word[offsets] = False
        word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - word_starts
        self.per_text = np.diff(np.searchsorted(word_starts, offsets))
        self.text_no = np.repeat(np.arange(len(offsets) - 1), self.per_text)
        # A word's hash is the sum of the hashes of its (position, symbol) pairs.
        positions = concat_ranges(np.zeros_like(word_starts), self.lengths)
        self._sums = np.zeros(len(positions) + 1, np.uint64)
        np.cumsum(splitmix64(positions << 21 | symbols[in_word]), out=self._sums[1:])
        self._firsts = lengths_to_offsets(self.lengths)[:-1]

    def hashes(self, max_length: int | None = None) -> np.ndarray:
        lengths = (
            self.lengths if max_length is None else np.minimum(self.lengths, max_length)
        )
        return self._sums[self._firsts + lengths] - self._sums[self._firsts]
