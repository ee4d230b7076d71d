"""Executor-side helpers for ``repeats``: find the anchors of byte windows and their first occurrences in a shard."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from tabrisk.llm.batches import (
    chunks,
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from tabrisk.llm.induced_sort import iter_sorted_suffixes
from tabrisk.llm.spilling import SpillSpace, GrowableArray

_CHUNK_BYTES = 1 << 16


class Shard:
    """Segments, ordered by document ``key`` and ``start``, concatenated into one text that can spill to disk.

    Overlapping segments of a document are merged into one span, so their bytes are sorted only once.
    """

    def __init__(self, key: Sequence[str], min_bytes: int, spill_space: SpillSpace):
        self._min_bytes = min_bytes
        self._space = spill_space
        self._text = GrowableArray(spill_space, np.uint8)
        self._is_window = GrowableArray(spill_space, bool)
        # Per span: its offset in the shard text, the shift from there to its document offset, and the document key.
        self._offsets = GrowableArray(spill_space, np.int64)
        self._shifts = GrowableArray(spill_space, np.int64)
        self._keys = {name: GrowableArray(spill_space, np.int64) for name in key}

    def add(self, segments: pa.RecordBatch) -> None:
        data, segment_offsets = flatten_strings(segments["bytes"])
        lengths = np.diff(segment_offsets)
        starts = segments["start"].to_numpy()
        keys = [segments[name].to_numpy() for name in self._keys]

        def build_prefix_mask(counts: np.ndarray) -> np.ndarray:
            return np.tile([True, False], len(counts)).repeat(
                np.column_stack([counts, lengths - counts]).ravel()
            )

        is_last_in_document = np.roll(run_start_mask(*keys), -1)
        trimmed_lengths = np.where(
            is_last_in_document,
            lengths,
            np.minimum(lengths, np.roll(starts, -1) - starts),
        )
        offsets = len(self._text.values) + lengths_to_offsets(trimmed_lengths)[:-1]
        keep_mask = build_prefix_mask(trimmed_lengths)
        self._text.append(data[keep_mask])
        self._is_window.append(
            build_prefix_mask(lengths - self._min_bytes + 1)[keep_mask]
        )
        shifts = starts - offsets
        is_span_start = run_start_mask(shifts, *keys)
        for buffer, values in zip(
            (self._offsets, self._shifts, *self._keys.values()),
            (offsets, shifts, *keys),
        ):
            buffer.append(values[is_span_start])

    def original_toggles(self) -> Iterator[pa.RecordBatch]:
        """Yield the document key and ``offset`` of the start and end of each range of first-occurrence windows."""
        is_first = self._first_occurrences()
        block_size = 8 * self._space.block
        for block_start in range(0, len(is_first), block_size):
            positions = block_start + np.flatnonzero(
                is_first[block_start : block_start + block_size]
            )
            span_idx = np.searchsorted(self._offsets.values, positions, "right") - 1
            is_range_start = run_start_mask(
                span_idx, positions - np.arange(len(positions))
            )
            for is_boundary, delta in (
                (is_range_start, 0),
                (np.roll(is_range_start, -1), 1),
            ):
                keys = {
                    name: buffer.values[span_idx[is_boundary]]
                    for name, buffer in self._keys.items()
                }
                offsets = (
                    positions[is_boundary]
                    + self._shifts.values[span_idx[is_boundary]]
                    + delta
                )
                yield pa.record_batch({**keys, "offset": offsets})

    def _first_occurrences(self) -> np.ndarray:
        """Mark the leftmost window in each run of suffixes sharing a ``min_bytes`` prefix. A run may span blocks."""
        sentinel = len(self._text.values)
        is_first = self._space.zeros(sentinel + 1, bool)
        leftmost = np.array([sentinel])
        for positions, lcp in iter_sorted_suffixes(
            self._text.values, self._min_bytes, self._space
        ):
            windows = np.append(
                leftmost[-1],
                np.where(self._is_window.values.take(positions), positions, sentinel),
            )
            leftmost = np.minimum.reduceat(
                windows, np.flatnonzero(np.append(True, lcp < self._min_bytes))
            )
            is_first[leftmost[:-1]] = True
        is_first[leftmost[-1]] = True
        return is_first[:sentinel]


def find_anchor_runs(
    batch: pa.RecordBatch, min_bytes: int, n_candidates: int
) -> list[np.ndarray]:
    """Find runs of up to ``n_candidates`` windows that share an anchor (minimizer).

    A window's anchor is the minimum hash of its ``n_candidates`` substrings. Return each run's row, start, window
    count and anchor, and whether the anchor recurs within the run.
    """
    chunk_results, row_offset = [], 0
    for chunk in chunks([batch], _CHUNK_BYTES, "bytes"):
        data, offsets = flatten_strings(chunk["bytes"])
        hashes = _substring_hashes(
            np.pad(data, (0, min_bytes)), min_bytes - n_candidates + 1
        )
        anchors, width = hashes, 1
        while step := min(width, n_candidates - width):
            anchors = np.minimum(anchors[:-step], anchors[step:])
            width = width + step
        ends = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
        is_boundary = run_start_mask(anchors)
        is_boundary[offsets] = is_boundary[ends] = True
        boundaries = np.flatnonzero(is_boundary)
        anchor_recurs = np.logical_or.reduceat(
            (hashes[n_candidates - 1 :] == anchors) & ~is_boundary, boundaries
        )
        rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        n_splits = np.where(
            boundaries[:-1] < ends[rows], -(-np.diff(boundaries) // n_candidates), 0
        )
        run_idx = np.repeat(np.arange(len(rows)), n_splits)
        starts = boundaries[run_idx] + n_candidates * concat_ranges(
            np.zeros_like(rows), n_splits
        )
        counts = np.minimum(boundaries[run_idx + 1] - starts, n_candidates)
        chunk_results.append(
            (
                row_offset + rows[run_idx],
                starts - offsets[rows[run_idx]],
                counts,
                anchors[starts],
                anchor_recurs[run_idx],
            )
        )
        row_offset += chunk.num_rows
    return [np.concatenate(column) for column in zip(*chunk_results)]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every substring of ``length`` bytes by repeatedly doubling the hashed width."""
    width = 8 if length >= 8 else 1
    hashes = splitmix64(
        np.ndarray((len(data) - width + 1,), f"<u{width}", data, strides=(1,))
    )
    while step := min(width, length - width):
        hashes = hashes[:-step] * (splitmix64(np.array([width])) | 1) + hashes[step:]
        width = width + step
    return hashes.view(np.int64)
