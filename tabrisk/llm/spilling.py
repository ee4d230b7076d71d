"""Arrays and priority queues that spill to disk when they exceed their memory budget within a task."""

from __future__ import annotations

import itertools
import math
import tempfile
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SpillSpace:
    """Allocator that limits each array or queue to ``memory_bytes`` and spills to memory-mapped files in ``folder``.

    The files are anonymous, so they are cleaned up when their arrays are released or the task dies. Spilling is
    disabled if ``folder`` is None.
    """

    folder: str | None
    memory_bytes: int

    @property
    def block(self) -> int:
        """Number of items to process per batch."""
        return max(16, self.memory_bytes // 512)

    def zeros(self, length: int, dtype: type) -> np.ndarray:
        use_memory = (
            self.folder is None
            or length * np.dtype(dtype).itemsize <= self.memory_bytes
        )
        return (
            np.zeros(length, dtype)
            if use_memory
            else np.asarray(self.on_disk((length,), dtype))
        )

    def on_disk(self, shape: tuple[int, ...], dtype: type) -> np.memmap:
        with tempfile.TemporaryFile(dir=self.folder) as file:
            file.truncate(math.prod(shape) * np.dtype(dtype).itemsize)
            return np.memmap(file, dtype, "r+", shape=shape)


class GrowableArray:
    """An append-only dynamic array that can spill to disk."""

    def __init__(self, spill_space: SpillSpace, dtype: type):
        self._space = spill_space
        self._room = np.zeros(0, dtype)
        self.values = self._room

    def append(self, values: np.ndarray) -> None:
        old_size = len(self.values)
        new_size = len(self.values) + len(values)
        if new_size > len(self._room):
            self._room = self._space.zeros(2 * new_size, self._room.dtype)
            self._room[:old_size] = self.values
        self._room[old_size:new_size] = values
        self.values = self._room[:new_size]


class SpillQueue:
    """A monotone priority queue of tuples, stored as the columns of integer matrices with the key in the first row.

    Keys are range-partitioned into buckets (``_lanes``) at ``edges``. A bucket must fit in memory unless it covers a
    single key. Tuples with equal keys are dequeued in FIFO order.
    """

    def __init__(self, edges: np.ndarray, spill_space: SpillSpace):
        self._edges, self._space = edges, spill_space
        self._lanes: list[deque[np.ndarray]] = [deque() for _ in edges[1:]]
        self._bytes_in_memory = 0

    def push(self, tuples: np.ndarray, *, in_front: bool = False) -> None:
        """Enqueue tuples that are already sorted by key. ``in_front`` places them before queued tuples with equal keys."""
        offsets = np.searchsorted(tuples[0], self._edges.astype(tuples.dtype))
        enqueue = deque.appendleft if in_front else deque.append
        bucket_indices = np.flatnonzero(offsets[1:] > offsets[:-1])
        for bucket_index, start, stop in zip(
            bucket_indices.tolist(),
            offsets[bucket_indices].tolist(),
            offsets[bucket_indices + 1].tolist(),
        ):
            enqueue(self._lanes[bucket_index], tuples[:, start:stop].copy())
        self._bytes_in_memory += tuples.nbytes
        if (
            self._bytes_in_memory > self._space.memory_bytes
            and self._space.folder is not None
        ):
            self._spill(len(tuples), tuples.dtype)

    def drain(self) -> Iterator[tuple[np.ndarray, int]]:
        """Yield the lowest-key tuples in unsorted batches, each with a lower bound on the keys still in the queue.

        Tuples with keys at or above that bound may still be pushed between batches.
        """
        for bucket, low, high in zip(
            self._lanes, self._edges.tolist(), self._edges[1:].tolist()
        ):
            while bucket:
                parts, size = [], 0
                while bucket and (size < self._space.block or high - low > 1):
                    parts.append(bucket.popleft())
                    size += parts[-1].shape[1]
                self._bytes_in_memory -= sum(
                    part.nbytes for part in parts if not _is_on_disk(part)
                )
                may_have_more = high - low == 1 and size >= self._space.block // 8
                yield np.concatenate(parts, axis=1), low if may_have_more else high

    def _spill(self, n_fields: int, dtype: np.dtype) -> None:
        """Write all in-memory tuples to a single file, in bucket order."""
        free_buffer = self._space.on_disk(
            (n_fields, self._bytes_in_memory // dtype.itemsize // n_fields), dtype
        )
        for bucket in self._lanes:
            groups = [
                list(parts) for _, parts in itertools.groupby(bucket, _is_on_disk)
            ]
            bucket.clear()
            for parts in groups:
                if _is_on_disk(parts[0]):
                    bucket.extend(parts)
                    continue
                size = sum(part.shape[1] for part in parts)
                run = free_buffer[:, :size]
                free_buffer = free_buffer[:, size:]
                np.concatenate(parts, axis=1, out=run)
                bucket.append(run)
        self._bytes_in_memory = 0


def _is_on_disk(part: np.ndarray) -> bool:
    return isinstance(part, np.memmap)
