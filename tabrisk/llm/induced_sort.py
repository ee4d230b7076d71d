"""Suffix array and longest common prefix (LCP) array construction by external-memory induced sorting.

This follows SA-IS (Nong, Zhang and Chan, 2009), with the priority queues of Bingmann, Fischer and Osipov (2013) in
place of in-memory buckets. A suffix is *S-type* if it is smaller than the next suffix and *L-type* otherwise; an *LMS*
(leftmost S-type) suffix is an S-type suffix that follows an L-type one. Given the order of the LMS suffixes, an
ascending pass induces the order of all L-type suffixes, and a descending pass that of all S-type suffixes. The LMS
suffixes are ordered by naming the LMS substrings and recursively sorting the suffixes of the reduced text of names.

The queues hold tuples of a key, a position, and the LCP in bytes with the previous suffix in sort order.
All data that grows with the text is stored in a ``SpillSpace`` and processed in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from tabrisk.llm.batches import run_start_mask
from tabrisk.llm.spilling import SpillQueue, SpillSpace

Block = tuple[np.ndarray, np.ndarray]

_UNKNOWN = -1
_PADDING = 8
_SAMPLES_PER_LANE = 8


def iter_sorted_suffixes(
    text: np.ndarray, max_lcp: int, space: SpillSpace
) -> Iterator[Block]:
    """Iterate over all suffixes of the byte array ``text`` in descending order, in blocks.

    Each block holds the suffix positions and each suffix's LCP with the previous suffix in that order,
    capped at ``max_lcp``.
    """
    if len(text) >= np.iinfo(np.int32).max - _PADDING:
        raise ValueError("A text to be sorted must be shorter than 2 GiB.")
    padded = space.zeros(len(text) + _PADDING, np.uint8)
    padded[: len(text)] = text
    return (
        _RecursionLevel(padded, 256, None, padded, max_lcp, space).sort()
        if len(text)
        else iter(())
    )


class _RecursionLevel:
    """The text at one level of the SA-IS recursion.

    ``origin`` maps each symbol to its byte offset in the original text ``root``, and is None at the top level.
    """

    def __init__(
        self,
        padded: np.ndarray,
        n_symbols: int,
        origin: np.ndarray | None,
        root: np.ndarray,
        max_lcp: int,
        space: SpillSpace,
    ):
        self.padded = padded
        self.size = len(padded) - _PADDING
        self.n_symbols = n_symbols
        self.origin = origin
        self.root = root
        self.max_common = max_lcp
        self.space = space
        # A suffix's code is twice its first symbol, plus 1 if it is S-type, so code order agrees with suffix order.
        self.codes = space.zeros(
            self.size, np.int16 if n_symbols < 1 << 14 else np.int32
        )
        self.codes[-1] = 2 * int(padded[self.size - 1])
        for start, stop in reversed(self._blocks(self.size - 1)):
            symbols = padded[start : stop + 1].astype(self.codes.dtype)
            run_ends = np.flatnonzero(symbols[1:] != symbols[:-1])
            is_s_type = np.append(
                (symbols[1:] > symbols[:-1]).take(run_ends), bool(self.codes[stop] & 1)
            )
            self.codes[start : stop + 1] = 2 * symbols + is_s_type.repeat(
                np.diff(run_ends, 1, 0, -1, stop - start)
            )
        sample = np.sort(self.codes[:: space.block // _SAMPLES_PER_LANE + 1])
        self.splitters = sample[_SAMPLES_PER_LANE::_SAMPLES_PER_LANE].astype(np.int32)

    def sort(self) -> Iterator[Block]:
        lms_positions = self._valleys()
        if len(lms_positions) <= 1:
            return self._induce(
                [(lms_positions, np.full(len(lms_positions), _UNKNOWN))],
                with_common=True,
            )
        sorted_lms = (
            (lms_positions.take(lms_idx), lcp)
            for lms_idx, lcp in self._reduced(lms_positions).sort()
        )
        return self._induce(sorted_lms, with_common=True)

    def in_root(self, positions: np.ndarray) -> np.ndarray:
        return positions if self.origin is None else self.origin.take(positions)

    def _blocks(self, size: int) -> list[tuple[int, int]]:
        return [
            (start, min(start + self.space.block, size))
            for start in range(0, size, self.space.block)
        ]

    def _valleys(self) -> np.ndarray:
        lms_positions = self.space.zeros(self.size // 2, np.int32)
        count = 0
        for start, stop in self._blocks(self.size):
            block_lms = (
                start
                + 1
                + np.flatnonzero(np.diff(self.codes[start : stop + 1] & 1) > 0)
            )
            lms_positions[count : count + len(block_lms)] = block_lms
            count += len(block_lms)
        return lms_positions[:count]

    def _reduced(self, lms_positions: np.ndarray) -> _RecursionLevel:
        """Build the reduced text, in which each LMS substring is replaced by an order-preserving integer name."""
        names, origin = (
            self.space.zeros(len(lms_positions) + _PADDING, np.int32) for _ in range(2)
        )
        position_to_idx = self.space.zeros(self.size // 2 + 1, np.int32)
        blocks = self._blocks(len(lms_positions))
        for start, stop in blocks:
            position_to_idx[lms_positions[start:stop] // 2] = np.arange(start, stop)
            origin[start:stop] = self.in_root(lms_positions[start:stop])
        unsorted_lms = (
            (lms_positions[start:stop], np.full(stop - start, _UNKNOWN))
            for start, stop in blocks
        )

        n_names = 0
        last_position = 0
        last_length = 0
        itemsize = self.padded.itemsize
        for positions, _ in self._induce(unsorted_lms, with_common=False):
            if not len(positions := positions.astype(np.int64)):
                continue
            lms_idx = position_to_idx.take(positions // 2)
            ends = np.where(
                lms_idx + 1 < len(lms_positions),
                lms_positions.take(lms_idx + 1, mode="clip"),
                self.size,
            )
            lengths = (ends + 1 - positions) * itemsize
            prev_positions = np.append(last_position, positions[:-1])
            lcp = _common_prefix_lengths(
                self.padded, positions * itemsize, prev_positions * itemsize, lengths
            )
            block_names = n_names + np.cumsum(
                (lcp < lengths) | (lengths != np.append(last_length, lengths[:-1]))
            )
            names[lms_idx] = block_names
            n_names = int(block_names[-1])
            last_position = positions[-1]
            last_length = lengths[-1]
        np.subtract(n_names, names, out=names)
        return _RecursionLevel(
            names, n_names, origin, self.root, self.max_common, self.space
        )

    def _induce(
        self, lms_blocks: Iterable[Block], with_common: bool
    ) -> Iterator[Block]:
        """Induce the order of all suffixes from the LMS suffixes, with both input and output in descending order.

        If ``with_common`` is false, LCPs are not computed and only LMS suffixes are yielded.
        """
        ascending_pass = _InductionPass(self, True, with_common)
        ascending_pass.seed(np.array([self.size - 1]), np.array([_UNKNOWN]))
        for positions, lcp in lms_blocks:
            ascending_pass.seed(positions, lcp)
        descending_pass = _InductionPass(self, False, with_common)
        for positions, lcp in ascending_pass.run():
            descending_pass.seed(positions, lcp)
        yield from descending_pass.run()


class _InductionPass:
    """One pass over suffixes in sort order, in which each enqueues its text predecessor if that has the induced type.

    Keys are the suffix codes, reversed for the descending pass. In both directions, induced suffixes have even keys
    and seed suffixes have odd keys.
    """

    def __init__(self, level: _RecursionLevel, is_ascending: bool, with_common: bool):
        self.level = level
        self.is_upward = is_ascending
        self.with_common = with_common
        splitters = self._as_keys(level.splitters)
        frequent_keys = splitters[~run_start_mask(splitters)]
        self.queue = SpillQueue(
            np.unique([0, *splitters, *(frequent_keys + 1), 2 * level.n_symbols]),
            level.space,
        )
        # Ranks are 1-based. last_inducer[c] is the rank of the suffix that induced the latest suffix starting with c.
        # last_at_most[n] is the rank of the latest suffix whose LCP is at most n.
        self.rank, self.last_position = 1, None
        self.last_inducer = level.space.zeros(
            level.n_symbols if with_common else 0, np.int32
        )
        self.last_at_most = np.zeros(level.max_common + 1, np.int64)

    def seed(self, positions: np.ndarray, lcp: np.ndarray) -> None:
        """Seed the queue with a block of suffixes from a pass in the opposite direction."""
        positions = positions[::-1]
        lcp = np.append(lcp, _UNKNOWN)[:0:-1]
        keys, order = _stable_sort(self._keys(positions))
        self.queue.push(
            np.array([keys, positions.take(order), lcp.take(order)], np.int32),
            in_front=True,
        )

    def run(self) -> Iterator[Block]:
        """Yield the input for the next step: all suffixes in the final pass, and only the induced ones before that.

        When LCPs are not computed, only the suffixes that end an induction chain are yielded.
        """
        for tuples, key_bound in self.queue.drain():
            keys, positions, lcp, predecessor_keys = self._completed(tuples, key_bound)
            inducers = np.flatnonzero(
                (predecessor_keys & 1 == 0) & (predecessor_keys >= key_bound)
            )
            new_keys, order = _stable_sort(predecessor_keys.take(inducers))
            inducers = inducers.take(order)
            induced = np.array(
                [
                    new_keys,
                    positions.take(inducers) - 1,
                    np.full_like(new_keys, _UNKNOWN),
                ],
                np.int32,
            )
            if self.with_common:
                self._measure_seams(keys, positions, lcp)
                induced[2] = self._induce_common(
                    lcp, inducers, new_keys >> 1, induced[1]
                )
            self.queue.push(induced)
            if self.with_common and not self.is_upward:
                yield positions, lcp
            else:
                output_idx = np.flatnonzero(
                    (keys if self.with_common else keys | ~predecessor_keys) & 1 == 0
                )
                output_idx = (
                    output_idx
                    if self.with_common
                    else output_idx[positions.take(output_idx) > 0]
                )
                yield positions.take(output_idx), lcp.take(output_idx)

    def _as_keys(self, codes: np.ndarray) -> np.ndarray:
        return codes if self.is_upward else 2 * self.level.n_symbols - 1 - codes

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        """Return the queue keys for ``positions``. Position -1 gets an odd key so that it is never induced."""
        keys = self._as_keys(self.level.codes.take(positions, mode="wrap"))
        keys[positions < 0] = 1
        return keys

    def _completed(self, tuples: np.ndarray, key_bound: int) -> Iterable[np.ndarray]:
        """Extend a batch with all suffixes that it induces below ``key_bound``, and sort it.

        Returns the keys, positions, LCPs and the key of each suffix's text predecessor.
        """
        frontiers = [(*tuples, self._keys(tuples[1] - 1))]
        sources = [np.zeros(tuples.shape[1], np.int32)]
        offset = 0
        while len(
            inducers := np.flatnonzero(
                (frontiers[-1][3] & 1 == 0) & (frontiers[-1][3] < key_bound)
            )
        ):
            _, positions, _, predecessor_keys = frontiers[-1]
            induced = positions.take(inducers) - 1
            unknown_lcp = np.full_like(induced, _UNKNOWN)
            frontiers.append(
                (
                    predecessor_keys.take(inducers),
                    induced,
                    unknown_lcp,
                    self._keys(induced - 1),
                )
            )
            sources.append(offset + inducers)
            offset += len(positions)
        if len(frontiers) == 1 and (tuples[0] == tuples[0, 0]).all():
            return frontiers[0]
        batch = [np.concatenate(rows) for rows in zip(*frontiers)]
        keys, order = _stable_sort(batch[0])
        if len(frontiers) > 1:
            order = _order_by_source(
                keys, order, np.concatenate(sources), tuples.shape[1]
            )
        return keys, *(row.take(order) for row in batch[1:])

    def _measure_seams(
        self, keys: np.ndarray, positions: np.ndarray, lcp: np.ndarray
    ) -> None:
        """Fill in ``lcp`` by direct text comparison where adjacent suffixes were not queued consecutively."""
        level = self.level
        boundaries = np.flatnonzero((lcp == _UNKNOWN) | run_start_mask(keys))
        prev_positions = positions.take(boundaries - 1)
        prev_positions[0] = self.last_position or 0
        offsets = level.in_root(positions.take(boundaries))
        prev_offsets = level.in_root(prev_positions)
        lcp[boundaries] = _common_prefix_lengths(
            level.root, offsets, prev_offsets, level.max_common
        )
        if self.last_position is None:
            lcp[0] = 0
        self.last_position = positions[-1]

    def _induce_common(
        self,
        lcp: np.ndarray,
        inducers: np.ndarray,
        symbols: np.ndarray,
        induced: np.ndarray,
    ) -> np.ndarray:
        """Compute the LCPs of the induced suffixes.

        For two suffixes with the same first symbol, the LCP is that symbol's length in bytes plus the minimum LCP in
        the range between their inducers.
        """
        is_first = run_start_mask(symbols)
        new_lcp = _range_minima(
            lcp, np.where(is_first, 0, np.roll(inducers, 1) + 1), inducers
        )
        prev_ranks = self.last_inducer[symbols[is_first]]
        new_lcp[is_first] = np.minimum(
            new_lcp[is_first], np.searchsorted(self.last_at_most, prev_ranks, "right")
        )
        new_lcp += self.level.in_root(induced + 1) - self.level.in_root(induced)
        new_lcp.clip(max=self.level.max_common, out=new_lcp)
        new_lcp[np.flatnonzero(is_first)[prev_ranks == 0]] = _UNKNOWN

        is_last = np.roll(is_first, -1)
        self.last_inducer[symbols[is_last]] = self.rank + inducers[is_last]
        np.maximum.at(
            self.last_at_most, lcp, np.arange(self.rank, self.rank + len(lcp))
        )
        self.last_at_most = np.maximum.accumulate(self.last_at_most)
        self.rank += len(lcp)
        return new_lcp


def _stable_sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their stable sort order.

    Packing each key and its index into one integer and sorting those is several times faster than argsort.
    """
    index_bits = len(keys).bit_length()
    dtype = np.int32 if int(keys.max(initial=0)) << index_bits < 1 << 30 else np.int64
    packed = keys.astype(dtype) << index_bits | np.arange(len(keys), dtype=dtype)
    packed.sort()
    return packed >> index_bits, (packed & (1 << index_bits) - 1).astype(
        np.int64, copy=False
    )


def _order_by_source(
    keys: np.ndarray, order: np.ndarray, source: np.ndarray, n_queued: int
) -> np.ndarray:
    """Break key ties among items that bypassed the queue by the order of their sources, using pointer doubling."""
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    indices = np.flatnonzero(order >= n_queued)
    is_run_start = run_start_mask(keys[indices])
    while len(indices):
        tied = order[indices]
        rank[tied] = np.maximum.accumulate(np.where(is_run_start, indices, 0))
        rank_pairs = rank[tied] << 32 | rank[source[tied]]
        pair_order = np.argsort(rank_pairs)
        order[indices], is_run_start = tied[pair_order], run_start_mask(
            rank_pairs[pair_order]
        )
        rank[order[indices]] = indices
        source[tied] = source[source[tied]]
        still_tied = ~(is_run_start & np.roll(is_run_start, -1))
        indices = indices[still_tied]
        is_run_start = is_run_start[still_tied]
    return order


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    """Return the minimum of ``values`` in each inclusive range from ``first`` to ``last``, using a sparse table."""
    powers = np.frexp((last - first + 1).astype(np.float64))[1].astype(np.int64) - 1
    table = np.empty(
        (powers.max(initial=0) + 1, len(values)), np.min_scalar_type(values.max())
    )
    table[0] = values
    for power in range(len(table) - 1):
        np.minimum(
            table[power, : -(1 << power)],
            table[power, 1 << power :],
            out=table[power + 1, : -(1 << power)],
        )
    offsets = powers * len(values)
    return np.minimum(
        table.take(offsets + first), table.take(offsets + last + 1 - (1 << powers))
    ).astype(np.int64)


def _common_prefix_lengths(
    padded: np.ndarray, left: np.ndarray, right: np.ndarray, limit: np.ndarray | int
) -> np.ndarray:
    """Return the LCP for each pair of byte offsets, up to ``limit`` and the end of the text, 8 bytes at a time."""
    n_bytes = (len(padded) - _PADDING) * padded.itemsize
    words = np.ndarray((n_bytes,), "<u8", padded, strides=(1,))
    limit = np.minimum(limit, n_bytes - np.maximum(left, right))
    lcp = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    depth = 0
    while len(active):
        diff_bits = words[left.take(active) + depth] ^ words[right.take(active) + depth]
        lcp[active] = depth + (
            np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        ).astype(np.int64)
        depth += 8
        active = active[diff_bits == 0]
        active = active[limit.take(active) > depth]
    return np.minimum(lcp, limit)
