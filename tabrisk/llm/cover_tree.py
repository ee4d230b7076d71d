"""Cover trees over one block of vectors, and dual-tree maximum inner product search (Curtin and Ram, 2014)."""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tabrisk.llm.batches import lengths_to_offsets, concat_ranges

BASE = 1.3
LEAF_SIZE = 16

_CENTRES_PER_STEP = 128
_POINTS_PER_STEP = 1_024
_ROUNDING_SLACK = 1e-9


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree in which each node spans a contiguous range of points, starting with its centre.

    Node 0 is the root. A node's points lie within ``radius`` of its centre. Its children's centres, which include its
    own centre, are more than ``radius / BASE`` apart and cover its points within that distance.
    """

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> CoverTree:
        order = np.arange(len(ids))
        coordinates = points.astype(float)
        nodes = [
            (0, len(ids), np.linalg.norm(coordinates - coordinates[0], axis=1).max())
        ]
        first_child = []
        for start, size, radius in nodes:
            first_child.append(len(nodes))
            if size <= LEAF_SIZE:
                continue
            members = order[start : start + size]
            centred = coordinates[members] - coordinates[members[0]]
            indices = np.arange(size)
            centre_idx = (
                _greedy_cover(centred, radius / BASE)
                if radius > 0
                else indices - indices % LEAF_SIZE
            )
            child_order = np.lexsort((centre_idx != indices, centre_idx))
            members[:] = members[child_order]
            sizes = np.unique(centre_idx, return_counts=True)[1]
            offsets = lengths_to_offsets(sizes)[:-1]
            radii = np.maximum.reduceat(
                np.linalg.norm(centred - centred[centre_idx], axis=1)[child_order],
                offsets,
            )
            nodes.extend(
                zip((start + offsets).tolist(), sizes.tolist(), radii.tolist())
            )
        return cls(
            ids[order],
            points[order],
            *map(np.array, zip(*nodes)),
            np.array([*first_child, len(nodes)]),
        )

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> CoverTree:
        return cls(**np.load(io.BytesIO(content)))

    def rows(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.start[nodes], self.size[nodes])

    def descents(
        self, nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, list[np.ndarray] | None]]:
        """Yield indices into ``nodes`` with their child batches: all leaves at once, then each internal node."""
        is_leaf = self.size[nodes] <= LEAF_SIZE
        if is_leaf.any():
            yield np.flatnonzero(is_leaf), None
        for idx in np.flatnonzero(~is_leaf):
            children = np.arange(
                self.first_child[nodes[idx]], self.first_child[nodes[idx] + 1]
            )
            batch_ids = (
                np.cumsum(np.minimum(self.size[children], LEAF_SIZE))
                // _POINTS_PER_STEP
            )
            yield np.array([idx]), np.split(
                children, np.flatnonzero(np.diff(batch_ids)) + 1
            )


def _greedy_cover(points: np.ndarray, radius: float) -> np.ndarray:
    """Return the row index of a centre within ``radius`` of each point. Centres are chosen greedily from row 0."""
    sq_norms = (points**2).sum(axis=1)
    centre_idx = np.empty(len(points), np.int64)
    uncovered = np.arange(len(points))
    while len(uncovered):
        candidates = uncovered[:_CENTRES_PER_STEP]
        sq_dists = (
            sq_norms[candidates, None]
            + sq_norms[uncovered]
            - 2 * points[candidates] @ points[uncovered].T
        )
        is_centre = np.ones(len(candidates), bool)
        for idx, is_separated in enumerate(sq_dists[:, : len(candidates)] > radius**2):
            if is_centre[idx]:
                is_centre[idx + 1 :] &= is_separated[idx + 1 :]
        centre_idx[uncovered] = candidates[is_centre][
            sq_dists[is_centre].argmin(axis=0)
        ]
        uncovered = uncovered[sq_dists[is_centre].min(axis=0) > radius**2]
    return centre_idx


class DualTreeSearch:
    """Track the top ``k`` matches of every query in a tree, updating them as each reference tree is searched.

    For a query node (q, a) and a reference node (r, b), given as (centre, radius), inner products are bounded above by
    dot(q, r) + a|r| + b|q| + ab. The pair is pruned if this bound is below the lowest k-th score of the node's queries.
    ``floors`` holds per-query k-th scores from other searches; matches below them may be omitted.
    Integer vectors get exact integer scores.
    """

    def __init__(
        self,
        queries: CoverTree,
        k: int,
        skip_own_id: bool,
        floors: Sequence[float] | None = None,
    ):
        self.queries = queries
        self.k = k
        self.skip_own_id = skip_own_id
        self._floors = (
            np.full(len(queries.ids), -np.inf) if floors is None else np.array(floors)
        )
        self._nothing = (
            np.iinfo(np.int64).min if queries.points.dtype.kind == "i" else -np.inf
        )
        self.scores = np.full((len(queries.ids), k), self._nothing)
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.n_scored = 0

    def search(self, ref_tree: CoverTree) -> None:
        stack = [(np.array([0]), np.array([0]))]
        while stack:
            stack.extend(reversed(list(self._visit(ref_tree, *stack.pop()))))

    def matches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, matched ids and scores."""
        has_match = self.scores > self._nothing
        return (
            self.queries.ids[np.nonzero(has_match)[0]],
            self.ids[has_match],
            self.scores[has_match],
        )

    def kth_scores(self, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return the minimum score that a match needs to enter each query's top k."""
        return np.maximum(self.scores[rows, -1], self._floors[rows])

    def may_improve_in(self, centres: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a mask of the bounding balls that at least one query leaf cannot prune."""
        leaves = np.flatnonzero(self.queries.size <= LEAF_SIZE)
        may_improve = np.zeros(len(centres), bool)
        for start in range(0, len(leaves), _CENTRES_PER_STEP):
            may_improve |= self._survivors(
                leaves[start : start + _CENTRES_PER_STEP], centres, radii
            )[0].any(axis=0)
        return may_improve

    def _survivors(
        self, q_nodes: np.ndarray, centres: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the unpruned (query node, reference ball) pairs, and the inner products of their centres."""
        queries = self.queries
        q = queries.points[queries.start[q_nodes]].astype(float)
        r = centres.astype(float)
        q_norm = np.linalg.norm(q, axis=1)
        r_norm = np.linalg.norm(r, axis=1)
        products = q @ r.T
        norm_bound = np.outer(q_norm + queries.radius[q_nodes], r_norm + radii) * (
            1 + _ROUNDING_SLACK
        )
        min_kth = np.minimum.reduceat(
            self.kth_scores(queries.rows(q_nodes)),
            lengths_to_offsets(queries.size[q_nodes])[:-1],
        )
        upper_bound = np.maximum(
            products + norm_bound - np.outer(q_norm, r_norm), self._nothing
        )
        return upper_bound >= min_kth[:, None], products

    def _visit(
        self, ref_tree: CoverTree, q_nodes: np.ndarray, r_nodes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Test all pairs from two node batches, score the unpruned leaves, and yield the batch pairs to visit next."""
        queries = self.queries
        unpruned, products = self._survivors(
            q_nodes, ref_tree.points[ref_tree.start[r_nodes]], ref_tree.radius[r_nodes]
        )
        r_descents = list(ref_tree.descents(r_nodes))
        for rows, q_batches in queries.descents(q_nodes):
            priority = products[rows].max(axis=0)
            for columns, r_batches in sorted(
                r_descents, key=lambda descent: -priority[descent[0]].max()
            ):
                pair_mask = unpruned[np.ix_(rows, columns)]
                if not pair_mask.any():
                    continue
                q_active, r_active = (
                    q_nodes[rows[pair_mask.any(axis=1)]],
                    r_nodes[columns[pair_mask.any(axis=0)]],
                )
                if q_batches or r_batches:
                    yield from (
                        (q, r)
                        for q in q_batches or [q_active]
                        for r in r_batches or [r_active]
                    )
                else:
                    self._score(
                        ref_tree, queries.rows(q_active), ref_tree.rows(r_active)
                    )

    def _score(
        self, ref_tree: CoverTree, rows: np.ndarray, candidates: np.ndarray
    ) -> None:
        candidates = candidates[np.argsort(ref_tree.ids[candidates])]
        scores = _inner_products(self.queries.points[rows], ref_tree.points[candidates])
        self.n_scored += scores.size
        if self.skip_own_id:
            scores[self.queries.ids[rows, None] == ref_tree.ids[candidates]] = (
                self._nothing
            )
        improved = scores.max(axis=1) >= self.scores[rows, -1]
        rows, scores = rows[improved], scores[improved]
        row_idx = np.arange(len(rows))
        all_scores = [self.scores[rows]]
        all_ids = [self.ids[rows]]
        for _ in range(min(self.k, len(candidates)) if len(rows) else 0):
            best = scores.argmax(axis=1)
            all_scores.append(scores[row_idx, best])
            all_ids.append(ref_tree.ids[candidates[best]])
            scores[row_idx, best] = self._nothing
        all_scores = np.column_stack(all_scores)
        all_ids = np.column_stack(all_ids)
        top = np.lexsort((~all_ids, all_scores))[:, : -self.k - 1 : -1]
        self.scores[rows], self.ids[rows] = np.take_along_axis(
            all_scores, top, 1
        ), np.take_along_axis(all_ids, top, 1)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise inner products.

    Doubles are exact for integer sums below 2^53; larger sums fall back to slower integer arithmetic.
    """
    left_float = left.astype(float)
    right_float = right.astype(float)
    if left.dtype.kind != "i":
        return left_float @ right_float.T
    upper_bound = (
        np.linalg.norm(left_float, axis=1).max()
        * np.linalg.norm(right_float, axis=1).max()
    )
    if upper_bound < 2.0**52:
        return (left_float @ right_float.T).astype(np.int64)
    limit = np.iinfo(np.int64).max
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(-limit, limit)
        .astype(np.int64)
    )
