"""A random forest with hard votes and both of Breiman's (2001) importance measures.

MLlib's forest averages leaf shares instead of counting votes and does not know its out-of-bag rows. Here a
row's place in each bootstrap sample follows from its id, so any task can tell. All trees grow together, one
level per pass: tasks count classes per node and candidate split, the counts are shuffled by tree, and each
tree's splits are chosen where its counts land. While nodes are large, only the lighter child of each split is counted,
and the other is their parent less that one. The trees are the same either way.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from tabrisk.models.base import ArrayModel, SharedPassLearner, TrainingSet
from tabrisk.models.blocks import Block, Blocks
from tabrisk.models.descent import BinLayout, BinnedRows, descend, get_bin_layout
from tabrisk.models.node_counts import NodeCounts
from tabrisk.models.thresholds import (
    MAX_BINS,
    bin_counts,
    bundle_features,
    candidate_thresholds,
    take_unchecked,
    to_bins,
)
from tabrisk.models.words import exceeds_threshold

# The split of a leaf: no bin exceeds it, so its rows go left, level after level, and keep their vote.
_NO_SPLIT = 255

# A block serves this many trees while it is in the processor's cache.
_TREES_PER_BATCH = 16

# How often a bootstrap sample holds a row, for each value of a 16-bit random number: Poisson with mean 1.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(10)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)

# The least 32-bit random number that puts a row into the sample.
_MIN_IN_BAG_HASH = int((_POISSON_LOOKUP == 0).sum()) << 16

# Subtraction needs counts of all predictors, not only of those tried. They repay their size if a task has this many
# rows, in all and per node, and if there are at most this many bundles for each predictor that a node tries.
MIN_ROWS_TO_SUBTRACT = 30_000
MIN_ROWS_PER_NODE = 100
_BUNDLES_PER_CANDIDATE = 4

# Wider bundles are fewer, but take longer to take apart, so they widen with a task's rows per node.
_MIN_CODES = 64
_MAX_CODES = 2048
_ROWS_PER_CODE = 64


@lru_cache(maxsize=4096)
def _tree_seed(seed: int, tree: int) -> int:
    return int(np.random.SeedSequence([seed, tree]).generate_state(1)[0])


def bootstrap_counts(seed: int, tree: int, block: Block) -> np.ndarray:
    """How often each row of the block is in the tree's bootstrap sample."""
    return take_unchecked(_POISSON_LOOKUP, block.chance(_tree_seed(seed, tree)) >> 16)


@dataclass(frozen=True)
class ForestModel(ArrayModel):
    """One row per tree. Node i splits into 2i and 2i + 1; ``votes`` covers the last level."""

    predictors: tuple[str, ...]
    thresholds: np.ndarray
    features: np.ndarray
    splits: np.ndarray
    votes: np.ndarray
    impurity_decrease: np.ndarray
    seed: int

    def _binned(self, inputs: Sequence[np.ndarray]) -> BinnedRows:
        return BinnedRows(to_bins(self.thresholds, inputs), bin_counts(self.thresholds))

    def leaves(
        self, inputs: Sequence[np.ndarray], trees: Iterable[int]
    ) -> Iterator[np.ndarray]:
        """For each of the trees, where every row leaves its last level, counted from the left."""
        rows = self._binned(inputs)
        return (rows.leaves(self.features[tree], self.splits[tree]) for tree in trees)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        yes_votes = np.zeros(inputs.shape[1], np.min_scalar_type(len(self.votes)))
        for votes, leaves in zip(
            self.votes, self.leaves(inputs, range(len(self.votes)))
        ):
            yes_votes += take_unchecked(votes, leaves)
        return yes_votes / len(self.votes)

    def gini_importance(self) -> np.ndarray:
        """Each predictor's share of the forest's decrease in row-weighted impurity; all 0 without splits."""
        return self.impurity_decrease / (self.impurity_decrease.sum() or 1.0)

    def permutation_importance(self, training: TrainingSet) -> np.ndarray:
        """The mean over trees of the out-of-bag accuracy that is lost when a predictor is shuffled.

        ``training`` is the set that the forest was fitted on. Values are shuffled within blocks, which are
        themselves random subsets of the rows, so no row has to leave its task.
        """
        n_rows, lost = training.blocks.total(self._lost_votes)
        return (lost / np.maximum(n_rows, 1)[:, None]).sum(axis=0) / max(
            np.count_nonzero(n_rows), 1
        )

    def _layout(self) -> BinLayout:
        return get_bin_layout(tuple(bin_counts(self.thresholds).tolist()))

    def _lost_votes(self, block: Block) -> list[np.ndarray]:
        words = self._layout().packing.pack(to_bins(self.thresholds, block.inputs))
        random = np.random.default_rng([self.seed, int(block.ticket.sum())])
        n_rows = np.zeros(len(self.votes), int)
        lost = np.zeros((len(self.votes), len(self.thresholds)), int)
        for tree in range(len(self.votes)):
            unseen = np.flatnonzero(
                block.chance(_tree_seed(self.seed, tree)) < _MIN_IN_BAG_HASH
            )
            rows, n_rows[tree] = take_unchecked(words, unseen), len(unseen)
            donors = take_unchecked(rows, random.permutation(len(unseen)))
            lost[tree] = self._lost_by_tree(
                tree, rows.T, donors.T, take_unchecked(block.label, unseen)
            )
        return [n_rows, lost]

    def _lost_by_tree(
        self, tree: int, rows: np.ndarray, donors: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Per predictor, the right votes that are lost when each row takes its donor's value of it.

        The value matters only from the first node on the row's own path at which it turns the row the other way. So
        only such rows go down the tree again, and only from there.
        """
        layout = self._layout()
        features = self.features[tree].astype(np.intp)
        votes = self.votes[tree]
        tests = layout.tests(features, self.splits[tree])
        rows = layout.words(rows)
        donors = layout.words(donors).copy()
        node = np.ones(len(labels), np.min_scalar_type(2 * len(tests) - 1))
        detours = []
        for _ in range(1, len(tests).bit_length()):
            test = take_unchecked(tests, node)
            goes_right = exceeds_threshold(rows, test)
            node += node
            node += goes_right.view(np.uint8)
            (turned,) = (exceeds_threshold(donors, test) != goes_right).nonzero()
            child = take_unchecked(node, turned)
            shuffled = take_unchecked(rows, turned)
            donated = take_unchecked(donors, turned)
            feature = take_unchecked(features, child >> 1)
            # The two swap their values, so that the donor's cannot turn the row a second time.
            difference = (shuffled ^ donated) & take_unchecked(layout.fields, feature)
            shuffled ^= difference
            for word, swapped in zip(donors, donated ^ difference):
                word[turned] = swapped
            detours.append((turned, feature, shuffled, child))
        if not detours:
            return np.zeros(len(self.thresholds))
        turned, feature, shuffled, child = (
            np.concatenate(part, axis=-1) for part in zip(*detours)
        )
        leaves = descend(
            tests,
            shuffled,
            accumulate(len(detour[0]) for detour in detours[:-1]),
            child ^ 1,
        )
        vote = take_unchecked(votes, node - len(tests))
        (changed,) = (
            take_unchecked(votes, leaves) != take_unchecked(vote, turned)
        ).nonzero()
        was_right = take_unchecked(vote == labels, take_unchecked(turned, changed))
        return np.bincount(
            take_unchecked(feature, changed), 2.0 * was_right - 1, len(self.thresholds)
        )


class _LevelSplits(NamedTuple):
    """What one level adds to one tree. The child arrays have a row per split node and a column per side."""

    nodes: np.ndarray
    features: np.ndarray
    splits: np.ndarray
    child_votes: np.ndarray
    child_is_mixed: np.ndarray
    lighter_side: np.ndarray
    impurity_decrease: np.ndarray
    vote_of_first_node: bool


@dataclass(frozen=True)
class _ForestLevel:
    """The forest down to the level that grows next.

    ``is_open`` marks its nodes that hold both classes, and ``is_lighter`` the lighter of two siblings if either does.
    """

    features: np.ndarray
    splits: np.ndarray
    is_open: np.ndarray
    is_lighter: np.ndarray
    n_bins: np.ndarray
    n_tried: int
    seed: int
    held_out: int | None

    def _layout(self, tree: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The open nodes, the predictors each tries, and the edges of their stretches in one histogram."""
        nodes = np.flatnonzero(self.is_open[tree])
        random = np.random.default_rng([self.seed, tree, self.is_open.shape[1]])
        tried = random.random((len(nodes), len(self.n_bins))).argsort(axis=1)[
            :, : self.n_tried
        ]
        return nodes, tried, np.append(0, np.cumsum(self.n_bins[tried]))

    def count(self, blocks: list[Block]) -> Iterator[tuple[int, np.ndarray]]:
        """Per tree, the bootstrap rows of each class in each bin that an open node tries."""
        binned = [BinnedRows(block.inputs, self.n_bins) for block in blocks]
        growing = np.flatnonzero(self.is_open.any(axis=1)).tolist()
        for start in range(0, len(growing), _TREES_PER_BATCH):
            histograms = {
                tree: self._blank_histogram(tree)
                for tree in growing[start : start + _TREES_PER_BATCH]
            }
            for block, rows in zip(blocks, binned):
                for tree, histogram in histograms.items():
                    self._count_block(tree, block, rows, *histogram)
            for tree, (_, _, counts) in histograms.items():
                yield tree, counts[:, : -self.n_bins.max()].ravel()

    def _blank_histogram(self, tree: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per turn, the predictor and first cell of each class of each node; and a row of cells per class.

        Closed nodes count into a spare stretch at the end.
        """
        nodes, tried, edges = self._layout(tree)
        predictors = np.zeros((tried.shape[1], self.is_open.shape[1]), np.intp)
        firsts = np.full(predictors.shape, edges[-1])
        predictors[:, nodes], firsts[:, nodes] = (
            tried.T,
            edges[:-1].reshape(tried.shape).T,
        )
        counts = np.zeros((2, edges[-1] + self.n_bins.max()), np.int32)
        return (
            predictors.repeat(2, axis=1),
            (firsts[..., None] + (0, counts.shape[1])).reshape(len(firsts), -1),
            counts,
        )

    def _count_block(
        self,
        tree: int,
        block: Block,
        binned: BinnedRows,
        tried: np.ndarray,
        firsts: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        copies = bootstrap_counts(self.seed, tree, block)
        rows = np.flatnonzero((copies > 0) & block.outside(self.held_out))
        group = binned.leaves(self.features[tree], self.splits[tree], rows).astype(
            np.intp
        )
        group += group
        group += take_unchecked(block.label, rows)
        weight = take_unchecked(copies, rows).astype(counts.dtype)
        rows *= binned.bins.shape[1]
        for predictors, first_cells in zip(tried, firsts):
            places = take_unchecked(predictors, group)
            cells = take_unchecked(first_cells, group)
            places += rows
            cells += take_unchecked(binned.bins.ravel(), places)
            np.add.at(counts.ravel(), cells, weight)

    def count_lighter(self, blocks: list[Block]) -> Iterator[tuple[int, np.ndarray]]:
        """Per tree, the bootstrap rows in each parent's lighter child, as ``[bin of any predictor, parent, class]``."""
        width = self.is_open.shape[1]
        max_codes = sum(len(block.label) for block in blocks) // width // _ROWS_PER_CODE
        counter = NodeCounts(
            self.n_bins, max(width // 2, 1), min(max(max_codes, _MIN_CODES), _MAX_CODES)
        )
        prepared = [
            (
                BinnedRows(each.inputs, self.n_bins),
                counter.cells(each.inputs, each.label),
            )
            for each in blocks
        ]
        growing = np.flatnonzero(self.is_open.any(axis=1)).tolist()
        for start in range(0, len(growing), _TREES_PER_BATCH):
            parts: dict[int, list] = {
                tree: [] for tree in growing[start : start + _TREES_PER_BATCH]
            }
            for block, (binned, first_cells) in zip(blocks, prepared):
                usable = block.outside(self.held_out)
                for tree, of_tree in parts.items():
                    chance = block.chance(_tree_seed(self.seed, tree))
                    drawn = usable & (chance >= _MIN_IN_BAG_HASH)
                    rows, nodes = binned.reaching(
                        self.features[tree],
                        self.splits[tree],
                        self.is_lighter[tree],
                        drawn,
                    )
                    cells = take_unchecked(first_cells, rows)
                    cells += nodes >> 1 << 1
                    of_tree.append(
                        (
                            cells,
                            take_unchecked(
                                _POISSON_LOOKUP, take_unchecked(chance, rows) >> 16
                            ),
                        )
                    )
            for tree, of_tree in parts.items():
                yield tree, counter.count(of_tree)

    def subtract(
        self, tree: int, lighter: np.ndarray, parents: np.ndarray | None = None
    ) -> tuple[_LevelSplits, np.ndarray]:
        """The tree's splits from the summed ``count_lighter``, and the like counts of all its nodes on this level."""
        counts = lighter
        if parents is not None:
            parent = np.arange(self.is_open.shape[1]) // 2
            both = np.concatenate([parents - lighter, lighter], axis=1)
            counts = both.take(
                parent + self.is_lighter[tree] * parents.shape[1], axis=1
            )
        nodes, tried, edges = self._layout(tree)
        first_bins = (np.cumsum(self.n_bins) - self.n_bins)[tried.ravel()]
        bins = np.arange(edges[-1]) + np.repeat(first_bins - edges[:-1], np.diff(edges))
        of_tried = counts[bins, np.repeat(nodes, self.n_bins[tried].sum(axis=1))]
        return self.choose(tree, of_tried.T.astype(float)), counts

    def choose(self, tree: int, counts: np.ndarray) -> _LevelSplits:
        """Each open node's split that lowers Gini impurity most, from the tree's summed histogram."""
        nodes, tried, edges = self._layout(tree)
        stretch = np.repeat(np.arange(tried.size), np.diff(edges))
        running = np.cumsum(np.pad(counts.reshape(2, -1), ((0, 0), (1, 0))), axis=1)
        left = running[:, 1:] - running[:, edges[:-1]].take(stretch, axis=1)
        right = running[:, edges[1:]].take(stretch, axis=1) - running[:, 1:]
        n_left = left.sum(axis=0)
        n_right = right.sum(axis=0)
        contrast = left[1] * n_right - right[1] * n_left
        gain = 2 * contrast**2 / np.maximum(n_left * n_right * (n_left + n_right), 1)

        node_edges = edges[: -1 : tried.shape[1]]
        is_best = (
            gain == np.maximum.reduceat(gain, node_edges)[stretch // tried.shape[1]]
        )
        best = np.minimum.reduceat(
            np.where(is_best, np.arange(len(gain)), len(gain)), node_edges
        )
        nodes = nodes[gain[best] > 0]
        best = best[gain[best] > 0]
        features = tried.ravel()[stretch[best]]
        no, yes = np.stack([left[:, best], right[:, best]], axis=2)
        # Every other tree gives a tied leaf to Yes, so that ties favour neither class.
        tie_break = tree % 2 - 0.5
        return _LevelSplits(
            nodes=nodes.astype(np.int32),
            features=features.astype(self.features.dtype),
            splits=(best - edges[stretch[best]]).astype(np.uint8),
            child_votes=yes + tie_break > no,
            child_is_mixed=(yes > 0) & (no > 0),
            lighter_side=(no + yes).argmin(axis=1).astype(np.uint8),
            impurity_decrease=np.bincount(features, gain[best], len(self.n_bins)),
            vote_of_first_node=left[1, 0] + right[1, 0] + tie_break
            > left[0, 0] + right[0, 0],
        )


def _bin_block(thresholds: np.ndarray, block: Block) -> Block:
    return replace(block, inputs=to_bins(thresholds, block.inputs))


@dataclass(frozen=True)
class RandomForest(SharedPassLearner):
    """Gini trees on bootstrap samples, trying ``n_tried`` random predictors per split.

    The model takes three bytes per tree and possible leaf, whatever the number of rows: 3.7 MB by default.
    """

    n_trees: int = 300
    n_tried: int = 4
    max_depth: int = 12
    max_bins: int = MAX_BINS

    def __post_init__(self) -> None:
        if self.n_trees << self.max_depth > 1 << 26:
            raise ValueError(
                "The forest would be too large to send to every task; use fewer or lower trees."
            )

    def fit_each(
        self, training: TrainingSet, held_out: Sequence[int | None]
    ) -> list[ForestModel]:
        thresholds = candidate_thresholds(training, self.max_bins)
        with training.blocks.encoded(partial(_bin_block, thresholds)) as blocks:
            return [self._grow(training, thresholds, blocks, fold) for fold in held_out]

    def _subtraction_pays(
        self, n_bins: np.ndarray, rows_per_task: float, n_nodes: int
    ) -> bool:
        is_narrow = (
            len(bundle_features(n_bins.tolist(), _MIN_CODES))
            <= _BUNDLES_PER_CANDIDATE * self.n_tried
        )
        return is_narrow and rows_per_task >= max(
            MIN_ROWS_TO_SUBTRACT, MIN_ROWS_PER_NODE * n_nodes
        )

    def _grow(
        self,
        training: TrainingSet,
        thresholds: np.ndarray,
        blocks: Blocks,
        held_out: int | None,
    ) -> ForestModel:
        predictors = training.roles.predictors
        features = np.zeros(
            (self.n_trees, 1 << self.max_depth), np.min_scalar_type(len(predictors))
        )
        splits = np.full(features.shape, _NO_SPLIT, np.uint8)
        n_bins = bin_counts(thresholds)
        rows_per_task = training.size / blocks.n_tasks
        is_open = is_lighter = np.ones((self.n_trees, 1), bool)
        votes = np.zeros((self.n_trees, 1), bool)
        impurity_decrease = np.zeros(len(predictors))
        for depth in range(self.max_depth):
            width = 1 << depth
            grown = features[:, :width], splits[:, :width]
            level = _ForestLevel(
                *grown,
                is_open,
                is_lighter,
                n_bins,
                self.n_tried,
                training.seed,
                held_out,
            )
            if not is_open.any():
                growths = {}
            elif self._subtraction_pays(n_bins, rows_per_task, width):
                growths = blocks.count_onwards(
                    level.count_lighter, level.subtract, afresh=depth == 0
                )
            else:
                growths = blocks.count_by_key(level.count, level.choose)
            (is_open, is_lighter), votes = np.zeros(
                (2, self.n_trees, 2 * width), bool
            ), votes.repeat(2, axis=1)
            for tree, growth in sorted(growths.items()):
                if depth == 0:
                    votes[tree] = growth.vote_of_first_node
                features[tree, width + growth.nodes] = growth.features
                splits[tree, width + growth.nodes] = growth.splits
                children = 2 * growth.nodes[:, None] + (0, 1)
                votes[tree, children] = growth.child_votes
                is_open[tree, children] = growth.child_is_mixed
                is_lighter[tree, 2 * growth.nodes + growth.lighter_side] = (
                    growth.child_is_mixed.any(axis=1)
                )
                impurity_decrease += growth.impurity_decrease
        return ForestModel(
            predictors,
            thresholds,
            features,
            splits,
            votes,
            impurity_decrease,
            training.seed,
        )
