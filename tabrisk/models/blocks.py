"""Training rows cached as NumPy blocks, with distributed aggregations over them.

Every iterative fit follows the same pattern: send the current parameters to the executors, compute partial
aggregates in each task, sum them, and update the parameters. Only the aggregates, whose size depends on the
model and not on the data, leave the executors.

This is the only module that uses RDDs. A fit makes hundreds of passes, and a pass over a cached RDD needs no
query planning or Arrow conversion, which halves its fixed cost; RDDs also support tree aggregation. Blocks are a
pure function of their input, so Spark can recompute them if an executor is lost.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Generator, Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce
from itertools import islice
from operator import itemgetter
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.serializers import BatchedSerializer, CPickleSerializer
from pyspark.sql import DataFrame, Row

from tabrisk.models import parcels
from tabrisk.runtime import shared_folder, distribute_package
from tabrisk.sources import files

Result = TypeVar("Result")

# A fit written as a generator: it yields a function to evaluate on each block and receives the summed results.
Solver = Generator[Callable[["Block"], Any], Any, Result]

# The fold or folds excluded from training.
HeldOut = int | frozenset[int] | None

ROWS_PER_BLOCK = 40_000
MIN_ROWS_PER_TASK = 4000
MAX_ROWS_PER_TASK = 2_000_000

# Maximum number of partial results merged by any one task or by the driver.
REDUCE_FAN_IN = 32

# Recomputing a lost state needs one concurrent Python worker per update since the last checkpoint.
UPDATES_PER_CHECKPOINT = 6


@dataclass
class Block:
    """A batch of thousands of training rows. ``inputs`` has one array per predictor unless a learner re-encodes it.

    ``ticket`` is a pseudo-random 32-bit key per row. ``state`` is optional data that a fit carries between passes.
    """

    inputs: Any
    label: np.ndarray
    fold: np.ndarray
    ticket: np.ndarray
    state: Any = None

    @classmethod
    def of(
        cls,
        label: np.ndarray,
        fold: np.ndarray,
        ticket: np.ndarray,
        *inputs: np.ndarray,
    ) -> Block:
        return cls(
            list(map(_downcast, inputs)),
            label.astype(np.uint8),
            fold.astype(np.int8),
            ticket.astype(np.uint32),
        )

    @cached_property
    def design(self) -> np.ndarray:
        """The design matrix: an intercept row plus a row per predictor. Built once per pass and shared by its fits."""
        return np.stack([np.ones(len(self.label)), *self.inputs])

    def outside(self, held_out: HeldOut) -> np.ndarray:
        """Return a boolean mask of the training rows, excluding the held-out folds."""
        if isinstance(held_out, frozenset):
            return reduce(
                np.logical_and, map(self.outside, held_out), self.outside(None)
            )
        return self.fold != (-1 if held_out is None else held_out)

    def chance(self, salt: int) -> np.ndarray:
        """Return a uniform 32-bit hash per row. Each random 32-bit ``salt`` gives a new draw."""
        return (self.ticket ^ np.uint32(salt)) * np.uint32(salt | 1)


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast flags and small codes to uint8, which makes blocks several times cheaper to transfer to Python."""
    if not np.isfinite(values).all():
        raise ValueError(
            "Training rows must be complete, but a predictor has a missing value."
        )
    as_bytes = np.clip(values, 0, 255).astype(np.uint8)
    return as_bytes if np.array_equal(as_bytes, values) else values.astype(np.float64)


def _pack_blocks(
    rows_per_block: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def serialise_block(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        block = Block.of(
            *[column.to_numpy() for column in pa.Table.from_batches(buffered).columns]
        )
        return pa.record_batch({"block": [pickle.dumps(block)]})

    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= rows_per_block:
            yield serialise_block(buffered)
            buffered = []
    if buffered:
        yield serialise_block(buffered)


def _unpack_blocks(
    stand_in: Block, task: int, packed: Iterator[Row]
) -> Iterator[Block]:
    blocks = (pickle.loads(row.block) for row in packed)
    if task == 0:
        yield next(blocks, stand_in)
    yield from blocks


def _concat_blocks(n_joined: int, blocks: Iterator[Block]) -> Iterator[Block]:
    while chunk := [
        (block.label, block.fold, block.ticket, *block.inputs)
        for block in islice(blocks, n_joined)
    ]:
        label, fold, ticket, *inputs = map(np.concatenate, zip(*chunk))
        yield Block(inputs, label, fold, ticket)


def _add(left: Any, right: Any) -> Any:
    if isinstance(left, (list, tuple)):
        return [_add(a, b) for a, b in zip(left, right)]
    return left + right


def _serialise_counts(counts: np.ndarray) -> bytes:
    return parcels.pack([counts.astype(np.min_scalar_type(int(counts.max())))])


def _deserialise_counts(counts: np.ndarray | bytes) -> np.ndarray:
    return parcels.unpack(counts)[0] if isinstance(counts, bytes) else counts


def _add_counts(left: np.ndarray | bytes, right: np.ndarray | bytes) -> np.ndarray:
    return np.add(
        _deserialise_counts(left),
        _deserialise_counts(right),
        dtype=np.int64,
        casting="unsafe",
    )


def _cache_unbatched(rdd: RDD) -> RDD:
    """Cache with a pickle batch size of 1, because ``zip`` would otherwise re-batch both RDDs through Python."""
    return rdd._reserialize(BatchedSerializer(CPickleSerializer(), 1)).persist(
        StorageLevel.MEMORY_AND_DISK_DESER
    )


def _with_state(pair: tuple[Block, Any]) -> Block:
    return replace(pair[0], state=pair[1])


def _aggregate_partition(
    measure: Callable[[Block], Any], blocks: Iterator[Block]
) -> Iterator[Any]:
    first = next(blocks, None)
    if first is not None:
        yield reduce(_add, map(measure, blocks), measure(first))


def measure_all(measures: Sequence[Callable[[Block], Any]], block: Block) -> list:
    """Evaluate several measures on a block so that they share one pass."""
    return [measure(block) for measure in measures]


def class_sizes(held_out: HeldOut, block: Block) -> np.ndarray:
    """Count the No and Yes rows, excluding the held-out folds."""
    return np.bincount(block.label[block.outside(held_out)], minlength=2)


def task_count(n_rows: int, n_cores: int) -> int:
    """Choose a task count. Above ``n_cores``, round up to a multiple of it, as every pass waits for its last task."""
    n_tasks = max(
        2,
        min(math.ceil(n_rows / MIN_ROWS_PER_TASK), n_cores),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )
    return n_tasks if n_tasks <= n_cores else math.ceil(n_tasks / n_cores) * n_cores


class Blocks:
    """A cached RDD of blocks, unpersisted when this object is garbage collected or its ``with`` block exits."""

    def __init__(self, rdd: RDD):
        self._rdd = _cache_unbatched(rdd)
        self._states: RDD | None = None
        self._kept_counts: RDD | None = None
        self.n_tasks = rdd.getNumPartitions()
        self._superseded: list[RDD] = []
        self._checkpoints: list[RDD] = []
        self._updates = 0

    @classmethod
    def in_place(cls, df: DataFrame) -> Blocks:
        """Pack ``label``, ``fold``, ``ticket`` and the predictors into blocks per partition, without a shuffle."""
        spark = df.sparkSession
        distribute_package(spark)
        shared_folder(spark)
        packed = df.mapInArrow(
            partial(_pack_blocks, ROWS_PER_BLOCK), "block binary"
        ).rdd
        # The first partition always has a block, possibly empty, so that aggregations also work on empty input.
        unpack = partial(_unpack_blocks, Block.of(*np.empty((len(df.columns), 0))))
        rdd = (
            packed
            if packed.getNumPartitions()
            else spark.sparkContext.parallelize([], 1)
        )
        return cls(rdd.mapPartitionsWithIndex(unpack))

    @classmethod
    def dealt(cls, df: DataFrame, n_rows: int) -> Blocks:
        """Repartition by ``ticket`` into balanced, randomised blocks. The shuffle is amortised over many passes."""
        n_tasks = task_count(n_rows, df.sparkSession.sparkContext.defaultParallelism)
        return cls.in_place(
            df.repartition(n_tasks, "ticket").sortWithinPartitions("ticket")
        )

    def __enter__(self) -> Blocks:
        return self

    def __exit__(self, *_: object) -> None:
        self._superseded += filter(None, [self._rdd, self._states, self._kept_counts])
        self._release(checkpoints_kept=0)

    def _release(self, checkpoints_kept: int = 1) -> None:
        """Unpersist superseded RDDs and delete old checkpoints that no block depends on any more."""
        while self._superseded:
            self._superseded.pop().unpersist()
        while len(self._checkpoints) > checkpoints_kept:
            files.remove_checkpoint(self._checkpoints.pop(0))

    def encoded(
        self,
        encode: Callable[[Block], Block],
        max_tasks: int | None = None,
        n_joined: int = 1,
    ) -> Blocks:
        """Return a separately cached copy in a learner-specific encoding.

        For cheap passes, the copy can be coalesced to ``max_tasks`` partitions and merge ``n_joined`` blocks into one.
        """
        should_coalesce = max_tasks is not None and max_tasks < self.n_tasks
        blocks = self._rdd.coalesce(max_tasks) if should_coalesce else self._rdd
        return Blocks(
            (
                blocks.mapPartitions(partial(_concat_blocks, n_joined))
                if n_joined > 1
                else blocks
            ).map(encode)
        )

    def update(self, compute_state: Callable[[Block], Any]) -> None:
        """Update the state of every block lazily, as part of the next pass.

        The cached blocks are unchanged. Only the states, which are stored in a separate co-partitioned RDD, are
        cached again, and periodically checkpointed to truncate their lineage.
        """
        self._superseded += filter(None, [self._states])
        self._states = _cache_unbatched(self._with_states().map(compute_state))
        self._updates += 1
        if self._updates % UPDATES_PER_CHECKPOINT == 0:
            self._states.checkpoint()
            self._checkpoints.append(self._states)

    def _with_states(self) -> RDD:
        return (
            self._rdd
            if self._states is None
            else self._rdd.zip(self._states).map(_with_state)
        )

    def total(self, measure: Callable[[Block], Any]) -> Any:
        """Sum ``measure`` over all blocks in one pass. It may return numbers, arrays or lists of them."""
        depth = max(1, math.ceil(math.log(self.n_tasks, REDUCE_FAN_IN)))
        total = (
            self._with_states()
            .mapPartitions(partial(_aggregate_partition, measure))
            .treeReduce(_add, depth)
        )
        self._release()
        return total

    def solve(self, solvers: Sequence[Solver[Result]]) -> list[Result]:
        """Run several solvers, such as one per fold, to completion. All unfinished solvers share each pass."""
        results: dict[int, Result] = {}
        totals: dict[int, Any] = dict.fromkeys(range(len(solvers)))
        while True:
            measures = {}
            for index, total in totals.items():
                try:
                    measures[index] = solvers[index].send(total)
                except StopIteration as stop:
                    results[index] = stop.value
            if not measures:
                return [results[index] for index in range(len(solvers))]
            totals = dict(
                zip(measures, self.total(partial(measure_all, list(measures.values()))))
            )

    def gather_by_key(
        self,
        map_partition: Callable[[list[Block]], Iterable[tuple[int, bytes]]],
        finalise: Callable[[int, Iterable[bytes]], Result],
        n_keys: int,
    ) -> dict[int, Result]:
        """Group the serialised payloads from ``map_partition`` by key in one shuffle, with one task per key.

        Only the result of ``finalise`` for each key is collected to the driver.
        """
        payloads = self._rdd.mapPartitions(
            lambda blocks: (
                map_partition(partition) if (partition := list(blocks)) else ()
            )
        )
        return dict(
            payloads.groupByKey(n_keys)
            .map(lambda item: (item[0], finalise(*item)))
            .collect()
        )

    def count_by_key(
        self,
        count: Callable[[list[Block]], Iterable[tuple[Hashable, np.ndarray]]],
        finalise: Callable[[Any, np.ndarray], Result],
    ) -> dict[Any, Result]:
        """Aggregate histograms that are too large to collect to the driver, in one pass.

        ``count`` returns a partition's histogram for each key. These are summed by key across the cluster,
        and only the result of ``finalise`` for each total is collected.
        """
        totals = self._totals_by_key(count)
        return dict(
            totals.map(
                lambda item: (item[0], finalise(item[0], item[1].astype(float)))
            ).collect()
        )

    def count_onwards(
        self,
        count: Callable[[list[Block]], Iterable[tuple[Hashable, np.ndarray]]],
        finalise: Callable[..., tuple[Result, np.ndarray]],
        afresh: bool,
    ) -> dict[Any, Result]:
        """Run a stateful ``count_by_key``, in which each pass builds on the counts of the previous one.

        ``finalise`` also returns counts to cache. These stay on the executors and become its third argument for the
        same key in the next pass, unless that pass sets ``afresh``.
        """

        def finalise_item(item: tuple) -> tuple:
            result, retained_counts = finalise(
                item[0],
                *(_deserialise_counts(counts).astype(np.int64) for counts in item[1]),
            )
            return item[0], (result, _serialise_counts(retained_counts))

        totals = self._totals_by_key(count)
        if afresh:
            inputs = totals.mapValues(lambda counts: [counts])
        else:
            previous_counts = self._kept_counts.mapValues(itemgetter(1))
            inputs = totals.mapValues(_serialise_counts).join(
                previous_counts, self._rdd.context.defaultParallelism
            )
        self._superseded += filter(None, [self._kept_counts])
        self._kept_counts = inputs.map(finalise_item).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        results = dict(self._kept_counts.mapValues(itemgetter(0)).collect())
        self._release()
        return results

    def _totals_by_key(
        self, count: Callable[[list[Block]], Iterable[tuple[Hashable, np.ndarray]]]
    ) -> RDD:
        def count_partition(task: int, blocks: Iterator[Block]) -> Iterator[tuple]:
            if partition := list(blocks):
                for key, counts in count(partition):
                    yield (key, task), counts

        totals = self._rdd.mapPartitionsWithIndex(count_partition)
        n_groups = self.n_tasks
        fan_in = REDUCE_FAN_IN
        while n_groups > 1:
            n_groups = math.ceil(n_groups / fan_in)
            rekeyed = totals.map(
                lambda item: (
                    (item[0][0], item[0][1] // fan_in),
                    _serialise_counts(item[1]),
                )
            )
            n_tasks = max(self._rdd.context.defaultParallelism, n_groups)
            totals = rekeyed.reduceByKey(_add_counts, n_tasks).mapValues(
                _deserialise_counts
            )
        return totals.map(lambda item: (item[0][0], item[1]))
