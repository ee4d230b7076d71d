"""All-pairs comparison within buckets of any size, using bounded tiles instead of one row per pair."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    ceil,
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tabrisk.llm.batches import run_start_mask

TILE_SIDE = 1024
MAX_VALUES_PER_SIDE = 1 << 20


def deal_tiles(
    members: DataFrame, bucket: Sequence[str], probes: Column, values_per_row: Column
) -> DataFrame:
    """Assign each bucket's ``members`` to tiles so that every (probe, member) pair occurs in exactly one tile.

    ``members`` has a ``node`` column and the bucket's ``n_members`` and ``n_probes``. Most buckets fit in one tile.
    In a large bucket, probes and members are hashed into blocks separately (smaller blocks for wide rows), and each
    pair of a probe block and a member block forms a tile. The result has one row per tile and member, flagged with
    ``is_probe`` and ``is_target``. Rows of the same ``tile`` are contiguous within a partition.
    """
    block_size = least(lit(TILE_SIDE), ceil(MAX_VALUES_PER_SIDE / values_per_row))
    n_rows = ceil(col("n_probes") / block_size)
    n_columns = ceil(col("n_members") / block_size)
    row = pmod(xxhash64("node"), n_rows)
    column = pmod(xxhash64("node"), n_columns)
    target_tiles = sequence(column, n_rows * n_columns - 1, n_columns)
    probe_tiles = sequence(row * n_columns, (row + 1) * n_columns - 1)
    tile_numbers = when(probes, array_union(target_tiles, probe_tiles)).otherwise(
        target_tiles
    )
    tile_columns = {
        "tile": xxhash64(*bucket, "tile_no"),
        "is_probe": probes & (floor(col("tile_no") / n_columns) == row),
        "is_target": col("tile_no") % n_columns == column,
    }
    tiled_df = members.withColumn("tile_no", explode(tile_numbers)).withColumns(
        tile_columns
    )
    return tiled_df.repartition("tile").sortWithinPartitions(*bucket, "tile_no")


def align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch the output of ``deal_tiles`` so that no tile spans two batches."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_tile_start = np.flatnonzero(run_start_mask(combined["tile"].to_numpy()))[
            -1
        ]
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
        pending = combined.slice(last_tile_start)
    if pending is not None:
        yield pending


def iter_tile_indices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the probe and target row indices of each tile that has both."""
    is_probe = np.asarray(batch["is_probe"])
    is_target = np.asarray(batch["is_target"])
    tile_starts = np.flatnonzero(run_start_mask(batch["tile"].to_numpy()))
    for tile_indices in np.split(np.arange(batch.num_rows), tile_starts[1:]):
        probes = tile_indices[is_probe[tile_indices]]
        targets = tile_indices[is_target[tile_indices]]
        if len(probes) and len(targets):
            yield probes, targets
