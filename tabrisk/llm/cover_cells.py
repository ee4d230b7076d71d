"""Top level of a distributed cover tree: partitions vectors into cells, with one subtree per block of each cell.

Cell centres come from a bounded sample, which affects the layout but never the results: every vector is indexed,
and covering radii are computed over all of them. An oversized cell, such as one with a large group of duplicates,
is salted by id into several blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod

from tabrisk.llm.cover_tree import CoverTree
from tabrisk.llm.vectors import as_matrix
from tabrisk.runtime import Workspace

VALUES_PER_BLOCK = 1 << 20
MAX_CELLS = 4_096
MAX_SAMPLE_VALUES = 1 << 23

_SAMPLE_PER_CELL = 16
_VECTORS_PER_STEP = 1_024

# Maps (vectors, cell centres) to the cell index of each vector.
PlacementFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def nearest_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Assign data vectors to the nearest centre by Euclidean distance, which keeps covering radii small."""
    return (2 * points @ centres.T - (centres**2).sum(axis=1)).argmax(axis=1)


def best_scoring_centre(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Assign queries to the centre with the largest inner product, so that their own cell holds good matches."""
    return (points @ centres.T).argmax(axis=1)


def select_centres(vectors_df: DataFrame, n_vectors: int, dimension: int) -> np.ndarray:
    """Select about one centre per block by farthest-first traversal of a sample, for separation and coverage."""
    max_cells = max(
        1, min(MAX_CELLS, MAX_SAMPLE_VALUES // (_SAMPLE_PER_CELL * dimension))
    )
    n_cells = min(math.ceil(n_vectors * dimension / VALUES_PER_BLOCK), max_cells)
    sample_table = (
        vectors_df.select("embedding")
        .sample(min(_SAMPLE_PER_CELL * n_cells / n_vectors, 1.0), seed=0)
        .toArrow()
    )
    if not sample_table.num_rows:
        return np.zeros((1, dimension))
    sample = as_matrix(sample_table["embedding"].combine_chunks(), dimension).astype(
        float
    )
    sq_norms = (sample**2).sum(axis=1)
    min_sq_distances = np.full(len(sample), np.inf)
    centre_indices = []
    while len(centre_indices) < n_cells and min_sq_distances.max() > 0:
        centre_indices.append(farthest := min_sq_distances.argmax())
        min_sq_distances = np.minimum(
            min_sq_distances,
            sq_norms + sq_norms[farthest] - 2 * (sample @ sample[farthest]),
        )
    return sample[centre_indices]


def build_subtrees(
    vectors_df: DataFrame,
    centres: Broadcast,
    placement_fn: PlacementFn,
    workspace: Workspace,
) -> DataFrame:
    """Return one row per ``(cell, block)`` with its ``size``, ``radius`` around the cell centre and serialised ``tree``."""
    n_cells, dimension = centres.value.shape

    @arrow_udf("int")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        chunks = (
            embeddings.slice(start, _VECTORS_PER_STEP)
            for start in range(0, len(embeddings), _VECTORS_PER_STEP)
        )
        cell_ids = [
            placement_fn(as_matrix(chunk, dimension).astype(float), centres.value)
            for chunk in chunks
        ]
        return pa.array(np.concatenate(cell_ids), pa.int32())

    def build_subtree(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        points = as_matrix(block["embedding"].combine_chunks(), dimension)
        radius = np.linalg.norm(
            points - centres.value[block["cell"][0].as_py()], axis=1
        ).max()
        if points.dtype.kind == "i":
            points = points.astype(
                np.min_scalar_type(min(points.min(), ~points.max(), -1))
            )
        tree_bytes = CoverTree.build(block["vec_id"].to_numpy(), points).to_bytes()
        group_key = {"cell": block["cell"][:1], "block": block["block"][:1]}
        return pa.table(
            {
                **group_key,
                "size": [len(points)],
                "radius": [radius],
                "tree": [tree_bytes],
            }
        )

    assigned_df = workspace.stage(
        vectors_df.withColumn("cell", assign_cell("embedding"))
    )
    blocks_per_cell = np.zeros(n_cells, np.int32)
    for cell, size in assigned_df.groupBy("cell").count().collect():
        blocks_per_cell[cell] = math.ceil(size * dimension / VALUES_PER_BLOCK)
    salted_df = assigned_df.withColumn(
        "block", pmod(F.hash("vec_id"), lit(blocks_per_cell)[col("cell")])
    )
    schema = "cell int, block int, size long, radius double, tree binary"
    return workspace.stage(
        group_with_fixed_partitions(
            salted_df, int(blocks_per_cell.sum()), "cell", "block"
        ).applyInArrow(build_subtree, schema)
    )


def group_with_fixed_partitions(
    df: DataFrame, n_groups: int, *keys: str
) -> GroupedData:
    """Group by ``keys`` with an explicit partition count, so that AQE does not coalesce small but expensive groups."""
    n_partitions = min(
        2 * n_groups - 1, 64 * df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(n_partitions, *keys).groupBy(*keys)
