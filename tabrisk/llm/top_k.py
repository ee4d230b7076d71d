"""Exact top-k inner product search, using cover trees over both the queries and the data.

Both sides share the top level of their trees, the cells from ``cover_cells``. Each query subtree first searches one
block of its own cell, which gives a lower bound on each query's k-th score. It is then sent only to cells whose
covering radius allows a score above the smallest lower bound in one of its nodes, so pruned pairs are never shuffled.
Within a task the same bound prunes the lower levels, and only k rows per query and task are shuffled for the merge.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, row_number, size, xxhash64
from pyspark.sql.types import IntegralType

from tabrisk.llm import cover_cells
from tabrisk.llm.cover_tree import CoverTree, DualTreeSearch
from tabrisk.llm.vectors import is_finite
from tabrisk.runtime import (
    Workspace,
    with_join_hint,
    distribute_package,
    create_small_df,
)

# Approximate number of blocks per task in both the query group (``party``) and the data group (``lane``).
BLOCKS_PER_LANE = 4


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int = 5, *, skip_own_id: bool = True
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``. If both hold integer embeddings, scores are exact and saturate at
    the bigint range; otherwise they are doubles. Ties are broken by the smaller ``vec_id``. With ``skip_own_id``, a
    query does not match the row with its own id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Rows are deduplicated by id, keeping the vector that sorts first. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = data.sparkSession
    distribute_package(spark)
    element_types = [
        df.schema["embedding"].dataType.elementType for df in (queries, data)
    ]
    numeric_type = (
        "bigint"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, data = _filter_valid_vectors(queries, numeric_type), _filter_valid_vectors(
        data, numeric_type
    )
    shapes = [
        df.agg(count("*"), F.max(size("embedding"))).first() for df in (queries, data)
    ]
    (n_queries, n_data), max_lengths = zip(*shapes)
    schema = f"query_id bigint, vec_id bigint, score {numeric_type}"
    if not (n_queries and n_data):
        return _top_k_per_query(create_small_df(spark, [], schema), k)

    def run_searches(
        query_group: pa.Table, data_group: pa.Table
    ) -> list[DualTreeSearch]:
        searches = [
            DualTreeSearch(
                CoverTree.from_bytes(query_row["tree"]),
                k,
                skip_own_id,
                query_row.get("floors"),
            )
            for query_row in query_group.to_pylist()
        ]
        for data_row in data_group.to_pylist():
            tree = CoverTree.from_bytes(data_row["tree"])
            for search in searches:
                search.search(tree)
        return searches

    def find_matches(query_group: pa.Table, data_group: pa.Table) -> pa.Table:
        columns = zip(
            *(search.matches() for search in run_searches(query_group, data_group))
        )
        return pa.table(
            dict(zip(["query_id", "vec_id", "score"], map(np.concatenate, columns)))
        )

    dimension = max(*max_lengths, 1)
    centres = spark.sparkContext.broadcast(
        cover_cells.select_centres(data, n_data, dimension)
    )
    with Workspace(spark, "top-k") as workspace:
        query_trees = cover_cells.build_subtrees(
            _deduplicate_by_id(queries),
            centres,
            cover_cells.best_scoring_centre,
            workspace,
        )
        data_trees = cover_cells.build_subtrees(
            _deduplicate_by_id(data), centres, cover_cells.nearest_centre, workspace
        )
        search_plan = workspace.stage(
            _plan_cell_searches(query_trees, data_trees, centres, run_searches)
        )
        cell_queries = search_plan.withColumn("cell", explode("open_cells")).drop(
            "open_cells"
        )
        return workspace.keep(
            _top_k_per_query(
                _by_tile(cell_queries, data_trees, dimension, find_matches, schema), k
            )
        )


def _plan_cell_searches(
    query_trees: DataFrame, hosts: DataFrame, centres: Broadcast, run_searches: Callable
) -> DataFrame:
    """Search each query subtree against the first data block of its cell in ``hosts``.

    Return the subtrees with their k-th score lower bounds (``floors``) and the cells left to search (``open_cells``).
    """
    radius_by_cell = dict(hosts.groupBy("cell").max("radius").collect())
    data_cells = np.array(list(radius_by_cell), np.int32)
    radii = np.array(list(radius_by_cell.values()))

    def compute_bounds(query_group: pa.Table, first_block: pa.Table) -> pa.Table:
        if not (searches := run_searches(query_group, first_block)):
            return pa.table({})
        open_cells = [
            data_cells[search.may_improve_in(centres.value[data_cells], radii)]
            for search in searches
        ]
        plan_columns = {
            "floors": [search.kth_scores() for search in searches],
            "open_cells": open_cells,
        }
        return pa.table(
            {name: query_group[name] for name in ("ticket", "size", "tree")}
            | plan_columns
        )

    own_cell_queries = query_trees.select(
        "cell", xxhash64("cell", "block").alias("ticket"), "size", "tree"
    )
    schema = "ticket long, size long, tree binary, floors array<double>, open_cells array<int>"
    return _by_tile(
        own_cell_queries,
        hosts.filter("block = 0"),
        centres.value.shape[1],
        compute_bounds,
        schema,
    )


def _by_tile(
    visits: DataFrame, hosts: DataFrame, dimension: int, search: Callable, schema: str
) -> DataFrame:
    """Apply ``search`` to every pair of a query group (``visits``) and a data group (``hosts``) within each cell."""
    query_counts = dict(visits.groupBy("cell").sum("size").collect())
    last_block = dict(hosts.groupBy("cell").max("block").collect())
    queries_per_group = BLOCKS_PER_LANE * cover_cells.VALUES_PER_BLOCK / dimension
    grid_shapes = [
        (
            cell,
            math.ceil(n_queries / queries_per_group),
            last_block.get(cell, 0) // BLOCKS_PER_LANE + 1,
        )
        for cell, n_queries in query_counts.items()
    ]
    n_tiles = sum(
        n_query_groups * n_data_groups
        for _, n_query_groups, n_data_groups in grid_shapes
    )
    grid = with_join_hint(
        create_small_df(
            visits.sparkSession, grid_shapes, "cell int, n_parties int, n_lanes int"
        ),
        len(grid_shapes),
    )
    query_groups = visits.join(grid, "cell").selectExpr(
        *visits.columns,
        "int(pmod(ticket, n_parties)) AS party",
        "explode(sequence(0, n_lanes - 1)) AS lane",
    )
    data_groups = hosts.join(grid, "cell").selectExpr(
        "cell",
        "tree",
        "explode(sequence(0, n_parties - 1)) AS party",
        "block % n_lanes AS lane",
    )
    query_groups, data_groups = (
        cover_cells.group_with_fixed_partitions(df, n_tiles, "cell", "party", "lane")
        for df in (query_groups, data_groups)
    )
    return query_groups.cogroup(data_groups).applyInArrow(search, schema)


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame, numeric_type: str) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast(f"array<{numeric_type}>")
    )
    return typed_df.filter(col("vec_id").isNotNull() & is_finite("embedding"))


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
