"""Distributed connected components by recursive graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, min_by

from tabrisk.llm.batches import splitmix64
from tabrisk.llm.hot_keys import salted_join
from tabrisk.runtime import Workspace, distribute_package

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, workspace: Workspace, depth: int = 0
) -> DataFrame:
    """Label each ``node`` of the edges ``(a, b)`` with its ``component``, the smallest node id reachable from it.

    Each task merges a bounded number of edges into trees, regardless of degree skew. Trees that share a node are
    linked in a contracted graph, which is solved recursively. Roots are chosen at random, so each level eliminates
    a constant fraction of the nodes, even on a chain of increasing ids.
    """
    distribute_package(edges_df.sparkSession)
    edges_df = workspace.stage(edges_df.select("a", "b").filter("a != b"))
    n_tasks = math.ceil(edges_df.count() / MAX_EDGES_PER_TASK)
    if n_tasks <= 1:
        return workspace.stage(
            _find_local_roots(edges_df.coalesce(1), None).select(
                "node", col("root").alias("component")
            )
        )

    local_roots_df = workspace.stage(
        _find_local_roots(edges_df.repartitionByRange(n_tasks, "a", "b"), depth)
    )
    primary_roots_df = workspace.stage(
        local_roots_df.groupBy("node").agg(min_by("root", "priority").alias("home"))
    )
    contracted_edges_df = (
        local_roots_df.join(primary_roots_df, "node")
        .select(col("home").alias("a"), col("root").alias("b"))
        .distinct()
    )
    root_components_df = connected_components(
        contracted_edges_df, workspace, depth + 1
    ).toDF("home", "top")
    nodes_df = primary_roots_df.join(root_components_df, "home", "left").select(
        "node", coalesce("top", "home").alias("top")
    )
    components_df = workspace.stage(
        nodes_df.groupBy("top").agg(
            F.min("node").alias("component"), count("*").alias("n")
        )
    )
    return workspace.stage(
        salted_join(nodes_df, components_df, components_df.select("top", "n")).select(
            "node", "component"
        )
    )


def smallest_reachable(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest node reachable from each node of an in-memory graph, with nodes numbered from 0.

    Alternates hooking trees onto smaller roots with path compression until no edge spans two trees.
    """
    parents = np.arange(n_nodes)
    while len(a):
        np.minimum.at(parents, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        is_cross_edge = parents[a] != parents[b]
        a = parents[a[is_cross_edge]]
        b = parents[b[is_cross_edge]]
    return parents


def _find_local_roots(edges_df: DataFrame, seed: int | None) -> DataFrame:
    """Find each node's root within its partition: the connected node with the lowest priority.

    The priority is a seeded hash of the node id, or the id itself if ``seed`` is None.
    """

    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (endpoints := [np.stack([batch["a"], batch["b"]]) for batch in batches]):
            return
        endpoints = np.concatenate(endpoints, axis=1).ravel()
        endpoint_priorities = (
            endpoints
            if seed is None
            else splitmix64(splitmix64(endpoints) + np.uint64(seed)).view(np.int64)
        )
        priorities, first_indices, local_ids = np.unique(
            endpoint_priorities, return_index=True, return_inverse=True
        )
        roots = smallest_reachable(len(first_indices), *local_ids.reshape(2, -1))
        yield pa.record_batch(
            {
                "node": endpoints[first_indices],
                "root": endpoints[first_indices][roots],
                "priority": priorities[roots],
            }
        )

    return edges_df.mapInArrow(
        find_partition_roots, "node long, root long, priority long"
    )
