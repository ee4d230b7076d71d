"""Near-duplicate embedding detection by joining on spherical-cap filters.

Identical vectors are deduplicated first. Each distinct vector is list-decoded to all filters that it passes, and the
join on filters shuffles only ids. Embeddings are then shuffled only to filters shared with another vector, where
cosine similarity is verified in double precision. A pair is counted in the largest filter that both vectors pass, so
a cluster of near-duplicates is compared once rather than in each of its filters. Each tile emits only link counts and
a spanning forest, so no step materialises one row per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    exists,
    expr,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import LongType, StructType

from tabrisk.llm.cap_filters import CapFilters
from tabrisk.llm.components import connected_components, smallest_reachable
from tabrisk.llm.corpus import repartition_small_input
from tabrisk.llm.hot_keys import salted_join
from tabrisk.llm.tiles import deal_tiles, iter_tile_indices, align_batches_to_tiles
from tabrisk.llm.vectors import as_matrix, is_finite, normalise_rows
from tabrisk.runtime import Workspace, distribute_package

_VECTORS_PER_STEP = 2_048


def embedding_components(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    *,
    within: str | None = None,
    recall: float = 0.999,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``min_cosine`` and, if given, the same ``within`` column value.

    Returns one row per ``vec_id`` with ``n_links``, ``component_id`` (the smallest id in its connected component) and
    ``kept``. A pair at the threshold is found with probability ``recall``, and more similar pairs with higher
    probability. Pairs below the threshold are never linked.

    A vector has no links if it is null, empty or zero, has a null or non-finite element, or has a null in ``within``.
    Shorter vectors are treated as zero-padded. Rows with the same id are deduplicated to the valid vector that sorts
    first; rows with a null id produce a single row that has no links and is kept. Other columns are ignored.
    """
    if not (0.5 <= min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "The cosine must lie between 0.5 and 1, and the recall between 0 and 1."
        )
    distribute_package(vectors.sparkSession)
    group_col = col(within) if within else lit(0)
    df = vectors.select(
        col("vec_id").cast("long"), "embedding", group_col.alias("group")
    )
    is_valid = is_finite("embedding") & exists("embedding", lambda value: value != 0)
    is_valid &= col("group").isNotNull() & col("vec_id").isNotNull()
    with Workspace(vectors.sparkSession, "embedding-duplicates") as workspace:
        first_valid = F.min(when(is_valid, struct("group", "embedding"))).alias("first")
        df = workspace.stage(
            df.groupBy("vec_id").agg(first_valid).select("vec_id", "first.*")
        )
        by_embedding = df.dropna().groupBy("group", "embedding")
        distinct_df = workspace.stage(
            by_embedding.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
        )
        group_stats = distinct_df.groupBy("group").agg(
            count("*").alias("n"), F.max(size("embedding")).alias("dimension")
        )
        max_group_size, dimension = group_stats.agg(
            F.max("n"), F.max("dimension")
        ).first()
        filters = CapFilters.design(
            dimension or 1, max_group_size or 0, min_cosine, recall, seed
        )

        members = _find_shared_filters(
            workspace.stage(_assign_filters(distinct_df, filters)),
            distinct_df,
            workspace,
        )
        verified = workspace.stage(
            _verify_candidates(members, filters.dimension, min_cosine)
        )
        components = connected_components(
            verified.selectExpr("root AS a", "node AS b").distinct(), workspace
        )
        link_counts = verified.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        nodes = workspace.stage(
            distinct_df.join(link_counts, "node", "left").join(
                components, "node", "left"
            )
        )
        component_id = coalesce("component", "node", "vec_id")
        result = salted_join(
            df, nodes, nodes.select("group", "embedding", "copies"), "left"
        ).select(
            "vec_id",
            (coalesce("n_links", lit(0)) + coalesce("copies", lit(1)) - 1).alias(
                "n_links"
            ),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )
        return workspace.keep(result)


def _assign_filters(distinct_df: DataFrame, filters: CapFilters) -> DataFrame:
    """Return one row for each vector and each ``filter`` that it passes."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = None
        for batch in batches:
            codes = codes or filters.codes()
            for start in range(0, batch.num_rows, _VECTORS_PER_STEP):
                chunk = batch.slice(start, _VECTORS_PER_STEP)
                unit_vectors = normalise_rows(
                    as_matrix(chunk["embedding"], filters.dimension)
                )
                for code_idx, code in enumerate(codes):
                    row_idx, filter_ids = code.decode(unit_vectors)
                    matched_rows = chunk.select(["node", "group"]).take(row_idx)
                    yield matched_rows.append_column(
                        "filter", pa.array(filter_ids * len(codes) + code_idx)
                    )

    schema = StructType(distinct_df.select("node", "group").schema.fields).add(
        "filter", LongType()
    )
    return repartition_small_input(distinct_df).mapInArrow(decode_batches, schema)


def _find_shared_filters(
    assignments: DataFrame, distinct_df: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return the members of each filter that may contain a new candidate pair, with their ``earlier`` shared filters.

    Filters are ordered by descending size, and a vector's first filter is its ``home``. Members that share a home in
    another filter are already compared there. The largest such subset is therefore not compared with itself, and only
    the remaining members are flagged ``is_outsider``.
    """
    bucket_keys = ["group", "filter"]
    shared = workspace.stage(
        assignments.groupBy(*bucket_keys).count().filter("count > 1")
    )
    sorted_filters = sort_array(collect_list(struct("count", "filter")), asc=False)[
        "filter"
    ]
    filter_lists = workspace.stage(
        salted_join(assignments, shared, shared)
        .groupBy("node", "group")
        .agg(sorted_filters.alias("filters"))
    )
    members = filter_lists.selectExpr(
        "*", "posexplode(filters) AS (place, filter)"
    ).selectExpr(
        "node",
        *bucket_keys,
        "slice(filters, 1, place) AS earlier",
        "if(place > 0, filters[0], NULL) AS home",
    )
    home_counts = members.groupBy(*bucket_keys, "home").count().groupBy(*bucket_keys)
    largest_home = F.max(when(col("home").isNotNull(), struct("count", "home")))
    buckets = home_counts.agg(
        F.sum("count").alias("n_members"), largest_home.alias("largest")
    )
    buckets = buckets.withColumn(
        "n_probes", expr("n_members - coalesce(largest.count, 0)")
    ).filter("n_probes > 0")
    buckets = workspace.stage(buckets)
    members = salted_join(
        members, buckets, buckets.select(*bucket_keys, "n_members")
    ).join(distinct_df.drop("group"), "node")
    return members.withColumn(
        "is_outsider", expr("coalesce(home != largest.home, true)")
    ).drop("home", "largest")


def _verify_candidates(
    members: DataFrame, dimension: int, min_cosine: float
) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity.

    Returns one row per tile and linked vector, with the tile's contribution to ``n_links`` and a ``root`` node that is
    reachable through those links.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_tiles(batches):
            node_ids = batch["node"].to_numpy()
            copies = batch["copies"].to_numpy()
            unit_vectors = normalise_rows(as_matrix(batch["embedding"], dimension))
            is_target_only = ~np.asarray(batch["is_outsider"])
            n_links = np.zeros_like(node_ids)
            root_ids = node_ids.copy()
            for probes, targets in iter_tile_indices(batch):
                adjacency = (
                    unit_vectors[probes] @ unit_vectors[targets].T >= min_cosine
                ) & (probes[:, None] != targets)
                if adjacency.any():
                    adjacency &= ~_pairwise_overlap(
                        batch["earlier"].take(probes), batch["earlier"].take(targets)
                    )
                    n_links[probes] += adjacency @ copies[targets]
                    n_links[targets] += (
                        copies[probes] @ adjacency * is_target_only[targets]
                    )
                    start = min(probes[0], targets[0])
                    stop = max(probes[-1], targets[-1]) + 1
                    probe_idx, target_idx = np.nonzero(adjacency)
                    root_idx = smallest_reachable(
                        stop - start,
                        probes[probe_idx] - start,
                        targets[target_idx] - start,
                    )
                    root_ids[start:stop] = node_ids[start + root_idx]
            is_linked = (n_links > 0) | (root_ids != node_ids)
            yield pa.record_batch(
                {"node": node_ids, "n_links": n_links, "root": root_ids}
            ).filter(is_linked)

    tiles = deal_tiles(members, ["group", "filter"], col("is_outsider"), lit(dimension))
    return tiles.mapInArrow(verify_batches, "node long, n_links long, root long")


def _pairwise_overlap(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Return a boolean matrix of whether each list in ``left`` shares a value with each list in ``right``."""
    common_values = np.intersect1d(left.flatten(), right.flatten())

    def build_incidence_matrix(lists: pa.Array) -> np.ndarray:
        values = lists.flatten().to_numpy()
        parent_idx = lists.value_parent_indices().to_numpy()
        is_common = np.isin(values, common_values)
        matrix = np.zeros((len(lists), len(common_values)), np.float32)
        matrix[
            parent_idx[is_common], np.searchsorted(common_values, values[is_common])
        ] = 1
        return matrix

    return build_incidence_matrix(left) @ build_incidence_matrix(right).T > 0
