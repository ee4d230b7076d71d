"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

Documents with identical shingle sets are deduplicated first. The rest are assigned to one LSH bucket per signature
band, and candidate edges form star graphs: each document is compared with the bucket centre (smallest id) that it
shares the most buckets with. This yields one candidate pair per document, regardless of duplicate cluster size.

A star graph can miss an edge between two members that are both dissimilar to its centre, so a second pass searches
the buckets that still span multiple components, split into tiles. Signatures prefilter the members to those with a
candidate match; only their full shingle sets are shuffled to the tiles, and each tile emits only a spanning forest.
No stage materialises all pairs, and every edge is verified against the full shingle sets before it is used.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    mode,
    nullif,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tabrisk.llm.batches import (
    rows_to_binary,
    chunks,
    flatten_strings,
    lengths_to_offsets,
)
from tabrisk.llm.components import connected_components
from tabrisk.llm.corpus import repartition_small_input, text_or_empty
from tabrisk.llm.hot_keys import lookup_join, salted_join
from tabrisk.llm.shingles import shingle_sets, minhash_signatures
from tabrisk.llm.tiles import deal_tiles, iter_tile_indices, align_batches_to_tiles
from tabrisk.runtime import Workspace, with_join_hint, distribute_package, staged

_CHUNK_BYTES = 1 << 18
_MAX_STANDARD_DEVIATIONS = 4


@dataclass(frozen=True)
class MinHash:
    """Cluster documents whose ``shingle_words``-word shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is tokenised on ASCII whitespace, and A to Z are lower-cased. A pair with similarity s shares a bucket with
    probability 1 - (1 - s ** band_size) ** n_bands, which is 0.9999 at the threshold with the default settings.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_size: int = 6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.n_bands, self.band_size) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Shingles and bands need a positive size, and the threshold must lie in (0, 1]."
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

        Null or blank text has no shingles and no edges. A row with a null id has no edges, gets a null component and
        is kept. Rows with the same id are treated as one document, which can match on any of their texts. The
        threshold is inclusive. Other columns are ignored, and empty input returns no rows.
        """
        distribute_package(docs.sparkSession)
        texts_df = repartition_small_input(docs).select(
            col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        with Workspace(docs.sparkSession, "near-duplicates") as workspace:
            signatures_df = workspace.stage(
                self._signed(texts_df, "digest", "signature")
            )
            components_df = self._link(
                texts_df,
                signatures_df.filter("n_shingles > 0 AND doc_id IS NOT NULL"),
                workspace,
            )
            result_df = signatures_df.join(
                with_join_hint(components_df, components_df.count()),
                col("doc_id") == col("node"),
                "left",
            )
            result_df = result_df.select(
                "doc_id",
                "n_shingles",
                coalesce("component", "doc_id").alias("component_id"),
            )
            return workspace.keep(
                result_df.withColumn("kept", expr("doc_id <=> component_id"))
            )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` whose id is null or the smallest in its component, with all their columns.

        Rows with the same id and text are deduplicated to one.
        """
        id_counts_df = (
            self.components(docs)
            .dropna(subset="doc_id")
            .groupBy("doc_id", "kept")
            .count()
        )
        duplicate_ids_df = staged(id_counts_df.filter("NOT kept OR count > 1"))
        n_duplicate_ids, n_repeated_ids = duplicate_ids_df.agg(
            count("*"), count_if("kept")
        ).first()
        join_condition = docs["doc_id"] == duplicate_ids_df["doc_id"]
        unique_df = docs.join(
            with_join_hint(duplicate_ids_df, n_duplicate_ids),
            join_condition,
            "left_anti",
        )
        repeated_df = docs.join(
            with_join_hint(duplicate_ids_df.filter("kept"), n_repeated_ids),
            join_condition,
            "left_semi",
        )
        return (
            unique_df.union(repeated_df.dropDuplicates(["doc_id", "text"]))
            if n_repeated_ids
            else unique_df
        )

    def _link(
        self, texts_df: DataFrame, signatures_df: DataFrame, workspace: Workspace
    ) -> DataFrame:
        by_digest = signatures_df.groupBy("digest", "n_shingles", "signature")
        distinct_df = workspace.stage(
            by_digest.agg(F.min("doc_id").alias("node"), count("*").alias("n_copies"))
        )
        canonical_df = distinct_df.select("digest", "node")
        key_counts_df = distinct_df.select("digest", "n_copies")
        exact_edges_df = salted_join(
            signatures_df.select("digest", "doc_id"), canonical_df, key_counts_df
        ).selectExpr("node AS a", "doc_id AS b")
        members_df = workspace.stage(self._bucket_members(distinct_df, workspace))
        most_common_centre = mode(nullif("centre", col("node")), deterministic=True)
        star_edges_df = workspace.stage(
            members_df.groupBy(col("node").alias("b")).agg(
                most_common_centre.alias("a")
            )
        )
        candidate_texts_df = texts_df.join(
            with_join_hint(
                star_edges_df.selectExpr("b AS doc_id"), star_edges_df.count()
            ),
            "doc_id",
            "left_semi",
        )
        shingles_df = workspace.stage(
            self._signed(candidate_texts_df, "signature", "shingles").withColumnRenamed(
                "doc_id", "node"
            )
        )
        components_df = connected_components(
            exact_edges_df.union(self._confirmed(star_edges_df, shingles_df)), workspace
        )

        labelled_df = members_df.drop("centre").join(
            with_join_hint(components_df, components_df.count()), "node", "left"
        )
        labelled_df = labelled_df.withColumn("component", coalesce("component", "node"))
        signature_tiles_df = _cross_component_tiles(
            labelled_df,
            shingles_df.drop("shingles"),
            lit(self.n_bands * self.band_size),
            workspace,
        )
        candidates_df = workspace.stage(
            self._with_plausible_partner(signature_tiles_df).distinct()
        )
        if candidates_df.isEmpty():
            return components_df
        forest_edges_df = self._forests(
            _cross_component_tiles(
                candidates_df, shingles_df, col("longest"), workspace
            )
        )
        return connected_components(
            forest_edges_df.union(components_df.select("component", "node")).distinct(),
            workspace,
        )

    def _signed(self, texts_df: DataFrame, *output_cols: str) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``output_cols`` (any of ``digest``, ``signature`` and ``shingles``)."""
        encoders = {
            "digest": lambda sets: [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
            ],
            "signature": lambda sets: rows_to_binary(
                minhash_signatures(sets, self.n_bands * self.band_size)
            ),
            "shingles": lambda sets: [shingles.tobytes() for shingles in sets],
        }

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(batches, _CHUNK_BYTES, "text"):
                sets = shingle_sets(chunk["text"], self.shingle_words)
                columns = {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": list(map(len, sets)),
                }
                yield pa.record_batch(
                    columns | {name: encoders[name](sets) for name in output_cols}
                )

        return texts_df.mapInArrow(
            encode_batches,
            ", ".join(
                ["doc_id long, n_shingles long", *(f"{c} binary" for c in output_cols)]
            ),
        )

    def _bucket_members(
        self, distinct_df: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Return the members of all non-singleton LSH buckets, each with its bucket's ``band`` and ``centre``."""
        bands_df = distinct_df.withColumn(
            "band", explode(sequence(lit(0), lit(self.n_bands - 1)))
        )
        band_bytes = substring(
            "signature", col("band") * 2 * self.band_size + 1, 2 * self.band_size
        )
        members_df = bands_df.select(
            "node", "n_shingles", "band", xxhash64("band", band_bytes).alias("bucket")
        )
        buckets_df = members_df.groupBy("bucket").agg(
            F.min("node").alias("centre"), count("*").alias("n")
        )
        shared_buckets_df = workspace.stage(buckets_df.filter("n > 1"))
        return lookup_join(
            members_df,
            shared_buckets_df.drop("n"),
            shared_buckets_df.count(),
            shared_buckets_df.select("bucket", "n"),
        )

    def _confirmed(self, pairs_df: DataFrame, shingles_df: DataFrame) -> DataFrame:
        """Return the pairs ``(a, b)`` whose exact Jaccard similarity meets the threshold. ``a`` may be a hot key."""

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                set_pairs = zip(
                    _unpack_shingle_sets(batch["set_a"]),
                    _unpack_shingle_sets(batch["set_b"]),
                )
                yield batch.select(["a", "b"]).filter(
                    [self._are_linked(set_a, [set_b])[0] for set_a, set_b in set_pairs]
                )

        pairs_df = pairs_df.dropna()
        centres_df, leaves_df = (
            shingles_df.selectExpr(f"node AS {side}", f"shingles AS set_{side}")
            for side in "ab"
        )
        pair_sets_df = salted_join(
            pairs_df.join(leaves_df, "b"), centres_df, pairs_df.groupBy("a").count()
        )
        return pair_sets_df.mapInArrow(verify_pairs, "a long, b long")

    def _are_linked(
        self, shingles: np.ndarray, other_sets: list[np.ndarray]
    ) -> np.ndarray:
        """Check whether the Jaccard similarity to each of ``other_sets`` meets the threshold, in integer arithmetic."""
        min_similarity = Fraction(self.threshold).limit_denominator(10**6)
        other_shingles = np.concatenate(other_sets)
        sizes = np.array(list(map(len, other_sets)))
        is_common = (
            shingles.take(np.searchsorted(shingles, other_shingles), mode="clip")
            == other_shingles
        )
        n_common = np.add.reduceat(
            is_common, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return (
            n_common * min_similarity.denominator
            >= (len(shingles) + sizes - n_common) * min_similarity.numerator
        )

    def _with_plausible_partner(self, tiles_df: DataFrame) -> DataFrame:
        output_cols = ["bucket", "band", "node", "n_shingles", "component"]

        def filter_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in align_batches_to_tiles(batches):
                has_candidate = np.zeros(batch.num_rows, bool)
                for probe, candidates in self._plausible_partners(batch):
                    has_candidate[probe] = has_candidate[candidates] = True
                yield batch.select(output_cols).filter(has_candidate)

        return tiles_df.mapInArrow(
            filter_candidates,
            "bucket long, band int, node long, n_shingles long, component long",
        )

    def _forests(self, tiles_df: DataFrame) -> DataFrame:
        """Return spanning forest edges ``(a, b)`` with the same connectivity as the verified matches in the tiles."""

        def merge_components(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in align_batches_to_tiles(batches):
                sets, initial_labels = (
                    _unpack_shingle_sets(batch["shingles"]),
                    batch["component"].to_numpy(),
                )
                labels = initial_labels.copy()
                for probe, candidates in self._plausible_partners(batch):
                    if len(unmerged := candidates[labels[candidates] != labels[probe]]):
                        matches = unmerged[
                            self._are_linked(sets[probe], [sets[i] for i in unmerged])
                        ]
                        merged_labels = labels[[probe, *matches]]
                        labels[np.isin(labels, merged_labels)] = merged_labels.min()
                yield pa.record_batch({"a": labels, "b": initial_labels}).filter(
                    labels != initial_labels
                )

        return tiles_df.mapInArrow(merge_components, "a long, b long")

    def _plausible_partners(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each probe's row index with the rows in other components that pass the size and signature filters.

        The signature filter's false negative rate at the threshold is a few pairs in 100,000. Pairs that also
        collide in an earlier band are skipped, since that band handles them.
        """
        expected_agreement = self.n_bands * self.band_size * self.threshold
        min_agreement = expected_agreement - _MAX_STANDARD_DEVIATIONS * math.sqrt(
            expected_agreement * (1 - self.threshold)
        )
        component, size, band = (
            batch[name].to_numpy() for name in ("component", "n_shingles", "band")
        )
        signatures = (
            flatten_strings(batch["signature"])[0]
            .view(np.uint16)
            .reshape(batch.num_rows, -1)
        )
        for probes, targets in iter_tile_indices(batch):
            size_ratio = size[probes, None] / size[targets]
            passes_size_filter = (
                np.minimum(size_ratio, 1 / size_ratio) >= self.threshold - 1e-9
            )
            for probe, target_mask in zip(
                probes,
                passes_size_filter & (component[probes, None] != component[targets]),
            ):
                bin_matches = signatures[targets[target_mask]] == signatures[probe]
                if (
                    is_similar := bin_matches.sum(axis=1, dtype=np.uint16)
                    >= min_agreement
                ).any():
                    earlier_bands = bin_matches[is_similar].reshape(
                        -1, self.n_bands, self.band_size
                    )[:, : band[probe]]
                    if len(
                        candidates := targets[target_mask][is_similar][
                            ~earlier_bands.all(axis=2).any(axis=1)
                        ]
                    ):
                        yield probe, candidates


def _cross_component_tiles(
    labelled_df: DataFrame,
    payload_df: DataFrame,
    values_per_row: Column,
    workspace: Workspace,
) -> DataFrame:
    """Split buckets that span multiple components into tiles. Members outside the largest component are the probes."""
    component_sizes_df = labelled_df.groupBy("bucket", "component").agg(
        count("*").alias("n"), F.max("n_shingles").alias("longest")
    )
    buckets_df = component_sizes_df.groupBy("bucket").agg(
        F.max(struct("n", "component"))["component"].alias("largest"),
        F.sum("n").alias("n_members"),
        (F.sum("n") - F.max("n")).alias("n_probes"),
        F.max("longest").alias("longest"),
    )
    mixed_buckets_df = workspace.stage(buckets_df.filter("n_probes > 0"))
    members_df = lookup_join(
        labelled_df.drop("n_shingles"),
        mixed_buckets_df,
        mixed_buckets_df.count(),
        mixed_buckets_df.select("bucket", "n_members"),
    )
    return deal_tiles(
        members_df.join(payload_df, "node"),
        ["bucket"],
        col("component") != col("largest"),
        values_per_row,
    )


def _unpack_shingle_sets(packed_sets: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten_strings(packed_sets)
    return np.split(data.view(np.uint64), offsets[1:-1] // 8)
