"""Exact substring deduplication using suffix arrays (based on Lee et al., 2022).

A *window* is a substring of ``min_bytes`` bytes within one text. Its *anchor* is its minimizer, the smallest hash among
its shorter substrings. Identical windows always share an anchor and adjacent windows usually do, so the corpus can be
sharded by anchor without missing a match:

1. Windows whose anchor occurs only once cannot be duplicates. The rest are *candidates*.
2. Candidates are split into *segments* with one anchor each. Segments are deduplicated, keeping the earliest, so even a
   passage shared by a third of all documents is sorted only once. Anchors with too many distinct segments are
   recomputed from longer substrings.
3. All segments with the same anchor go to one shard. In the shard's suffix array, identical windows are adjacent and
   share a prefix of ``min_bytes``. The earliest window in each such run is the *first occurrence*.
4. Candidates that are not first occurrences are duplicates.

Sets of windows are encoded as *boundaries* (the ``toggles`` column): the sorted offsets where a range starts or ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    explode,
    floor,
    get,
    inline,
    length,
    lit,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from tabrisk.llm.batches import (
    to_binary_array,
    chunks,
    flatten_strings,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
    splitmix64,
)
from tabrisk.llm.corpus import repartition_small_input
from tabrisk.llm.spilling import SpillSpace
from tabrisk.llm.windows import Shard, find_anchor_runs
from tabrisk.runtime import Workspace, with_join_hint, distribute_package

_CHUNK_BYTES = 1 << 17
_BATCH_BYTES = 8 << 20
_LOCALITY_RANGE_BYTES = 2_048
_DOC_KEYS = ["doc_key", "checksum"]
_LOCATION_SCHEMA = "doc_key bigint, checksum bigint, start bigint"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    shard_bytes: int = 8 << 20,
    memory_bytes: int = 32 << 20,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that also starts earlier in the corpus.

    Earlier means a smaller ``doc_id``, or a smaller offset in the same text. Adds ``removed``, the maximal ranges of
    removed UTF-8 bytes as ``start`` and exclusive ``end``, and ``kept``, the remaining bytes. A range boundary may fall
    inside a multi-byte character. ``shard_bytes`` is the amount of text per suffix array. ``memory_bytes`` is how much
    each of its queues and arrays may hold before spilling to the shared directory; spilling requires a mounted
    (``file:``) directory.

    Null texts are treated as empty and null ids sort last. Rows with the same id and text count as one document and
    get the same result; different texts with the same id are ordered by CRC-32. Other columns pass through, and
    existing ``removed`` and ``kept`` columns are overwritten. Empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("A repeat has at least one byte.")
    spark = docs.sparkSession
    distribute_package(spark)
    texts = repartition_small_input(docs).select(*_keyed_bytes_columns())
    hashes_per_window = min_bytes - min_bytes // 3
    with Workspace(spark, "repeats") as workspace:
        candidates = workspace.stage(
            _find_candidate_windows(texts, min_bytes, hashes_per_window)
        )
        passages = workspace.stage(
            _extract_passages(texts.join(candidates, _DOC_KEYS), min_bytes)
        )
        segments = _rebalance_segments(
            passages, min_bytes, hashes_per_window, shard_bytes, workspace
        )

        total_bytes = segments.agg(F.sum(length("bytes"))).first()[0] or 0
        n_shards = max(
            math.ceil(total_bytes / shard_bytes), spark.sparkContext.defaultParallelism
        )
        shards = (
            _with_shard_key(segments, shard_bytes)
            .repartition(n_shards, "home")
            .sortWithinPartitions(*_DOC_KEYS, "start")
        )
        first_occurrences = _find_first_occurrences(
            shards, min_bytes, SpillSpace(workspace.mounted_path(), memory_bytes)
        )
        duplicates = _collect_boundaries(
            first_occurrences.union(candidates.select(*_DOC_KEYS, explode("toggles")))
        )
        removed_ranges = workspace.keep(
            duplicates.select(
                *_DOC_KEYS,
                _covered_byte_ranges(col("toggles"), min_bytes).alias("removed"),
            )
        )

    joined = docs.select(struct("*").alias("doc"), *_keyed_bytes_columns()).join(
        removed_ranges, _DOC_KEYS, "left"
    )
    spans = coalesce("removed", array())
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length("bytes").cast("long"))
    fragments = zip_with(
        starts, ends, lambda start, end: _slice_bytes(start, end).cast("string")
    )
    doc = (
        col("doc")
        .withField("removed", spans)
        .withField("kept", array_join(fragments, "").cast("binary"))
    )
    return joined.select(doc.alias("doc")).select("doc.*")


def _keyed_bytes_columns() -> list[Column]:
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    doc_key = coalesce(col("doc_id").cast("long"), lit(np.iinfo(np.int64).max))
    return [
        doc_key.alias("doc_key"),
        crc32(text_bytes).alias("checksum"),
        text_bytes.alias("bytes"),
    ]


def _slice_bytes(start: Column, end: Column) -> Column:
    return substring("bytes", (start + 1).cast("int"), (end - start).cast("int"))


def _collect_boundaries(offsets: DataFrame) -> DataFrame:
    """Collect the offsets that occur an odd number of times per document.

    This is the symmetric difference of the ranges: adjacent ranges merge and nested ranges are subtracted.
    """
    odd_offsets = (
        offsets.toDF(*_DOC_KEYS, "offset")
        .groupBy(*_DOC_KEYS, "offset")
        .count()
        .filter("count % 2 = 1")
    )
    return odd_offsets.groupBy(*_DOC_KEYS).agg(
        sort_array(collect_list("offset")).alias("toggles")
    )


def _boundaries_to_ranges(boundaries: Column, end_padding: int) -> Column:
    starts = F.filter(boundaries, lambda _, index: index % 2 == 0)
    ends = F.filter(boundaries, lambda _, index: index % 2 == 1)
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(
            start.alias("start"), (end + end_padding).alias("end")
        ),
    )


def _covered_byte_ranges(boundaries: Column, min_bytes: int) -> Column:
    """Return the maximal byte ranges covered by the windows, merging window ranges less than ``min_bytes`` apart."""

    def should_keep_boundary(offset: Column, index: Column) -> Column:
        adjacent_boundary = get(
            boundaries, when(index % 2 == 0, index - 1).otherwise(index + 1)
        )
        return coalesce(F.abs(adjacent_boundary - offset) >= min_bytes, lit(True))

    return _boundaries_to_ranges(
        F.filter(boundaries, should_keep_boundary), min_bytes - 1
    )


def _find_candidate_windows(
    texts: DataFrame, min_bytes: int, hashes_per_window: int
) -> DataFrame:
    """Return the range boundaries of the windows whose anchor is not unique.

    When several runs in a batch share an anchor, only the first is shuffled by that anchor. The rest are already known
    to be candidates, so their keys are salted to keep frequent anchors from causing partition skew.
    """

    def compute_anchor_runs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, _BATCH_BYTES, "bytes"):
            row_indices, starts, window_counts, anchors, is_candidate = (
                find_anchor_runs(batch, min_bytes, hashes_per_window)
            )
            order = np.argsort(anchors)
            is_first = run_start_mask(anchors[order])
            is_candidate[order[~(is_first & np.roll(is_first, -1))]] = True
            anchors[order[~is_first]] ^= splitmix64(order[~is_first]).view(np.int64)
            columns = [
                *batch.select(_DOC_KEYS).take(row_indices).columns,
                starts,
                window_counts,
                anchors,
                is_candidate,
            ]
            yield pa.record_batch(
                columns, [*_DOC_KEYS, "start", "n_windows", "anchor", "is_known"]
            )

    runs = texts.mapInArrow(
        compute_anchor_runs,
        f"{_LOCATION_SCHEMA}, n_windows bigint, anchor bigint, is_known boolean",
    )
    candidate_runs = runs.withColumn(
        "n", count("*").over(Window.partitionBy("anchor"))
    ).filter("is_known OR n > 1")
    endpoints = candidate_runs.groupBy(*_DOC_KEYS).agg(
        collect_list("start").alias("starts"),
        collect_list(col("start") + col("n_windows")).alias("ends"),
    )
    boundaries = concat(array_except("starts", "ends"), array_except("ends", "starts"))
    return endpoints.select(*_DOC_KEYS, sort_array(boundaries).alias("toggles"))


def _extract_passages(candidate_texts: DataFrame, min_bytes: int) -> DataFrame:
    """Extract the ``bytes`` covered by each range of candidate windows, with their ``start`` offset in the text."""
    spans = candidate_texts.select(
        *_DOC_KEYS,
        "bytes",
        inline(_boundaries_to_ranges(col("toggles"), min_bytes - 1)),
    )
    return spans.select(
        *_DOC_KEYS, "start", _slice_bytes(col("start"), col("end")).alias("bytes")
    )


def _rebalance_segments(
    passages: DataFrame,
    min_bytes: int,
    hashes_per_window: int,
    shard_bytes: int,
    workspace: Workspace,
) -> DataFrame:
    """Return the earliest copy of each distinct segment, recursively splitting hot anchors that would overflow a shard.

    Each level computes anchors from longer substrings. In the base case an anchor covers a whole window, so all of its
    segments are identical.
    """
    segments = workspace.stage(
        _deduplicate_segments(passages, min_bytes, hashes_per_window)
    )
    anchor_sizes = segments.groupBy("anchor").agg(F.sum(length("bytes")).alias("load"))
    hot_anchors = workspace.stage(
        anchor_sizes.filter(col("load") > shard_bytes).select("anchor")
    )
    if hashes_per_window == 1 or not (n_hot_anchors := hot_anchors.count()):
        return segments
    skewed, balanced = (
        segments.join(with_join_hint(hot_anchors, n_hot_anchors), "anchor", how)
        for how in ("left_semi", "left_anti")
    )
    rebalanced = _rebalance_segments(
        skewed.drop("anchor"),
        min_bytes,
        max(1, hashes_per_window // 4),
        shard_bytes,
        workspace,
    )
    return balanced.unionByName(rebalanced)


def _deduplicate_segments(
    passages: DataFrame, min_bytes: int, hashes_per_window: int
) -> DataFrame:
    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _CHUNK_BYTES, "bytes"):
            row_indices, starts, window_counts, anchors, _ = find_anchor_runs(
                chunk, min_bytes, hashes_per_window
            )
            data, offsets = flatten_strings(chunk["bytes"])
            lengths = window_counts + min_bytes - 1
            segment_bytes = to_binary_array(
                data.take(concat_ranges(offsets[row_indices] + starts, lengths)),
                lengths_to_offsets(lengths),
            )
            starts += chunk["start"].to_numpy()[row_indices]
            columns = [
                *chunk.select(_DOC_KEYS).take(row_indices).columns,
                starts,
                anchors,
                segment_bytes,
            ]
            yield pa.record_batch(columns, [*_DOC_KEYS, "start", "anchor", "bytes"])

    segments = repartition_small_input(passages).mapInArrow(
        split_into_segments, f"{_LOCATION_SCHEMA}, anchor bigint, bytes binary"
    )
    earliest = segments.groupBy("anchor", "bytes").agg(
        F.min(struct(*_DOC_KEYS, "start")).alias("place")
    )
    return earliest.select("anchor", "bytes", "place.*")


def _with_shard_key(segments: DataFrame, shard_bytes: int) -> DataFrame:
    """Add the shard key ``home``: a hash of the text range where the anchor first occurs, or the anchor if it is hot.

    This colocates most adjacent segments in one shard, so their overlapping bytes are sorted only once.
    """
    anchor_window = Window.partitionBy("anchor")
    first_range = F.min(
        struct(*_DOC_KEYS, floor(col("start") / _LOCALITY_RANGE_BYTES))
    ).over(anchor_window)
    is_hot = count("*").over(anchor_window) * _LOCALITY_RANGE_BYTES > shard_bytes / 16
    return segments.withColumn(
        "home", when(is_hot, col("anchor")).otherwise(xxhash64(first_range))
    )


def _find_first_occurrences(
    shards: DataFrame, min_bytes: int, spill_space: SpillSpace
) -> DataFrame:
    """Return the range boundaries of each distinct window's first occurrence, using one suffix array per partition."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard(_DOC_KEYS, min_bytes, spill_space)
        for batch in batches:
            shard.add(batch)
        yield from shard.original_toggles()

    return shards.mapInArrow(
        search_partition, "doc_key bigint, checksum bigint, offset bigint"
    )
