"""Pack documents into training sequences with minimal padding and no unnecessary splits.

A document is split only if it is longer than a sequence. Spark builds a histogram of piece lengths (at most one row
per length), and the cutting-stock solver turns it into packing patterns. Pieces are then ranked within each length,
and a piece's rank alone determines its pattern, sequence and offset.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tabrisk.llm.batches import (
    to_binary_array,
    chunks,
    lengths_to_offsets,
    concat_ranges,
)
from tabrisk.llm.corpus import repartition_small_input, text_or_empty
from tabrisk.llm.cutting_stock import plan_patterns
from tabrisk.llm.tokens import default_tokenizer_file, load_encoder
from tabrisk.runtime import (
    Workspace,
    with_join_hint,
    distribute_package,
    create_small_df,
)

SEQUENCE_TOKENS = 1024
PIECES_PER_RANKING = 1_000

# Each distinct word is encoded once per chunk. Intermediate arrays are many times larger than the input text,
# so they are allocated per slice.
_CHUNK_BYTES = 16 << 20
_SLICE_BYTES = 1 << 19


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the token ids into pieces of at most ``max_tokens``.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in tokens, the document's total ``doc_tokens``, and
    ``ids`` as little-endian unsigned 32-bit integers. A null or empty text yields only ``end_id``. Every row is treated
    as a document, including duplicate rows and rows with a null id. Other columns are ignored.
    """
    distribute_package(docs.sparkSession)
    tokenizer_definition = Path(tokenizer_file or default_tokenizer_file()).read_text(
        "utf-8"
    )
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_definition)

    def split_into_pieces(
        doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        token_counts = np.diff(offsets) + 1
        n_pieces = -(-token_counts // max_tokens)
        row_indices = np.repeat(np.arange(len(token_counts)), n_pieces)
        starts = max_tokens * concat_ranges(np.zeros_like(token_counts), n_pieces)
        lengths = np.minimum(token_counts[row_indices] - starts, max_tokens)
        id_bytes = to_binary_array(
            np.insert(token_ids, offsets[1:], end_id).astype("<u4", copy=False),
            lengths_to_offsets(lengths),
        )
        columns = [
            doc_ids.take(row_indices),
            starts,
            lengths,
            token_counts[row_indices],
            id_bytes,
        ]
        return pa.record_batch(
            columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _CHUNK_BYTES, "text"):
            slices = list(chunks([chunk], _SLICE_BYTES, "text"))
            encoded = load_encoder(tokenizer_broadcast.value).encode_slices(
                [batch["text"] for batch in slices]
            )
            for batch, (token_ids, offsets) in zip(slices, encoded, strict=True):
                yield split_into_pieces(batch["doc_id"], token_ids, offsets)

    texts = repartition_small_input(docs).select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, based on its ``length``.

    Sequences are filled contiguously from offset 0. Pieces of equal length are ranked by their other columns, so the
    result is independent of partitioning; duplicate rows get distinct positions. Both new columns are null for pieces
    with a null or zero length. Other columns pass through, and existing ``sequence_id`` and ``offset`` columns are
    overwritten. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    with Workspace(spark, "pieces") as workspace:
        pieces = workspace.keep(pieces.drop("sequence_id", "offset"))
    length_counts = (
        pieces.filter("length != 0").groupBy("length").count().limit(max_tokens + 1)
    )
    histogram = dict(length_counts.collect())
    slots = _plan_slots(plan_patterns(histogram, max_tokens))
    schema = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"
    slots_df = with_join_hint(create_small_df(spark, slots, schema), len(slots))

    ranked = _rank_within_length(pieces, histogram, max_tokens)
    join_condition = (ranked["length"] == slots_df["length"]) & expr(
        "rank >= first_rank AND rank < end_rank"
    )
    return ranked.join(slots_df, join_condition, "left").select(
        "piece.*",
        expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * piece.length").alias(
            "offset"
        ),
    )


def build_training_sequences(
    packed: DataFrame, max_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence, with ``ids``, ``n_tokens`` and ``offsets``.

    ``offsets`` holds the start of each piece, for building attention masks. A sequence is padded to ``max_tokens``
    unless its length is a power of two, in which case it can be batched without padding.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences = (
        packed.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(sorted_pieces, F.sum("length").alias("n_tokens"))
    )
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(max_tokens)
        .cast("int")
    )
    padded_ids = rpad(token_ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        col("parts.offset").alias("offsets"),
    )


def _plan_slots(pattern_counts: dict[tuple[int, ...], int]) -> list[tuple[int, ...]]:
    """Return one slot per pattern and piece length, mapping a range of ranks to sequences and offsets."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in sorted(pattern_counts.items(), reverse=True):
        offset = 0
        for length, group in itertools.groupby(pattern):
            per_sequence = len(list(group))
            end_rank = next_rank[length] + n_sequences * per_sequence
            slots.append(
                (
                    length,
                    next_rank[length],
                    end_rank,
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length], offset = end_rank, offset + length * per_sequence
        first_sequence += n_sequences
    return slots


def _rank_within_length(
    pieces: DataFrame, histogram: dict[int, int], max_tokens: int
) -> DataFrame:
    """Return each ``piece`` with its zero-based ``rank`` among pieces of the same ``length``.

    Skewed lengths, such as ``max_tokens``, are salted into buckets of bounded size. Each bucket is ranked
    independently and offset by the cumulative row count of the preceding buckets.
    """
    n_salts = [
        math.ceil(histogram.get(length, 1) / PIECES_PER_RANKING)
        for length in range(max_tokens + 1)
    ]
    salt = pmod(
        xxhash64("piece"), get(lit(np.array(n_salts)), col("length").cast("int"))
    )
    rows = pieces.select(
        struct("*").alias("piece"), coalesce("length", lit(0)).alias("length")
    )
    rows = rows.withColumn("salt", salt)
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - col("count")
    bucket_offsets = (
        rows.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("before"))
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "salt").orderBy("piece")) - 1
    )
    return rows.join(
        with_join_hint(bucket_offsets, sum(n_salts)), ["length", "salt"]
    ).withColumn("rank", col("before") + local_rank)
