import itertools
import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabrisk.llm import packing
from tabrisk.llm.cutting_stock import plan_patterns, solve_relaxation
from tabrisk.llm.tokens import TokenEncoder, default_tokenizer_file
from tabrisk.runtime import create_small_df
from tests.checks import collect_tuples
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

WHITESPACE = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "\x85",
]
FRAGMENTS = [*WHITESPACE, "'s", "'", "it", "é", "日", "7", ".", ",", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder_and_tokenizer(request):
    path = Path(os.environ["TOKENIZER_DIR"], request.param)
    return TokenEncoder(path.read_text("utf-8")), Tokenizer.from_file(str(path))


@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoding_by_distinct_words_matches_reference_tokenizer(
    encoder_and_tokenizer, texts
):
    encoder, tokenizer = encoder_and_tokenizer
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ] == expected


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 40), st.integers(1, 6) | st.integers(1, 10**10), min_size=1
    )
)
def test_patterns_cover_histogram_exactly_and_approach_lower_bound(histogram):
    plan = plan_patterns(histogram, 40)
    planned_counts = Counter()
    for pattern, uses in plan.items():
        assert sum(pattern) <= 40
        for length in pattern:
            planned_counts[length] += uses
    assert planned_counts == histogram
    lower_bound = solve_relaxation(
        *np.array(sorted(histogram.items(), reverse=True)).T, 40
    ).lower_bound
    assert (
        lower_bound * (1 - 1e-9) - 0.01 <= sum(plan.values()) <= 1.002 * lower_bound + 3
    )


def test_column_generation_solves_the_worst_case_of_greedy_packing():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        round(
            solve_relaxation(
                *np.array(list(histogram.items())).T, 100, max_rounds=0
            ).uses.sum()
        )
        == 1100
    )
    assert plan_patterns(histogram, 100) == {(51, 26, 23): 600, (27, 27, 23, 23): 300}


def test_packed_sequences_round_trip_every_document(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_RANKING", 7)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 30_000),
        *[generate_text(1, 9)] * 100,
        *(generate_text(seed, seed % 50) for seed in range(200)),
    ]
    packed = packing.pack(
        packing.tokenize_and_split(
            with_conflicting_columns(make_documents(spark, texts)), max_tokens=64
        ),
        64,
    )
    sequences = {
        row.sequence_id: row
        for row in packing.build_training_sequences(packed, 64, pad_id=7).collect()
    }
    restored_ids = defaultdict(list)
    sequence_lengths = Counter()
    for piece in packed.orderBy("start").collect():
        assert piece.start == len(restored_ids[piece.doc_id])
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        restored_ids[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    assert restored_ids == {
        i: [*tokenizer.encode(text or "").ids, 0] for i, text in enumerate(texts)
    }

    for piece in packed.orderBy("offset").collect():
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    histogram = np.array(
        packed.groupBy("length").count().orderBy("length", ascending=False).collect()
    )
    assert (
        sorted(sequences) == list(range(len(sequence_lengths)))
        and len(sequence_lengths) < solve_relaxation(*histogram.T, 64).lower_bound + 2
    )
    for row in sequences.values():
        padding = [] if row.n_tokens.bit_count() == 1 else [7] * (64 - row.n_tokens)
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == padding


def test_handles_duplicate_rows_and_nulls_regardless_of_partitioning(spark):
    pieces = create_small_df(
        spark,
        [(1, 2), (1, 2), (None, 2), (2, 2), (3, None), (4, 0)],
        "doc_id long, length long",
    )
    expected = [
        (1, 2, 0, 2),
        (1, 2, 1, 0),
        (2, 2, 1, 2),
        (3, None, None, None),
        (4, 0, None, None),
        (None, 2, 0, 0),
    ]
    assert (
        collect_tuples(packing.pack(pieces, 4))
        == collect_tuples(packing.pack(pieces.repartition(5), 4))
        == expected
    )
    assert_columns_preserved(
        packing.pack(with_conflicting_columns(pieces), 4), ["length", "offset"]
    )


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert (
        packing.pack(packing.tokenize_and_split(make_documents(spark, []))).collect()
        == []
    )
    with pytest.raises(ValueError, match="between 1 and 4 tokens"):
        packing.pack(create_small_df(spark, [(5,)], "length long"), 4)
