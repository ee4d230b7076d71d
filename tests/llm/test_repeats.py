import itertools
import os
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

from tabrisk.llm import repeats
from tabrisk.llm.induced_sort import iter_sorted_suffixes
from tabrisk.llm.spilling import SpillSpace
from tabrisk.runtime import Workspace, distribute_package, create_small_df
from tests.checks import collect_tuples
from tests.llm.rows import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def brute_force_remove_repeats(texts, width):
    """Yield the maximal removed byte ranges and the remaining bytes for each text."""
    seen = set()
    for content in ((text or "").encode() for text in texts):
        removed_mask = np.zeros(len(content), bool)
        for start in range(len(content) - width + 1):
            if content[start : start + width] in seen:
                removed_mask[start : start + width] = True
            seen.add(content[start : start + width])
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        yield list(zip(boundaries[::2], boundaries[1::2])), bytes(
            itertools.compress(content, ~removed_mask)
        )


REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\x00", b"a", b"ab", b"\xff", b"abaab", b"a" * 20]), max_size=80
).map(b"".join)


@settings(max_examples=120, deadline=None, database=None)
@given(
    text=st.binary(max_size=200) | REPETITIVE_BYTES,
    cap=st.sampled_from([1, 9, 300]),
    memory=st.sampled_from([500, 1 << 20]),
)
def test_suffix_order_and_lcp_match_naive_sort(tmp_path_factory, text, cap, memory):
    spill_space = SpillSpace(str(tmp_path_factory.getbasetemp()), memory)
    blocks = iter_sorted_suffixes(np.frombuffer(text, np.uint8), cap, spill_space)
    actual = [
        pair
        for positions, lcp in blocks
        for pair in zip(positions.tolist(), lcp.tolist())
    ]
    expected_order = sorted(
        range(len(text)), key=lambda start: text[start:], reverse=True
    )
    expected_lcp = [
        min(cap, len(os.path.commonprefix([text[a:], text[b:]])))
        for a, b in itertools.pairwise(expected_order)
    ]
    assert actual == list(zip(expected_order, [0, *expected_lcp]))


def test_sort_spills_to_disk_when_text_exceeds_memory_budget(tmp_path):
    text = generate_text(0, 200_000).encode()
    order, n_sorted = np.zeros(len(text), np.int32), 0
    tracemalloc.start()
    for positions, _ in iter_sorted_suffixes(
        np.frombuffer(text, np.uint8), 100, SpillSpace(str(tmp_path), 1 << 19)
    ):
        order[n_sorted : n_sorted + len(positions)] = positions
        n_sorted += len(positions)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 8 * len(
        text
    ), "the queued tuples alone take twelve bytes for each of the text's"
    assert len(np.unique(order)) == len(text) and not list(tmp_path.iterdir())
    assert all(
        text[a : a + 99] >= text[b : b + 99]
        for a, b in itertools.pairwise(order.tolist())
    )


@pytest.mark.parametrize(
    ("width", "shard_bytes"), [(100, 1 << 20), (100, 3_000), (7, 1 << 20), (1, 1 << 20)]
)
def test_remove_repeats_matches_brute_force(spark, width, shard_bytes):
    rng = random.Random(0)
    passage = generate_text(0, 80) + " é日😀 " + generate_text(1, 40)
    excerpts = [passage[rng.randint(0, 200) : rng.randint(250, 600)] for _ in range(50)]
    excerpts = [
        generate_text(seed, 9) + excerpt + generate_text(seed, 7)
        for seed, excerpt in enumerate(excerpts)
    ]
    boundary_cases = [
        passage[:99],
        "#" + passage[:100],
        passage[300:360],
        passage[360:420],
    ]
    periodic = [
        "a" * 100,
        "b" * 101,
        "xy" * 60,
        "word " * 300,
        "a" * 150,
        generate_text(2, 30) * 2,
    ]
    texts = [
        *excerpts,
        *boundary_cases,
        passage,
        *periodic,
        *EDGE_CASE_TEXTS,
        *[generate_text(3, 50)] * 30,
    ]
    result = collect_by_id(
        repeats.remove_repeats(
            make_documents(spark, texts),
            width,
            shard_bytes=shard_bytes,
            memory_bytes=50_000,
        )
    )
    assert [(result[i].removed, result[i].kept) for i in range(len(texts))] == list(
        brute_force_remove_repeats(texts, width)
    )


def test_shared_boilerplate_does_not_skew_shards(spark):
    distribute_package(spark)
    docs = make_documents(
        spark,
        [
            f"{generate_text(seed, 30)} {generate_text(0, 18)} {generate_text(seed + 500, 30)}"
            for seed in range(1, 200)
        ],
    )
    passages = docs.select(
        *repeats._keyed_bytes_columns(), lit(0).cast("long").alias("start")
    )
    with Workspace(spark, "test") as workspace:
        segments_by_anchor = repeats._rebalance_segments(
            passages, 100, 67, 2_000, workspace
        ).groupBy("anchor")
        assert (
            segments_by_anchor.agg(F.sum(length("bytes")).alias("load"))
            .agg(F.max("load"))
            .first()[0]
            <= 2_000
        )


def test_removes_repeat_at_end_of_long_text(spark):
    long_text = " ".join(map(str, range(150_000)))
    removed = (
        repeats.remove_repeats(
            make_documents(spark, [f"{long_text}#{long_text[:120]}"])
        )
        .first()
        .removed
    )
    assert removed == [(len(long_text) + 1, len(long_text) + 121)]


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    rows = [(None, "abcde"), (1, "abcd"), (1, "abcd"), (1, "wxyz"), (2, "wxyz!")]
    result = repeats.remove_repeats(
        with_conflicting_columns(
            create_small_df(spark, rows, "doc_id long, text string")
        ),
        4,
    )
    assert collect_tuples(result.select("doc_id", "kept")) == [
        (1, b"abcd"),
        (1, b"abcd"),
        (1, b"wxyz"),
        (2, b"!"),
        (None, b"e"),
    ]
    assert_columns_preserved(result, ["removed", "kept"])


def test_handles_empty_input(spark):
    assert repeats.remove_repeats(make_documents(spark, [])).collect() == []
