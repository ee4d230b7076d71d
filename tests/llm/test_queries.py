"""Tests for the predefined corpus queries, run on the sample tables with production settings."""

import hashlib
import os
import zlib

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tabrisk.llm import queries, queries_sql
from tabrisk.llm.tokens import default_tokenizer_file
from tabrisk.runtime import Workspace
from tests.checks import assert_matches_sql, auc, collect_pandas
from tests.llm.rows import get_physical_plan
from tests.llm.test_pii import reference_spans
from tests.llm.test_repeats import brute_force_remove_repeats


def table(tables_dir, name):
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


@pytest.fixture(scope="module")
def larger_tables(data_folder):
    return os.path.join(data_folder, "sf0.1")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.top_matches, queries_sql.HIGHEST_INNER_PRODUCTS),
        (queries.embedding_duplicates, queries_sql.COSINE_COMPONENTS),
        (queries.near_duplicates, queries_sql.JACCARD_COMPONENTS),
    ],
    ids=["top_matches", "embedding_duplicates", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, sample_tables, query, statement):
    assert_matches_sql(query(spark, sample_tables), statement, sample_tables)


@pytest.mark.parametrize(
    "query", [queries.license_scan, queries.source_mix, queries.personal_data]
)
def test_plans_avoid_python_udfs_rdds_and_cross_joins(
    spark, sample_tables, monkeypatch, query
):
    plans, original_write = [], Workspace._write
    monkeypatch.setattr(
        Workspace,
        "_write",
        lambda *args: plans.append(get_physical_plan(args[1])) or original_write(*args),
    )
    result = query(spark, sample_tables)
    assert result.count() == len(table(sample_tables, "documents"))
    for plan in [*plans, get_physical_plan(result)]:
        assert not any(
            node in plan
            for node in ("Python", "Arrow", "Pandas", "RDD", "Cartesian", "NestedLoop")
        )


def test_license_scan_detects_notices(spark, sample_tables):
    result = collect_pandas(queries.license_scan(spark, sample_tables)).merge(
        table(sample_tables, "documents")
    )
    assert (result.licenses != "").equals(
        result.text.str.contains("(?m)^(?:.*ed under .*|All rights reserved.)$")
    )


def test_source_mix_meets_targets(spark, sample_tables):
    mix = collect_pandas(queries.source_mix(spark, sample_tables))
    source_stats = mix.groupby("source").agg(
        taken=("taken", "sum"), target=("target", "max"), longest=("size", "max")
    )
    assert source_stats.target.sum() == pytest.approx(mix["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats.longest / 2 + 1
    ).all()


def test_packed_piece_checksums_match_token_ids(spark, sample_tables):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    docs = table(sample_tables, "documents")
    tokens_by_doc = {
        row.doc_id: np.array([*tokenizer.encode(row.text).ids, 0], "<u4")
        for row in docs.itertuples()
    }
    pieces = collect_pandas(queries.packed_pieces(spark, sample_tables))
    for piece in pieces.itertuples():
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(token_ids[piece.start :][: piece.length]),
            len(token_ids),
        )
    assert (
        pieces.length.sum()
        == sum(map(len, tokens_by_doc.values()))
        > 0.98 * 1024 * pieces.sequence_id.nunique()
    )


def test_repeated_passages_match_brute_force(spark, sample_tables):
    texts = table(sample_tables, "documents").sort_values("doc_id").text
    result = collect_pandas(queries.repeated_passages(spark, sample_tables), "doc_id")
    for row, (spans, kept_bytes) in zip(
        result.itertuples(), brute_force_remove_repeats(texts, 100), strict=True
    ):
        assert (row.n_bytes - row.n_removed, row.n_spans) == (
            len(kept_bytes),
            len(spans),
        )
        assert row.kept_sha256 == hashlib.sha256(kept_bytes).hexdigest()


def test_personal_data_matches_reference_regexes(spark, sample_tables):
    result = collect_pandas(queries.personal_data(spark, sample_tables)).merge(
        table(sample_tables, "documents")
    )
    for row in result.itertuples():
        expected_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(row.text)
        )
        assert row.base_sha256 == hashlib.sha256(
            expected_spans.encode()
        ).hexdigest() and row.spans.startswith(expected_spans)
        assert all(
            getattr(row, f"n_{kind}") == expected_spans.count(kind)
            for kind in ("email", "ip", "card", "phone")
        )


def test_toxicity_metrics_on_held_out_set(spark, larger_tables):
    scores = collect_pandas(queries.toxicity_scores(spark, larger_tables)).merge(
        table(larger_tables, "labels")
    )
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out]
    assert auc(held_out.toxic, held_out.score) > 0.95
    assert (
        held_out.predicted[held_out.toxic == 1].mean() > 0.8
        and held_out.predicted[held_out.toxic == 0].mean() < 0.01
    )


def test_language_accuracy_on_held_out_set(spark, larger_tables):
    predictions = collect_pandas(
        queries.document_languages(spark, larger_tables)
    ).merge(table(larger_tables, "documents"))
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.995
