import pytest

import corpus_pipeline
from tabrisk.runtime import create_small_df, staged
from tests.llm.rows import (
    assert_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def outputs(spark):
    texts = [generate_text(seed, 200) for seed in range(40)]
    # The email address is fictional.
    texts += [
        texts[0],
        texts[1] + " more",
        generate_text(50, 200) + " ann@example.org",
        None,
        "",
        "1234",
        "日本語のテキスト" * 3,
    ]
    sources = [None, "b", "b"] * len(texts)
    rows = [
        (i, text, "en" if i < 42 else None, sources[i], len(text or ""))
        for i, text in enumerate(texts)
    ]
    rows += [rows[2], (None, generate_text(60, 20_000), None, "b", None)]
    docs = with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    results = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = staged(stage(spark, docs, ""))
    return results


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_all_stages_except_last_preserve_schema(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert outputs[name].dtypes == outputs["input"].dtypes
        assert_columns_preserved(outputs[name], [])


def test_filters_drop_only_expected_documents(outputs):
    assert ids(outputs["input"]) - ids(outputs["language_id"]) == {43, 44, 45, 46}
    assert (
        outputs["language_id"].filter("lang <=> 'en'").count()
        == outputs["language_id"].count()
    )
    assert ids(outputs["language_id"]) - ids(outputs["near_duplicates"]) == {40, 41}
    assert outputs["near_duplicates"].count() == len(ids(outputs["near_duplicates"]))


def test_redaction_changes_only_documents_with_pii(outputs):
    (changed,) = (
        outputs["personal_data"].exceptAll(outputs["near_duplicates"]).collect()
    )
    assert changed.text == generate_text(
        50, 200
    ) + " [EMAIL]" and changed.n_chars == len(changed.text)


def test_every_copy_in_the_mix_is_packed(outputs):
    copies = dict(outputs["source_mix"].groupBy("doc_id").count().collect())
    assert max(copies.values()) == 3
    assert (
        dict(outputs["packing"].filter("start = 0").groupBy("doc_id").count().collect())
        == copies
    )


def test_handles_empty_corpus(spark, tmp_path):
    create_small_df(spark, [], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
