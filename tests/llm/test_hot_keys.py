import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tabrisk import runtime
from tabrisk.llm import hot_keys, mixing, pii
from tabrisk.llm.embedding_dedup import embedding_components
from tabrisk.llm.minhash import MinHash
from tabrisk.runtime import session_settings, create_small_df
from tests.checks import collect_tuples
from tests.llm.rows import make_documents, generate_text


@pytest.fixture(autouse=True)
def salt_everything(monkeypatch):
    monkeypatch.setattr(hot_keys, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_spreads_hot_key_across_partitions_without_aqe(spark, how):
    skewed_df = spark.range(0, 900, 1, 12).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id), 1) AS key"
    )
    lookup_df = spark.range(600).selectExpr("id % 500 AS key", "id AS payload")
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, settings):
        joined_df = hot_keys.salted_join(
            skewed_df, lookup_df, skewed_df.groupBy("key").count(), how
        )
        assert collect_tuples(joined_df) == collect_tuples(
            skewed_df.join(lookup_df, "key", how)
        )
        partition_counts = (
            joined_df.filter("key = 0").groupBy(spark_partition_id()).count().collect()
        )
    assert max(row["count"] for row in partition_counts) <= 600 / 3


def test_salted_join_rejects_join_types_that_duplicate_replicated_rows(spark):
    with pytest.raises(ValueError, match="inner and left"):
        hot_keys.salted_join(
            spark.range(1), spark.range(1), spark.range(1).groupBy("id").count(), "full"
        )


def test_minhash_dedup_with_salted_duplicates_buckets_and_centres(spark):
    text = generate_text(1, 200)
    texts = (
        [text] * 6
        + [f"{text} ending{i}" for i in range(6)]
        + [generate_text(2, 200), None]
    )
    actual = (
        MinHash().components(make_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.component_id for row in actual] == [0] * 12 + [12, 13]


def test_embedding_dedup_with_salted_duplicates_and_filters(spark):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=32)
    points = np.array(
        [centre] * 5 + [centre + rng.normal(0, 0.01, 32) for _ in range(5)] + [-centre]
    )
    vectors = create_small_df(
        spark, enumerate(points.tolist()), "vec_id long, embedding array<double>"
    )
    actual = embedding_components(vectors).orderBy("vec_id").collect()
    assert [(row.n_links, row.component_id) for row in actual] == [(9, 0)] * 10 + [
        (0, 10)
    ]


def test_pii_redaction_with_salted_duplicates(spark):
    # The name and email address are synthetic.
    texts = [
        f"{word} Zorblat z@example.org" for word in ("one", "two", "three")
    ] * 3 + ["one two three", None]
    actual = pii.sanitise(make_documents(spark, texts)).orderBy("doc_id").collect()
    expected = [
        text and text.replace("Zorblat z@example.org", "[REDACTED] [EMAIL]")
        for text in texts
    ]
    assert [row.clean_text for row in actual] == expected


def test_mixing_with_salted_sources(spark):
    rows = [(i, "a b", "hot" if i < 30 else None) for i in range(40)]
    docs = create_small_df(spark, rows, "doc_id long, text string, source string")
    mixed_df = mixing.mix_sources(
        docs, mixing.plan_mix(docs, mixing.cyclic_weights(docs, [1]))
    )
    source_counts = mixed_df.groupBy("source").agg(count("*"), F.sum("copies"))
    assert set(map(tuple, source_counts.collect())) == {("hot", 30, 20), (None, 10, 20)}
