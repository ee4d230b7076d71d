"""Predefined corpus queries. Each applies one operator to a full table with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tabrisk.llm import (
    embedding_dedup,
    language,
    licenses,
    minhash,
    mixing,
    packing,
    pii,
    repeats,
    top_k,
    toxicity,
)
from tabrisk.llm.corpus import is_held_out, read_corpus_table
from tabrisk.llm.vectors import is_finite

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.7


def license_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's canonical digest, the licence its full text matches, and all licences it declares."""
    scanned = licenses.scan_licenses(read_corpus_table(spark, tables, "documents"))
    return scanned.withColumn("licenses", array_join("licenses", ","))


def top_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 5 other embeddings by inner product for every 50th embedding, quantised in steps of 1/256."""
    finite_embeddings = read_corpus_table(spark, tables, "embeddings").filter(
        is_finite("embedding")
    )
    vectors = finite_embeddings.withColumn(
        "embedding", transform("embedding", lambda x: floor(256 * x.cast("double")))
    )
    return top_k.top_inner_products(
        vectors.filter(col("vec_id") % 50 == 0), vectors, k=5
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return the word count sampled from each document, with cyclic source weights 5, 2, 1 and at most 3 epochs."""
    docs = read_corpus_table(spark, tables, "documents")
    mixed = mixing.mix_sources(
        docs, mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document piece's position in the packed 1,024-token sequences, with a checksum of its token ids."""
    pieces = packing.tokenize_and_split(read_corpus_table(spark, tables, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def embedding_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each embedding's edge count and connected component within its label, at cosine similarity >= 0.93."""
    return embedding_dedup.embedding_components(
        read_corpus_table(spark, tables, "embeddings"), 0.93, within="label"
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove duplicate 100-byte substrings and return per-document removal counts and a digest of the remaining text."""
    deduplicated = repeats.remove_repeats(
        read_corpus_table(spark, tables, "documents"), min_bytes=100
    )
    n_bytes = coalesce(octet_length("text"), lit(0))
    return deduplicated.select(
        "doc_id",
        n_bytes.cast("long").alias("n_bytes"),
        (n_bytes - length("kept")).cast("long").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.8 on word bigrams."""
    return minhash.MinHash(shingle_words=2).components(
        read_corpus_table(spark, tables, "documents")
    )


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on the labels outside the holdout set."""
    docs = read_corpus_table(spark, tables, "documents")
    model = toxicity.FactorizationMachine().fit(
        docs, read_corpus_table(spark, tables, "labels").filter(~is_held_out())
    )
    score = col("toxicity")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        score.alias("score"),
        (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's PII counts, a digest of its identifier spans, and all spans including risky terms."""
    sanitised = pii.sanitise(read_corpus_table(spark, tables, "documents"))
    kinds = [identifier.kind for identifier in pii.IDENTIFIERS]

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(span_kinds: list[str]) -> Column:
        spans = concat(*map(filter_spans, span_kinds))
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return sanitised.select(
        "doc_id",
        *[size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(kinds), 256).alias("base_sha256"),
        format_spans([*kinds, pii.TERM_KIND]).alias("spans"),
        size(filter_spans(pii.TERM_KIND)).cast("long").alias("n_term"),
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language with profiles fitted on the documents outside the holdout set."""
    docs = read_corpus_table(spark, tables, "documents")
    predictions = language.identify_languages(
        docs, language.fit_language_profiles(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )
