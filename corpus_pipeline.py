"""Turn raw documents into packed training sequences in five stages.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage. All but the
last preserve the ``documents`` schema. ``python corpus_pipeline.py TABLES OUTPUT`` runs them and writes the result.
"""

from __future__ import annotations

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, struct, when

from tabrisk import get_session
from tabrisk.llm import language, minhash, mixing, packing, pii
from tabrisk.llm.corpus import read_corpus_table
from tabrisk.llm.queries import SOURCE_WEIGHTS
from tabrisk.runtime import Workspace

# About three standard deviations of the cosine similarity between unrelated language profiles.
MIN_LANGUAGE_SCORE = 0.07


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or match no corpus language, and fill in missing ``lang`` values."""
    scored_df = language.identify_languages(
        _wrap_docs(docs), language.fit_language_profiles(docs)
    )
    known_df = scored_df.filter(
        (col("lang_pred") != language.UNDETERMINED)
        & (col("lang_score") >= MIN_LANGUAGE_SCORE)
    )
    return _unwrap_docs(known_df, lang=coalesce("doc.lang", "lang_pred"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (similarity threshold 0.8 on five-word shingles)."""
    return minhash.MinHash(shingle_words=5, threshold=0.8).deduplicate(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII by replacing identifiers, and terms that could reveal them, with placeholders."""
    n_chars = when(size("spans") > 0, length("clean_text")).otherwise(
        col("doc.n_chars")
    )
    return _unwrap_docs(
        pii.sanitise(_wrap_docs(docs)), text=col("clean_text"), n_chars=n_chars
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample sources above their target word count and upsample those below it, by up to three times."""
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    return _unwrap_docs(
        mixing.explode_copies(mixing.mix_sources(_wrap_docs(docs), plan))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1,024-token sequence."""
    return packing.pack(packing.tokenize_and_split(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", hide_personal_data),
    ("source_mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``. Each reads what the one before it wrote as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Workspace(spark, "corpus") as workspace:
        for _, stage in STAGES[:-1]:
            docs = workspace.stage(stage(spark, docs, sf_dir))
        return workspace.keep(STAGES[-1][1](spark, docs, sf_dir))


def _wrap_docs(docs: DataFrame) -> DataFrame:
    """Select the operators' input columns, plus the full row as a ``doc`` struct so new columns cannot overwrite it."""
    return docs.select(struct("*").alias("doc"), "doc_id", "text", "source")


def _unwrap_docs(df: DataFrame, **updates: Column) -> DataFrame:
    doc = col("doc")
    for name, value in updates.items():
        doc = doc.withField(name, value)
    return df.select(doc.alias("doc")).select("doc.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the padded sequences")
    arguments = parser.parse_args()
    packing.build_training_sequences(
        run(get_session(), arguments.tables)
    ).write.parquet(arguments.output)
