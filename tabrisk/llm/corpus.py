"""Corpus table reader and helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, make_valid_utf8

from tabrisk.sources import files

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SMALL_INPUT_BYTES_PER_CORE = 4 << 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``embeddings`` or ``labels`` from ``<folder>/<name>.parquet``."""
    path = f"{folder}/{name}.parquet"
    files.require_exists(spark, path, f"table {name}")
    return spark.read.parquet(path)


def text_or_empty() -> Column:
    """Return the ``text`` column, with null as an empty string and invalid UTF-8 as replacement characters."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def is_held_out() -> Column:
    """Flag the third of the documents that is held out from all training for model evaluation."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores, since Spark would read a few megabytes in a single task."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return (
        df.repartition(n_cores)
        if estimated_bytes < n_cores * _SMALL_INPUT_BYTES_PER_CORE
        else df
    )
