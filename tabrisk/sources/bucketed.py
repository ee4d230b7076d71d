"""Bucketed storage for a static table, so that joins on the bucket key avoid shuffling it."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame

from tabrisk.sources import files
from tabrisk.sources.results import get_current_version, new_version

ROWS_PER_BUCKET = 4_000_000


def get_or_create_bucketed_table(df: DataFrame, key: str, path: str) -> DataFrame:
    """Return the table at ``path``, bucketed and sorted by ``key``. Only the first call for a path writes ``df``.

    Spark reads bucketing metadata only from its catalog, so the table is temporarily registered under a random name.
    """
    spark = df.sparkSession
    table_name = f"tabrisk_{uuid.uuid4().hex}"
    try:
        if (version := get_current_version(spark, path)) is None:
            n_buckets = max(
                math.ceil(df.count() / ROWS_PER_BUCKET),
                spark.sparkContext.defaultParallelism,
            )
            with new_version(spark, path) as version:
                writer = (
                    df.repartition(n_buckets, key)
                    .write.bucketBy(n_buckets, key)
                    .sortBy(key)
                )
                writer.saveAsTable(
                    table_name,
                    "parquet",
                    path=files.qualify_path(spark, version.folder),
                )
                version.manifest["n_buckets"] = n_buckets
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({df.schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {version.manifest['n_buckets']} BUCKETS LOCATION {{folder}}",
            folder=files.qualify_path(spark, version.folder),
        )
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
