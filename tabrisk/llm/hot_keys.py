"""Joins for skewed data, where one key, such as a source or a duplicate group, may hold a large share of the rows.

Adaptive query execution splits a skewed join only in some plans, and only if it is enabled for the session. These
joins salt hot keys explicitly, using row counts that their callers have already aggregated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tabrisk import runtime

ROWS_PER_SALT = 10_000

# Any key outside the 10,000 most frequent holds less than 0.01% of all rows.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 100_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    n_lookup: int,
    key_counts: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join a narrow ``lookup_df`` of ``n_lookup`` rows, broadcasting it if small and using ``salted_join`` if not."""
    if n_lookup <= runtime.MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup_df), key_counts.columns[:-1], how)
    return salted_join(df, lookup_df, key_counts, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key_counts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` with ``lookup_df``, salting each hot key to spread it across tasks.

    ``key_counts`` has the join key columns followed by each key's row count in ``df``. The counts affect only the
    partitioning. A hot key's rows are salted by their source partition id, which is stable across task retries, and
    its rows in ``lookup_df`` are replicated for every salt.
    """
    if how not in ("inner", "left"):
        raise ValueError("Only inner and left joins can be salted.")
    *join_keys, count_col = key_counts.columns
    hot_keys_df = key_counts.filter(col(count_col) > ROWS_PER_SALT).select(
        xxhash64(*join_keys), count_col
    )
    hot_counts = dict(
        hot_keys_df.orderBy(desc(count_col)).limit(_MAX_HOT_KEYS).collect()
    )
    if not hot_counts:
        return df.join(lookup_df, join_keys, how)
    salt_counts = [
        (key_hash, min(math.ceil(n / ROWS_PER_SALT), _MAX_SALTS))
        for key_hash, n in hot_counts.items()
    ]
    salts_df = broadcast(
        runtime.create_small_df(
            df.sparkSession, salt_counts, "hot_hash long, hot_salts int"
        )
    )
    df, lookup_df = (
        side.join(salts_df, xxhash64(*join_keys) == col("hot_hash"), "left")
        for side in (df, lookup_df)
    )
    n_salts = coalesce("hot_salts", lit(1))
    df = df.withColumn("hot_salt", spark_partition_id() % n_salts).drop(
        *salts_df.columns
    )
    lookup_df = lookup_df.withColumn(
        "hot_salt", explode(sequence(lit(0), n_salts - 1))
    ).drop(*salts_df.columns)
    return df.join(lookup_df, [*join_keys, "hot_salt"], how).drop("hot_salt")
