"""Small synthetic corpora and brute-force reference helpers for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tabrisk.runtime import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "12345 !!!",
    "naïve 日本語 😀 \x00 text",
    "\N{BOM}marked",
]

# Column names that the operators use in their intermediate or output DataFrames.
CONFLICTING_COLUMNS = (
    "a b node bucket budget digest doc size copies share spans clean_text wide kept removed bytes start length rank "
    "offset group stratum lang_pred lang_score toxicity terms block tree score piece salt checksum"
).split() + ["odd.name"]


def generate_text(
    seed: int,
    n_words: int,
    syllables: str = "th er on an re he in ed nd ha at en es or",
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential ids starting at 0."""
    return create_small_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def assert_columns_preserved(df: DataFrame, overwritten_cols: Iterable[str]) -> None:
    assert len(set(df.columns)) == len(df.columns)
    row = df.first()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "mine"} == set(
        overwritten_cols
    )


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict:
    return {row[id_col]: row for row in df.collect()}


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to its connected component, using minimum-label propagation until convergence."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
