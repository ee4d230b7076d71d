from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tabrisk.llm import mixing
from tabrisk.runtime import session_settings, create_small_df
from tests.checks import collect_tuples
from tests.llm.rows import assert_columns_preserved, with_conflicting_columns

SCHEMA = "doc_id long, text string, source string"


def corpus(spark):
    sources = ["hot"] * 600 + ["B"] * 3 + ["é"] * 200 + [None] * 100 + ["a"] * 40
    rows = [(i, "w\t" * (1 + i % 37), source) for i, source in enumerate(sources)]
    return create_small_df(
        spark,
        [*rows, (2000, None, "a"), (2001, " \n", "blank"), (2002, "w " * 5_000, "hot")],
        SCHEMA,
    )


def reference_budget_allocation(sizes, weights, budget):
    capped = set()
    while True:
        budget_per_weight = (budget - sum(3 * sizes[s] for s in capped)) / (
            sum(weights[s] for s in sizes.keys() - capped) or 1
        )
        if not (
            over_cap := {
                s
                for s in sizes.keys() - capped
                if budget_per_weight * weights[s] > 3 * sizes[s]
            }
        ):
            return {
                s: 3 * sizes[s] if s in capped else budget_per_weight * weights[s]
                for s in sizes
            }
        capped |= over_cap


def plan_and_mix(docs, **options):
    return mixing.mix_sources(
        docs, mixing.plan_mix(docs, mixing.cyclic_weights(docs, [5, 2, 1]), **options)
    )


@pytest.mark.parametrize("bits", [10, 3])
def test_mix_matches_sampling_in_hash_order(spark, monkeypatch, bits):
    monkeypatch.setattr(mixing, "BITS_PER_LEVEL", bits)
    weights = {"B": 5, "a": 2, "blank": 1, "hot": 5, "é": 2, None: 1}
    rows = (
        plan_and_mix(corpus(spark), shares=[0.2, 1, 4])
        .orderBy(mixing._sample_hash(lit(0)))
        .collect()
    )
    groups = defaultdict(list)
    copies = defaultdict(dict)
    for row in rows:
        groups[row.share, row.source].append(row)
        copies[row.doc_id][row.share] = row.copies
        assert row.size == len((row.text or "").split())
    sizes = {source: sum(row.size for row in groups[1, source]) for source in weights}
    for (share, source), group_rows in groups.items():
        target = reference_budget_allocation(
            sizes, weights, share * sum(sizes.values())
        )[source]
        assert (group_rows[0].source_size, group_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        expected, remaining = Counter(), round(target)
        for row in [row for row in group_rows if row.size] * 3:
            if 2 * remaining < row.size:
                break
            expected[row.doc_id] += 1
            remaining -= row.size
        assert {row.doc_id: row.copies for row in group_rows if row.copies} == expected
    assert all(
        by_share[0.2] <= by_share[1] <= by_share[4] <= 3 for by_share in copies.values()
    )


def test_mix_is_partition_independent_and_explodes_to_one_row_per_copy(spark):
    result = plan_and_mix(corpus(spark))
    assert collect_tuples(result) == collect_tuples(
        plan_and_mix(corpus(spark).repartition(7))
    )
    assert (
        mixing.explode_copies(result).count() == result.agg(F.sum("copies")).first()[0]
    )


def test_assigns_weights_and_budgets_to_thousands_of_sources_across_partitions(spark):
    sizes = {f"host{i}": 1 + i * i % 97 for i in range(3_000)}
    docs = create_small_df(
        spark,
        [(i, "w " * sizes[source], source) for i, source in enumerate(sizes)],
        SCHEMA,
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        weights = mixing.cyclic_weights(docs, [5, 2, 1])
    expected = {
        source: [5, 2, 1][rank % 3] for rank, source in enumerate(sorted(sizes))
    }
    assert dict(weights.collect()) == expected
    targets = dict(mixing.plan_mix(docs, weights).select("source", "target").collect())
    assert targets == pytest.approx(
        reference_budget_allocation(sizes, expected, sum(sizes.values()))
    )


def test_sources_without_positive_weight_are_not_sampled(spark):
    weights = [("hot", 1.0), ("a", 0.0), ("B", None), ("absent", 9.0)]
    plan = mixing.plan_mix(
        corpus(spark), create_small_df(spark, weights, "source string, weight double")
    )
    assert collect_tuples(
        mixing.mix_sources(corpus(spark), plan)
        .filter("copies > 0")
        .select("source")
        .distinct()
    ) == [("hot",)]


def test_handles_null_ids_duplicate_rows_and_extra_columns(spark):
    rows = [
        (None, "a b", "s"),
        (1, "a b", "s"),
        (1, "a b", "s"),
        (2, "w " * 200_000, "t"),
    ]
    result = plan_and_mix(
        with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    )
    assert collect_tuples(result.select("doc_id", "size", "copies")) == [
        (1, 2, 3),
        (1, 2, 3),
        (2, 200_000, 1),
        (None, 2, 3),
    ]
    assert_columns_preserved(result, ["size", "copies", "share"])


def test_handles_empty_input(spark):
    assert plan_and_mix(create_small_df(spark, [], SCHEMA)).collect() == []
