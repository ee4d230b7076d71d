"""Physical plan checks that keep queries cheap on large tables: few shuffles, column pruning and no cross joins."""

import re

import pytest

from tabrisk.queries import evaluation, preparation, profiling


@pytest.mark.parametrize(
    ("query", "shuffles", "widest_scan"),
    [
        (preparation.stratified_split, 0, 2),
        (preparation.balance_classes, 0, 2),
        (preparation.zscore, 0, 8),
        (preparation.equal_width_bins, 0, 4),
        (preparation.dedup_rows, 1, 23),
        (profiling.class_balance, 1, 1),
        (profiling.rate_by_age_bin, 1, 2),
        (profiling.binary_prevalence, 1, 8),
        (profiling.approx_quartiles, 1, 9),
        (evaluation.classification_metrics, 2, 4),
        (evaluation.roc_curve, 1, 5),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_plan_has_expected_shuffles_and_column_pruning(
    spark, sample_tables, capsys, query, shuffles, widest_scan
):
    query(spark, sample_tables).explain("formatted")
    plan = capsys.readouterr().out
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert (
        max(
            schema.count(":")
            for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        )
        == widest_scan
    )
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", plan)
