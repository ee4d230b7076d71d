"""Tests that samples have exact sizes, are uniform, and do not depend on row order or partitioning."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit

from tabrisk.operators import sampling
from tabrisk.queries import preparation
from tests.checks import collect_pandas


def make_binary_label_df(spark, n_negative, n_positive):
    return spark.range(n_negative + n_positive).withColumn(
        "label", (col("id") >= n_negative).cast("int")
    )


@given(st.integers(0, 10**15), st.integers(0, 100))
def test_ceil_fraction_rounds_up_exactly(size, percent):
    assert sampling.ceil_fraction(size, percent / 100) == -(-size * percent // 100)


def test_balanced_split_has_exact_sizes_and_is_uniform(spark):
    pdf = collect_pandas(
        sampling.stratified_split(
            make_binary_label_df(spark, 35_097, 33_960), ["id"], balance=True
        )
    )
    for label, n_unused in ((0, 1137), (1, 0)):
        class_pdf = pdf[pdf.label == label]
        assert [
            (class_pdf.split == split).sum() for split in ("train", "test", "unused")
        ] == [23_772, 10_188, n_unused]
        assert class_pdf.in_subsample.sum() == 2378
    assert (pdf[pdf.in_subsample].split == "train").all()
    for group_key in (pdf.id % 10, pdf.id * 10 // len(pdf)):
        assert (
            np.abs(
                pdf.groupby(group_key).in_subsample.mean() - pdf.in_subsample.mean()
            ).max()
            < 0.012
        )


def test_sampling_depends_on_seed_but_not_on_order_or_partitioning(spark):
    df = make_binary_label_df(spark, 300, 200)

    def get_sample_mask(input_df, seed):
        return collect_pandas(
            sampling.balance_classes(input_df, ["id"], seed), "id"
        ).kept.tolist()

    assert (
        get_sample_mask(df, 1)
        == get_sample_mask(df.orderBy(desc("id")).repartition(7), 1)
        != get_sample_mask(df, 2)
    )


def test_selects_lowest_random_keys_when_cutoff_candidates_exceed_collect_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(sampling, "MAX_LISTED", 2)
    df = make_binary_label_df(spark, 30_000, 10_000)
    quotas = [{0: 1, 1: 9999}, {0: 12_345, 1: 0}]
    predicates = sampling.RandomSampler(df, ["id"], 5, "test").draws(quotas)
    flag_cols = [
        predicate.alias(f"draw_{index}") for index, predicate in enumerate(predicates)
    ]
    pdf = collect_pandas(
        df.select(
            "label", sampling.ticket(["id"], 5, "test").alias("ticket"), *flag_cols
        ),
        "ticket",
    )
    rank_in_class = pdf.groupby("label").cumcount()
    for index, quota in enumerate(quotas):
        assert (pdf[f"draw_{index}"] == (rank_in_class < pdf.label.map(quota))).all()


def test_random_key_ties_are_broken_by_id(spark, monkeypatch):
    monkeypatch.setattr(sampling, "ticket", lambda *_: col("id") % 3)
    df = make_binary_label_df(spark, 40, 0).withColumn("part", col("id") % 2)
    assert sampling.sample_n(df, ["part", "id"], 17).count() == 17


def test_duplicate_ids_raise_instead_of_being_collected(spark, monkeypatch):
    monkeypatch.setattr(sampling, "MAX_LISTED", 10)
    with pytest.raises(ValueError, match="unique"):
        sampling.sample_n(spark.range(50).select(lit(1).alias("id")), ["id"], 5)


@pytest.mark.parametrize(("n_no", "n_yes", "kept"), [(0, 0, 0), (5, 0, 5), (1, 9, 2)])
def test_balance_classes_edge_cases(spark, n_no, n_yes, kept):
    assert (
        sampling.balance_classes(make_binary_label_df(spark, n_no, n_yes), ["id"])
        .where("kept")
        .count()
        == kept
    )


@pytest.mark.parametrize(("size", "drawn"), [(0, 0), (30, 30), (5000, 100)])
def test_sample_is_numbered_without_gaps(spark, size, drawn):
    sample = collect_pandas(
        sampling.sample_n(spark.range(size), ["id"], 100), "draw_no"
    )
    assert sample.draw_no.tolist() == list(range(1, drawn + 1))
    assert sample.id.is_unique and (sample.n_eligible == size).all()


def test_sampling_queries_are_consistent(spark, awkward_tables):
    split = collect_pandas(preparation.stratified_split(spark, awkward_tables))
    subsample = collect_pandas(preparation.stratified_subsample(spark, awkward_tables))
    holdout = collect_pandas(preparation.holdout_complement(spark, awkward_tables))
    balanced = collect_pandas(preparation.balance_classes(spark, awkward_tables))
    assert sorted(subsample.response_id) == sorted(
        split[split.in_subsample].response_id
    )
    assert sorted(holdout.response_id) == sorted(
        split[split.split == "test"].response_id
    )
    assert (
        split.n_train == (split.split == "train").groupby(split.label).transform("sum")
    ).all()
    assert (
        balanced.class_size == balanced.groupby("label").kept.transform("size")
    ).all()
    assert (
        set(balanced.groupby("label").kept.sum())
        == set(balanced.m)
        == {balanced.class_size.min()}
    )
    assert np.isfinite(
        collect_pandas(preparation.sample_n(spark, awkward_tables))[["bmi", "genhlth"]]
    ).all(axis=None)
