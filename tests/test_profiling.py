"""Tests for the profiling operators, using small examples and NumPy reference implementations."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from tabrisk.operators import cleaning, quality
from tabrisk.operators.scaling import Scaling
from tabrisk.queries import profiling
from tabrisk.queries.inputs_sql import FINITE_ANSWERS, LABELLED
from tabrisk.roles import Roles
from tabrisk.runtime import create_small_df
from tests.checks import collect_pandas, run_sql


def make_single_feature_df(spark, values):
    return create_small_df(
        spark, [(0, value) for value in values], "label int, x double"
    )


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1, 2, 3, None, math.nan], [-1, 0, 1, None, None]),
        ([0.1] * 21, [None] * 21),
        ([5], [None]),
    ],
)
def test_z_scores(spark, values, expected):
    df = make_single_feature_df(spark, values)
    assert [
        row.x for row in Scaling.fit(df.repartition(7), ["x"]).apply(df).collect()
    ] == expected


def test_select_columns_error_lists_missing_columns(spark):
    with pytest.raises(ValueError, match="lacks these columns: y, z"):
        cleaning.select_columns(make_single_feature_df(spark, [1]), ["X", "y", "z"])


def test_loess_returns_empty_with_too_few_groups(spark, awkward_tables):
    assert profiling.loess_smooth(spark, awkward_tables).isEmpty()


def test_bmi_loess_curve_matches_reference(spark, tables):
    z_score_sql = "round_even((bmi - avg(bmi) OVER ()) / stddev_samp(bmi) OVER (), 1)"
    rates_sql = f"SELECT g, avg(y) AS rate FROM (SELECT y, {z_score_sql} AS g FROM {LABELLED} WHERE isfinite(bmi))"
    rates = run_sql(f"{rates_sql} GROUP BY g HAVING count(*) >= 50", tables).to_pandas()
    curve = collect_pandas(profiling.loess_smooth(spark, tables), "point_no")
    np.testing.assert_allclose(curve.fit, reference_local_fits(rates))
    assert (curve.lo < curve.fit).all() and (curve.fit < curve.hi).all()


def reference_local_fits(rates):
    """Return the LOESS fit of rate on g at 80 grid points, comparing distances as exact fractions."""
    xs = np.array([Fraction(round(10 * g), 10) for g in rates.g])
    fits = []
    for x in (xs.min() + np.ptp(xs) * Fraction(step, 79) for step in range(80)):
        scaled_dist = abs(xs - x) / sorted(abs(xs - x))[3 * len(xs) // 4 - 1]
        in_span = scaled_dist < 1
        weights = (1 - scaled_dist[scaled_dist < 1].astype(float) ** 3) ** 1.5
        fits.append(
            np.polyfit(
                (xs - x)[in_span].astype(float),
                rates.rate[in_span],
                min(2, in_span.sum() - 1),
                w=weights,
            )[-1]
        )
    return fits


def test_general_health_curve_matches_reference(spark, sample_tables):
    rates = collect_pandas(profiling.rate_by_rounded_value(spark, sample_tables))
    curve = collect_pandas(
        profiling.general_health_curve(spark, sample_tables), "point_no"
    )
    np.testing.assert_allclose(curve.fit, reference_local_fits(rates))


def test_approx_distinct_distinguishes_null_positions_on_large_input(spark):
    exprs = (
        "id % 2 AS period",
        "0 AS y",
        "if(id % 4 < 2, id div 8, NULL) AS a",
        "if(id % 4 < 2, NULL, id div 8) AS b",
    )
    df = spark.range(800_000).selectExpr(*exprs)
    estimates = quality.approx_distinct_answers(
        df, Roles("y", (), ("a", "b")), "period", "part"
    ).collect()
    assert sorted(row.n_rows for row in estimates) == [400_000, 400_000, 800_000]
    assert [row.n_distinct for row in estimates] == pytest.approx(
        [200_000] * 3, rel=0.01
    )


def test_approx_distinct_treats_missing_values_as_equal(spark, awkward_tables):
    overall = (
        profiling.approx_distinct_responses(spark, awkward_tables)
        .where("scope = 'all'")
        .first()
    )
    distinct_rows = run_sql(
        f"SELECT DISTINCT {FINITE_ANSWERS} FROM responses", awkward_tables
    )
    assert abs(overall.n_distinct - len(distinct_rows)) <= 2
