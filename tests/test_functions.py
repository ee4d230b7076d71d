"""Tests for column expressions, on edge cases where the equivalent Spark built-in gives a different result."""

import math
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tabrisk.functions import answers, classes, ratios
from tabrisk.roles import HEALTH_SURVEY, Roles
from tabrisk.runtime import create_small_df


def evaluate_expressions(spark, values, *expressions, schema="x double"):
    df = create_small_df(
        spark,
        [value if isinstance(value, tuple) else (value,) for value in values],
        schema,
    )
    columns = [
        column.to_pylist() for column in df.select(*expressions).toArrow().columns
    ]
    return columns if len(columns) > 1 else columns[0]


def test_non_finite_values_become_null(spark):
    cleaned = evaluate_expressions(
        spark,
        [1.5, None, math.nan, math.inf, -math.inf, -0.0],
        answers.finite_or_null("x"),
    )
    assert cleaned == [1.5, None, None, None, None, 0.0]
    assert math.copysign(1, cleaned[-1]) == 1


def test_non_binary_levels_become_null(spark):
    assert evaluate_expressions(
        spark, [0.0, 1.0, 2.0, 0.5, None, math.nan], answers.level("x")
    ) == [0, 1, None, None, None, None]


def test_completeness_requires_valid_label_flags_and_measures(spark):
    roles = Roles("y", ("a flag",), ("m",))
    rows = [(1, 0, 2.0), (9, 0, 2.0), (1, None, 2.0), (1, 7, 2.0), (1, 1, math.nan)]
    predicates = map(
        answers.holds, (answers.is_complete(roles), answers.is_scorable(roles))
    )
    complete, scorable = evaluate_expressions(
        spark, rows, *predicates, schema="y int, `a flag` int, m double"
    )
    assert complete == [True, False, False, False, False]
    assert scorable == [True, True, False, False, False]


def test_roles_can_skip_missing_predictors():
    assert HEALTH_SURVEY.present_in(["bmi", "sex", "other"]).predictors == (
        "sex",
        "bmi",
    )


def test_classification_threshold_is_inclusive(spark):
    predicted = classes.predicted_class(classes.valid_probability(col("x")))
    scores = [0.5, 0.4999, 1.0, 1.01, math.nan, None]
    assert evaluate_expressions(spark, scores, predicted) == [
        "Yes",
        "No",
        "Yes",
        None,
        None,
        None,
    ]


def test_prevalence_adjustment_scales_odds(spark):
    assert evaluate_expressions(
        spark, [0.0, 0.5, 1.0], classes.adjust_for_prevalence(col("x"), 0.14)
    ) == pytest.approx([0, 0.14, 1])


@pytest.mark.parametrize("places", [1, 3, 4])
def test_ratios_round_half_to_even_exactly(spark, places):
    pairs = [(a, b) for b in (8, 20, 2000, 20_000, 7) for a in range(40)] + [
        (10**18 + 5 * 10**13, 4 * 10**18)
    ]
    rounded = evaluate_expressions(
        spark,
        pairs,
        ratios.rounded_ratio(col("a"), col("b"), places),
        schema="a bigint, b bigint",
    )
    assert rounded == [float(round(Fraction(a, b), places)) for a, b in pairs]


def test_count_percent_and_ratio_formatting(spark):
    a, b = col("a"), col("b")
    exprs = (
        ratios.format_count(a),
        ratios.format_percent(a, b, 0),
        ratios.format_percent(a, b, 1),
        ratios.format_ratio(a, b, 3),
    )
    assert evaluate_expressions(
        spark,
        [(1, 8), (1_234_567, 1_234_567), (0, 5), (0, 0)],
        *exprs,
        schema="a bigint, b bigint",
    ) == [
        ["1", "1,234,567", "0", "0"],
        ["12%", "100%", "0%", None],
        ["12.5%", "100.0%", "0.0%", None],
        ["0.125", "1.000", "0.000", None],
    ]


def test_doubles_round_half_to_even_without_negative_zero(spark):
    rounded = evaluate_expressions(
        spark, [0.125, 0.375, -0.001], ratios.round_half_even(col("x"), 2)
    )
    assert [str(value) for value in rounded] == ["0.12", "0.38", "0.0"]
