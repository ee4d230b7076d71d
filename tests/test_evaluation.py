"""Tests for metrics, curves and calibration, using small examples and brute-force references."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tabrisk.operators import calibration, metrics, roc
from tabrisk.queries import evaluation
from tabrisk.queries.inputs import score_pairs
from tabrisk.runtime import create_small_df
from tests.checks import auc, logistic_fit, logistic_probability, collect_pandas


@pytest.fixture
def eight_pairs(spark):
    pairs = zip([0.9, 0.8, 0.8, 0.5, 0.5, 0.3, 0.2, 0.1], [1, 1, 0, 1, 0, 1, 0, 0])
    return create_small_df(spark, pairs, "prob double, label int")


@pytest.fixture(scope="module")
def pairs_by_model(spark, awkward_tables):
    return dict(
        iter(
            collect_pandas(score_pairs(spark, awkward_tables, "survey_year")).groupby(
                "model_id"
            )
        )
    )


def population_weights(labels):
    return np.where(labels == 1, 0.14 / labels.sum(), 0.86 / (1 - labels).sum())


def test_confusion_matrix_roc_curve_and_auc_on_small_example(eight_pairs):
    summary = metrics.compute_metric_stats(eight_pairs, []).select(
        *metrics.CONFUSION_CELLS, *metrics.exact_metrics("auc")
    )
    assert tuple(summary.first()) == (3, 2, 1, 2, 0.75)
    curve = collect_pandas(
        roc.roc_curve(roc.operating_points(eight_pairs, []), []), "point_no"
    )
    assert curve.sensitivity.tolist() == [0, 0.25, 0.5, 0.75, 1, 1, 1]
    assert curve.specificity.tolist() == [1, 1, 0.75, 0.5, 0.5, 0.25, 0]


@pytest.mark.parametrize(
    ("change", "area"), [("pow(prob, 9)", 0.75), ("1 - prob", 0.25)]
)
def test_auc_depends_only_on_score_order_and_is_never_flipped(
    eight_pairs, change, area
):
    transformed_df = eight_pairs.withColumn("prob", expr(change))
    assert (
        metrics.compute_metric_stats(transformed_df, [])
        .select(*metrics.exact_metrics("auc"))
        .first()
        .auc
        == area
    )


def test_published_metrics_from_known_counts(spark):
    counts = create_small_df(
        spark,
        [(8040, 2974, 2148, 7214), (0, 0, 3, 4)],
        "tp bigint, fp bigint, fn bigint, tn bigint",
    )
    assert [
        tuple(row)
        for row in counts.select(
            *metrics.rounded_metrics(*metrics.THRESHOLD_METRICS)
        ).collect()
    ] == [
        (0.7486, 0.7892, 0.7081, 0.73, 0.7584),
        (0.5714, 0.0, 1.0, None, None),
    ]


def test_auc_does_not_overflow_with_trillions_of_pairs(spark):
    trillion = 10**12
    rows = [
        (0.9, 3 * trillion, trillion, trillion, 4 * trillion),
        (0.1, trillion, 3 * trillion, 4 * trillion, 4 * trillion),
    ]
    points = create_small_df(
        spark, rows, "threshold double, yes bigint, no bigint, fp bigint, n_no bigint"
    )
    assert (
        metrics.metric_stats_from_points(points, [])
        .select(*metrics.rounded_metrics("auc"))
        .first()
        .auc
        == 0.75
    )


def test_sigmoid_calibration_maximises_weighted_likelihood(
    spark, awkward_tables, pairs_by_model
):
    fitted = evaluation.calibrate_sigmoid(spark, awkward_tables).collect()
    assert {row.model_id for row in fitted} == set(pairs_by_model)
    for row in fitted:
        prob = pairs_by_model[row.model_id].prob
        label = pairs_by_model[row.model_id].label
        assert row.n == len(prob)
        pos_probs = prob[label == 1]
        neg_probs = prob[label == 0]
        if not (
            pos_probs.min() < neg_probs.max() and neg_probs.min() < pos_probs.max()
        ):
            assert (row.slope, row.intercept, row.brier_before, row.brier_after) == (
                None,
                None,
                None,
                None,
            )
            continue
        weights = population_weights(label)
        z = (prob - prob.mean()) / prob.std()
        calibrated = logistic_probability(z, logistic_fit(z, label, weights))
        np.testing.assert_allclose(
            logistic_probability(prob, np.array([row.intercept, row.slope])),
            calibrated,
            1e-6,
        )
        assert row.brier_before == pytest.approx(weights @ (prob - label) ** 2)
        assert row.brier_after == pytest.approx(weights @ (calibrated - label) ** 2)


def test_sigmoid_calibration_skips_quasi_separated_classes_and_keeps_null_group(spark):
    rows = [(None, 0.2, 0), (None, 0.5, 0), (None, 0.5, 1), (None, 0.9, 1)]
    pairs = create_small_df(spark, rows, "model string, prob double, label int")
    assert tuple(calibration.calibrate_sigmoid(pairs, ["model"], 0.14).first()) == (
        None,
        4,
        None,
        None,
        None,
        None,
    )


def test_approx_auc_on_small_groups(spark, awkward_tables, pairs_by_model):
    for row in evaluation.approx_roc_auc(spark, awkward_tables).collect():
        pairs = pairs_by_model[row.model_id]
        pairs = pairs[pairs.survey_year.fillna(0) == (row.survey_year or 0)]
        assert (row.n_yes, row.n_no) == (pairs.label.sum(), (1 - pairs.label).sum())
        assert row.auc == (
            pytest.approx(auc(pairs.label, pairs.prob), abs=0.002)
            if row.n_yes and row.n_no
            else None
        )


def test_approx_auc_with_tied_and_skewed_scores(spark):
    rng = np.random.default_rng(2)
    label = rng.integers(0, 2, 60_000)
    probs = 1 / (1 + np.exp(-label - rng.normal(size=len(label))))
    distributions = {
        "smooth": probs,
        "tied": probs.round(1),
        "crowded": probs**60 * 1e-9,
    }
    pairs = pd.concat(
        [
            pd.DataFrame({"shape": name, "label": label, "prob": prob})
            for name, prob in distributions.items()
        ]
    )
    for row in roc.approx_auc(
        spark.createDataFrame(pairs).repartition(5), ["shape"]
    ).collect():
        mean_rank = pd.Series(distributions[row.shape]).rank()[label == 1].mean()
        assert row.auc == pytest.approx(
            (mean_rank - (row.n_yes + 1) / 2) / row.n_no, abs=0.002
        )


def assert_evenly_spaced_on_exact_curve(curve, pairs):
    predicted_positive = pairs.prob.to_numpy() >= curve.threshold.to_numpy()[:, None]
    min_rank = (pairs.prob.to_numpy() > curve.threshold.to_numpy()[:, None]).sum(
        axis=1
    ) + 1
    target_rank = len(pairs) * curve.step / 200
    assert curve.step.tolist() == list(range(1, 201)) and (curve.n == len(pairs)).all()
    assert (
        curve.threshold.is_monotonic_decreasing
        and curve.threshold.isin(pairs.prob).all()
        and predicted_positive[-1].all()
    )
    assert (
        np.abs(
            target_rank.clip(min_rank, predicted_positive.sum(axis=1)) - target_rank
        ).max()
        <= 0.001 * len(pairs) + 1
    )
    np.testing.assert_allclose(
        curve.sensitivity, predicted_positive[:, pairs.label == 1].mean(axis=1)
    )
    np.testing.assert_allclose(
        curve.specificity, (~predicted_positive[:, pairs.label == 0]).mean(axis=1)
    )


def test_approx_roc_curve_on_small_groups(spark, awkward_tables, pairs_by_model):
    curves = collect_pandas(evaluation.approx_roc_curve(spark, awkward_tables), "step")
    assert set(curves.model_id) == {
        model_id
        for model_id, pairs in pairs_by_model.items()
        if pairs.label.nunique() == 2
    }
    for model_id, curve in curves.groupby("model_id"):
        assert_evenly_spaced_on_exact_curve(curve, pairs_by_model[model_id])


def test_approx_roc_curve_with_many_skewed_scores(spark):
    columns = (
        "string(NULL) AS model",
        "int(id % 2) AS label",
        "pow(rand(1), 30 - 20 * label) AS prob",
    )
    pairs = spark.range(60_000, numPartitions=9).selectExpr(*columns)
    assert_evenly_spaced_on_exact_curve(
        collect_pandas(roc.approx_roc_curve(pairs, ["model"]), "step"),
        collect_pandas(pairs),
    )


def test_approx_score_density_is_close_to_exact_kde(
    spark, awkward_tables, pairs_by_model
):
    curves = collect_pandas(
        evaluation.approx_score_density(spark, awkward_tables), "point_no"
    ).groupby(["model_id", "label"])
    assert len(curves) == sum(
        pairs.label.nunique() for pairs in pairs_by_model.values()
    )
    for (model_id, label), curve in curves:
        scores = (
            pairs_by_model[model_id]
            .query(f"label == {int(label == 'Yes')}")
            .prob.to_numpy()
        )
        np.testing.assert_allclose(curve.x, np.arange(512) / 511)
        distances = (curve.x.to_numpy()[:, None] - scores) / 0.02
        exact = np.exp(-(distances**2) / 2).mean(axis=1) / (0.02 * np.sqrt(2 * np.pi))
        assert (curve.n == len(scores)).all()
        assert np.abs(curve.density - exact).max() <= 0.002 * exact.max()
