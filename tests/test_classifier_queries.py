"""Tests for the classifier queries, comparing holdout performance with a logistic regression baseline.

Tests that fit many classifiers with their full settings are marked ``full_size``. Those queries also run by default
with reduced settings, in ``test_jobs`` or ``test_stacking_and_tuning``.
"""

import numpy as np
import pytest
from tabrisk.plans.training import DEFAULT_CLASSIFIERS
from tabrisk.queries import classifiers
from tabrisk.queries.inputs import responses
from tabrisk.queries.inputs_sql import COMPLETE
from tabrisk.roles import HEALTH_SURVEY
from tabrisk.runtime import OUTPUT_CONF_KEY, session_settings
from tabrisk.sources.results import read_result
from tests.checks import (
    auc,
    logistic_fit,
    logistic_probability,
    collect_pandas,
    run_sql,
    with_intercept,
)

LABEL = HEALTH_SURVEY.label
PREDICTORS = list(HEALTH_SURVEY.predictors)
MEASURES = list(HEALTH_SURVEY.measures)

full_size = pytest.mark.full_size


@pytest.fixture(scope="module")
def rows(tables):
    complete = run_sql(
        f"FROM responses WHERE {COMPLETE} ORDER BY response_id", tables
    ).to_pandas()
    complete[MEASURES] = (complete[MEASURES] - complete[MEASURES].mean()) / complete[
        MEASURES
    ].std()
    return complete


@pytest.fixture(scope="module")
def logistic_auc(rows):
    return auc(
        rows[LABEL],
        logistic_probability(
            rows[PREDICTORS], logistic_fit(rows[PREDICTORS], rows[LABEL])
        ),
    )


def assert_log_odds_are_linear_in(scored, columns):
    log_odds = np.log(scored.prob / (1 - scored.prob))
    design_matrix = with_intercept(scored[columns])
    np.testing.assert_allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, log_odds)[0], log_odds, atol=1e-8
    )


def test_logistic_coefficients(spark, tables, rows):
    terms = (
        collect_pandas(classifiers.logistic_regression(spark, tables))
        .set_index("term")
        .loc[["intercept", *PREDICTORS]]
    )
    np.testing.assert_allclose(
        terms.coefficient, logistic_fit(rows[PREDICTORS], rows[LABEL]), atol=1e-10
    )
    np.testing.assert_allclose(terms.odds_ratio, np.exp(terms.coefficient))


def test_svm_weights_reproduce_reported_objective(spark, tables, rows):
    terms = (
        collect_pandas(classifiers.linear_svm(spark, tables))
        .set_index("term")
        .loc[["intercept", *PREDICTORS]]
    )
    weights = terms.weight.to_numpy()
    hinge_loss = np.maximum(
        0, 1 - (2 * rows[LABEL] - 1) * (with_intercept(rows[PREDICTORS]) @ weights)
    )
    np.testing.assert_allclose(
        terms.objective, weights[1:] @ weights[1:] / 2 + hinge_loss.sum()
    )


def test_lasso_retained_features_match_regularization_path(spark, tables, logistic_auc):
    path = collect_pandas(classifiers.lasso_path(spark, tables))
    features = collect_pandas(classifiers.lasso_retained_features(spark, tables))
    path_at_lambda = path[
        np.isclose(path["lambda"], features["lambda"][0], rtol=1e-9, atol=0)
    ].set_index("term")
    assert (
        len(path) == 2200 and (features.retained == (features.coefficient != 0)).all()
    )
    np.testing.assert_allclose(
        features.coefficient, path_at_lambda.coefficient[features.feature], atol=1e-5
    )
    assert features.cv_auc[0] == pytest.approx(logistic_auc, abs=0.02)


def test_auxiliary_tables_are_written_to_configured_output_dir(
    spark, sample_tables, tmp_path
):
    with session_settings(spark, {OUTPUT_CONF_KEY: str(tmp_path)}):
        penalty = classifiers.lasso_cv(spark, sample_tables).first()["lambda"]
        classifiers.logistic_regression(spark, sample_tables)
    curve = collect_pandas(read_result(spark, f"{tmp_path}/lasso-validation"), "step")
    assert len(curve) == 100 and curve.index[curve.chosen].tolist() == [
        curve.mean_auc.idxmax()
    ]
    assert curve[curve.chosen][["lambda", "max_error"]].to_numpy().tolist() == [
        [penalty, 0]
    ]
    assert read_result(spark, f"{tmp_path}/logistic-fit").first().converged


def test_fully_grown_trees_fit_in_bag_and_generalise_out_of_bag(
    spark, tables, rows, logistic_auc
):
    scored = collect_pandas(classifiers.forest_out_of_bag(spark, tables), "response_id")
    has_consistent_label = rows.groupby(PREDICTORS)[LABEL].transform("nunique") == 1
    assert (
        scored.response_id.tolist() == rows.response_id.tolist()
        and 108 < scored.n_oob.mean() < 113
    )
    assert (scored.inbag_prob == rows[LABEL])[has_consistent_label].all()
    assert (
        logistic_auc - 0.05 < auc(scored.label, scored.oob_prob) < logistic_auc + 0.02
    )


def test_top_features_for_both_importance_measures(spark, sample_tables):
    top_features = collect_pandas(
        classifiers.top_feature_importance(spark, sample_tables), "measure", "rank"
    )
    assert top_features["rank"].tolist() == list(range(1, 11)) * 2
    for _, group in top_features.groupby("measure"):
        assert group.importance.is_monotonic_decreasing and {
            "genhlth",
            "highbp",
            "bmi",
        } <= set(group.feature)


def test_model_results_include_baseline_and_external_models(
    spark, tables, logistic_auc
):
    results = collect_pandas(classifiers.union_model_results(spark, tables))
    assert (
        results[results.model_id.isna()].auc.tolist()
        == pytest.approx([logistic_auc], abs=0.02)
        and len(results) > 1
    )


@pytest.mark.parametrize(
    ("query", "allowed_gap"),
    [
        (classifiers.lasso_cv, 0.01),
        (classifiers.platt_scaling, 0.02),
        (classifiers.neural_network, 0.04),
        (classifiers.random_forest, 0.035),
        (classifiers.gradient_boosting, 0.02),
        (classifiers.regularized_boosting, 0.025),
        pytest.param(classifiers.stack_models, 0.01, marks=full_size),
    ],
)
def test_holdout_auc_is_close_to_logistic_baseline_on_same_split(
    spark, tables, rows, query, allowed_gap
):
    scored = collect_pandas(query(spark, tables), "response_id")
    train = rows[scored.split == "train"]
    test = rows[scored.split == "test"]
    assert (
        scored.response_id.tolist() == rows.response_id.tolist()
        and scored.prob.between(0, 1).all()
    )
    assert train[LABEL].value_counts().equals(-(-7 * rows[LABEL].value_counts() // 10))
    assert (rows.assign(prob=scored.prob).groupby(PREDICTORS).prob.nunique() == 1).all()
    baseline_probs = logistic_probability(
        test[PREDICTORS], logistic_fit(train[PREDICTORS], train[LABEL])
    )
    assert (
        auc(test[LABEL], scored.prob[test.index])
        >= auc(test[LABEL], baseline_probs) - allowed_gap
    )
    if input_cols := [
        name for name in scored if name == "margin" or name.startswith("p_")
    ]:
        assert_log_odds_are_linear_in(scored, input_cols)


@pytest.mark.parametrize(
    "query", [classifiers.gini_importance, classifiers.permutation_importance]
)
def test_most_correlated_predictors_rank_in_top_ten(spark, tables, rows, query):
    ranking = collect_pandas(query(spark, tables), "rank")
    assert (
        ranking.importance.is_monotonic_decreasing
        and ranking.top_ten.tolist() == [True] * 10 + [False] * 11
    )
    assert set(rows[PREDICTORS].corrwith(rows[LABEL]).abs().nlargest(3).index) <= set(
        ranking.feature[:10]
    )
