"""Tests for the decision tree, random forest and both boosting models against naive reference implementations."""

from fractions import Fraction

import numpy as np
import pytest
from tabrisk.models.base import TrainingSet
from tabrisk.models.blocks import Block
from tabrisk.models.forest import RandomForest, bootstrap_counts
from tabrisk.models.thresholds import candidate_thresholds
from tabrisk.roles import Roles
from tabrisk.sources import files
from tests.checks import auc, logistic_fit, logistic_probability, collect_pandas
from tests.made_up import SMALL_ROLES, make_synthetic_rows

PREDICTORS = list(SMALL_ROLES.predictors)
ROWS = make_synthetic_rows(1500)


def training_set(spark, pdf=ROWS):
    return TrainingSet.of(spark.createDataFrame(pdf), SMALL_ROLES, ["id"])


@pytest.fixture(scope="module")
def training(spark):
    return training_set(spark)


def impurity(labels):
    return Fraction(int(labels.sum() * (len(labels) - labels.sum())), len(labels))


def build_reference_pruned_tree(pdf, leaf_cost, node_id=1):
    """Return the pruned tree's cost and nodes, evaluating every midpoint of every predictor with exact fractions."""
    labels = pdf.label.to_numpy()
    node = (node_id, len(labels), labels.sum())
    leaf_result = (
        min(labels.sum(), len(labels) - labels.sum()) + leaf_cost,
        [(*node, None, None)],
    )
    candidates = []
    for feature_index, feature in enumerate(
        PREDICTORS if len(pdf) >= 20 and node_id < 64 else []
    ):
        values = np.unique(pdf[feature])
        for threshold in (values[:-1] + values[1:]) / 2:
            left = pdf[feature].to_numpy() <= threshold
            if 7 <= left.sum() <= len(pdf) - 7:
                candidates.append(
                    (
                        impurity(labels[left]) + impurity(labels[~left]),
                        feature_index,
                        threshold,
                        feature,
                    )
                )
    if not candidates or min(candidates)[0] >= impurity(labels):
        return leaf_result
    _, _, threshold, feature = min(candidates)
    left_cost, left = build_reference_pruned_tree(
        pdf[pdf[feature] <= threshold], leaf_cost, 2 * node_id
    )
    right_cost, right = build_reference_pruned_tree(
        pdf[pdf[feature] > threshold], leaf_cost, 2 * node_id + 1
    )
    return min(
        leaf_result,
        (left_cost + right_cost, [(*node, feature, threshold), *left, *right]),
        key=lambda tree: tree[0],
    )


def test_candidate_thresholds_cover_rare_value_in_large_input(spark):
    df = spark.range(4_000_000).selectExpr(
        "id", "int(id % 2) AS label", "if(id % 100000 = 7, 9, id % 5) AS x"
    )
    (thresholds,) = candidate_thresholds(
        TrainingSet.of(df, Roles("label", (), ("x",)), ["id"]), max_bins=6
    )
    assert thresholds.tolist() == [0.5, 1.5, 2.5, 3.5, 6.5]


def reference_boosting_probabilities(params, thresholds, pdf, seed):
    """Return gradient boosting probabilities, using per-tree row and column subsampling and best-first growth."""
    features = pdf[PREDICTORS].to_numpy(float)
    labels = pdf.label.to_numpy()
    rng = np.random.default_rng(seed)
    log_odds = np.full(len(labels), np.log(labels.mean() / (1 - labels.mean())))
    for _ in range(params.n_trees):
        uniforms = (
            Block.of(labels, labels, pdf.ticket.to_numpy()).chance(
                int(rng.integers(1 << 32))
            )
            / 0xFFFFFFFF
        )
        sample_mask = (uniforms <= params.row_share).astype(float)
        assert sample_mask.mean() == pytest.approx(params.row_share, abs=0.05)
        columns = rng.permutation([0, *range(len(PREDICTORS))])[
            : int(params.column_share * (len(PREDICTORS) + 1))
        ]
        splits = np.array(
            [
                features[:, col] <= cut
                for col in sorted(columns)
                for cut in thresholds[col]
                if cut < np.inf
            ]
        )
        prob = 1 / (1 + np.exp(-log_odds))
        gradient = (prob - labels) * sample_mask
        hessian = prob * (1 - prob) * sample_mask
        weight = hessian if params.weighs_by_curvature else sample_mask
        leaves = [(0, np.ones(len(labels), bool))]
        for _ in range(params.max_splits):
            candidates = [(1e-9, -1, 0)]
            for leaf_index, (depth, in_leaf) in enumerate(leaves):
                node_masks = np.array(
                    [
                        splits & in_leaf,
                        ~splits & in_leaf,
                        np.tile(in_leaf, (len(splits), 1)),
                    ]
                )
                left, right, parent = (node_masks @ gradient) ** 2 / (
                    node_masks @ weight + params.leaf_penalty + 1e-12
                )
                gains = (left + right - parent) * (
                    (node_masks @ weight).min(axis=0) >= params.min_child_weight
                )
                candidates.append(
                    (
                        gains.max() * (depth < params.max_depth),
                        leaf_index,
                        gains.argmax(),
                    )
                )
            _, leaf_index, split_index = max(candidates)
            if leaf_index >= 0:
                depth, in_leaf = leaves.pop(leaf_index)
                leaves += [
                    (depth + 1, in_leaf & splits[split_index]),
                    (depth + 1, in_leaf & ~splits[split_index]),
                ]
        for _, in_leaf in leaves:
            log_odds[in_leaf] -= (
                params.learning_rate
                * (in_leaf @ gradient)
                / (in_leaf @ hessian + params.leaf_penalty)
            )
    return 1 / (1 + np.exp(-log_odds))


def assert_trees_equal(actual, expected):
    np.testing.assert_array_equal(actual.splits, expected.splits)
    np.testing.assert_array_equal(actual.values, expected.values)


def test_bootstrap_samples_are_poisson_and_independent():
    random_keys = np.random.default_rng(0).integers(0, 1 << 62, 200_000)
    block = Block.of(
        np.zeros(len(random_keys)), np.zeros(len(random_keys)), random_keys
    )
    counts = np.array([bootstrap_counts(571, tree, block) for tree in range(20)])
    assert (counts.mean(), counts.var(), (counts == 0).mean()) == pytest.approx(
        (1, 1, np.exp(-1)), abs=0.005
    )
    assert np.abs(np.corrcoef(counts) - np.eye(20)).max() < 0.012


def test_forest_nodes_use_best_gini_split_of_bootstrap_sample(training):
    model = RandomForest(n_trees=3, n_tried=len(PREDICTORS), max_depth=3).fit(training)
    pdf = collect_pandas(training.rows)
    features = pdf[PREDICTORS].to_numpy(float)
    labels = pdf.label.to_numpy()
    gini_decrease = np.zeros(len(PREDICTORS))

    def gini(weights):
        return 2 * (weights @ labels) * (weights @ (1 - labels)) / max(weights.sum(), 1)

    for tree in range(3):
        counts = bootstrap_counts(
            training.seed, tree, Block.of(labels, labels, pdf.ticket.to_numpy())
        )
        node_weights = {1: counts.astype(float)}
        for node in range(1, 8):
            feature = model.features[tree, node]
            left = (
                features[:, feature]
                <= model.thresholds[feature, model.splits[tree, node]]
            )
            node_weights[2 * node], node_weights[2 * node + 1] = (
                node_weights[node] * left,
                node_weights[node] * ~left,
            )
            splits = [
                features[:, index] <= cut
                for index, row in enumerate(model.thresholds)
                for cut in row
            ]
            min_gini = min(
                gini(node_weights[node] * split) + gini(node_weights[node] * ~split)
                for split in splits
            )
            assert gini(node_weights[2 * node]) + gini(
                node_weights[2 * node + 1]
            ) == pytest.approx(min_gini)
            gini_decrease[feature] += gini(node_weights[node]) - min_gini
        for leaf, vote in enumerate(model.votes[tree], start=8):
            margin = node_weights[leaf] @ (2 * labels - 1)
            assert margin == 0 or vote == (margin > 0)
    np.testing.assert_allclose(
        model.gini_importance(), gini_decrease / gini_decrease.sum()
    )


def test_forest_generalises_and_identifies_informative_predictors(spark, training):
    model = RandomForest(n_trees=60, n_tried=2, max_depth=7).fit(training)
    holdout = make_synthetic_rows(2000, seed=1)
    scored = collect_pandas(model.score(spark.createDataFrame(holdout)))
    baseline_prob = logistic_probability(
        holdout[PREDICTORS], logistic_fit(ROWS[PREDICTORS], ROWS.label)
    )
    assert auc(scored.label, scored.prob) > auc(holdout.label, baseline_prob)
    np.testing.assert_allclose(scored.prob * 60, (scored.prob * 60).round())
    importance = dict(zip(PREDICTORS, model.permutation_importance(training)))
    assert (
        min(importance["dose"], importance["grade"], importance["strong_flag"]) > 0.02
    )
    assert (
        max(abs(importance["noise"]), abs(importance["noise_flag"])) < 0.01
        and importance["constant_flag"] == 0
    )
