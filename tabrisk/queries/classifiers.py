"""Queries that fit a classifier on the complete responses and return its parameters or scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exp, lit

from tabrisk.models import dependence
from tabrisk.models.base import Learner, Model, TrainingSet
from tabrisk.models.boosting import GradientBoosting, RegularizedBoosting
from tabrisk.models.forest import RandomForest
from tabrisk.models.full_forest import FullForest
from tabrisk.models.lasso import Lasso
from tabrisk.models.logistic import LogisticRegression
from tabrisk.models.network import NeuralNetwork
from tabrisk.models.stacking import Stack
from tabrisk.models.svm import LinearSvm
from tabrisk.models.tree import DecisionTree
from tabrisk.operators import metrics
from tabrisk.operators.correlation import correlations_with_label
from tabrisk.operators.sampling import stratified_split
from tabrisk.operators.scaling import Scaling
from tabrisk.plans import importance
from tabrisk.queries.inputs import RESPONSE_ID, complete_responses, score_pairs
from tabrisk.roles import HEALTH_SURVEY
from tabrisk.runtime import output_folder, create_small_df
from tabrisk.sources.results import write_result
from tabrisk.sources.tables import read_table

_PREDICTORS = HEALTH_SURVEY.predictors
_TERMS = ("intercept", *_PREDICTORS)
_SPLIT_COLUMNS = (*RESPONSE_ID, "label", "split")


def _standardise(df: DataFrame) -> DataFrame:
    return Scaling.fit(df, HEALTH_SURVEY.measures).model_inputs(df)


def _build_training_set(df: DataFrame) -> TrainingSet:
    return TrainingSet.of(df, HEALTH_SURVEY, RESPONSE_ID)


def _split_responses(spark: SparkSession, tables: str) -> DataFrame:
    return stratified_split(complete_responses(spark, tables), RESPONSE_ID)


def _train_rows(split: DataFrame) -> DataFrame:
    return split.filter(col("split") == "train")


def _fit(learner: Learner, split: DataFrame) -> Model:
    return learner.fit(_build_training_set(_train_rows(split)))


def _fit_and_score(learner: Learner, split: DataFrame) -> DataFrame:
    return _fit(learner, split).score(split).select(*_SPLIT_COLUMNS, "prob")


def logistic_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Return unpenalised logistic regression coefficients and odds ratios (null for constant predictors)."""
    training_set = _build_training_set(_standardise(complete_responses(spark, tables)))
    model = LogisticRegression().fit(training_set)
    report_df = create_small_df(
        spark, [(training_set.size, model.converged)], "n bigint, converged boolean"
    )
    write_result(report_df, output_folder(spark, "logistic-fit"))
    rows = [
        (term, None if term in model.constant else value)
        for term, value in zip(_TERMS, model.coefficients)
    ]
    terms_df = create_small_df(spark, rows, "term string, coefficient double")
    return terms_df.withColumns(
        {"odds_ratio": exp("coefficient"), "n": lit(training_set.size).cast("bigint")}
    )


def lasso_path(spark: SparkSession, tables: str) -> DataFrame:
    """Return standardised lasso coefficients at 100 decreasing penalties; empty unless both classes are present."""
    training_set = _build_training_set(_standardise(complete_responses(spark, tables)))
    rows = []
    if training_set.has_both_classes:
        path = Lasso().path(training_set)
        for step, (penalty, values, objective) in enumerate(
            zip(path.penalties, path.standardised, path.objectives)
        ):
            rows += [
                (step + 1, term, penalty, value, objective)
                for term, value in zip(_TERMS, values)
            ]
    return create_small_df(
        spark,
        rows,
        "step int, term string, lambda double, coefficient double, objective double",
    )


def lasso_cv(spark: SparkSession, tables: str) -> DataFrame:
    """Score each response with a lasso model whose penalty is selected by cross-validation."""
    split = _standardise(_split_responses(spark, tables))
    model = _fit(Lasso(), split)
    write_result(
        model.validation_curve(spark), output_folder(spark, "lasso-validation")
    )
    return model.score(split).select(
        *_SPLIT_COLUMNS, "prob", lit(model.penalty).alias("lambda")
    )


def lasso_retained_features(spark: SparkSession, tables: str) -> DataFrame:
    """Report which predictors the cross-validated lasso retains, as a check for redundant features."""
    training_set = _build_training_set(_standardise(complete_responses(spark, tables)))
    model = Lasso().fit(training_set)
    fit_stats = training_set.size, model.penalty, model.mean_aucs[model.step]
    rows = [
        (name, *fit_stats, value, value != 0)
        for name, value in zip(_PREDICTORS, model.standardised[1:])
    ]
    schema = "feature string, n bigint, lambda double, cv_auc double, coefficient double, retained boolean"
    return create_small_df(spark, rows, schema)


def linear_svm(spark: SparkSession, tables: str) -> DataFrame:
    """Return the weights of a soft-margin linear SVM; empty unless both classes are present."""
    training_set = _build_training_set(_standardise(complete_responses(spark, tables)))
    rows = []
    if training_set.has_both_classes:
        ((weights, objective),) = LinearSvm().separators(training_set)
        rows = [
            (term, weight, objective, training_set.size)
            for term, weight in zip(_TERMS, weights)
        ]
    return create_small_df(
        spark, rows, "term string, weight double, objective double, n bigint"
    )


def platt_scaling(spark: SparkSession, tables: str) -> DataFrame:
    """Return each response's linear SVM margin and Platt-scaled probability."""
    split = _split_responses(spark, tables)
    split = Scaling.fit(_train_rows(split), HEALTH_SURVEY.measures).model_inputs(split)
    model = _fit(LinearSvm(), split)
    return model.score(split).select(
        *_SPLIT_COLUMNS, model.margin().alias("margin"), "prob"
    )


def neural_network(spark: SparkSession, tables: str) -> DataFrame:
    """Score each response using a neural network with eight hidden units and weight decay."""
    return _fit_and_score(
        NeuralNetwork(), _standardise(_split_responses(spark, tables))
    )


def decision_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Return the decision rules and leaf probabilities of a pruned classification tree."""
    return (
        DecisionTree()
        .grow(complete_responses(spark, tables), _PREDICTORS, len(HEALTH_SURVEY.flags))
        .rules(spark)
    )


def random_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Score each response as the fraction of Yes votes from 300 bagged trees."""
    return _fit_and_score(RandomForest(), _split_responses(spark, tables))


def forest_out_of_bag(spark: SparkSession, tables: str) -> DataFrame:
    """Return each response's out-of-bag and in-bag fractions of Yes votes from fully grown trees."""
    return FullForest().out_of_bag(
        complete_responses(spark, tables), HEALTH_SURVEY, RESPONSE_ID
    )


def gini_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Rank predictors by random forest Gini importance and include their correlation with the label."""
    df = complete_responses(spark, tables)
    ranked_df = importance.ranked(
        spark,
        _PREDICTORS,
        RandomForest().fit(_build_training_set(df)).gini_importance(),
    )
    return ranked_df.join(
        correlations_with_label(df, HEALTH_SURVEY).drop("n"), "feature"
    )


def permutation_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Rank predictors by the drop in the random forest's out-of-bag accuracy when each is permuted."""
    training_set = _build_training_set(complete_responses(spark, tables))
    ranked_df = importance.ranked(
        spark,
        _PREDICTORS,
        RandomForest().fit(training_set).permutation_importance(training_set),
    )
    return ranked_df.select(
        "feature",
        lit(training_set.size).cast("bigint").alias("n"),
        "importance",
        "rank",
        "top_ten",
    )


def top_feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Return the random forest's top ten predictors by Gini importance and by permutation importance."""
    training_set = _build_training_set(complete_responses(spark, tables))
    return importance.leading_predictors(RandomForest().fit(training_set), training_set)


def gradient_boosting(spark: SparkSession, tables: str) -> DataFrame:
    """Score each response with 500 shallow gradient-boosted trees."""
    return _fit_and_score(GradientBoosting(), _split_responses(spark, tables))


def regularized_boosting(spark: SparkSession, tables: str) -> DataFrame:
    """Score each response using 400 second-order boosted trees with row and column subsampling."""
    return _fit_and_score(RegularizedBoosting(), _split_responses(spark, tables))


def partial_dependence(spark: SparkSession, tables: str) -> DataFrame:
    """Compute partial dependence for the logistic and boosted models; empty unless both classes are present."""
    training_set = _build_training_set(complete_responses(spark, tables))
    if not training_set.has_both_classes:
        schema = "feature string, value double, n bigint, logistic_prob double, boosted_prob double"
        return create_small_df(spark, [], schema)
    models = {
        "logistic_prob": LogisticRegression().fit(training_set),
        "boosted_prob": GradientBoosting().fit(training_set),
    }
    return dependence.partial_dependence(training_set, models)


def stack_models(spark: SparkSession, tables: str) -> DataFrame:
    """Score each response with the logistic model, both boosted models and their stacked ensemble."""
    split = _split_responses(spark, tables)
    stack = Stack()
    return (
        _fit(stack, split).score(split).select(*_SPLIT_COLUMNS, *stack.members, "prob")
    )


def union_model_results(spark: SparkSession, tables: str) -> DataFrame:
    """Union the external models' metrics with the test set metrics of a logistic regression baseline."""
    test_scores_df = _fit_and_score(
        LogisticRegression(), _split_responses(spark, tables)
    ).filter(col("split") == "test")
    baseline_df = metrics.compute_metric_stats(
        test_scores_df.withColumn("model_name", lit("logistic_regression")),
        ["model_name"],
    )
    external_df = metrics.compute_metric_stats(score_pairs(spark, tables), ["model_id"])
    enriched_df = external_df.join(
        read_table(spark, tables, "models"), "model_id", "left"
    )
    combined_df = enriched_df.unionByName(baseline_df, allowMissingColumns=True)
    return combined_df.select(
        "model_id", "model_name", "n", *metrics.rounded_metrics(*metrics.METRICS)
    )
