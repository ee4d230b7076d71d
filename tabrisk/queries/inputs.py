"""Input DataFrames shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabrisk.operators.cleaning import filter_complete, filter_labelled
from tabrisk.operators.scores import get_valid_score_pairs
from tabrisk.plans.preparation import PreparedData, prepare
from tabrisk.roles import DEFAULT_SEED, HEALTH_SURVEY
from tabrisk.sources.tables import read_table

RESPONSE_ID = ("response_id",)


def responses(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "responses")


def labelled_responses(spark: SparkSession, tables: str) -> DataFrame:
    return filter_labelled(responses(spark, tables), HEALTH_SURVEY)


def complete_responses(spark: SparkSession, tables: str) -> DataFrame:
    return filter_complete(responses(spark, tables), HEALTH_SURVEY)


def prepared_responses(
    spark: SparkSession, tables: str, seed: int = DEFAULT_SEED
) -> PreparedData:
    return prepare(responses(spark, tables), HEALTH_SURVEY, RESPONSE_ID, seed)


def score_pairs(spark: SparkSession, tables: str, *extra_cols: str) -> DataFrame:
    """Return each model's latest score per labelled response, excluding invalid scores."""
    return get_valid_score_pairs(
        read_table(spark, tables, "model_scores"),
        responses(spark, tables),
        HEALTH_SURVEY,
        extra_cols,
    )
