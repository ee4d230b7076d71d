"""k-nearest-neighbour queries that match each new screening to the most similar survey responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tabrisk.functions.answers import is_complete, is_scorable
from tabrisk.functions.classes import positive_vote_share
from tabrisk.models.knn import NearestNeighbours
from tabrisk.operators.cleaning import deduplicate, design_columns, filter_labelled
from tabrisk.operators.neighbours import NeighbourIndex
from tabrisk.operators.scaling import Scaling
from tabrisk.plans.screening import deduplicate_screenings
from tabrisk.queries.inputs import RESPONSE_ID, responses
from tabrisk.roles import HEALTH_SURVEY
from tabrisk.runtime import staged
from tabrisk.sources.tables import read_table


def _load_candidates_and_queries(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    """Load deduplicated complete responses and scorable screenings, with scaling fitted on the responses."""
    roles = HEALTH_SURVEY
    candidates_df = staged(
        deduplicate(
            responses(spark, tables).filter(is_complete(roles)), roles, RESPONSE_ID
        )
    )
    queries_df = deduplicate_screenings(
        read_table(spark, tables, "screenings").filter(is_scorable(roles)),
        roles.predictors,
    )
    scaling = Scaling.fit(candidates_df, roles.measures)
    return scaling.model_inputs(
        filter_labelled(candidates_df, roles)
    ), scaling.model_inputs(queries_df)


def _build_index(candidates_df: DataFrame) -> NeighbourIndex:
    return NeighbourIndex(
        candidates_df,
        design_columns(HEALTH_SURVEY),
        [*RESPONSE_ID, "label"],
        NearestNeighbours.k,
    )


def knn_join(spark: SparkSession, tables: str) -> DataFrame:
    """Return the exact 21 nearest responses for each screening, including ties at the k-th distance."""
    candidates_df, queries_df = _load_candidates_and_queries(spark, tables)
    return _build_index(candidates_df).join(queries_df, "screening_id")


def approx_knn_join(spark: SparkSession, tables: str) -> DataFrame:
    """Return 21 approximate nearest responses for each screening, with at least 90% recall."""
    candidates_df, queries_df = _load_candidates_and_queries(spark, tables)
    return _build_index(candidates_df).approx_join(queries_df, "screening_id")


def knn_classify(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each screening's class and P(Yes) by majority vote of its nearest responses."""
    candidates_df, queries_df = _load_candidates_and_queries(spark, tables)
    return (
        NearestNeighbours()
        .enrol(candidates_df, HEALTH_SURVEY)
        .votes(queries_df, "screening_id")
    )


def positive_class_probability(spark: SparkSession, tables: str) -> DataFrame:
    """Derive P(Yes) from only the k-NN predicted class and its vote share."""
    predictions_df = knn_classify(spark, tables).select(
        "screening_id", "predicted", "vote_share"
    )
    return predictions_df.withColumn(
        "prob", positive_vote_share(col("predicted"), col("vote_share"))
    )
