"""Convert a prediction log into pairs of predicted probability and true label.

All evaluation operators take *pairs*: any DataFrame with a 0/1 ``label``, a ``prob`` in [0, 1] and grouping
columns, such as the model id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from tabrisk.functions.answers import level
from tabrisk.functions.classes import class_name, predicted_class, valid_probability
from tabrisk.operators.cleaning import filter_labelled
from tabrisk.roles import Roles

SCORE_KEY = ("model_id", "response_id")


def get_latest_scores(score_log: DataFrame) -> DataFrame:
    """Return the score with the highest id per model and response, with ``prob`` set to null if invalid.

    There is no fallback to an earlier score when the latest is invalid. Partial aggregation removes duplicate
    and superseded scores before the shuffle.
    """
    return score_log.groupBy(*SCORE_KEY).agg(
        F.max("score_id").alias("score_id"),
        valid_probability(max_by("prob", "score_id")).alias("prob"),
    )


def join_ground_truth(
    score_log: DataFrame, responses: DataFrame, roles: Roles
) -> DataFrame:
    """Return the latest scores with their predicted class, actual class and validation ``status``."""
    labels_df = responses.select(
        "response_id", level(roles.label).alias("label"), lit(True).alias("is_known")
    )
    status = (
        when(col("is_known").isNull(), "no_response")
        .when(col("label").isNull(), "no_label")
        .when(col("prob").isNull(), "bad_prob")
        .otherwise("ok")
    )
    joined_df = get_latest_scores(score_log).join(labels_df, "response_id", "left")
    return joined_df.select(
        *SCORE_KEY,
        "score_id",
        "prob",
        predicted_class(col("prob")).alias("predicted"),
        class_name(col("label")).alias("actual"),
        status.alias("status"),
    )


def get_valid_score_pairs(
    score_log: DataFrame,
    responses: DataFrame,
    roles: Roles,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the latest scores that are valid and have a labelled response, with the response's ``extra_cols``."""
    labels_df = filter_labelled(responses, roles).select(
        "response_id", "label", *extra_cols
    )
    valid_df = get_latest_scores(score_log).filter(col("prob").isNotNull())
    return valid_df.join(labels_df, "response_id").select(
        *SCORE_KEY, "label", "prob", *extra_cols
    )
