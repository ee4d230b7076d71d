"""Streaming jobs for logged predictions, handling duplicates, rescoring and late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by

from tabrisk.functions.classes import DEFAULT_THRESHOLD, valid_probability
from tabrisk.operators import metrics
from tabrisk.operators.cleaning import filter_labelled
from tabrisk.operators.scores import SCORE_KEY
from tabrisk.roles import HEALTH_SURVEY, Roles
from tabrisk.sources.bucketed import get_or_create_bucketed_table
from tabrisk.streaming.job import StreamJob, deduplicate_stream, create_upsert_job
from tabrisk.streaming.survey import format_month

_MONTHLY_KEY = ("model_id", "month")


def _init_version_count(scores: DataFrame) -> DataFrame:
    return scores.withColumn("n_versions", lit(1).cast("bigint"))


def _latest_per_key(scores: DataFrame) -> DataFrame:
    return scores.groupBy(*SCORE_KEY).agg(
        F.max("score_id").alias("score_id"),
        max_by("prob", "score_id").alias("prob"),
        F.sum("n_versions").alias("n_versions"),
    )


def upsert_scores(scores: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest score (highest ``score_id``) and the number of score versions per model and response."""
    cleaned_df = scores.select(
        *SCORE_KEY, "score_id", valid_probability(col("prob")).alias("prob")
    )
    return create_upsert_job(
        deduplicate_stream(cleaned_df, ["score_id"]),
        folder,
        _init_version_count,
        _latest_per_key,
    )


def _monthly_totals(counts: DataFrame) -> DataFrame:
    totals_df = counts.groupBy(*_MONTHLY_KEY).agg(
        *[F.sum(cell).alias(cell) for cell in metrics.CONFUSION_CELLS]
    )
    return totals_df.select("*", *metrics.exact_metrics("sensitivity", "specificity"))


def confusion_by_month(
    scores: DataFrame, responses: DataFrame, folder: str, roles: Roles = HEALTH_SURVEY
) -> StreamJob:
    """Maintain a confusion matrix per model and scoring month, using labels from a static responses table.

    The first run writes the labels to a bucketed table at ``<folder>/truth``, so the join shuffles only the batch.
    """
    labels_df = get_or_create_bucketed_table(
        filter_labelled(responses, roles).select("response_id", "label"),
        "response_id",
        f"{folder}/truth",
    )

    def compute_confusion_counts(batch_df: DataFrame) -> DataFrame:
        # Aggregate before the join to avoid skew from responses that are rescored many times.
        counts_df = batch_df.groupBy(*_MONTHLY_KEY, "response_id").agg(
            count_if("flagged").alias("said_yes"),
            count_if(~col("flagged")).alias("said_no"),
        )
        cell_exprs = (
            "said_yes * label AS tp",
            "said_yes - tp AS fp",
            "said_no * label AS fn",
            "said_no - fn AS tn",
        )
        return _monthly_totals(
            counts_df.join(labels_df, "response_id").selectExpr(
                *_MONTHLY_KEY, *cell_exprs
            )
        )

    is_flagged = valid_probability(col("prob")) >= DEFAULT_THRESHOLD
    valid_df = scores.filter(is_flagged.isNotNull())
    predictions_df = valid_df.select(
        "score_id", *SCORE_KEY, format_month("scored_at"), is_flagged.alias("flagged")
    )
    return create_upsert_job(
        deduplicate_stream(predictions_df, ["score_id"]),
        folder,
        compute_confusion_counts,
        _monthly_totals,
    )
