"""Queries that replay stored tables through the streaming jobs, stopping and restarting each job partway through."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tabrisk.models.logistic import LogisticRegression
from tabrisk.plans.training import fit_standardised
from tabrisk.queries.inputs import RESPONSE_ID, responses
from tabrisk.roles import HEALTH_SURVEY
from tabrisk.runtime import scratch_folder
from tabrisk.sources.deliveries import export_files
from tabrisk.sources.tables import read_table
from tabrisk.streaming import scores, screenings, survey
from tabrisk.streaming.replay import BATCHES_BY_RUN, assign_arrival_batch, replay


def stream_ingest_csv(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest survey CSV files as they arrive in a landing directory, returning both valid and invalid records."""
    files_df = read_table(spark, tables, "survey_files")
    scratch_dir = scratch_folder(spark, "ingest-stream")
    arrival_batch = assign_arrival_batch(files_df)
    landing_dir = f"{scratch_dir}/landing"
    for batches in BATCHES_BY_RUN:
        n_files = export_files(
            files_df.filter(arrival_batch.isin(*batches)), landing_dir
        )
        job = survey.ingest_csv(
            spark,
            landing_dir,
            scratch_dir,
            files_per_batch=max(1, math.ceil(n_files / len(batches))),
        )
        job.catch_up()
    return job.result()


def stream_dedup_responses(spark: SparkSession, tables: str) -> DataFrame:
    """Deduplicate the response stream, emitting each distinct combination of answers once."""
    df = responses(spark, tables).select("received_at", *HEALTH_SURVEY.answers)
    return replay(survey.dedup_responses, scratch_folder(spark, "dedup-stream"), df)


def stream_class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain running class counts per site and interview month."""
    df = responses(spark, tables).select(
        "received_at", "site_id", "interviewed_at", HEALTH_SURVEY.label
    )
    return replay(survey.class_balance, scratch_folder(spark, "balance-stream"), df)


def stream_upsert_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the score log into a table of the latest scores."""
    score_log_df = read_table(spark, tables, "model_scores").drop("scored_at")
    return replay(
        scores.upsert_scores, scratch_folder(spark, "upsert-stream"), score_log_df
    )


def stream_confusion_by_month(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain running confusion matrix counts per model and month."""
    job = partial(scores.confusion_by_month, responses=responses(spark, tables))
    return replay(
        job,
        scratch_folder(spark, "confusion-stream"),
        read_table(spark, tables, "model_scores"),
    )


def stream_score_screenings(spark: SparkSession, tables: str) -> DataFrame:
    """Fit and save a logistic regression model once, then use it to score screenings as they arrive."""
    scratch_dir = scratch_folder(spark, "screening-stream")
    model = fit_standardised(
        LogisticRegression(), responses(spark, tables), HEALTH_SURVEY, RESPONSE_ID
    )
    model.save(spark, f"{scratch_dir}/model")
    job = partial(screenings.score_screenings, model_path=f"{scratch_dir}/model")
    return replay(job, scratch_dir, read_table(spark, tables, "screenings"))


def stream_attach_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Join the screening stream to the stream of clinical outcomes confirmed within 90 days."""
    input_dfs = read_table(spark, tables, "screenings"), read_table(
        spark, tables, "followups"
    )
    return replay(
        screenings.attach_outcomes, scratch_folder(spark, "outcome-stream"), *input_dfs
    )
