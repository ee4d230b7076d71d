"""Streaming jobs that process survey files and responses during data collection."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, date_format, to_date, try_divide

from tabrisk.functions.answers import level, normalised_answers
from tabrisk.plans.ingestion import report_skipped_files
from tabrisk.roles import HEALTH_SURVEY, Roles
from tabrisk.runtime import Workspace, clone_session
from tabrisk.sources import deliveries, files
from tabrisk.sources.merged import MergeOnReadTable
from tabrisk.streaming.job import (
    StreamJob,
    create_append_job,
    deduplicate_stream,
    create_overwrite_job,
)


def format_month(timestamp_col: str) -> Column:
    """Format a ``timestamp_ntz`` column as year and month, such as '2019-03'."""
    return date_format(to_date(timestamp_col), "yyyy-MM").alias("month")


def get_quarantine_table(spark: SparkSession, folder: str) -> MergeOnReadTable:
    """Return the table of bad records quarantined by ``ingest_csv``."""
    return MergeOnReadTable(
        spark,
        f"{folder}/quarantine",
        "file_id bigint, line_no bigint, text string, reason string",
    )


def ingest_csv(
    spark: SparkSession,
    csv_folder: str,
    folder: str,
    roles: Roles = HEALTH_SURVEY,
    files_per_batch: int = 10_000,
) -> StreamJob:
    """Watch ``csv_folder`` and append each new file's records exactly once. Bad records are also quarantined.

    Files that are not deliveries are listed in ``<folder>/skipped_files``, refreshed at startup and after each batch.
    """
    files.require_exists(spark, csv_folder, "folder of CSV deliveries")
    answers_ddl = ", ".join(f"{name} double" for name in roles.answers)
    table = MergeOnReadTable(
        spark,
        f"{folder}/table",
        f"file_id bigint, line_no bigint, good boolean, {answers_ddl}",
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Workspace(spark, "batch") as workspace:
            records = deliveries.parse_records(
                deliveries.number_lines(batch_df, csv_folder, roles, workspace.stage),
                roles,
            )
            records.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                get_quarantine_table(spark, folder).merge_batch(
                    deliveries.bad_records(records), batch_id
                )
                table.merge_batch(records.drop("text", "reason"), batch_id)
            finally:
                records.unpersist()
        report_skipped_files(spark, csv_folder, folder)

    report_skipped_files(spark, csv_folder, folder)
    # List each batch's new files with one task per core instead of one task per file.
    n_cores = spark.sparkContext.defaultParallelism
    session = clone_session(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_cores}
    )
    # With the default maxFileAge, Spark would skip a file that arrives with a modification time over a week old.
    options = {
        **deliveries.TEXT_OPTIONS,
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
    }
    text_stream = session.readStream.load(csv_folder, "text", **options)
    return StreamJob(
        session,
        folder,
        deliveries.with_origin(text_stream).writeStream.foreachBatch(ingest_batch),
        table.read,
    )


def dedup_responses(
    responses: DataFrame, folder: str, roles: Roles = HEALTH_SURVEY
) -> StreamJob:
    """Deduplicate responses on their normalised answers and append each distinct combination once."""
    return create_append_job(
        deduplicate_stream(
            responses.select(*normalised_answers(roles)), list(roles.answers)
        ),
        folder,
    )


def class_balance(
    responses: DataFrame, folder: str, roles: Roles = HEALTH_SURVEY
) -> StreamJob:
    """Maintain class counts per site and interview month. Late rows are counted by event time."""
    label = level(roles.label)
    counts_df = responses.groupBy("site_id", format_month("interviewed_at")).agg(
        count_if(label == 0).alias("n_no"),
        count_if(label == 1).alias("n_yes"),
        count_if(label.isNull()).alias("n_unlabelled"),
    )
    return create_overwrite_job(
        counts_df.withColumn("rate", try_divide("n_yes", col("n_no") + col("n_yes"))),
        folder,
    )
