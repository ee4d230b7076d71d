"""Schemas and readers for the health survey and screening service tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabrisk.roles import HEALTH_SURVEY
from tabrisk.sources import files

_PREDICTORS = ", ".join(
    f"{name} {'double' if name == 'bmi' else 'int'}"
    for name in HEALTH_SURVEY.predictors
)

# Timestamps are UTC and are read as timestamp_ntz, so that results do not depend on the session time zone.
SCHEMAS = {
    "responses": (
        "response_id bigint, site_id bigint, survey_year int, interviewed_at timestamp_ntz, "
        f"received_at timestamp_ntz, diabetes_binary int, {_PREDICTORS}, remark string"
    ),
    "survey_files": (
        "file_id bigint, site_id bigint, file_name string, received_at timestamp_ntz, csv_text string"
    ),
    "model_scores": (
        "score_id bigint, model_id bigint, response_id bigint, prob double, "
        "scored_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "screenings": (
        "screening_id bigint, site_id bigint, screened_at timestamp_ntz, "
        f"received_at timestamp_ntz, {_PREDICTORS}"
    ),
    "followups": (
        "followup_id bigint, screening_id bigint, diabetes_binary int, "
        "confirmed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "models": "model_id bigint, model_name string, model_family string",
    "sites": "site_id bigint, site_name string, district string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a folder of files, with its declared schema."""
    path = f"{folder}/{name}.parquet"
    files.require_exists(spark, path, f"table {name}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, infer_types: bool = True
) -> DataFrame:
    """Read well-formed CSV files with a common header. Without a ``schema``, an extra pass infers the types.

    If ``infer_types`` is false, all columns are read as strings instead. Use ``sources.deliveries`` for files from
    multiple senders or with malformed records.
    """
    files.require_exists(spark, path, "CSV input")
    files.require_visible(spark, path)
    options = {
        "header": True,
        "enforceSchema": False,
        "escape": '"',
        "nullValue": "NA",
        "mode": "FAILFAST",
    }
    return spark.read.csv(
        path, schema, inferSchema=infer_types and schema is None, **options
    )
