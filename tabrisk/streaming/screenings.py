"""Streaming jobs for the screening service: score incoming questionnaires and join them to clinical follow-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, timestamp_diff

from tabrisk.models.store import SavedModel
from tabrisk.operators.cleaning import filter_labelled
from tabrisk.plans.screening import predict_screenings
from tabrisk.roles import HEALTH_SURVEY, Roles
from tabrisk.streaming.job import StreamJob, create_append_job, deduplicate_stream

_MICROSECONDS_PER_DAY = 24 * 60 * 60 * 1_000_000


def score_screenings(
    screenings: DataFrame, model_path: str, folder: str, roles: Roles = HEALTH_SURVEY
) -> StreamJob:
    """Append a score for each new questionnaire, using the model saved at ``model_path``."""
    model = SavedModel.load(screenings.sparkSession, model_path)
    # Score before deduplicating, so that four columns are shuffled instead of every answer column.
    return create_append_job(
        deduplicate_stream(
            predict_screenings(screenings, model, roles), ["screening_id"]
        ),
        folder,
    )


def attach_outcomes(
    screenings: DataFrame,
    followups: DataFrame,
    folder: str,
    roles: Roles = HEALTH_SURVEY,
    max_wait_days: int = 90,
    n_salts: int | None = None,
) -> StreamJob:
    """Append each labelled follow-up that was confirmed within ``max_wait_days`` of its screening.

    Either side of the join may arrive first, and arbitrarily late. To handle skew, such as from a placeholder id,
    each follow-up gets one of ``n_salts`` salts (by default, the number of shuffle partitions). A screening is
    replicated only to the salts its follow-ups use, so a typical screening has one replica regardless of ``n_salts``.
    """
    n_salts = n_salts or int(
        screenings.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    deduped_screenings = deduplicate_stream(
        screenings.select("screening_id", "site_id", "screened_at"), ["screening_id"]
    )
    outcomes = filter_labelled(followups, roles).select(
        "followup_id", "screening_id", "label", "confirmed_at"
    )
    outcomes = outcomes.withColumn("salt", pmod(F.hash("followup_id"), n_salts))
    salted_outcomes = deduplicate_stream(outcomes, ["followup_id"])
    salts_in_use = deduplicate_stream(
        outcomes.select("screening_id", "salt"), ["screening_id", "salt"]
    )
    replicated_screenings = deduped_screenings.join(salts_in_use, "screening_id")
    wait_micros = timestamp_diff("MICROSECOND", "screened_at", "confirmed_at")
    matched_df = salted_outcomes.join(
        replicated_screenings, ["screening_id", "salt"]
    ).filter(wait_micros.between(0, max_wait_days * _MICROSECONDS_PER_DAY))
    wait_days = (
        timestamp_diff("DAY", "screened_at", "confirmed_at")
        .cast("int")
        .alias("wait_days")
    )
    return create_append_job(
        matched_df.select("followup_id", "screening_id", "site_id", "label", wait_days),
        folder,
    )
