"""Publish a leaderboard of the external models whose predictions are recorded in the score log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tabrisk.functions.classes import class_indicator
from tabrisk.operators import metrics
from tabrisk.operators.scores import join_ground_truth
from tabrisk.roles import HEALTH_SURVEY, Roles
from tabrisk.runtime import staged
from tabrisk.sources.results import write_result

log = logging.getLogger(__name__)


def publish_leaderboard(
    score_log: DataFrame,
    responses: DataFrame,
    models: DataFrame,
    output_dir: str,
    roles: Roles = HEALTH_SURVEY,
) -> DataFrame:
    """Write the leaderboard as Parquet and CSV, plus score counts by status. A rerun overwrites all three."""
    scores_df = staged(
        join_ground_truth(score_log, responses, roles).select(
            "model_id", class_indicator(col("actual")).alias("label"), "prob", "status"
        )
    )
    audit_df = write_result(
        scores_df.groupBy("status").agg(count("*").alias("n")),
        f"{output_dir}/score_audit",
    )
    log.info("Current scores by status: %s", dict(audit_df.collect()))

    ranked_df = metrics.leaderboard(
        metrics.compute_metric_stats(
            scores_df.filter(col("status") == "ok"), ["model_id"]
        ),
        "model_id",
    )
    enriched_df = ranked_df.join(models, "model_id", "left").select(
        "model_id", "model_name", "rank", "n", *metrics.METRICS
    )
    leaderboard_df = write_result(enriched_df, f"{output_dir}/leaderboard")
    write_result(
        leaderboard_df.coalesce(1).sortWithinPartitions("rank"),
        f"{output_dir}/leaderboard_csv",
        "csv",
    )
    return leaderboard_df
