"""DeLong's test for the difference between two models' AUCs (DeLong, DeLong and Clarke-Pearson, 1988)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    map_from_entries,
    struct,
    transform_values,
    try_divide,
    var_samp,
    when,
)

from tabrisk.functions.ratios import widen_count
from tabrisk.operators.roc import operating_points
from tabrisk.runtime import staged


def auc_differences(
    predictions_df: DataFrame, model_col: str, case_col: str, critical_z: float = 1.96
) -> DataFrame:
    """Return each model pair's AUCs on the cases both scored, and the standard error ``se`` of the difference.

    ``predictions_df`` must have at most one row per model and case. A case's placement value is the fraction of the
    opposite class it is ranked correctly against, with ties counting as half. Placement values are derived from each
    model's ROC curve, which avoids pairwise comparison of cases. Each score is shuffled once, together with its
    placement values for the comparisons with all other models.
    """
    scores_df = predictions_df.select(
        col(model_col).alias("model"), col(case_col).alias("case"), "label", "prob"
    )
    other_models = array_remove(
        collect_list("model").over(Window.partitionBy("case")), col("model")
    )
    scores_df = staged(scores_df.withColumn("rivals", other_models))

    points_df = operating_points(
        scores_df.withColumn("rival", explode("rivals")), ["model", "rival"]
    )
    placements = expr("array(2 * tp - yes, 2 * (n_no - fp) + no)")
    per_score = points_df.groupBy("model", col("threshold").alias("prob"))
    per_score = per_score.agg(
        map_from_entries(collect_list(struct("rival", placements))).alias("half_wins")
    )
    case_placements = transform_values(
        "half_wins", lambda _, by_label: by_label[col("label")]
    ).alias("half_wins")
    per_case = scores_df.join(per_score, ["model", "prob"]).groupBy("case", "label")
    per_case = per_case.agg(
        collect_list(struct("model", case_placements)).alias("placed")
    )

    model_pairs_df = per_case.withColumn("a", explode("placed")).withColumn(
        "b", explode("placed")
    )
    model_pairs_df = model_pairs_df.filter("a.model < b.model").selectExpr(
        "a.model AS model_a",
        "b.model AS model_b",
        "label",
        "a.half_wins[b.model] AS a",
        "b.half_wins[a.model] AS b",
    )
    is_positive = col("label") == 1
    placement_diff = col("a") - col("b")
    totals_df = model_pairs_df.groupBy("model_a", "model_b").agg(
        count_if(is_positive).alias("n_yes"),
        count_if(~is_positive).alias("n_no"),
        *[
            F.sum(when(is_positive, widen_count(col(side)))).cast("double").alias(side)
            for side in "ab"
        ],
        var_samp(when(is_positive, placement_diff)).alias("variance_yes"),
        var_samp(when(~is_positive, placement_diff)).alias("variance_no"),
    )
    auc_denominator = 2.0 * col("n_yes") * col("n_no")
    aucs = [try_divide(side, auc_denominator).alias(f"auc_{side}") for side in "ab"]
    se = try_divide(
        expr("sqrt(variance_yes * n_yes + variance_no * n_no)"), auc_denominator
    ).alias("se")
    result_df = totals_df.select("model_a", "model_b", "n_yes", "n_no", *aucs, se)
    return result_df.withColumn(
        "significant", F.abs(col("auc_a") - col("auc_b")) > critical_z * col("se")
    )
