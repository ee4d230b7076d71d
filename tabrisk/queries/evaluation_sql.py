"""DuckDB reference SQL for the exact evaluation queries."""

from __future__ import annotations

from tabrisk.queries.inputs_sql import (
    CONFUSION_CELLS,
    LATEST_SCORES,
    LABEL,
    LABELLED,
    PREDICTED,
    class_name,
    rounded_ratio,
)

_PAIRS = f"""(
    SELECT model_id, response_id, site_id, y, prob
    FROM {LATEST_SCORES} JOIN {LABELLED} USING (response_id) WHERE prob IS NOT NULL
)"""


def _metric_counts_sql(group_by: str) -> str:
    """Build a subquery that computes confusion counts and the Mann-Whitney rank-sum AUC per group."""
    return f"""(
        SELECT {group_by}, {CONFUSION_CELLS}, count(*) AS n, tp + fn AS n_yes, fp + tn AS n_no,
            sum(y * doubled_rank) - n_yes * (n_yes + 1) AS half_wins,
            half_wins / nullif(2 * n_yes * n_no, 0) AS exact_auc
        FROM (
            SELECT *, 2 * rank() OVER (PARTITION BY {group_by} ORDER BY prob) - 1
                + count(*) OVER (PARTITION BY {group_by}, prob) AS doubled_rank
            FROM {_PAIRS}
        )
        GROUP BY {group_by}
    )"""


_METRIC_COUNTS = _metric_counts_sql("model_id")

_RANKED_METRICS = f"""(
    SELECT *, (row_number() OVER (ORDER BY auc DESC NULLS LAST, model_id))::INT AS rank
    FROM (
        SELECT *, {rounded_ratio("tp + tn", "n", 4)} AS accuracy, {rounded_ratio("tp", "n_yes", 4)} AS sensitivity,
            {rounded_ratio("tn", "n_no", 4)} AS specificity, {rounded_ratio("tp", "tp + fp", 4)} AS "precision",
            {rounded_ratio("2 * nullif(tp, 0)", "2 * tp + fp + fn", 4)} AS f1,
            {rounded_ratio("half_wins", "2 * n_yes * n_no", 4)} AS auc
        FROM {_METRIC_COUNTS} LEFT JOIN models USING (model_id)
    )
)"""

_POINTS = f"""(
    SELECT model_id, threshold, row_number() OVER downwards - 1 AS point_no,
        (sum(yes) OVER downwards)::BIGINT AS tp, (sum(no) OVER downwards)::BIGINT AS fp,
        (sum(yes) OVER whole)::BIGINT AS n_yes, (sum(no) OVER whole)::BIGINT AS n_no,
        tp / nullif(n_yes, 0) AS sensitivity, (n_no - fp) / nullif(n_no, 0) AS specificity
    FROM (
        SELECT model_id, prob AS threshold, sum(y) AS yes, sum(1 - y) AS no FROM {_PAIRS} GROUP BY ALL
        UNION ALL SELECT DISTINCT model_id, NULL, 0, 0 FROM {_PAIRS}
    )
    WINDOW whole AS (PARTITION BY model_id), downwards AS (PARTITION BY model_id ORDER BY threshold DESC NULLS FIRST)
)"""

_METRICS = 'accuracy, sensitivity, specificity, "precision", f1, auc'

CLASSIFIED_SCORES = f"SELECT *, {PREDICTED} AS predicted FROM {LATEST_SCORES}"

SCORES_WITH_TRUTH = f"""
    SELECT scores.*, {class_name(LABEL)} AS actual,
        CASE WHEN responses.response_id IS NULL THEN 'no_response' WHEN actual IS NULL THEN 'no_label'
            WHEN prob IS NULL THEN 'bad_prob' ELSE 'ok' END AS status
    FROM ({CLASSIFIED_SCORES}) AS scores LEFT JOIN responses ON scores.response_id = responses.response_id
"""

CONFUSION_TABLES = f"""
    SELECT model_id, unnest(['Yes', 'Yes', 'No', 'No']) AS predicted, unnest(['Yes', 'No', 'Yes', 'No']) AS actual,
        unnest([tp, fp, fn, tn]) AS n
    FROM {_METRIC_COUNTS}
"""

THRESHOLD_METRICS = f"""
    SELECT model_id, tp, fp, fn, tn, (tp + tn) / n AS accuracy, tp / nullif(n_yes, 0) AS sensitivity,
        tn / nullif(n_no, 0) AS specificity, tp / nullif(tp + fp, 0) AS "precision",
        CASE WHEN tp > 0 THEN 2 / (1 / "precision" + 1 / sensitivity) END AS f1
    FROM {_METRIC_COUNTS}
"""

LEADERBOARD = f"SELECT model_id, model_name, rank, n, {_METRICS} FROM {_RANKED_METRICS}"

PUBLISHED_METRICS = f"SELECT model_id, {_METRICS} FROM {_RANKED_METRICS}"

OPERATING_POINTS = f"SELECT model_id, sensitivity, specificity FROM {_RANKED_METRICS}"

MISS_RATE_RANKING = f"""
    SELECT model_id, n_yes, fn, fn / nullif(n_yes, 0) AS miss_rate,
        (row_number() OVER (ORDER BY miss_rate NULLS LAST, fn, model_id))::INT AS rank
    FROM {_METRIC_COUNTS}
"""

ROC_CURVES = (
    f"SELECT model_id, point_no, threshold, sensitivity, specificity FROM {_POINTS}"
)

AUCS_WITH_LEGEND = f"""
    SELECT model_id, n_yes, n_no, exact_auc AS auc,
        printf('%s (%.3f)', model_name, {rounded_ratio("half_wins", "2 * n_yes * n_no", 3)}) AS legend
    FROM {_METRIC_COUNTS} LEFT JOIN models USING (model_id)
"""

BEST_MODEL_SCORES = f"""
    SELECT response_id, model_id, y AS label, prob, {PREDICTED} AS predicted
    FROM {_PAIRS} WHERE model_id = (SELECT model_id FROM {_RANKED_METRICS} WHERE rank = 1)
"""

BEST_MODEL_CONFUSION = f"""
    SELECT predicted, actual, model_id, model_name, cells.n, format('{{:,}}', cells.n) AS n_text
    FROM ({CONFUSION_TABLES}) AS cells JOIN {_RANKED_METRICS} USING (model_id) WHERE rank = 1
"""

LONG_METRICS = f"""
    SELECT model_id, unnest(['Accuracy', 'F1', 'AUC']) AS metric, unnest([accuracy, f1, auc]) AS value, mean_value,
        position
    FROM (
        SELECT *, (accuracy + f1 + auc) / 3 AS mean_value,
            (row_number() OVER (ORDER BY round(accuracy + f1 + auc, 4) NULLS LAST, model_id))::INT AS position
        FROM {_RANKED_METRICS}
    )
"""

AUC_GAPS = f"""
    SELECT model_id, model_family, auc, first(model_id) OVER (ORDER BY rank) AS best_model_id,
        round(max(auc) OVER () - auc, 4) AS gap
    FROM {_RANKED_METRICS}
"""

SITE_METRICS = f"""
    SELECT model_id, site_id, n, n_yes, tp / nullif(n_yes, 0) AS sensitivity, tn / nullif(n_no, 0) AS specificity,
        exact_auc AS auc, overall_auc
    FROM {_metric_counts_sql("model_id, site_id")}
    JOIN (SELECT model_id, exact_auc AS overall_auc FROM {_METRIC_COUNTS}) USING (model_id)
"""

SENSITIVITY_THRESHOLDS = f"""
    SELECT model_id, target_pct, threshold, tp + fp AS n_flagged, sensitivity, specificity
    FROM (SELECT *, unnest([80, 90, 95]) AS target_pct FROM {_POINTS} WHERE n_yes > 0)
    WHERE 100 * tp >= target_pct * n_yes
    QUALIFY row_number() OVER (PARTITION BY model_id, target_pct ORDER BY point_no) = 1
"""

MIN_COST_THRESHOLDS = f"""
    SELECT model_id, miss_cost, threshold, points.n_yes - points.tp AS fn, points.fp,
        miss_cost * (points.n_yes - points.tp) + points.fp AS cost, miss_cost * half.fn + half.fp AS default_cost
    FROM (SELECT *, unnest([2, 5, 10]) AS miss_cost FROM {_POINTS}) AS points JOIN {_METRIC_COUNTS} AS half USING (model_id)
    QUALIFY row_number() OVER (PARTITION BY model_id, miss_cost ORDER BY cost, point_no) = 1
"""

AUC_DIFFERENCES = f"""
    WITH shared AS (
        SELECT a.model_id AS model_a, b.model_id AS model_b, response_id, a.y, a.prob AS pa, b.prob AS pb
        FROM {_PAIRS} a JOIN {_PAIRS} b USING (response_id) WHERE a.model_id < b.model_id
    ),
    placements AS (
        SELECT own.model_a, own.model_b, own.y,
            avg((1 + sign(own.pa - other.pa) * (2 * own.y - 1)) / 2) AS a,
            avg((1 + sign(own.pb - other.pb) * (2 * own.y - 1)) / 2) AS b
        FROM shared own LEFT JOIN shared other
            ON own.model_a = other.model_a AND own.model_b = other.model_b AND other.y = 1 - own.y
        GROUP BY own.model_a, own.model_b, own.response_id, own.y
    )
    SELECT model_a, model_b, count(*) FILTER (y = 1) AS n_yes, count(*) FILTER (y = 0) AS n_no,
        avg(a) FILTER (y = 1) AS auc_a, avg(b) FILTER (y = 1) AS auc_b,
        sqrt(var_samp(a - b) FILTER (y = 1) / n_yes + var_samp(a - b) FILTER (y = 0) / n_no) AS se,
        abs(auc_a - auc_b) > 1.96 * se AS significant
    FROM placements GROUP BY model_a, model_b
"""
