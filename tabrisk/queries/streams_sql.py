"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from __future__ import annotations

from tabrisk.queries.inputs_sql import (
    CONFUSION_CELLS,
    LATEST_SCORES,
    FINITE_ANSWERS,
    LABEL,
    LABELLED,
)

DISTINCT_ANSWERS = f"SELECT DISTINCT {FINITE_ANSWERS} FROM responses"

MONTHLY_CLASS_COUNTS = f"""
    SELECT site_id, strftime(interviewed_at, '%Y-%m') AS month, count(*) FILTER ({LABEL} = 0) AS n_no,
        count(*) FILTER ({LABEL} = 1) AS n_yes, count(*) - n_no - n_yes AS n_unlabelled,
        n_yes / nullif(n_no + n_yes, 0) AS rate
    FROM responses GROUP BY site_id, month
"""

VERSIONED_SCORES = f"""
    SELECT *
    FROM {LATEST_SCORES}
    JOIN (SELECT model_id, response_id, count(DISTINCT score_id) AS n_versions FROM model_scores GROUP BY ALL)
        USING (model_id, response_id)
"""

MONTHLY_CONFUSION = f"""
    SELECT model_id, strftime(scored_at, '%Y-%m') AS month, {CONFUSION_CELLS},
        tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity
    FROM (SELECT DISTINCT ON (score_id) * FROM model_scores) JOIN {LABELLED} USING (response_id)
    WHERE prob BETWEEN 0 AND 1 GROUP BY model_id, month
"""

OUTCOMES_WITHIN_WINDOW = f"""
    SELECT DISTINCT followup_id, screening_id, site_id, {LABEL} AS label,
        ((epoch_us(confirmed_at) - epoch_us(screened_at)) // 86400000000)::INT AS wait_days
    FROM followups JOIN screenings USING (screening_id)
    WHERE {LABEL} IN (0, 1) AND confirmed_at BETWEEN screened_at AND screened_at + INTERVAL 90 DAYS
"""
