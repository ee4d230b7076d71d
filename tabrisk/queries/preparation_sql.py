"""DuckDB SQL equivalents of the preparation queries, except those that use random sampling."""

from __future__ import annotations

from tabrisk.queries.inputs_sql import (
    CODED,
    COMPLETE,
    FINITE_ANSWERS,
    FLAGS,
    LABEL,
    MEASURES,
    PREDICTORS,
    class_name,
    expand_template,
)

_LEVELS = expand_template("CASE WHEN # IN (0, 1) THEN # END AS #", FLAGS)
_FINITE_MEASURES = expand_template(
    "CASE WHEN isfinite(#) THEN #::DOUBLE END AS #", MEASURES
)
_Z_SCORES = expand_template(
    "(# - avg(#) OVER ()) / nullif(stddev_samp(#) OVER (), 0) AS #", MEASURES
)


def bin_number(column: str, n_bins: int) -> str:
    low = f"min({column}) OVER ()"
    high = f"max({column}) OVER ()"
    return f"CASE WHEN {column} = {low} THEN 1 ELSE ceil(({column} - {low}) * {n_bins} / ({high} - {low}))::INT END"


DEDUPLICATED_RESPONSES = f"""
    SELECT min(response_id) AS response_id, {FINITE_ANSWERS}, count(*) AS n_copies FROM responses GROUP BY ALL
"""

STAGE_SIZES = f"""
    WITH tagged AS (
        SELECT 'raw' AS stage, {LABEL} AS y FROM responses
        UNION ALL SELECT 'dedup', {LABEL} FROM ({DEDUPLICATED_RESPONSES})
        UNION ALL SELECT 'complete', {LABEL} FROM ({DEDUPLICATED_RESPONSES}) WHERE {COMPLETE}
    ),
    counted AS (SELECT stage, y, count(*) AS n FROM tagged GROUP BY ALL),
    drawn AS (SELECT y, min(n) OVER () AS m, (7 * m + 9) // 10 AS train FROM counted WHERE stage = 'complete'),
    parts AS (
        FROM counted
        UNION ALL SELECT 'balance', y, m FROM drawn
        UNION ALL SELECT 'train', y, train FROM drawn
        UNION ALL SELECT 'test', y, m - train FROM drawn
        UNION ALL SELECT 'subsample', y, (train + 9) // 10 FROM drawn
    ),
    sizes AS (
        SELECT stage, source, coalesce(sum(n), 0)::BIGINT AS n_rows,
            coalesce(sum(n) FILTER (y = 0), 0)::BIGINT AS n_no, coalesce(sum(n) FILTER (y = 1), 0)::BIGINT AS n_yes
        FROM (
            VALUES ('raw', 'raw'), ('dedup', 'raw'), ('complete', 'dedup'), ('balance', 'complete'),
                ('train', 'balance'), ('test', 'balance'), ('subsample', 'train')
        ) AS stages (stage, source) LEFT JOIN parts USING (stage)
        GROUP BY ALL
    )
    SELECT own.stage, own.n_rows, own.n_no, own.n_yes, earlier.n_rows - own.n_rows AS n_removed
    FROM sizes AS own JOIN sizes AS earlier ON own.source = earlier.stage
"""

SCREENING_ANSWERS = (
    f"SELECT screening_id, {expand_template('#', PREDICTORS)} FROM screenings"
)

ENCODED_FACTORS = f"""
    SELECT response_id, {class_name(LABEL)} AS label, CASE WHEN {LABEL} IN (0, 1) THEN {LABEL} END AS y, {_LEVELS},
        {expand_template("coalesce(responses.# NOT IN (0, 1), false)::INT", CODED, " + ")} AS n_recoded
    FROM responses
"""

ENCODED_LABELS = f"SELECT response_id, {class_name(LABEL)} AS label FROM responses"

ENCODED_FLAGS = f"SELECT response_id, {_LEVELS} FROM responses"

NUMERIC_FACTORS = f"SELECT response_id, {expand_template('CASE WHEN # IN (0, 1) THEN #::DOUBLE END AS #', CODED)} FROM responses"

STANDARDISED_MEASURES = f"SELECT response_id, {_Z_SCORES} FROM (SELECT response_id, {_FINITE_MEASURES} FROM responses)"

STANDARDISED_SCREENINGS = f"""
    WITH survey AS (SELECT {_FINITE_MEASURES} FROM responses)
    SELECT screening_id,
        {expand_template("(new.# - (SELECT avg(#) FROM survey)) / (SELECT nullif(stddev_samp(#), 0) FROM survey) AS #", MEASURES)},
        {expand_template("coalesce(new.# < (SELECT min(#) FROM survey), false)::INT", MEASURES, " + ")}
            + {expand_template("coalesce(new.# > (SELECT max(#) FROM survey), false)::INT", MEASURES, " + ")} AS n_outside
    FROM (SELECT DISTINCT screening_id, {_FINITE_MEASURES} FROM screenings) AS new
"""

BIN_NUMBERS = f"""
    SELECT response_id, {bin_number("age", 8)} AS age_bin, {bin_number("education", 5)} AS education_bin,
        {bin_number("income", 6)} AS income_bin
    FROM responses
"""

DESIGN_MATRIX = f"""
    SELECT response_id, {LABEL} AS y, (1 - highbp)::DOUBLE AS highbp0, highbp::DOUBLE AS highbp1,
        {expand_template("#::DOUBLE AS #", FLAGS[1:])}, {_Z_SCORES}
    FROM (FROM responses WHERE {COMPLETE})
"""

LONG_MEASURES = expand_template(
    f"""SELECT response_id, '#' AS feature, {class_name(LABEL)} AS label,
        CASE WHEN isfinite(#) THEN #::DOUBLE END AS value FROM responses""",
    MEASURES,
    " UNION ALL ",
)
