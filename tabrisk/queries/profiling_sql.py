"""DuckDB SQL equivalents of the exact (non-approximate) profiling queries."""

from __future__ import annotations

from tabrisk.queries.inputs_sql import (
    ANSWERS,
    CODED,
    LABEL,
    LABELLED,
    MEASURES,
    expand_template,
    rounded_ratio,
)
from tabrisk.queries.preparation_sql import bin_number
from tabrisk.roles import RISK_FACTORS

_LONG_ANSWERS = f"""(
    SELECT *, CASE WHEN isfinite(raw) AND (position > {len(CODED)} OR raw IN (0, 1)) THEN raw END AS value
    FROM (
        SELECT response_id, survey_year, unnest(range(1, {len(ANSWERS) + 1})) AS position,
            unnest({list(ANSWERS)}) AS feature, unnest([{expand_template("#::DOUBLE", ANSWERS)}]) AS raw
        FROM responses
    )
)"""


def _percent(numerator: str, denominator: str, places: int) -> str:
    return f"printf('%.{places}f%%', {rounded_ratio(f'100 * {numerator}', denominator, places)})"


def _binned(column: str, n_bins: int) -> str:
    return f"""(
        SELECT y, label, bin, low + (bin - 1) * span / {n_bins} - (bin = 1)::INT * span / 1000 AS lo,
            low + bin * span / {n_bins} + (bin = {n_bins})::INT * span / 1000 AS hi
        FROM (
            SELECT y, label, {bin_number(column, n_bins)} AS bin, min({column}) OVER () AS low,
                max({column}) OVER () - min({column}) OVER () AS span
            FROM {LABELLED} WHERE {column} IS NOT NULL
        )
    )"""


def _rate_by_bin(column: str, n_bins: int, places: int) -> str:
    return f"""
        SELECT bin, lo, hi, count(*) AS n, avg(y) AS rate, {_percent("sum(y)", "count(*)", places)} AS rate_text
        FROM {_binned(column, n_bins)} GROUP BY bin, lo, hi
    """


COLUMN_PROFILE = f"""
    SELECT feature,
        CASE WHEN position = 1 THEN 'label' WHEN position <= {len(CODED)} THEN 'flag' ELSE 'measure' END AS role,
        count(response_id) - count(*) FILTER (isfinite(raw)) AS n_missing,
        count(*) FILTER (isfinite(raw) AND value IS NULL) AS n_off_level, count(value) AS n_valid,
        count(DISTINCT value) AS n_distinct, min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
        stddev_samp(value) AS sd
    FROM (SELECT unnest({list(ANSWERS)}) AS feature, unnest(range(1, {len(ANSWERS) + 1})) AS position)
    LEFT JOIN {_LONG_ANSWERS} USING (feature, position)
    GROUP BY feature, position
"""

YEARLY_DRIFT = f"""
    SELECT *, (mean - first(mean) OVER years) / nullif(first(sd) OVER years, 0) AS shift
    FROM (
        SELECT survey_year, feature, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd
        FROM {_LONG_ANSWERS} WHERE survey_year IS NOT NULL AND position > 1 GROUP BY ALL
    )
    WINDOW years AS (PARTITION BY feature ORDER BY survey_year)
"""

CLASS_BALANCE = f"""
    SELECT label, n, n / nullif(total, 0) AS share, format('{{:,}}', n) AS n_text,
        {_percent("n", "total", 1)} AS share_text, ((SELECT count(*) FROM responses) - total)::BIGINT AS n_unlabelled
    FROM (
        SELECT label, count(y) AS n, sum(count(y)) OVER () AS total
        FROM (VALUES ('No'), ('Yes')) AS classes (label) LEFT JOIN {LABELLED} USING (label) GROUP BY label
    )
"""

RATE_BY_AGE_BIN = _rate_by_bin("age", 8, places=0)

RATE_BY_EDUCATION_BIN = _rate_by_bin("education", 5, places=1)

RATE_BY_ROUNDED_HEALTH = f"""
    SELECT round_even(z, 1) + 0.0 AS g, count(*) AS n, avg(y) AS rate
    FROM (SELECT y, (genhlth - avg(genhlth) OVER ()) / nullif(stddev_samp(genhlth) OVER (), 0) AS z FROM {LABELLED})
    WHERE z IS NOT NULL GROUP BY g HAVING n >= 50
"""

SHARE_WITHIN_INCOME_BIN = f"""
    SELECT bin, label, lo, hi, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY bin) AS pct
    FROM {_binned("income", 6)} GROUP BY bin, label, lo, hi
"""

FLAG_PREVALENCE = expand_template(
    f"""SELECT label, '#' AS feature, count(*) FILTER (# IN (0, 1)) AS n, count(*) FILTER (# = 1) AS n_with,
        n_with / nullif(n, 0) AS rate FROM {LABELLED} GROUP BY label""",
    RISK_FACTORS,
    " UNION ALL ",
)

PREVALENCE_GAP = f"""
    SELECT feature, rate_no, rate_yes, rate_yes - rate_no AS gap,
        (row_number() OVER (ORDER BY round(abs(rate_yes - rate_no), 14) DESC NULLS LAST, position))::INT AS rank
    FROM (
        SELECT feature, list_position({list(RISK_FACTORS)}, feature) AS position,
            max(rate) FILTER (label = 'No') AS rate_no, max(rate) FILTER (label = 'Yes') AS rate_yes
        FROM (SELECT unnest({list(RISK_FACTORS)}) AS feature) LEFT JOIN ({FLAG_PREVALENCE}) USING (feature)
        GROUP BY feature
    )
"""

SITE_PREVALENCE = f"""
    SELECT ['site', 'district', NULL, 'all'][grouping(district, site_id) + 1] AS level, district, site_id,
        count(*) AS n, sum(y)::BIGINT AS n_yes, avg(y) AS rate, count(*) / (SELECT count(*) FROM {LABELLED}) AS share
    FROM {LABELLED} LEFT JOIN sites USING (site_id)
    GROUP BY ROLLUP (district, site_id) HAVING n > 0
"""

_SITE_RATES = f"(SELECT site_id, count(*) AS n, sum(y)::BIGINT AS n_yes, avg(y) AS rate FROM {LABELLED} GROUP BY ALL)"

MIN_SUPPORT_SITE_RATES = f"SELECT * FROM {_SITE_RATES} WHERE n >= 50"

NAMED_SITE_RATES = f"SELECT * FROM {_SITE_RATES} LEFT JOIN sites USING (site_id)"

ROUNDED_SITE_RATES = f"""
    SELECT site_id, n, {rounded_ratio("n_yes", "n", 1)} AS rate_1, {rounded_ratio("n_yes", "n", 3)} AS rate_3,
        {rounded_ratio("n_yes", "n", 4)} AS rate_4
    FROM {_SITE_RATES}
"""

YEAR_LABELS = f"""
    SELECT survey_year, format('{{:,}}', count(*)) AS n_text, {_percent("sum(y)", "count(*)", 1)} AS rate_text,
        printf('%d (%.3f)', survey_year, {rounded_ratio("sum(y)", "count(*)", 3)}) AS legend
    FROM {LABELLED} GROUP BY survey_year
"""

_CORRELATIONS = f"""(
    WITH answers AS {_LONG_ANSWERS},
    cells AS (SELECT feature_a, unnest({list(ANSWERS)}) AS feature_b FROM unnest({list(ANSWERS)}) AS t (feature_a)),
    measured AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS n,
            CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value) THEN corr(a.value, b.value) END AS r
        FROM answers AS a JOIN answers AS b USING (response_id)
        WHERE a.value IS NOT NULL AND b.value IS NOT NULL GROUP BY ALL
    )
    SELECT feature_a, feature_b, coalesce(n, 0) AS n, r, list_position({list(ANSWERS)}, feature_a) AS a,
        list_position({list(ANSWERS)}, feature_b) AS b
    FROM cells LEFT JOIN measured USING (feature_a, feature_b)
)"""

CORRELATION_MATRIX = f"SELECT feature_a, feature_b, n, r FROM {_CORRELATIONS}"

TOP_LABEL_CORRELATIONS = f"""
    SELECT feature, rank, n, round_even(r, 3) AS r
    FROM (
        SELECT feature_b AS feature, (row_number() OVER (ORDER BY round(r, 12) DESC, b))::INT AS rank, n, r
        FROM {_CORRELATIONS} WHERE feature_a = '{LABEL}' AND b > 1 AND r IS NOT NULL
    )
    WHERE rank <= 6
"""

COLLINEAR_PAIRS = f"""
    SELECT feature_a, feature_b, r, coalesce(round(abs(r), 12) > 0.5, false) AS flagged,
        (row_number() OVER (ORDER BY round(abs(r), 12) DESC NULLS LAST, a, b))::INT AS rank
    FROM {_CORRELATIONS} WHERE a > 1 AND a < b
"""

_VALUES_WITH_FENCES = f"""(
    WITH long AS (
        FROM (
            SELECT label, unnest({list(MEASURES)}) AS feature, unnest([{expand_template("#::DOUBLE", MEASURES)}]) AS value
            FROM {LABELLED}
        )
        WHERE isfinite(value)
    )
    SELECT *, CASE WHEN value < q1 - 1.5 * (q3 - q1) - 1e-9 THEN 'low'
        WHEN value > q3 + 1.5 * (q3 - q1) + 1e-9 THEN 'high' END AS side
    FROM long JOIN (
        SELECT feature, label, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
            quantile_cont(value, 0.75) AS q3
        FROM long GROUP BY ALL
    ) USING (feature, label)
)"""

BOX_PLOTS = f"""
    SELECT feature, label, count(*) AS n, min(value) FILTER (side IS NULL) AS whisker_lo, q1, median, q3,
        max(value) FILTER (side IS NULL) AS whisker_hi, count(side) AS n_outliers
    FROM {_VALUES_WITH_FENCES} GROUP BY ALL
"""

BOX_PLOT_OUTLIERS = f"""
    SELECT feature, label, value, side, count(*) AS n FROM {_VALUES_WITH_FENCES} WHERE side IS NOT NULL GROUP BY ALL
"""

BMI_DENSITY = f"""
    WITH used AS (SELECT label, bmi FROM {LABELLED} WHERE isfinite(bmi)),
    classes AS (
        SELECT label, quantile_cont(bmi, 0.75) - quantile_cont(bmi, 0.25) AS iqr,
            0.9 * least(stddev_samp(bmi), nullif(iqr, 0) / 1.34) * pow(count(*), -0.2) AS bandwidth
        FROM used GROUP BY label HAVING min(bmi) < max(bmi)
    ),
    grid AS (
        SELECT *, (SELECT min(bmi) FROM used) + (point_no - 1) * (SELECT max(bmi) - min(bmi) FROM used) / 511 AS x
        FROM (SELECT label, bandwidth, unnest(range(1, 513))::INT AS point_no FROM classes)
    )
    SELECT label, point_no, x, bandwidth, CASE WHEN mean < 1e-12 THEN 0 ELSE mean END AS density
    FROM (
        SELECT label, point_no, x, bandwidth,
            avg(exp(-pow((x - bmi) / bandwidth, 2) / 2)) / (bandwidth * sqrt(2 * pi())) AS mean
        FROM grid JOIN used USING (label) GROUP BY label, point_no, x, bandwidth
    )
"""

HEALTH_ON_BMI_LINES = f"""
    SELECT label, count(*) AS n, CASE WHEN min(bmi) < max(bmi) THEN regr_slope(genhlth, bmi) END AS slope,
        CASE WHEN min(bmi) < max(bmi) THEN regr_intercept(genhlth, bmi) END AS intercept,
        min(bmi) AS x_min, max(bmi) AS x_max
    FROM {LABELLED} WHERE isfinite(bmi) AND genhlth IS NOT NULL GROUP BY label
"""
