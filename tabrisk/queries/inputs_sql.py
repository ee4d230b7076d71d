"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Iterable

from tabrisk.roles import HEALTH_SURVEY

LABEL = HEALTH_SURVEY.label
FLAGS = HEALTH_SURVEY.flags
MEASURES = HEALTH_SURVEY.measures
CODED = HEALTH_SURVEY.coded
PREDICTORS = HEALTH_SURVEY.predictors
ANSWERS = HEALTH_SURVEY.answers


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render ``template`` once per name, substituting the name for every ``#``, and join with ``separator``."""
    return separator.join(template.replace("#", name) for name in names)


def class_name(label: str) -> str:
    return f"CASE {label} WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' END"


def rounded_units(numerator: str, denominator: str, places: int) -> str:
    """Build SQL for a ratio scaled by ``10**places`` and rounded half to even.

    The expression rounds half up, then subtracts one if a tie was rounded to an odd integer.
    """
    doubled = f"(2 * {10**places} * ({numerator})::HUGEINT)"
    divisor = f"nullif({denominator}, 0)::HUGEINT"
    return f"(({doubled} + {divisor}) // (2 * {divisor}) - ({doubled} % (4 * {divisor}) = {divisor})::INT)::BIGINT"


def rounded_ratio(numerator: str, denominator: str, places: int) -> str:
    return f"({rounded_units(numerator, denominator, places)} / {10**places})"


SCORABLE = f"{expand_template('# IN (0, 1)', FLAGS, ' AND ')} AND {expand_template('isfinite(#)', MEASURES, ' AND ')}"
COMPLETE = f"{LABEL} IN (0, 1) AND {SCORABLE}"
FINITE_ANSWERS = expand_template("CASE WHEN isfinite(#) THEN # END AS #", ANSWERS)
LABELLED = f"(SELECT *, {LABEL} AS y, {class_name(LABEL)} AS label FROM responses WHERE {LABEL} IN (0, 1))"
PREDICTED = class_name("(prob >= 0.5)::INT")

LATEST_SCORES = """(
    SELECT model_id, response_id, score_id, CASE WHEN prob BETWEEN 0 AND 1 THEN prob END AS prob
    FROM model_scores
    QUALIFY row_number() OVER (PARTITION BY model_id, response_id ORDER BY score_id DESC) = 1
)"""

CONFUSION_CELLS = """
    count(*) FILTER (prob >= 0.5 AND y = 1) AS tp, count(*) FILTER (prob >= 0.5 AND y = 0) AS fp,
    count(*) FILTER (prob < 0.5 AND y = 1) AS fn, count(*) FILTER (prob < 0.5 AND y = 0) AS tn
"""
