"""DuckDB reference SQL for the queries over delivered CSV files."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from tabrisk.queries.inputs_sql import (
    ANSWERS,
    COMPLETE,
    FINITE_ANSWERS,
    expand_template,
)

# Splitting on quotes puts quoted text at even (1-based) indices. Mask its commas before splitting into fields.
_LINES = r"""(
    SELECT file_id, line_no, trim(text, ' ') <> '' AS is_filled, len(pieces) % 2 = 1 AS is_closed,
        [
            trim(regexp_replace(trim(field, ' '), '(?s)^"(.*)"$', '\1'), ' ')
            FOR field IN string_split(
                array_to_string([if(i % 2 = 0, replace(piece, ',', ';'), piece) FOR piece, i IN pieces], '"'), ','
            )
        ] AS fields
    FROM (
        SELECT *, string_split(text, '"') AS pieces
        FROM (
            SELECT file_id, unnest(range(1, len(lines) + 1)) AS line_no, unnest(lines) AS text
            FROM (
                SELECT file_id,
                    string_split_regex(regexp_replace(coalesce(csv_text, ''), '^\x{FEFF}', ''), '\r?\n') AS lines
                FROM survey_files
            )
        )
    )
)"""

_HEADERS = f"""(
    SELECT file_id, if(is_closed, [translate(f, '{ascii_uppercase}', '{ascii_lowercase}') FOR f IN fields], []) AS names
    FROM {_LINES} WHERE line_no = 1
)"""

ALL_RECORDS = f"""
    SELECT file_id, line_no, good, {expand_template("CASE WHEN good THEN #::DOUBLE END AS #", ANSWERS)}
    FROM (
        SELECT *, is_whole AND {expand_template("coalesce(# SIMILAR TO '-?[0-9]+([.][0-9]+)?', true)", ANSWERS, " AND ")} AS good
        FROM (
            SELECT file_id, line_no, is_closed AND len(fields) = len(names) AS is_whole,
                {expand_template("nullif(nullif(fields[list_position(names, '#')], ''), 'NA') AS #", ANSWERS)}
            FROM {_LINES} JOIN {_HEADERS} USING (file_id) WHERE line_no > 1 AND is_filled
        )
    )
"""

GOOD_RECORDS = f"SELECT * EXCLUDE (good) FROM ({ALL_RECORDS}) WHERE good"

FILE_AUDIT = f"""
    SELECT file_id, count(good) AS n_records, count(*) FILTER (NOT good) AS n_bad,
        count(*) FILTER ({COMPLETE}) AS n_complete, ({len(ANSWERS)} - len(lacking))::INT AS n_cols,
        coalesce(array_to_string(lacking, ','), '') AS absent
    FROM (SELECT file_id, [a FOR a IN {list(ANSWERS)} IF NOT list_contains(names, a)] AS lacking FROM {_HEADERS})
    LEFT JOIN ({ALL_RECORDS}) USING (file_id)
    GROUP BY file_id, lacking
"""

MERGED_SURVEY = f"""
    SELECT {FINITE_ANSWERS}, min(response_id) AS response_id, count(*) AS n_copies
    FROM (SELECT response_id, {expand_template("#::DOUBLE AS #", ANSWERS)} FROM responses UNION ALL BY NAME ({GOOD_RECORDS}))
    GROUP BY ALL
"""
