"""Brute-force DuckDB reference SQL for the exact k-NN queries. Only suitable for validating small tables."""

from __future__ import annotations

from tabrisk.queries.inputs_sql import (
    ANSWERS,
    COMPLETE,
    FLAGS,
    LABEL,
    MEASURES,
    PREDICTED,
    PREDICTORS,
    SCORABLE,
    expand_template,
)

NEAREST_RESPONSES = f"""
    WITH candidates AS (
        SELECT *, {expand_template("coalesce(1 / nullif(var_samp(#) OVER (), 0), 0) AS weight_#", MEASURES)}
        FROM (SELECT min(response_id) AS response_id, {expand_template("#", ANSWERS)} FROM responses WHERE {COMPLETE} GROUP BY ALL)
    ),
    distances AS (
        SELECT screening_id, response_id, {LABEL} AS label,
            {expand_template("abs(q.# - c.#)", (FLAGS[0], *FLAGS), " + ")}
                + {expand_template("weight_# * (q.# - c.#) * (q.# - c.#)", MEASURES, " + ")} AS sq_distance
        FROM (SELECT DISTINCT screening_id, {expand_template("#", PREDICTORS)} FROM screenings WHERE {SCORABLE}) AS q,
            candidates AS c
    )
    SELECT distances.*
    FROM distances JOIN (SELECT screening_id, min(sq_distance, 21)[-1] AS radius FROM distances GROUP BY ALL)
        USING (screening_id)
    WHERE sq_distance <= radius + 1e-9
"""

NEIGHBOUR_VOTES = f"""
    SELECT screening_id, count(*) AS n_votes, sum(label)::BIGINT AS n_yes, n_yes / n_votes AS prob,
        {PREDICTED} AS predicted, greatest(n_yes, n_votes - n_yes) / n_votes AS vote_share
    FROM ({NEAREST_RESPONSES}) GROUP BY screening_id
"""

POSITIVE_CLASS_PROBABILITIES = (
    f"SELECT screening_id, predicted, vote_share, prob FROM ({NEIGHBOUR_VOTES})"
)
