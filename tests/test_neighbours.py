"""Tests for nearest-neighbour search and the k-NN join, using brute-force pairwise distances as the reference."""

import logging

import numpy as np
import pandas as pd
import pytest
from hypothesis import settings
from tabrisk.queries import neighbours as neighbour_queries
from tabrisk.queries.neighbours_sql import NEAREST_RESPONSES
from tabrisk.roles import Roles
from tabrisk.runtime import create_small_df
from tabrisk.sources import files
from tests.checks import collect_pandas, run_sql

SINGLE_FEATURE_ROLES = Roles("label", (), ("x",))


def pairwise_squared_distances(queries, points):
    return ((queries[:, None] - points[None]) ** 2).sum(axis=2)


@pytest.mark.parametrize("which", ["awkward_tables", "tables"])
def test_approx_knn_join_meets_recall_target(spark, request, caplog, which):
    tables = request.getfixturevalue(which)
    with caplog.at_level(logging.INFO, "tabrisk"):
        approx = collect_pandas(neighbour_queries.approx_knn_join(spark, tables))
    exact = run_sql(NEAREST_RESPONSES, tables).to_pandas()
    assert "Recall by share" in caplog.text
    assert set(approx.screening_id) == set(exact.screening_id) and set(
        approx.groupby("screening_id").size()
    ) == {21}
    assert len(
        approx.merge(exact, on=["screening_id", "response_id", "label"])
    ) >= 0.9 * len(approx)
