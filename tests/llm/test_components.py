import random

import pytest

from tabrisk.llm import components
from tabrisk.runtime import Workspace, create_small_df
from tests.llm.rows import reference_connected_components


@pytest.mark.parametrize("edges_per_task", [10_000, 120])
def test_components_match_reference_on_chain_star_and_random_graphs(
    spark, monkeypatch, edges_per_task
):
    monkeypatch.setattr(components, "MAX_EDGES_PER_TASK", edges_per_task)
    rng = random.Random(0)
    chain_edges = [(i, i + 7) for i in range(200)]
    star_edges = [(1_000, i) for i in range(900, 1_100) if i != 1_000]
    random_edges = [tuple(rng.sample(range(-300, 0), 2)) for _ in range(170)]
    edges = chain_edges + star_edges + random_edges + star_edges[:5]
    with Workspace(spark, "test") as workspace:
        actual = components.connected_components(
            create_small_df(spark, edges, "a long, b long"), workspace
        ).collect()
    assert sorted(actual) == sorted(
        reference_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )
