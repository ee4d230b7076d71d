import numpy as np
import pytest

from tabrisk.llm import embedding_dedup, tiles
from tabrisk.llm.cap_filters import CapFilters, ProductCode
from tabrisk.llm.embedding_dedup import embedding_components
from tabrisk.llm.vectors import normalise_rows
from tabrisk.runtime import create_small_df
from tests.checks import collect_tuples
from tests.llm.rows import reference_connected_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def test_list_decoding_returns_exactly_the_matching_filters():
    rng = np.random.default_rng(0)
    code = ProductCode(rng.normal(size=(3, 8, 12)).astype(np.float32), 3.5)
    vectors = normalise_rows(rng.normal(size=(200, 8)))
    a, b, c = vectors @ code.codebooks
    projections = (
        a[:, :, None, None] + b[:, None, :, None] + c[:, None, None, :]
    ).reshape(200, -1)
    assert (projections >= 3.5).sum() > 1000
    np.testing.assert_array_equal(code.decode(vectors), np.nonzero(projections >= 3.5))


@pytest.mark.parametrize(
    ("dimension", "n_vectors"), [(3, 100), (64, 10**4), (64, 10**8)]
)
def test_recall_at_similarity_threshold(dimension, n_vectors):
    anchors, noise = normalise_rows(
        np.random.default_rng(7).normal(size=(2, 1000, dimension))
    )
    neighbours = 0.93 * anchors + (1 - 0.93**2) ** 0.5 * normalise_rows(
        noise - anchors * (anchors * noise).sum(axis=1, keepdims=True)
    )
    codes = CapFilters.design(dimension, n_vectors, 0.93, 0.999, seed=0).codes()
    recalled = {
        row
        for code in codes
        for row, _ in set(zip(*code.decode(anchors)))
        & set(zip(*code.decode(neighbours)))
    }
    assert len(recalled) >= 995


@pytest.mark.parametrize("tile_side", [16, 1024])
def test_links_and_components_match_brute_force(spark, monkeypatch, tile_side):
    monkeypatch.setattr(tiles, "TILE_SIDE", tile_side)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 24))[
        rng.integers(60, size=600) * (np.arange(600) % 3 > 0)
    ]
    points += rng.normal(size=(600, 24)) * rng.choice([0, 0.1, 0.3], (600, 1))
    labels = rng.integers(2, size=600)
    adjacency = (
        (normalise_rows(points) @ normalise_rows(points).T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    component_ids = reference_connected_components(
        range(600), np.argwhere(adjacency).tolist()
    )
    vectors = create_small_df(
        spark, zip(range(600), points.tolist(), labels.tolist()), SCHEMA
    )
    actual = embedding_components(vectors, within="label", recall=1 - 1e-7)
    assert sorted(actual.collect()) == [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(600)
    ]


def test_near_duplicate_cluster_is_not_compared_once_per_filter(spark, monkeypatch):
    probe_counts = []
    original_deal_tiles = embedding_dedup.deal_tiles

    def spy_deal_tiles(*args):
        tiled_df = original_deal_tiles(*args)
        probe_counts.append(tiled_df.filter("is_probe").count())
        return tiled_df

    monkeypatch.setattr(embedding_dedup, "deal_tiles", spy_deal_tiles)
    points = 1 + np.random.default_rng(0).normal(0, 0.02, (300, 64))
    actual = embedding_components(
        create_small_df(spark, zip(range(300), points.tolist(), [0] * 300), SCHEMA)
    )
    assert (
        collect_tuples(actual.select("n_links", "component_id").distinct())
        == [(299, 0)]
        and probe_counts[0] < 2 * 300
    )


def test_handles_edge_case_vectors_duplicate_rows_and_conflicting_columns(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, np.nan], [np.inf, 0.0]]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)] + [
        (30, [1.0], None),
        (31, [1.0], None),
    ]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (1, [1.0], 1),
        (1, [1.0], 1),
        (2, [1e300, 0.0], 1),
        (3, [1e-300, 0.0], 1),
        (4, [1.0], 2),
        (None, [1.0], 1),
    ]
    actual = embedding_components(
        with_conflicting_columns(create_small_df(spark, rows, SCHEMA)), within="label"
    )
    expected_remaining = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
        (4, 0, 4, True),
        (None, 0, None, True),
    ]
    assert collect_tuples(actual) == sorted(
        expected_singletons + expected_remaining, key=str
    )


def test_threshold_is_inclusive_and_labels_are_optional(spark):
    vectors = create_small_df(
        spark, [(1, [1.0, 0.0, 0.0, 0.0], 1), (2, [1.0, 1.0, 1.0, 1.0], None)], SCHEMA
    )
    assert collect_tuples(embedding_components(vectors, 0.5)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        embedding_components(
            create_small_df(spark, [], SCHEMA), within="label"
        ).collect()
        == []
    )
