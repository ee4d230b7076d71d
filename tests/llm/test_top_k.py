import itertools

import numpy as np
import pytest

from tabrisk.llm import cover_cells, top_k
from tabrisk.llm.cover_tree import BASE, CoverTree, DualTreeSearch
from tabrisk.runtime import create_small_df
from tests.llm.rows import with_conflicting_columns


def make_clustered_vectors(n, dimension, seed=0):
    rng = np.random.default_rng(seed)
    centers = rng.integers(-200, 200, (30, dimension))
    return centers[rng.integers(30, size=n)] + rng.integers(-3, 4, (n, dimension))


def brute_force_top_k(queries, data, k):
    rows = []
    for query_id, query in queries:
        scores = sorted(
            (-sum(x * y for x, y in zip(query, v)), vec_id)
            for vec_id, v in data
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        ]
    return sorted(rows)


def search(spark, queries, data, k=5, kind="bigint"):
    schema = f"vec_id long, embedding array<{kind}>"
    input_dfs = [
        with_conflicting_columns(create_small_df(spark, rows, schema))
        for rows in (queries, data)
    ]
    return sorted(map(tuple, top_k.top_inner_products(*input_dfs, k).collect()))


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(np.arange(2000), make_clustered_vectors(2000, 3))
    assert sorted(tree.ids) == list(range(2000))
    for node, (first, end) in enumerate(itertools.pairwise(tree.first_child)):
        points = tree.points[tree.rows(np.array([node]))]
        assert np.linalg.norm(points - points[0], axis=1).max() == tree.radius[node]
        if first < end and tree.radius[node] > 0:
            max_child_radius, centers = (
                tree.radius[node] / BASE,
                tree.points[tree.start[first:end]],
            )
            assert (
                tree.start[first] == tree.start[node]
                and tree.size[first:end].sum() == tree.size[node]
            )
            assert tree.radius[first:end].max() <= max_child_radius + 1e-9
            assert all(
                np.linalg.norm(a - b) > max_child_radius - 1e-9
                for a, b in itertools.combinations(centers, 2)
            )


def test_prunes_most_pairs_for_clustered_vectors():
    points = make_clustered_vectors(10_000, 16)
    ids = np.arange(10_000)
    searcher = DualTreeSearch(
        CoverTree.build(ids[:2000], points[:2000]), 5, skip_own_id=False
    )
    searcher.search(CoverTree.build(ids, points))
    np.testing.assert_array_equal(
        searcher.scores,
        np.sort(searcher.queries.points @ points.T.astype(float))[:, :-6:-1],
    )
    assert searcher.n_scored < 0.1 * 2000 * 10_000


@pytest.mark.parametrize("dimension", [2, 48])
def test_matches_brute_force_across_blocks_with_ties_and_duplicate_vectors(
    spark, monkeypatch, dimension
):
    monkeypatch.setattr(cover_cells, "VALUES_PER_BLOCK", 70 * dimension)
    monkeypatch.setattr(top_k, "BLOCKS_PER_LANE", 3)
    points = np.random.default_rng(1).integers(-4, 5, (900, dimension))
    points[::3], points[1] = 4, 0
    data = list(enumerate(points.tolist(), start=-50))
    assert search(spark, data[:150], data) == brute_force_top_k(data[:150], data, 5)


def test_routes_queries_to_few_cells_for_clustered_vectors(spark, monkeypatch):
    original_by_tile = top_k._by_tile
    routing_stats = []

    def spy_by_tile(routed_queries, data_blocks, *args):
        routing_stats.append(
            (
                routed_queries.groupBy().sum("size").first()[0],
                data_blocks.select("cell").distinct().count(),
            )
        )
        return original_by_tile(routed_queries, data_blocks, *args)

    monkeypatch.setattr(top_k, "_by_tile", spy_by_tile)
    monkeypatch.setattr(cover_cells, "VALUES_PER_BLOCK", 50 * 16)
    data = list(enumerate(make_clustered_vectors(2000, 16).tolist()))
    assert search(spark, data[:200], data) == brute_force_top_k(data[:200], data, 5)
    n_probes, n_cells = routing_stats[-1]
    assert n_cells >= 30 and n_probes < 0.2 * 200 * n_cells


def test_score_lower_bounds_prune_candidates_but_keep_ties():
    queries = CoverTree.build(np.array([0]), np.array([[2, 0]]))
    searcher = DualTreeSearch(queries, 1, skip_own_id=False, floors=[10.0])
    centers = np.array([[5, 9], [4, 0], [4, 0], [-9, 0]])
    assert searcher.may_improve_in(centers, np.array([0, 1, 0.9, 2])).tolist() == [
        True,
        True,
        False,
        False,
    ]


def test_integer_scores_are_exact_beyond_double_precision(spark):
    data = [(i, [2**30, i]) for i in range(1, 5)]
    assert search(spark, data[:1], data, 2) == [
        (1, 1, 4, 2**60 + 4),
        (1, 2, 3, 2**60 + 3),
    ]


def test_handles_invalid_vectors_duplicate_ids_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [0.5]), (3, []), (4, [-1.0, 0.25])]
    invalid_rows = [
        (5, None),
        (6, [None, 1.0]),
        (7, [np.nan, 1.0]),
        (8, [-np.inf, 1.0]),
        (None, [9.0, 9.0]),
        (4, [7.0, 7.0]),
    ]
    rows = valid_rows + invalid_rows + valid_rows
    assert search(spark, rows, rows, kind="float") == brute_force_top_k(
        valid_rows, valid_rows, 5
    )


def test_handles_empty_inputs_and_empty_blocks(spark, monkeypatch):
    monkeypatch.setattr(cover_cells, "VALUES_PER_BLOCK", 1)
    data = [(i, [i, 1, -i]) for i in range(3)]
    assert search(spark, data, data) == brute_force_top_k(data, data, 5)
    assert search(spark, [], [(1, [1])]) == search(spark, [(1, [1])], []) == []
