"""Test that k-d tree search matches a full scan while scoring fewer candidates."""

import math

import numpy as np
import pytest

from tests.llm.support import create_dataframe, with_extra_columns
from tests.support import collect_sorted_tuples
from vergence.llm.kd_tree import METRICS, KDTree, TopKNeighbours
from vergence.llm.neighbours import top_k_neighbours


def vectors(spark, rows):
    return create_dataframe(spark, "vec_id long, embedding array<double>", rows)


def brute_force_neighbours(points, query_ids, k, metric):
    for query_id in query_ids:
        products = points @ points[query_id]
        distances = ((points - points[query_id]) ** 2).sum(axis=1)
        scores = products if metric == "inner_product" else -distances
        top_k_ids = [n for n in np.argsort(-scores, kind="stable") if n != query_id][:k]
        yield from (
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_k_ids, 1)
        )


@pytest.mark.parametrize("metric", METRICS)
def test_sharded_search_matches_brute_force(spark, metric):
    points = np.random.default_rng(1).integers(-4, 5, (3000, 4)).astype(float)
    points[::3] = points[1]
    candidates = vectors(spark, enumerate(points.tolist()))
    result = top_k_neighbours(
        candidates.where("vec_id % 2 = 0"), candidates, 5, metric, 3000
    )
    assert collect_sorted_tuples(result) == list(
        brute_force_neighbours(points, range(0, 3000, 2), 5, metric)
    )


@pytest.mark.parametrize("metric", METRICS)
def test_bounding_boxes_and_score_bound_prune_candidates(metric):
    rng = np.random.default_rng(2)
    tree = KDTree.build(rng.normal(size=(20_000, 3)), np.arange(20_000), leaf_size=32)
    queries = rng.normal(size=(40, 3))
    sentinel_ids = np.full(40, -1)
    unbounded = TopKNeighbours(np.full(40, -np.inf), sentinel_ids, 5)
    tree.search(queries, sentinel_ids, unbounded, metric)
    bounded = TopKNeighbours(unbounded.scores[:, 0] - 1e-9, sentinel_ids, 5)
    tree.search(queries, sentinel_ids, bounded, metric)
    assert (bounded.ids[:, 0] == unbounded.ids[:, 0]).all()
    assert bounded.n_scored < unbounded.n_scored < 0.05 * 40 * 20_000


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [9.0]),
        (3, []),
        (None, [9.0, 9.0]),
    ]
    rows += [(4, None), (5, [9.0, None]), (6, [math.nan, 9.0]), (7, [-math.inf, 9.0])]
    embeddings = with_extra_columns(vectors(spark, rows), "id", "shard", "score")
    assert collect_sorted_tuples(
        top_k_neighbours(embeddings, embeddings, 5, shard_values=1)
    ) == [
        *[(1, 1, 2, 3.0), (1, 2, 3, 0.0), (2, 1, 1, 3.0)],
        *[(2, 2, 3, 0.0), (3, 1, 1, 0.0), (3, 2, 2, 0.0)],
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = vectors(spark, [])
    single_row_df = vectors(spark, [(1, [1.0])])
    assert top_k_neighbours(empty_df, single_row_df, 5).count() == 0
    assert top_k_neighbours(single_row_df, empty_df, 5).count() == 0
