"""Tests for the nearest-neighbor join against a brute-force search."""

from __future__ import annotations

import numpy as np
import pytest

from finpanel.models.neighbors import CellLayout, nearest_neighbors
from finpanel.session import create_small_dataframe
from tests.helpers import assert_rows_equal, run_reference_sql

SMALL_CELLS = CellLayout(cell_rows=30, block_rows=40)
DEEP_TREE = CellLayout(cell_rows=20, fan_out=4, block_rows=40)


def brute_force_knn(queries, candidates, k) -> list[tuple]:
    """Return the k nearest neighbors as ``(query_id, rank, candidate_id, distance)``, breaking ties by lowest ID."""
    results = []
    for query_id, query in enumerate(queries):
        distances = np.sqrt(np.cumsum(np.square(candidates - query), axis=1)[:, -1])
        nearest_indices = np.argsort(distances, kind="stable")[:k].tolist()
        results += [
            (query_id, rank + 1, index, float(distances[index]))
            for rank, index in enumerate(nearest_indices)
        ]
    return results


def search(spark, queries, candidates, k, layout=SMALL_CELLS):
    dfs = [
        create_small_dataframe(
            spark, enumerate(points), "id int, features array<double>"
        )
        for points in (queries, candidates)
    ]
    pairs = nearest_neighbors(
        *dfs, k, query_keys=["id"], neighbor_columns=["id"], layout=layout
    )
    return pairs.select("query.id", "place", "neighbor.id", "distance")


@pytest.mark.parametrize("layout", [SMALL_CELLS, DEEP_TREE])
def test_search_is_exact_with_ties_duplicates_and_extreme_values(spark, layout):
    rng = np.random.default_rng(0)
    grid_points = rng.integers(0, 4, (500, 5)).astype(float)
    outliers = rng.normal(size=(200, 5)) + [1e9, 0, 0, 0, 0]
    points = rng.permutation(
        np.vstack(
            [grid_points, outliers, np.ones((450, 5)), rng.standard_cauchy((200, 5))]
        )
    )
    queries, candidates = points[:300], points[300:]
    assert_rows_equal(
        search(spark, queries, candidates, 5, layout),
        brute_force_knn(queries, candidates, 5),
    )


def test_tree_depth_grows_while_leaf_size_stays_constant():
    assert CellLayout().level_rows(0) == CellLayout().level_rows(200_000) == [256]
    assert CellLayout().level_rows(256 * 10**9) == [256 * 10**6, 256_000, 256]


@pytest.mark.parametrize(("queries", "candidates"), [(4, 3), (4, 0), (0, 9)])
def test_search_handles_empty_inputs_and_fewer_than_k_candidates(
    spark, queries, candidates
):
    query_points, candidate_points = (
        np.random.default_rng(n).normal(size=(n, 2)) for n in (queries, candidates)
    )
    assert_rows_equal(
        search(spark, query_points, candidate_points, 5),
        brute_force_knn(query_points, candidate_points, 5),
    )


@pytest.fixture(scope="module")
def sides(data_dir):
    samples = sorted(run_reference_sql("prepare_training_data", data_dir)[1])
    test, train = (
        [row for row in samples if row[3] == split] for split in ("test", "train")
    )
    return (
        test,
        train,
        brute_force_knn(
            np.array([row[5] for row in test]), np.array([row[5] for row in train]), 5
        ),
    )
