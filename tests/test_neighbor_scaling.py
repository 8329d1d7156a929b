"""Tests for how much data the exact nearest-neighbor search materializes and shuffles."""

from __future__ import annotations

import numpy as np
import pytest

from finpanel.models import neighbors
from finpanel.models.neighbors import CellLayout
from tests.helpers import assert_rows_equal, spy_on
from tests.test_neighbors import brute_force_knn, search
from tests.test_plans import explain_plan


def test_large_k_does_not_materialize_one_row_per_pair(spark, monkeypatch):
    queries, candidates = np.split(
        np.random.default_rng(0).normal(size=(700, 4)), [100]
    )
    materialize_calls = spy_on(monkeypatch, neighbors, "materialize")
    assert_rows_equal(
        search(spark, queries, candidates, 150, CellLayout()),
        brute_force_knn(queries, candidates, 150),
    )
    assert max(df.count() for _, df in materialize_calls) < 100 * 150 / 10


@pytest.mark.parametrize("k", [5, 100])
def test_sliced_search_is_exact_without_replicating_queries_per_leaf(
    spark, monkeypatch, k
):
    monkeypatch.setattr(neighbors, "_NEIGHBORS_AT_ONCE", 200)
    rng = np.random.default_rng(1)
    points = np.vstack(
        [rng.integers(0, 3, (500, 4)), rng.standard_cauchy((200, 4)) + [1e9, 0, 0, 0]]
    )
    queries, candidates = np.split(rng.permutation(points), [100])
    actual = search(
        spark,
        queries,
        candidates,
        k,
        CellLayout(cell_rows=20, batch_rows=60, slice_rows=200),
    )
    assert "features" not in explain_plan(actual)
    assert_rows_equal(actual, brute_force_knn(queries, candidates, k))
