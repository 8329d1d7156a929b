"""Test near-duplicate embedding detection against brute-force pairwise cosine similarity."""

from __future__ import annotations

import numpy as np

from finpanel.llm import vector_duplicates
from finpanel.llm.product_codes import fit_index
from finpanel.llm.vector_duplicates import find_near_duplicate_vectors
from finpanel.session import create_small_dataframe
from tests.helpers import assert_rows_equal
from tests.llm.corpus import reference_component_ids


def table(spark, rows):
    df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )
    return df.selectExpr(
        "*", "'extra' AS vector", "'extra' AS node", "'extra' AS kept"
    ).repartition(3)


def unit(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def make_vectors_at_cosine(
    points: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=points.shape)
    orthogonal = unit(
        orthogonal - (orthogonal * points).sum(axis=1, keepdims=True) * points
    )
    return cosine * points + np.sqrt(1 - cosine**2) * orthogonal


def test_skewed_cluster_spanning_many_tiles_has_exact_link_counts(spark):
    rng = np.random.default_rng(0)
    base_points = unit(rng.normal(size=(500, 20)))
    loose_cluster = make_vectors_at_cosine(
        np.repeat(base_points[:1], 300, axis=0), 0.965, rng
    )
    tight_cluster = make_vectors_at_cosine(
        np.repeat(base_points[:1], 200, axis=0), 0.985, rng
    )
    duplicates = np.repeat([loose_cluster[0], tight_cluster[0]], 100, axis=0)
    points = np.vstack(
        [
            base_points,
            loose_cluster,
            tight_cluster,
            duplicates,
            7 * make_vectors_at_cosine(base_points[1:40], 0.99, rng),
        ]
    )
    labels = (rng.random(len(points)) < 0.2).astype(int)
    adjacency = (unit(points) @ unit(points).T >= 0.93) & (labels[:, None] == labels)
    ids = rng.permutation(len(points)).tolist()
    components = reference_component_ids(ids, np.argwhere(adjacency).tolist())

    result_df = find_near_duplicate_vectors(
        table(spark, zip(ids, points, labels.tolist())), list_rows=40, tile_rows=64
    )
    assert_rows_equal(
        result_df,
        zip(
            ids,
            (adjacency.sum(axis=1) - 1).tolist(),
            components,
            np.equal(ids, components).tolist(),
        ),
    )


def test_tight_cluster_links_are_counted_without_pairwise_comparison(spark):
    rng = np.random.default_rng(3)
    base_points = unit(rng.normal(size=(50, 32)))
    points = np.vstack(
        [
            base_points,
            make_vectors_at_cosine(
                np.repeat(base_points[:1], 30_000, axis=0), 0.99, rng
            ),
        ]
    )
    result_df = find_near_duplicate_vectors(
        table(spark, ((n, point, 0) for n, point in enumerate(points))),
        sample_rows=2000,
    )
    expected = [(0, 30_000, 30_001), *((vec_id, 0, 1) for vec_id in range(1, 50))]
    assert_rows_equal(result_df.groupBy("component_id", "n_links").count(), expected)


def test_loose_cluster_is_tiled_by_pair_count_with_exact_link_counts(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    base_points = unit(rng.normal(size=(600, 32)))
    points = np.vstack(
        [
            base_points,
            make_vectors_at_cosine(
                np.repeat(base_points[:1], 2500, axis=0), 0.966, rng
            ),
        ]
    )
    adjacency = points @ points.T >= 0.93
    monkeypatch.setattr(vector_duplicates, "_TILE_PAIRS", 1 << 21)
    tiles = record_searched_tiles(monkeypatch)
    result_df = find_near_duplicate_vectors(
        table(spark, ((n, point, 0) for n, point in enumerate(points))), list_rows=1000
    )
    components = [*range(600), *[0] * 2500]
    assert_rows_equal(
        result_df.drop("kept"),
        zip(range(3100), (adjacency.sum(axis=1) - 1).tolist(), components),
    )
    # Comparing all 3,100 vectors pairwise takes 4.6 times the per-tile pair limit, which requires a 3x3 grid.
    assert tiles[0].select("x", "y").distinct().count() == 9


def test_vector_is_shuffled_once_per_region_regardless_of_probe_count(
    spark, monkeypatch
):
    tiles = record_searched_tiles(monkeypatch)
    points = np.random.default_rng(5).normal(size=(2000, 32))
    find_near_duplicate_vectors(
        table(spark, ((n, point, 0) for n, point in enumerate(points))), list_rows=32
    )
    shuffled_count, avg_probes = (
        tiles[0].selectExpr("count(*)", "avg(size(asked))").first()
    )
    assert shuffled_count == len(points) and avg_probes > 5


def record_searched_tiles(monkeypatch) -> list:
    recorded = []
    original_search = vector_duplicates._search
    monkeypatch.setattr(
        vector_duplicates,
        "_search",
        lambda tiles, *args: recorded.append(tiles) or original_search(tiles, *args),
    )
    return recorded


def test_probes_lists_with_nearest_centroids():
    points = unit(np.random.default_rng(6).normal(size=(400, 16))).astype(np.float32)
    index = fit_index(points, 144, 0.93, 0.9)._replace(probes=20)
    centroids = np.array(
        [[*left, *right] for left in index.coarse[0] for right in index.coarse[1]]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    probed_distances = np.take_along_axis(distances, index.nearest_lists(points), 1)
    np.testing.assert_allclose(probed_distances, np.sort(distances)[:, :20], atol=1e-5)


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(1)
    base_points = unit(rng.normal(size=(3000, 64)))
    points = np.vstack(
        [
            base_points,
            make_vectors_at_cosine(base_points[:2000], 0.9301, rng),
            make_vectors_at_cosine(base_points[2000:], 0.9299, rng),
        ]
    )
    rows = [(vec_id, point, 0) for vec_id, point in enumerate(points)]
    linked_rows = (
        find_near_duplicate_vectors(table(spark, rows), sample_rows=1000, list_rows=64)
        .filter("n_links > 0")
        .collect()
    )
    assert all(
        row.n_links == 1 and row.component_id == row.vec_id % 3000 < 2000
        for row in linked_rows
    )
    assert len(linked_rows) / 4000 > 0.99


def test_asymmetric_distance_bounds_prune_most_pairs_without_false_negatives():
    points = unit(np.random.default_rng(2).normal(size=(1000, 64))).astype(np.float32)
    index = fit_index(points[:600], 1, 0.93, 0.99)
    codes, errors = index.encode(points, np.zeros(1000, int))
    lower_bounds = (
        np.sqrt(np.maximum(index.asymmetric_distances(points, 0, codes), 0))
        - errors[:, None]
    )
    assert (
        lower_bounds <= np.sqrt(np.maximum(2 - 2 * points @ points.T, 0)) + 2e-3
    ).all()
    assert (lower_bounds <= np.sqrt(2 - 2 * 0.93)).mean() < 0.01


def test_cosine_threshold_is_inclusive(spark):
    pair_df = table(spark, [(1, [1.0, 0.0, 0.0, 0.0], 0), (2, [1.0, 1.0, 1.0, 1.0], 0)])
    assert [
        find_near_duplicate_vectors(pair_df, threshold).first().n_links
        for threshold in (0.5, np.nextafter(0.5, 1))
    ] == [1, 0]


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [1.0, np.inf],
        [-np.inf, 1.0],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 1),
        (23, [1.0, 2.0], 2),
    ]
    expected = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    expected += [
        (30, 3, 30, True),
        (30, 3, 30, True),
        (31, 3, 30, False),
        (None, 3, 30, False),
    ]
    rows += [
        (40, [0.0] * 11 + [1.0], 1),
        (41, [0.0] * 11 + [2.0], 1),
        (42, [0.0] * 11 + [-1.0], 3),
    ]
    expected += [(40, 1, 40, True), (41, 1, 40, False), (42, 0, 42, True)]
    assert_rows_equal(find_near_duplicate_vectors(table(spark, rows)), expected)
    assert find_near_duplicate_vectors(table(spark, [])).collect() == []
