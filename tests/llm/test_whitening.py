"""Test spectrum slicing against a full eigendecomposition, and whitening against a reference implementation."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from finpanel.llm import queries, spectrum
from finpanel.llm.spectrum import Inertia, leading_eigenpairs
from finpanel.llm.whitening import MAX_DIMENSIONS, Whitening, fit_whitening, whiten
from finpanel.session import create_small_dataframe
from tests.helpers import assert_rows_equal, write_data_folder
from tests.test_plans import explain_plan

SPECTRA = {
    "spread": np.linspace(1, 9, 40),
    "all equal": np.ones(12),
    "tied": np.array([5.0, 5, 5, 2, 2, 1, 0, 0]),
    "nearly tied": 1 + 1e-13 * np.arange(30),
    "far apart": 10.0 ** np.arange(-4, 5),
    "single": np.array([3.0]),
}


def table(spark, rows):
    df = create_small_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    return df.selectExpr(
        "*",
        "'extra' AS point",
        "'extra' AS whitened",
        "'extra' AS entry",
        "'extra' AS result",
    )


def reference_whitening(rows: list[tuple], n_components: int = 4) -> list[tuple]:
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(c is not None and math.isfinite(c) for c in row[1])
    ]
    dim = max(len(vector) for _, vector in valid_rows)
    points = [
        (*(math.floor(256 * c) for c in vector), *[0] * (dim - len(vector)))
        for _, vector in valid_rows
    ]
    n = len(set(points))
    sums = list(map(sum, zip(*set(points))))
    offsets = {
        point: [n * x - total for x, total in zip(point, sums)] for point in points
    }
    centred = np.array(list(offsets.values()), float) / n
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    top_eigenpairs = [
        (value, vector * np.sign(vector[np.abs(vector).argmax()]))
        for value, vector in zip(eigenvalues[::-1][:n_components], eigenvectors.T[::-1])
        if value > 1e-9
    ]
    return [
        (vec_id, component, n, sum(d * d for d in offsets[point]))
        + (
            float(offsets[point] @ vector / n / math.sqrt(value)),
            float(value / eigenvalues.sum()),
            0.0,
        )
        + (Decimal(sum(d * d for d in offsets[point])),)
        for (vec_id, _), point in zip(valid_rows, points)
        for component, (value, vector) in enumerate(top_eigenpairs, 1)
    ]


@pytest.mark.parametrize("rotated", [False, True])
@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_are_accurate_and_sorted(name, rotated):
    expected = np.sort(SPECTRA[name])[::-1]
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(len(expected),) * 2))[0]
    matrix = basis * expected @ basis.T if rotated else np.diag(SPECTRA[name])
    eigenvalues, eigenvectors = leading_eigenpairs((matrix + matrix.T) / 2, 8)
    np.testing.assert_allclose(
        eigenvalues, expected[expected > 0][:8], rtol=0, atol=1e-11 * expected[0]
    )
    np.testing.assert_allclose(
        eigenvectors @ eigenvectors.T, np.eye(len(eigenvalues)), atol=1e-14
    )
    np.testing.assert_allclose(
        eigenvectors @ matrix,
        eigenvalues[:, None] * eigenvectors,
        rtol=0,
        atol=1e-11 * expected[0],
    )


def test_inertia_counts_eigenvalues_above_any_shift():
    rng = np.random.default_rng(1)
    matrix = np.cov(rng.normal(size=(30, 50)))
    inertia = Inertia.of(matrix)
    eigenvalues = np.linalg.eigvalsh(matrix)
    for shift in [
        matrix[0, 0],
        *rng.uniform(-1, 4, 200),
        *(eigenvalues - 1e-12),
        *(eigenvalues + 1e-12),
    ]:
        assert inertia.above(shift) == (eigenvalues > shift).sum()


def test_isolated_eigenvalues_converge_in_few_linear_solves(monkeypatch):
    calls, original_solve = [], np.linalg.solve
    monkeypatch.setattr(
        spectrum.np.linalg,
        "solve",
        lambda matrix, vector: calls.append(1) or original_solve(matrix, vector),
    )
    leading_eigenpairs(np.cov(np.random.default_rng(2).normal(size=(64, 2000))), 4)
    assert len(calls) <= 4 * 10


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_whitening_job_matches_full_eigendecomposition(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = [
        (row["vec_id"], row["embedding"])
        for row in pq.read_table(f"{folder}/embeddings.parquet").to_pylist()
    ]
    assert_rows_equal(
        queries.embedding_whitening(spark, folder), reference_whitening(rows)
    )


def test_duplicates_count_once_with_large_offset_and_invalid_rows(spark, tmp_path):
    vectors = (
        1e14 + np.random.default_rng(3).normal(size=(200, 6)) * [1, 2, 3, 4, 5, 0]
    ).tolist()
    invalid_vectors = [
        None,
        [1.0] * 5 + [None],
        [math.nan] * 6,
        [math.inf, 1.0],
        [-math.inf],
    ]
    rows = [
        *enumerate([*vectors, *[vectors[0]] * 300, *invalid_vectors]),
        (7, vectors[7]),
        (None, vectors[8]),
    ]
    folder = write_data_folder(
        tmp_path, embeddings=table(spark, [*rows, (999, [1e300] * 6)])
    )
    assert_rows_equal(
        queries.embedding_whitening(spark, folder), reference_whitening(rows)
    )


def test_pads_short_vectors_and_drops_zero_variance_components(spark, tmp_path):
    rows = [(1, []), (2, [-0.001, 1.0]), (3, [0.5, -0.0, 0.0, 2.0, 0.25])]
    result = queries.embedding_whitening(
        spark, write_data_folder(tmp_path, embeddings=table(spark, rows))
    ).collect()
    assert {row.component for row in result} == {1, 2}
    assert_rows_equal(result, reference_whitening(rows))


def test_sums_beyond_int64_are_exact_and_oversized_vectors_are_rejected(spark):
    points = [
        [2**61 + 1024 * row, -(2**61) - 2048 * row, row - 20] for row in range(30)
    ]
    vectors_df = table(spark, enumerate(np.array(points, float).tolist()))
    assert fit_whitening(vectors_df, 1, steps=1).sums == list(map(sum, zip(*points)))
    with pytest.raises(ValueError, match="dimensions"):
        fit_whitening(table(spark, [(1, [1.0]), (2, [0.0] * (MAX_DIMENSIONS + 5))]), 1)


def test_each_vector_is_projected_once(spark, tiny_dir):
    assert (
        explain_plan(queries.embedding_whitening(spark, tiny_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_whitens_data_with_equal_variances(spark):
    vectors_df = table(spark, enumerate(np.vstack([np.eye(6), -np.eye(6)]).tolist()))
    model = fit_whitening(vectors_df, 4)
    whitened = np.array([row.whitened for row in whiten(vectors_df, model).collect()])
    np.testing.assert_allclose(whitened.T @ whitened / 12, np.eye(4), atol=1e-12)
    assert model.identity_error < 1e-12


def test_deviations_are_exact_as_int64_and_as_decimal_on_overflow(spark):
    root = math.isqrt(2**63 - 1)
    points = [[root, 1], [root + 1, 0], [root, root], [2**32, 0], [2**61, 5]]
    vectors_df = table(spark, enumerate(np.array(points, float).tolist()))
    rows = sorted(
        whiten(vectors_df, Whitening(1, 1, [0, 0], np.empty((0, 2)))).collect()
    )
    assert [row.deviation for row in rows] == [root**2 + 1, None, None, None, None]
    assert [row.wide_deviation for row in rows] == [x * x + y * y for x, y in points]
    assert (
        max(
            whiten(vectors_df, Whitening(1, 5, [0, 0], np.empty((0, 2)))).collect()
        ).wide_deviation
        is None
    )


@pytest.mark.parametrize("count", [10**7, 10**11, 10**17])
def test_deviations_are_exact_for_large_vector_counts(count):
    rng = np.random.default_rng(4)
    points = rng.integers(-256, 256, (20, 64))
    sums = rng.integers(-9 * count, 9 * count, 64).tolist()
    expected = [
        sum((count * x - total) ** 2 for x, total in zip(point, sums))
        for point in points.tolist()
    ]
    assert Whitening(256, count, sums).deviations(points).tolist() == expected


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]] * 3])
def test_tables_without_variance_have_no_components(spark, tmp_path, vectors):
    folder = write_data_folder(tmp_path, embeddings=table(spark, enumerate(vectors)))
    assert queries.embedding_whitening(spark, folder).collect() == []
