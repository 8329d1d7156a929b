"""PCA whitening of embeddings: project onto the leading principal components and scale each to unit variance.

Vectors are quantised to integers and deduplicated before fitting, so duplicates do not bias the components.
Each task computes partial sums and centred outer products, which Spark aggregates. Only the covariance matrix is
collected to the driver, for eigendecomposition by ``spectrum``; its size depends only on the number of dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from finpanel.llm.spectrum import leading_eigenpairs
from finpanel.session import run_concurrently
from finpanel.storage import resolve_run_dir, write_table
from finpanel.workers import to_arrow_list_array

MAX_DIMENSIONS = 8192

# Differences between quantised values below this magnitude fit in a long.
_MAX_QUANTIZED_VALUE = 2.0**62
_ENTRIES_PER_STEP = 1 << 20


class Whitening(NamedTuple):
    """A whitening model fitted on ``count`` distinct vectors quantised to ``steps`` per unit, in quantised units.

    ``sums`` holds the exact sum of each dimension. The rows of ``components`` are unit vectors, ordered by descending
    ``variances``; ``total_variance`` covers all dimensions. ``identity_error`` is the largest measured absolute
    difference between the whitened covariance and the identity matrix.
    """

    steps: int
    count: int
    sums: list[int]
    components: np.ndarray = np.empty((0, 0))
    variances: np.ndarray = np.empty(0)
    total_variance: float = 0.0
    identity_error: float = 0.0

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Subtract the mean, integer part first so that points far from the origin lose no precision."""
        quotient, remainder = self._mean()
        return (points - quotient) - remainder / self.count

    def whitened(self, points: np.ndarray) -> np.ndarray:
        """Project the centred points onto the components and scale to unit variance."""
        return self.centred(points) @ (self.components.T / np.sqrt(self.variances))

    def deviations(self, points: np.ndarray) -> np.ndarray:
        """Return the squared norm of ``count * point - sums`` for each point, as arbitrary-precision integers.

        The count is factored out of the sums over dimensions, so these fit in int64 for typical tables.
        """
        quotient, remainder = self._mean()
        offsets, remainder_sq_norm = points - quotient, sum(
            x * x for x in remainder.tolist()
        )
        max_offset = int(np.abs(offsets).max(initial=0))
        if max_offset * max(max_offset, self.count) * len(quotient) >= 2**63:
            offsets, remainder = offsets.astype(object), remainder.astype(object)
        sq_norms, cross_terms = (
            (offsets * factor).sum(axis=1).astype(object)
            for factor in (offsets, remainder)
        )
        return (
            self.count**2 * sq_norms - 2 * self.count * cross_terms + remainder_sq_norm
        )

    def _mean(self) -> np.ndarray:
        return (
            np.array([divmod(total, self.count) for total in self.sums], np.int64)
            .reshape(-1, 2)
            .T
        )


def fit_whitening(
    embeddings: DataFrame, num_components: int, steps: int = 256
) -> Whitening:
    """Fit the mean and up to ``num_components`` principal components on all distinct vectors.

    Each element c of ``embedding`` is quantised to ``floor(steps * c)``. Rows are dropped if the vector is null, or
    has an element that is null, non-finite or beyond 2^62 after quantisation. Shorter vectors, including empty ones,
    are zero-padded. Zero-variance directions yield no component, so n distinct vectors yield at most n - 1, and an
    empty table yields none. Components with equal variance form an arbitrary orthogonal basis of their eigenspace.
    """
    spark = embeddings.sparkSession
    distinct = write_table(
        _quantize_embeddings(embeddings, steps).select("point").distinct(),
        resolve_run_dir(spark, None),
    )
    count, sums = run_concurrently(
        spark, [distinct.count, partial(_sum_by_dimension, distinct)]
    )
    if len(sums) > MAX_DIMENSIONS:
        raise ValueError(f"Vectors may have at most {MAX_DIMENSIONS} dimensions")

    model = Whitening(steps, count, sums)
    covariance = _compute_covariance(distinct, model, model.centred, len(sums))
    variances, eigenvectors = leading_eigenpairs(covariance, num_components)
    model = model._replace(
        components=eigenvectors,
        variances=variances,
        total_variance=float(np.trace(covariance)),
    )
    residuals = _compute_covariance(
        distinct, model, model.whitened, len(variances)
    ) - np.eye(len(variances))
    return model._replace(identity_error=float(np.abs(residuals).max(initial=0)))


def whiten(embeddings: DataFrame, model: Whitening) -> DataFrame:
    """Return ``vec_id``, the ``whitened`` vector and the ``deviation`` for every valid row, including duplicates.

    Rows are filtered as in ``fit_whitening``. The deviation is the exact squared distance from the mean, times
    ``model.count`` squared, so it ranks outliers without rounding error. It is null if it overflows a long, which
    happens from about twelve million unit vectors; ``wide_deviation`` holds it up to 38 digits. Vectors are padded or
    truncated to the model's width. No shuffle is needed.
    """

    def whiten_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for points in _iter_matrices(batches, len(model.sums)):
            deviations = model.deviations(points)
            columns = {
                "whitened": to_arrow_list_array(model.whitened(points)),
                "deviation": pa.array(
                    np.where(deviations < 2**63, deviations, None), pa.int64()
                ),
                "wide_deviation": pa.array(
                    np.where(deviations < 10**38, deviations, None),
                    pa.decimal128(38, 0),
                ),
            }
            yield pa.record_batch(columns).to_struct_array()

    schema = "whitened array<double>, deviation long, wide_deviation decimal(38, 0)"
    # Marked nondeterministic so a later filter or explode is not pushed down, repeating the quantisation and projection.
    result = arrow_udf(whiten_batches, schema).asNondeterministic()("point")
    return (
        _quantize_embeddings(embeddings, model.steps)
        .select("vec_id", result.alias("result"))
        .select("vec_id", "result.*")
    )


def _quantize_embeddings(embeddings: DataFrame, steps: int) -> DataFrame:
    scaled_sql = f"{steps} * double(entry)"
    vectors = embeddings.select("vec_id", "embedding")
    valid_df = vectors.filter(
        f"forall(embedding, entry -> abs({scaled_sql}) < {_MAX_QUANTIZED_VALUE})"
    )
    return valid_df.selectExpr(
        "vec_id", f"transform(embedding, entry -> floor({scaled_sql})) AS point"
    )


def _iter_matrices(batches: Iterable[pa.ListArray], width: int) -> Iterator[np.ndarray]:
    """Yield a partition's vectors as matrices of bounded size, zero-padded or truncated to ``width`` columns."""
    chunk_rows = _ENTRIES_PER_STEP // max(width, 1)
    for batch in batches:
        for start in range(0, len(batch), chunk_rows):
            vectors = batch.slice(start, chunk_rows)
            lengths = vectors.value_lengths().to_numpy()
            has_value = np.arange(width) < lengths[:, None]
            points = np.zeros(has_value.shape, np.int64)
            flat_indices = (np.cumsum(lengths) - lengths)[:, None] + np.arange(width)
            points[has_value] = vectors.flatten().to_numpy()[flat_indices[has_value]]
            yield points


def _sum_by_dimension(distinct: DataFrame) -> list[int]:
    """Return the exact sum of each dimension, for at most ``MAX_DIMENSIONS + 1`` dimensions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(MAX_DIMENSIONS + 1, object)
        width = 0
        for vectors in (batch["point"] for batch in batches):
            width = min(
                int(vectors.value_lengths().to_numpy().max(initial=width)), len(totals)
            )
            for points in _iter_matrices([vectors], width):
                # Sum the high and low 32 bits separately so a chunk's totals cannot overflow a long.
                high, low = (
                    half.sum(axis=0).astype(object)
                    for half in (points >> 32, points & 0xFFFFFFFF)
                )
                totals[:width] += (high << 32) + low
        yield pa.record_batch(
            {
                "place": np.arange(width),
                "total": pa.array(totals[:width], pa.decimal128(38, 0)),
            }
        )

    partial_sums = distinct.mapInArrow(
        sum_partition, "place long, total decimal(38, 0)"
    )
    return [
        int(total)
        for _, total in sorted(partial_sums.groupBy("place").sum("total").collect())
    ]


def _compute_covariance(
    distinct: DataFrame,
    model: Whitening,
    transform: Callable[[np.ndarray], np.ndarray],
    num_dims: int,
) -> np.ndarray:
    """Return the mean outer product of the points after ``transform`` maps them to ``num_dims`` centred coordinates."""

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((num_dims, num_dims))
        for rows in map(
            transform,
            _iter_matrices((batch["point"] for batch in batches), len(model.sums)),
        ):
            total += rows.T @ rows
        for row in range(num_dims):
            yield pa.record_batch(
                {
                    "cell": row * num_dims + np.arange(row + 1),
                    "product": total[row, : row + 1],
                }
            )

    lower_triangle = np.zeros((num_dims, num_dims))
    if num_dims:
        cells = (
            distinct.mapInArrow(sum_outer_products, "cell long, product double")
            .groupBy("cell")
            .sum("product")
            .toArrow()
        )
        lower_triangle.flat[cells[0].to_numpy()] = cells[1].to_numpy() / model.count
    return lower_triangle + np.tril(lower_triangle, -1).T
