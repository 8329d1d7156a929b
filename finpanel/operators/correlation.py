"""Pairwise Pearson correlation, computed over the rows where both columns are non-null.

Each task reduces its rows to co-moments with a few matrix products, and Spark merges the partial
results using the update formula of Chan, Golub and LeVeque (1979).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from finpanel.functions.sql import quoted
from finpanel.schemas import double_columns_ddl
from finpanel.storage import materialize
from finpanel.workers import register_pickle_by_value, to_matrix

_MOMENTS = ("n", "mean_a", "mean_b", "ss_a", "ss_b", "ss_ab")
# A centered sum of squares below this fraction of the uncentered sum indicates catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def _compute_pair_moments(pair: np.ndarray) -> tuple:
    """Compute the co-moments of two columns with a two-pass algorithm that is exact for constant columns."""
    rows = pair[~np.isnan(pair).any(axis=1)]
    means = rows[0] + (rows - rows[0]).mean(axis=0)
    (ss_a, ss_ab), (_, ss_b) = (rows - means).T @ (rows - means)
    return len(rows), *means, ss_a, ss_b, ss_ab


def _compute_batch_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = to_matrix(batch.column(0))
        valid_mask = 1.0 - np.isnan(values)
        medians = np.ma.median(np.ma.masked_invalid(values), axis=0).filled(0)
        shifted = np.where(valid_mask, values - medians, 0)
        # Element [a, b] sums column a over the rows where column b is non-null.
        counts, sums, raw_ss = (
            terms.T @ valid_mask for terms in (valid_mask, shifted, shifted * shifted)
        )
        offsets = sums / np.maximum(counts, 1)
        means = medians[:, None] + offsets
        centered_ss = raw_ss - sums * offsets
        cross_products = shifted.T @ shifted - sums * offsets.T

        a, b = np.triu_indices(len(medians), 1)
        moments = np.stack(
            [counts, means, means.T, centered_ss, centered_ss.T, cross_products]
        )[:, a, b]
        imprecise = centered_ss < _CANCELLATION_THRESHOLD * raw_ss
        for pair_index in np.flatnonzero(imprecise[a, b] | imprecise[b, a]):
            moments[:, pair_index] = _compute_pair_moments(
                values[:, [a[pair_index], b[pair_index]]]
            )
        yield pa.record_batch([a, b, *moments], names=["a", "b", *_MOMENTS])


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per unordered pair of columns; the correlation is null if either is constant."""
    names = sorted(columns)
    vector_sql = f"array({', '.join(f'double({quoted(name)})' for name in names)})"
    # An all-null row affects no statistic and ensures every pair is emitted even for empty input.
    null_row = df.sparkSession.range(1).selectExpr(
        f"array_repeat(double(NULL), {len(names)})"
    )
    vectors = df.selectExpr(f"{vector_sql} AS vector").union(null_row)
    moments = materialize(
        vectors.mapInArrow(
            _compute_batch_moments,
            f"a bigint, b bigint, {double_columns_ddl(_MOMENTS)}",
        )
    )

    def overall_mean_sql(side: str) -> str:
        min_mean, max_mean = (
            f"{agg_func}(IF(n > 0, mean_{side}, NULL))" for agg_func in ("min", "max")
        )
        return f"IF({min_mean} < {max_mean}, sum(n * mean_{side}) / sum(n), {min_mean}) AS overall_{side}"

    # Safe to broadcast: one row per pair of columns.
    means = broadcast(
        moments.groupBy("a", "b").agg(*(expr(overall_mean_sql(side)) for side in "ab"))
    )
    merge_exprs = (
        "sum(n) AS n",
        "sum(ss_a + n * pow(mean_a - overall_a, 2)) AS ss_a",
        "sum(ss_b + n * pow(mean_b - overall_b, 2)) AS ss_b",
        "sum(ss_ab + n * (mean_a - overall_a) * (mean_b - overall_b)) AS ss_ab",
    )
    pearson_sql = "least(greatest(ss_ab / (sqrt(ss_a) * sqrt(ss_b)), -1D), 1D)"
    return (
        moments.join(means, ["a", "b"])
        .groupBy("a", "b")
        .agg(*map(expr, merge_exprs))
        .withColumn("names", lit(names))
        .selectExpr(
            "names[a] AS feature_a",
            "names[b] AS feature_b",
            "bigint(n) AS pairs",
            f"IF(ss_a > 0 AND ss_b > 0, {pearson_sql}, NULL) AS correlation",
        )
    )


register_pickle_by_value(__name__)
