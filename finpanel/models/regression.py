"""Per-group least-squares regression, fitted from covariances aggregated in Spark."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, expr

from finpanel.operators.joins import join_aggregated
from finpanel.workers import register_pickle_by_value, to_matrix, to_arrow_list_array

# Singular values of the centred features below this fraction of the largest are treated as zero.
COLLINEARITY_CUTOFF = 1e-6


def _solve_min_norm_slopes(covariances: pa.Array, with_target: pa.Array) -> pa.Array:
    target_covs = to_matrix(with_target)
    cov_matrices = to_matrix(covariances).reshape(
        *target_covs.shape, target_covs.shape[1]
    )
    pseudoinverses = np.linalg.pinv(
        cov_matrices, rcond=COLLINEARITY_CUTOFF**2, hermitian=True
    )
    return to_arrow_list_array(np.einsum("gij,gj->gi", pseudoinverses, target_covs))


def fit_least_squares(
    train_df: DataFrame, keys: Sequence[str], features: Sequence[str], target: str
) -> DataFrame:
    """Fit one model per key, returning its minimum-norm ``slopes``, feature ``means`` and ``target_mean``."""

    def covariance_sql(*columns: str) -> str:
        """Build covariance SQL that is exactly zero for a constant column, to avoid fitting rounding noise."""
        a, b = sorted(columns)
        return (
            f"IF(min({a}) = max({a}) OR min({b}) = max({b}), 0D, covar_pop({a}, {b}))"
        )

    def build_array(exprs: Iterable[str]) -> Column:
        return expr(f"array({', '.join(exprs)})")

    moments_df = train_df.groupBy(*keys).agg(
        build_array(covariance_sql(a, b) for a in features for b in features).alias(
            "covariances"
        ),
        build_array(covariance_sql(a, target) for a in features).alias("with_target"),
        build_array(f"avg({a})" for a in features).alias("means"),
        avg(target).alias("target_mean"),
    )
    slopes = arrow_udf(_solve_min_norm_slopes, "array<double>")(
        "covariances", "with_target"
    )
    return moments_df.select(*keys, slopes.alias("slopes"), "means", "target_mean")


def predict_least_squares(
    df: DataFrame, models_df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Join each row to its model on ``keys`` and add a ``predicted`` column."""
    terms = [f"slopes[{i}] * ({name} - means[{i}])" for i, name in enumerate(features)]
    prediction_sql = f"target_mean + {' + '.join(terms)} AS predicted"
    return join_aggregated(df, models_df, keys).selectExpr(*df.columns, prediction_sql)


register_pickle_by_value(__name__)
