"""Fit ARIMA(1,1,1) to many series in parallel by maximizing the exact Gaussian likelihood.

Conditional least squares assumes a zero initial state, which biases the fit on short series. Here the initial state
is drawn from the stationary distribution. Its weight in residual t is ``(-theta)^(t-1)``, so integrating it out needs
only three more sums than least squares (Newbold, 1974). These sufficient statistics are additive across blocks, so a
series never has to be collected into one task, and they give the likelihood of any phi without another pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    transform,
)

from finpanel.models.arima import ArimaMethod, split_series_into_blocks, iter_time_steps
from finpanel.operators.joins import join_aggregated
from finpanel.storage import materialize
from finpanel.workers import register_pickle_by_value, to_matrix, to_arrow_list_array

MAX_COEFFICIENT = 0.99

# 0.99 ** 4096 is below double precision.
_WARMUP_ROWS = 4096
# Each round searches between the neighbours of the previous best point, making the grid 16 times finer.
_SEARCH_GRID = np.arange(-16, 17) / 16
_THETA_SEARCH_ROUNDS = 3
_PHI_SEARCH_ROUNDS = 4
_NUM_SUFFICIENT_STATS = 7


def fit_exact_arima(series: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Estimate ``phi``, ``theta``, ``sigma2`` and ``log_likelihood`` for each series.

    Rows must be numbered by ``position``. Coefficients are bounded to [-0.99, 0.99] and resolved to about 0.0002.
    A constant series, including one with a single row, gets zero coefficients and a null log-likelihood.
    """
    blocks = materialize(split_series_into_blocks(series, keys, value, _WARMUP_ROWS))
    models = _search_theta(blocks.withColumn("theta", lit(0.0)), keys, 1.0)
    for round_idx in range(1, _THETA_SEARCH_ROUNDS):
        models = _search_theta(
            join_aggregated(blocks, models.select(*keys, "theta"), keys),
            keys,
            16.0**-round_idx,
        )
    return models


def _search_theta(blocks: DataFrame, keys: Sequence[str], radius: float) -> DataFrame:
    """Grid-search within ``radius`` of the current ``theta`` column and return the best model per series."""
    bound = lit(MAX_COEFFICIENT)
    thetas = transform(
        lit(radius * _SEARCH_GRID),
        lambda offset: greatest(least(col("theta") + offset, bound), -bound),
    )
    sums = arrow_udf(_compute_sufficient_stats, "array<double>")(
        "points.level", "points.own", "thetas"
    )
    totals = array(
        *(
            expr(f"sum(sums[{_NUM_SUFFICIENT_STATS} * place + {i}])")
            for i in range(_NUM_SUFFICIENT_STATS)
        )
    )
    fit = arrow_udf(_search_phi, "phi double, sigma2 double, log_likelihood double")(
        "totals", "theta"
    )
    best = expr(
        "max(struct(fit.log_likelihood, -abs(theta), theta, fit.phi, fit.sigma2)) AS best"
    )
    return (
        blocks.select(*keys, "points", thetas.alias("thetas"))
        .select(*keys, "thetas", sums.alias("sums"))
        .select(*keys, "sums", posexplode("thetas").alias("place", "theta"))
        .groupBy(*keys, "place", "theta")
        .agg(totals.alias("totals"))
        .select(*keys, "theta", fit.alias("fit"))
        .groupBy(*keys)
        .agg(best)
        .select(*keys, "best.phi", "best.theta", "best.sigma2", "best.log_likelihood")
    )


def _compute_sufficient_stats(
    levels: pa.Array, own: pa.Array, thetas: pa.Array
) -> pa.Array:
    """Return the count and cross-product sums of ``u[t]``, ``u[t-1]`` and initial-state weight per block and theta."""
    include_mask = own.flatten().to_numpy(zero_copy_only=False)
    theta = to_matrix(thetas)
    state = np.zeros(theta.shape)
    init_weights = np.ones(theta.shape)
    sums = np.zeros((*theta.shape, _NUM_SUFFICIENT_STATS))
    for blocks, flat_idx, diffs in iter_time_steps(levels):
        prev, weight = state[blocks], init_weights[blocks]
        state[blocks] = curr = diffs[:, None] - theta[blocks] * prev
        init_weights[blocks] = -theta[blocks] * weight
        products = [
            curr * curr,
            curr * prev,
            prev * prev,
            curr * weight,
            prev * weight,
            weight * weight,
        ]
        sums[blocks] += include_mask[flat_idx, None, None] * np.dstack(
            [np.ones(curr.shape), *products]
        )
    return to_arrow_list_array(sums.reshape(len(levels), -1))


def _search_phi(totals: pa.Array, thetas: pa.Array) -> pa.Array:
    """Return the maximum-likelihood phi, residual variance and log-likelihood for each theta and its statistics."""
    count, curr_sq, curr_prev, prev_sq, curr_init, prev_init, init_sq = to_matrix(
        totals
    ).T[:, :, None]
    phi, theta = np.zeros(count.shape), thetas.to_numpy()[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        for round_idx in range(_PHI_SEARCH_ROUNDS):
            phi = np.clip(
                phi + _SEARCH_GRID / 16**round_idx, -MAX_COEFFICIENT, MAX_COEFFICIENT
            )
            init_var = _initial_state_variance(phi, theta)
            explained_ss = (
                init_var * (curr_init - phi * prev_init) ** 2 / (1 + init_var * init_sq)
            )
            sigma2 = (
                curr_sq - 2 * phi * curr_prev + phi * phi * prev_sq - explained_ss
            ) / count
            loglik = (
                -(
                    count * (1 + np.log(2 * np.pi * sigma2))
                    + np.log1p(init_var * init_sq)
                )
                / 2
            )
            best_idx = loglik.argmax(axis=1, keepdims=True)
            phi, sigma2, loglik = (
                np.take_along_axis(values, best_idx, 1)
                for values in (phi, sigma2, loglik)
            )
    is_constant = curr_sq[:, 0] == 0
    columns = {
        "phi": np.where(is_constant, 0, phi[:, 0]),
        "sigma2": pa.array(sigma2[:, 0], mask=count[:, 0] == 0),
        "log_likelihood": pa.array(loglik[:, 0], mask=is_constant),
    }
    return pa.record_batch(columns).to_struct_array()


def _initial_state_variance(phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """Return the stationary variance of the initial state as a multiple of the residual variance."""
    return (phi + theta) ** 2 / (1 - phi * phi)


def _predict_differences(levels: pa.Array, phi: pa.Array, theta: pa.Array) -> pa.Array:
    """Return the Kalman filter's one-step-ahead predicted difference for every value.

    Early innovations get less weight while the initial state is still uncertain.
    """
    phi = phi.to_numpy()
    theta = theta.to_numpy()
    predicted = np.zeros(len(levels.flatten()))
    variances = 1 + _initial_state_variance(phi, theta)
    for blocks, flat_idx, diffs in iter_time_steps(levels):
        gain = theta[blocks] / variances[blocks]
        predicted[flat_idx] = phi[blocks] * diffs + gain * (
            diffs - predicted[flat_idx - 1]
        )
        variances[blocks] = 1 + theta[blocks] * (theta[blocks] - gain)
    offsets = levels.offsets.to_numpy()
    return pa.ListArray.from_arrays(offsets - offsets[0], predicted)


EXACT_METHOD = ArimaMethod(fit_exact_arima, _predict_differences, _WARMUP_ROWS)

register_pickle_by_value(__name__)
