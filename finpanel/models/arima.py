"""Fit ARIMA(1,1,1) to many series in parallel using conditional least squares.

With first differences d, the residuals are ``e[t] = d[t] - phi d[t-1] - theta e[t-1]``. For a fixed theta
they are linear in phi, so the optimal phi has a closed form and only theta needs a grid search.

The influence of earlier residuals decays by a factor of theta per step. Long series are therefore split into
overlapping blocks, each with enough warm-up rows to recover the state to machine precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr, lit, posexplode

from finpanel.operators.joins import join_aggregated
from finpanel.operators.ordered import split_into_overlapping_blocks
from finpanel.workers import register_pickle_by_value, to_arrow_list_array

THETA_GRID = np.arange(-19, 20) / 20
MAX_PHI = 0.99

# 0.95 ** 768 is below double precision.
_WARMUP_ROWS = 768
_BLOCK_ROWS = 2048


class ArimaMethod(NamedTuple):
    """An estimation method: its fit function, its predictor of differences, and the warm-up rows it needs."""

    fit: Callable[[DataFrame, Sequence[str], str], DataFrame]
    expected_changes: Callable[[pa.Array, pa.Array, pa.Array], pa.Array]
    replayed_rows: int


def iter_time_steps(
    levels: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each time step, yield the active blocks, their flat indices and their first differences."""
    values = levels.flatten().to_numpy()
    lengths = levels.value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    for step in range(1, lengths.max(initial=0)):
        active_blocks = np.flatnonzero(lengths > step)
        flat_idx = offsets[active_blocks] + step
        yield active_blocks, flat_idx, values[flat_idx] - values[flat_idx - 1]


def _compute_residual_terms(levels: pa.Array, own: pa.Array) -> pa.Array:
    """Return the sums of ``u[t]^2``, ``u[t] u[t-1]`` and ``u[t-1]^2`` per block, for each theta in the grid.

    Here ``u[t] = d[t] - theta u[t-1]``, so the residual is ``u[t] - phi u[t-1]``.
    """
    include_mask = own.flatten().to_numpy(zero_copy_only=False)
    state = np.zeros((len(levels), len(THETA_GRID)))
    sums = np.zeros((len(levels), len(THETA_GRID), 3))
    for blocks, flat_idx, diffs in iter_time_steps(levels):
        prev = state[blocks]
        state[blocks] = curr = diffs[:, None] - THETA_GRID * prev
        sums[blocks] += include_mask[flat_idx, None, None] * np.dstack(
            [curr * curr, curr * prev, prev * prev]
        )
    return to_arrow_list_array(sums.reshape(len(levels), -1))


def _predict_differences(levels: pa.Array, phi: pa.Array, theta: pa.Array) -> pa.Array:
    """Return the one-step-ahead predicted difference for every value in each block."""
    phi = phi.to_numpy()
    theta = theta.to_numpy()
    predicted = np.zeros(len(levels.flatten()))
    for blocks, flat_idx, diffs in iter_time_steps(levels):
        predicted[flat_idx] = phi[blocks] * diffs + theta[blocks] * (
            diffs - predicted[flat_idx - 1]
        )
    offsets = levels.offsets.to_numpy()
    return pa.ListArray.from_arrays(offsets - offsets[0], predicted)


def split_series_into_blocks(
    series: DataFrame,
    keys: Sequence[str],
    value: str,
    warmup_rows: int,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per block with its sorted ``points``, where ``own`` is false for warm-up rows."""
    fields = ", ".join(
        ["position", *passthrough_cols, f"{value} AS level", "NOT _borrowed AS own"]
    )
    points_expr = f"sort_array(collect_list(struct({fields}))) AS points"
    df = split_into_overlapping_blocks(
        series, "position", max(_BLOCK_ROWS, 2 * warmup_rows), before=warmup_rows
    )
    return df.groupBy(*keys, "_block").agg(expr(points_expr)).drop("_block")


def fit_arima(series: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Estimate ``phi`` and ``theta`` for each series. Rows must be numbered by ``position``."""
    terms = arrow_udf(_compute_residual_terms, "array<double>")(
        "points.level", "points.own"
    )
    sum_exprs = (
        "sum(terms[3 * i]) AS now",
        "sum(terms[3 * i + 1]) AS mixed",
        "sum(terms[3 * i + 2]) AS before",
    )
    phi_expr = f"greatest(least(coalesce(try_divide(mixed, before), 0D), {MAX_PHI}D), -{MAX_PHI}D)"
    squared_error = "now - 2 * phi * mixed + phi * phi * before"
    return (
        split_series_into_blocks(series, keys, value, _WARMUP_ROWS)
        .select(*keys, terms.alias("terms"))
        .select("*", posexplode(lit(THETA_GRID)).alias("i", "theta"))
        .groupBy(*keys, "theta")
        .agg(*map(expr, sum_exprs))
        .selectExpr("*", f"{phi_expr} AS phi")
        .groupBy(*keys)
        .agg(expr(f"min(struct({squared_error}, abs(theta), theta, phi)) AS best"))
        .select(*keys, "best.phi", "best.theta")
    )


CONDITIONAL_METHOD = ArimaMethod(fit_arima, _predict_differences, _WARMUP_ROWS)


def one_step_predictions(
    series: DataFrame,
    models: DataFrame,
    keys: Sequence[str],
    value: str,
    passthrough_cols: Sequence[str] = (),
    method: ArimaMethod = CONDITIONAL_METHOD,
) -> DataFrame:
    """Return each row's observed ``level``, its ``predicted`` level and the forecast ``next_change``.

    The first row of a series has no prediction. Columns in ``passthrough_cols`` are copied to the output.
    """
    predicted_diffs = arrow_udf(method.expected_changes, "array<double>")(
        "points.level", "phi", "theta"
    )
    steps_expr = """transform(points, (point, i) -> struct(
        point, get(points, i - 1).level + get(expected, i - 1) AS predicted, expected[i] AS next_change))"""
    return (
        join_aggregated(
            split_series_into_blocks(
                series, keys, value, method.replayed_rows, passthrough_cols
            ),
            models,
            keys,
        )
        .withColumn("expected", predicted_diffs)
        .selectExpr(*keys, "phi", "theta", f"inline({steps_expr})")
        .filter("point.own")
        .select(*keys, "phi", "theta", "point.*", "predicted", "next_change")
        .drop("own")
    )


def summarize_fit(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the length, coefficients, residual variance, log-likelihood and next forecast of each series."""
    summary_df = predictions.groupBy(*keys, "phi", "theta").agg(
        F.max("position").alias("series_rows"),
        expr("avg(pow(level - predicted, 2)) AS sigma2"),
        expr("max_by(level + next_change, position) AS forecast"),
    )
    log_likelihood = (
        "IF(sigma2 > 0, -(series_rows - 1) / 2 * (1 + ln(2 * pi() * sigma2)), NULL)"
    )
    return summary_df.selectExpr(
        *keys,
        "series_rows",
        "phi",
        "theta",
        "sigma2",
        f"{log_likelihood} AS log_likelihood",
        "forecast",
    )


def forecast_ahead(
    train_df: DataFrame,
    future_df: DataFrame,
    keys: Sequence[str],
    value: str,
    method: ArimaMethod = CONDITIONAL_METHOD,
) -> DataFrame:
    """Fit on ``train_df`` and add ``phi``, ``theta`` and ``predicted`` to ``future_df``.

    There is no look-ahead: future values are never used, and future residuals are assumed to be zero.
    """
    predictions = one_step_predictions(
        train_df, method.fit(train_df, keys, value), keys, value, method=method
    )
    last_state = expr("max(struct(position, level, next_change, phi, theta)) AS last")
    last_state_df = predictions.groupBy(*keys).agg(last_state)
    geometric_sum = "(1 - pow(last.phi, position - last.position)) / (1 - last.phi)"
    return join_aggregated(future_df, last_state_df, keys).selectExpr(
        *future_df.columns,
        "last.phi",
        "last.theta",
        f"last.level + last.next_change * {geometric_sum} AS predicted",
    )


register_pickle_by_value(__name__)
