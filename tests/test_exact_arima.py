"""Test exact ARIMA against the explicit multivariate normal distribution of the differenced series."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from finpanel.models.arima import forecast_ahead, one_step_predictions
from finpanel.models.arima_exact import EXACT_METHOD, fit_exact_arima
from finpanel.plans import forecasting as jobs
from finpanel.session import create_small_dataframe
from tests.helpers import assert_rows_equal


def make_series_df(spark, series: list):
    rows = [
        (key, position, float(level))
        for key, levels in enumerate(series)
        for position, level in enumerate(levels, 1)
    ]
    return create_small_dataframe(
        spark, rows, "id int, position bigint, amount double"
    ).repartition(3)


def simulate_arima(phi: float, theta: float, n_rows: int) -> np.ndarray:
    shocks = np.random.default_rng(n_rows).normal(size=n_rows + 1)
    diffs = [0.0]
    for prev_shock, shock in zip(shocks, shocks[1:]):
        diffs.append(phi * diffs[-1] + shock + theta * prev_shock)
    return 1e6 * np.cumsum(diffs[1:])


def arma_covariance(phi: float, theta: float, size: int) -> np.ndarray:
    lags = np.abs(np.subtract.outer(np.arange(size), np.arange(size)))
    off_diagonal = (1 + phi * theta) * (phi + theta) * phi ** np.maximum(lags - 1, 0)
    return np.where(lags == 0, 1 + 2 * phi * theta + theta**2, off_diagonal) / (
        1 - phi**2
    )


def reference_fit(levels: np.ndarray, phi: float, theta: float) -> tuple[float, float]:
    diffs = np.diff(levels)
    cov = arma_covariance(phi, theta, len(diffs))
    sigma2 = diffs @ np.linalg.solve(cov, diffs) / len(diffs)
    return (
        -(len(diffs) * (1 + np.log(2 * np.pi * sigma2)) + np.linalg.slogdet(cov)[1])
        / 2,
        sigma2,
    )


def reference_forecast(
    levels: np.ndarray, phi: float, theta: float, steps: int = 1
) -> np.ndarray:
    n_diffs = len(levels) - 1
    cov = arma_covariance(phi, theta, n_diffs + steps)
    return levels[-1] + np.cumsum(
        cov[n_diffs:, :n_diffs]
        @ np.linalg.solve(cov[:n_diffs, :n_diffs], np.diff(levels))
    )


def test_short_series_fits_maximize_likelihood_and_predict_conditional_means(spark):
    series = [
        simulate_arima(*case)
        for case in [(0.8, 0.4, 9), (-0.6, 0.2, 14), (0.1, -0.9, 30), (0.5, 0.5, 60)]
    ]
    models_df = fit_exact_arima(make_series_df(spark, series), ["id"], "amount").cache()
    grid = np.linspace(-0.99, 0.99, 45)
    for key, phi, theta, sigma2, log_likelihood in models_df.collect():
        assert (log_likelihood, sigma2) == pytest.approx(
            reference_fit(series[key], phi, theta), rel=1e-9
        )
        nearby_params = product(
            *(
                np.clip(value + np.array([-1e-3, 0, 1e-3]), -0.99, 0.99)
                for value in (phi, theta)
            )
        )
        assert (
            log_likelihood
            >= max(
                reference_fit(series[key], *params)[0]
                for params in [*product(grid, grid), *nearby_params]
            )
            - 1e-6
        )

    rows = one_step_predictions(
        make_series_df(spark, series), models_df, ["id"], "amount", method=EXACT_METHOD
    ).collect()
    assert len(rows) == sum(map(len, series))
    for row in rows:
        expected = reference_forecast(
            series[row.id][: row.position], row.phi, row.theta
        )[0]
        assert row.level + row.next_change == pytest.approx(expected, rel=1e-9)
    models_df.unpersist()


def test_blockwise_fit_matches_sequential_filter_and_constant_series_have_null_likelihood(
    spark,
):
    levels = simulate_arima(0.5, -0.97, 20_000)
    long_fit, *constant_fits = sorted(
        fit_exact_arima(
            make_series_df(spark, [levels, [5], [2, 2, 2]]), ["id"], "amount"
        ).collect()
    )
    assert_rows_equal(
        constant_fits, [(1, 0.0, 0.0, None, None), (2, 0.0, 0.0, 0.0, None)]
    )
    assert (long_fit.phi, long_fit.theta) == pytest.approx((0.5, -0.97), abs=0.02)

    variance = arma_covariance(long_fit.phi, long_fit.theta, 1)[0, 0]
    predicted_diff = 0.0
    sum_squares = 0.0
    for diff in np.diff(levels):
        sum_squares += (diff - predicted_diff) ** 2 / variance
        predicted_diff = (
            long_fit.phi * diff + long_fit.theta * (diff - predicted_diff) / variance
        )
        variance = 1 + long_fit.theta**2 * (1 - 1 / variance)
    assert long_fit.sigma2 == pytest.approx(sum_squares / (len(levels) - 1), rel=1e-10)


def test_multi_step_forecasts_match_conditional_means(spark):
    levels = simulate_arima(0.7, 0.6, 16)
    series_df = make_series_df(spark, [levels])
    forecast_df = forecast_ahead(
        series_df.where("position <= 12"),
        series_df.where("position > 12"),
        ["id"],
        "amount",
        EXACT_METHOD,
    )
    rows = sorted(forecast_df.collect())
    assert [row.predicted for row in rows] == pytest.approx(
        reference_forecast(levels[:12], rows[0].phi, rows[0].theta, 4)
    )


def test_arima_job_reports_exact_fit_for_every_company(spark, tiny_dir, tmp_path):
    fits_df = jobs.company_arima(spark, tiny_dir, tmp_path, method="exact")
    assert fits_df.columns == [
        "cik",
        "series_rows",
        "phi",
        "theta",
        "sigma2",
        "log_likelihood",
        "forecast",
    ]
    predictions_by_cik = (
        spark.read.parquet(f"{tmp_path}/arima_predictions")
        .toPandas()
        .sort_values("position")
        .groupby("cik")
    )
    rows = fits_df.collect()
    assert len(rows) == len(predictions_by_cik) > 0
    for row in rows:
        levels = predictions_by_cik.get_group(row.cik).level.to_numpy()
        assert (row.log_likelihood, row.sigma2) == pytest.approx(
            reference_fit(levels, row.phi, row.theta)
        )
        assert row.forecast == pytest.approx(
            reference_forecast(levels, row.phi, row.theta)[0]
        )
    with pytest.raises(ValueError, match="Unknown method"):
        jobs.company_arima(spark, tiny_dir, method="guess")
