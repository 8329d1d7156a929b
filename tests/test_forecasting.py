"""Tests for per-company regression and ARIMA against NumPy reference implementations."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from finpanel.models import arima
from finpanel.models.regression import fit_least_squares, predict_least_squares
from finpanel.plans import forecasting as jobs
from finpanel.plans.forecasting import PREDICTORS, TARGET
from finpanel.session import create_small_dataframe
from tests.helpers import assert_rows_equal, run_reference_sql


def load_reference_df(name: str, data_dir: str) -> pd.DataFrame:
    columns, rows = run_reference_sql(name, data_dir)
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(scope="module")
def companies(data_dir) -> dict[int, pd.DataFrame]:
    return dict(
        list(
            load_reference_df("company_series", data_dir)
            .sort_values("place")
            .groupby("cik")
        )
    )


def split(series: pd.DataFrame, fold: int) -> tuple[pd.DataFrame, pd.DataFrame]:
    num_rows = len(series)
    fold_size = len(series) // 6
    train_end = num_rows - (6 - fold) * fold_size if fold else 4 * num_rows // 5
    return (
        series[:train_end],
        series[train_end : train_end + fold_size if fold else num_rows],
    )


def least_squares(train_df: pd.DataFrame, scoring_df: pd.DataFrame) -> np.ndarray:
    x = train_df[list(PREDICTORS)].to_numpy()
    y = train_df[TARGET].to_numpy()
    coefficients = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-6)[0]
    return (
        y.mean()
        + (scoring_df[list(PREDICTORS)].to_numpy() - x.mean(axis=0)) @ coefficients
    )


def residuals(levels, phi, theta) -> tuple[np.ndarray, float]:
    """Return the ARIMA(1, 1, 1) residuals and the one-step-ahead forecast of the differenced series."""
    errors, predicted_diff = [], 0.0
    for diff in np.diff(levels):
        errors.append(diff - predicted_diff)
        predicted_diff = phi * diff + theta * errors[-1]
    return np.array(errors), predicted_diff


def assert_good_fit(levels, phi, theta) -> None:
    grid = product(np.arange(-9, 10) / 10, repeat=2)
    best_sse = min(np.sum(residuals(levels, *params)[0] ** 2) for params in grid)
    assert max(abs(phi), abs(theta)) < 1
    assert np.sum(residuals(levels, phi, theta)[0] ** 2) <= best_sse * (1 + 1e-9)


def test_regression_backtest_matches_least_squares(spark, data_dir, companies):
    results = jobs.company_regression_backtest(spark, data_dir).collect()
    assert {row.cik: row.series_rows for row in results} == {
        cik: len(series) for cik, series in companies.items()
    }
    for row in results:
        folds = [split(companies[row.cik], fold) for fold in range(1, 6)]
        errors = [
            least_squares(train_df, test_df) - test_df[TARGET].to_numpy()
            for train_df, test_df in folds
        ]
        tolerance = {"rel": 1e-3, "abs": 1e-6 * companies[row.cik][TARGET].abs().max()}
        assert row.mae == pytest.approx(np.mean(np.abs(errors)), **tolerance)
        assert math.sqrt(row.mse) == pytest.approx(
            np.sqrt(np.mean(np.square(errors))), **tolerance
        )


def test_regression_predictions_cover_each_series(spark, data_dir, companies):
    predictions = (
        jobs.company_regression_predictions(spark, data_dir)
        .toPandas()
        .sort_values("position")
    )
    assert set(predictions.cik) == set(companies)
    for cik, company_df in predictions.groupby("cik"):
        train_df, test_df = split(companies[cik], 5)
        assert company_df.is_test.sum() == len(test_df)
        tolerance = 1e-6 * company_df[TARGET].abs().max()
        np.testing.assert_allclose(
            company_df.predicted,
            least_squares(train_df, companies[cik]),
            1e-3,
            tolerance,
        )


def test_coefficients_are_equal_for_collinear_features_and_zero_for_constant_features(
    spark,
):
    rows = [("twins", x, x, 4.0 * x) for x in (1.0, 2.0, 3.0)] + [
        ("flat", 0.1, 0.7, float(y)) for y in range(11)
    ]
    schema = "key string, a double, b double, y double"
    models = fit_least_squares(
        create_small_dataframe(spark, rows, schema), ["key"], ["a", "b"], "y"
    )
    scoring_df = create_small_dataframe(
        spark, [("twins", 10.0, 0.0, None), ("flat", 50.0, 9.0, None)], schema
    )
    predictions = predict_least_squares(scoring_df, models, ["key"], ["a", "b"])
    assert_rows_equal(
        predictions.select("key", "predicted"), [("twins", 20.0), ("flat", 5.0)]
    )


def test_company_arima_is_no_worse_than_grid_search_and_consistent_with_coefficients(
    spark, data_dir, companies
):
    results = jobs.company_arima(spark, data_dir).collect()
    assert {row.cik: row.series_rows for row in results} == {
        cik: len(series) for cik, series in companies.items()
    }
    for row in results:
        levels = companies[row.cik][TARGET].to_numpy()
        errors, predicted_diff = residuals(levels, row.phi, row.theta)
        assert_good_fit(levels, row.phi, row.theta)
        assert row.sigma2 == pytest.approx(np.mean(errors**2))
        assert row.log_likelihood == pytest.approx(
            -len(errors) / 2 * (1 + np.log(2 * np.pi * row.sigma2))
        )
        assert row.forecast == pytest.approx(levels[-1] + predicted_diff)


def test_long_series_is_fitted_in_blocks_without_losing_accuracy(spark):
    shocks = np.random.default_rng(0).normal(size=6143)
    diffs = [0.0]
    for prev_shock, shock in zip(shocks, shocks[1:]):
        diffs.append(0.5 * diffs[-1] + shock + 0.95 * prev_shock)
    levels = np.cumsum(diffs)
    rows = [("long", i + 1, level) for i, level in enumerate(levels)] + [
        ("flat", i, 3.0) for i in (1, 2, 3)
    ]
    series = create_small_dataframe(
        spark, [*rows, ("single", 1, 8.0)], "key string, position bigint, y double"
    )
    predictions = arima.one_step_predictions(
        series, arima.fit_arima(series, ["key"], "y"), ["key"], "y"
    )
    fits = {row.key: row for row in arima.summarize_fit(predictions, ["key"]).collect()}

    assert fits["flat"][1:] == (3, 0, 0, 0, None, 3)
    assert fits["single"][1:] == (1, 0, 0, None, None, 8)
    assert (fits["long"].phi, fits["long"].theta) == pytest.approx(
        (0.5, 0.95), abs=0.03
    )
    actual = (
        predictions.where("key = 'long' AND position > 1")
        .orderBy("position")
        .toPandas()
    )
    expected = residuals(levels, fits["long"].phi, fits["long"].theta)[0]
    np.testing.assert_allclose(actual.level - actual.predicted, expected, atol=1e-10)


def test_market_backtest_does_not_leak_test_data(spark, data_dir):
    series = (
        load_reference_df("cross_section_means", data_dir).dropna().sort_values("date")
    )
    results = jobs.market_forecast_backtest(spark, data_dir).collect()
    assert sorted(row[:2] for row in results) == list(
        product(["arima", "regression"], range(6))
    )
    for row in results:
        train_df, test_df = split(series, row.fold)
        assert (row.train_rows, row.test_rows) == (len(train_df), len(test_df))
        if row.model == "arima":
            levels = train_df[TARGET].to_numpy()
            assert_good_fit(levels, row.phi, row.theta)
            diffs = residuals(levels, row.phi, row.theta)[1] * row.phi ** np.arange(
                len(test_df)
            )
            predicted = levels[-1] + np.cumsum(diffs)
        else:
            predicted = least_squares(train_df, test_df)
        errors = predicted - test_df[TARGET].to_numpy()
        assert (row.mse, row.mae) == pytest.approx(
            (np.mean(errors**2), np.mean(np.abs(errors)))
        )
