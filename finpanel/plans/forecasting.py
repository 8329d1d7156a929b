"""Jobs that produce baseline net income forecasts, per company and market-wide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, lit

from finpanel.models import arima
from finpanel.models.arima_exact import EXACT_METHOD
from finpanel.models.regression import fit_least_squares, predict_least_squares
from finpanel.operators.financials import compute_market_means
from finpanel.operators.metrics import regression_errors
from finpanel.operators.ordered import number_rows
from finpanel.operators.sets import stack
from finpanel.operators.splits import (
    EXPANDING_FOLDS,
    summarize_fold_boundaries,
    with_expanding_folds,
)
from finpanel.plans import inputs
from finpanel.plans.registry import job
from finpanel.scenarios import require_one_of
from finpanel.storage import materialize, resolve_run_dir, write_table

PREDICTORS = ("revenues", "gross_profit", "profit_loss")
TARGET = "net_income"
ARIMA_METHODS = {"conditional": arima.CONDITIONAL_METHOD, "exact": EXACT_METHOD}
_SERIES_ORDER = ("date", *PREDICTORS, TARGET)


def _load_company_series(spark: SparkSession, data_dir: str) -> DataFrame:
    complete_rows = materialize(
        inputs.financials(spark, data_dir).select("cik", *_SERIES_ORDER).dropna()
    )
    return number_rows(
        complete_rows, ["cik"], _SERIES_ORDER, "position", size="series_rows"
    )


def _forecast_with_regression(folds: DataFrame, keys: Sequence[str]) -> DataFrame:
    models = fit_least_squares(folds.filter("NOT is_test"), keys, PREDICTORS, TARGET)
    return predict_least_squares(folds.filter("is_test"), models, keys, PREDICTORS)


@job
def cross_section_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the main income figures across all companies per report date."""
    return compute_market_means(
        inputs.financials(spark, data_dir), [*PREDICTORS, TARGET]
    )


@job
def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each company's history into a chronological holdout and five expanding-window folds."""
    return summarize_fold_boundaries(
        with_expanding_folds(_load_company_series(spark, data_dir)), ["cik"]
    )


@job
def company_regression_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a linear model of net income per company, averaging MSE and MAE over expanding-window folds."""
    folds = with_expanding_folds(_load_company_series(spark, data_dir)).filter(
        "fold > 0"
    )
    forecasts = _forecast_with_regression(folds, ["cik", "fold"])
    errors = regression_errors(
        forecasts, TARGET, "predicted", ["cik", "series_rows", "fold"]
    )
    return errors.groupBy("cik", "series_rows").agg(
        avg("mse").alias("mse"), avg("mae").alias("mae")
    )


@job
def company_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's full net income series with the linear model fitted on its last fold."""
    last_fold = with_expanding_folds(_load_company_series(spark, data_dir)).filter(
        col("fold") == EXPANDING_FOLDS
    )
    models = fit_least_squares(
        last_fold.filter("NOT is_test"), ["cik"], PREDICTORS, TARGET
    )
    predictions = predict_least_squares(last_fold, models, ["cik"], PREDICTORS)
    return predictions.select("cik", "position", "date", "is_test", TARGET, "predicted")


@job
def company_arima(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    method: str = "conditional",
) -> DataFrame:
    """Fit ARIMA(1,1,1) to each company's net income and forecast the next quarter.

    Writes the one-step-ahead predictions to ``arima_predictions``. ``method`` is either ``conditional`` least squares
    or ``exact`` maximum likelihood, which takes three passes and is better suited to short series.
    """
    require_one_of("method", method, ARIMA_METHODS)
    series = _load_company_series(spark, data_dir).filter(
        col("series_rows") > EXPANDING_FOLDS
    )
    models = ARIMA_METHODS[method].fit(series, ["cik"], TARGET)
    if method == "exact":
        models = materialize(models)
    predictions = arima.one_step_predictions(
        series, models, ["cik"], TARGET, ["date"], ARIMA_METHODS[method]
    )
    summary = arima.summarize_fit(
        write_table(
            predictions, f"{resolve_run_dir(spark, output_dir)}/arima_predictions"
        ),
        ["cik"],
    )
    if method == "exact":
        # The exact variance and likelihood weight the early residuals, so take them from the fitted models.
        return (
            summary.select("cik", "series_rows", "forecast")
            .join(models, "cik")
            .select(summary.columns)
        )
    return summary


@job
def market_forecast_backtest(
    spark: SparkSession, data_dir: str, *, method: str = "conditional"
) -> DataFrame:
    """Compare regression with ARIMA on market-wide net income per fold; see ``company_arima`` for ``method``."""
    require_one_of("method", method, ARIMA_METHODS)
    # The market series has one row per report date, so it is too small to need skew handling.
    means = cross_section_means(spark, data_dir).dropna()
    series = number_rows(
        means, [], ["date"], "position", size="series_rows", skewed=False
    )
    folds = with_expanding_folds(materialize(series))
    train_df = folds.filter("NOT is_test")
    test_df = folds.filter("is_test")
    forecasts = {
        "regression": _forecast_with_regression(folds, ["fold"]),
        "arima": arima.forecast_ahead(
            train_df, test_df, ["fold"], TARGET, ARIMA_METHODS[method]
        ),
    }
    all_forecasts = stack(
        df.withColumn("model", lit(name)) for name, df in forecasts.items()
    )
    keys = ["model", "fold", "train_rows", "test_rows", "phi", "theta"]
    return regression_errors(all_forecasts, TARGET, "predicted", keys).select(
        *keys, "mse", "mae"
    )
