"""Tests for labels, splits, preprocessing and metrics on small hand-built datasets."""

from __future__ import annotations

from hashlib import md5

import numpy as np
import pandas as pd
import pytest

from finpanel.models.preprocessor import exact_scales, sketch_scales
from finpanel.operators import metrics
from finpanel.operators.labels import build_labels_by_horizon
from finpanel.operators.splits import (
    ticker_side,
    with_expanding_folds,
    with_stratified_folds,
    with_ticker_folds,
)
from finpanel.plans.features import fit_scaler_approx
from finpanel.scenarios import HORIZONS
from finpanel.schemas import double_columns_ddl
from finpanel.session import create_small_dataframe
from finpanel.sources.tables import nan_to_null
from tests.helpers import assert_rows_equal, run_reference_sql, table


def test_labels_do_not_leak_across_securities(spark):
    growth = {(1, "A"): [None, 0.6, 0.5], (1, "B"): [0.9, 0.1], (2, "A"): [0.9]}
    records = [
        {"cik": cik, "ticker": ticker, "row_no": i + 1, "mc_qtr_growth_pct": value}
        for (cik, ticker), values in growth.items()
        for i, value in enumerate(values)
    ]
    growth_ddl = double_columns_ddl(horizon.growth for horizon in HORIZONS.values())
    panel = table(
        spark,
        f"cik int, ticker string, row_no int, quarter string, small_cap int, {growth_ddl}",
        records,
    )
    labels = build_labels_by_horizon(panel).select(
        "cik", "ticker", "row_no", "label_30", "label_50"
    )
    assert_rows_equal(labels, [(1, "A", 1, 1, 1), (1, "A", 2, 1, 0), (1, "B", 1, 0, 0)])


@pytest.mark.parametrize(
    ("count", "share", "tests"),
    [(9000, 0.3, 2700), (11, 0.2, 3), (1, 0.2, 1), (0, 0.2, 0)],
)
def test_tickers_with_lowest_hashes_form_test_split(spark, count, share, tests):
    tickers = [f"Té{i}" for i in range(count)]
    df = create_small_dataframe(
        spark, [(ticker,) for ticker in tickers * 2], "ticker string"
    )
    test_tickers = {
        row.ticker for row in df.where(ticker_side(df, share) == "test").collect()
    }
    assert test_tickers == set(
        sorted(tickers, key=lambda ticker: md5(f"42:{ticker}".encode()).hexdigest())[
            :tests
        ]
    )


def test_stratified_folds_are_consecutive_blocks(spark, either_route):
    df = create_small_dataframe(
        spark, [(n, int(n >= 7)) for n in range(10)], "n int, label int"
    )
    folds = with_stratified_folds(df, [3], order=["n"]).orderBy("n").collect()
    assert [row.fold_of_3 for row in folds] == [0, 0, 0, 1, 1, 2, 2, 0, 1, 2]


def test_ticker_folds_assign_each_ticker_to_one_fold(spark):
    folds = with_ticker_folds(
        create_small_dataframe(
            spark, [(f"T{n % 50}",) for n in range(200)], "ticker string"
        ),
        [3],
    )
    assert folds.selectExpr(
        "count(DISTINCT ticker, fold_of_3)", "count(DISTINCT fold_of_3)"
    ).first() == (50, 3)


def test_expanding_folds_train_on_all_preceding_rows(spark):
    rows = [(i + 1, size) for size in (5, 14) for i in range(size)]
    folds = with_expanding_folds(
        create_small_dataframe(spark, rows, "position bigint, series_rows bigint")
    )
    fold_sizes = folds.groupBy("fold").pivot("is_test", [False, True]).count()
    assert_rows_equal(
        fold_sizes,
        [(0, 11, 3), (1, 4, 2), (2, 6, 2), (3, 8, 2), (4, 10, 2), (5, 12, 2)],
    )


@pytest.fixture(scope="module")
def gappy() -> pd.DataFrame:
    """Return columns with missing-value rates ranging from 0% to nearly 100%."""
    rng, size = np.random.default_rng(2), 6001
    non_null_counts = [size, 5000, 3003, 3002, 3001, 3000, 2999, 100, 2, 1]
    columns = {
        f"x{count}": np.append(rng.normal(size=count), [np.nan] * (size - count))
        for count in non_null_counts
    }
    return pd.DataFrame(columns)


def test_exact_quartiles_match_median_imputed_column(spark, gappy):
    for scale in exact_scales(nan_to_null(spark.createDataFrame(gappy)), list(gappy)):
        column = gappy[scale.feature]
        quartiles = column.fillna(column.median()).quantile([0.25, 0.75])
        assert scale[1:] == pytest.approx(
            (column.count(), column.median(), *quartiles), abs=1e-12
        )


def test_approximate_quartiles_are_within_error_bound(spark, gappy):
    def assert_within_rank_error(
        values: pd.Series, estimate: float, quantile: float
    ) -> None:
        ranks = np.flatnonzero(np.sort(values) == estimate) + 1
        assert np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1

    for scale in sketch_scales(nan_to_null(spark.createDataFrame(gappy)), list(gappy)):
        column = gappy[scale.feature]
        assert_within_rank_error(column.dropna(), scale.center, 0.5)
        assert_within_rank_error(column.fillna(scale.center), scale.q1, 0.25)
        assert_within_rank_error(column.fillna(scale.center), scale.q3, 0.75)


def test_approximate_scaler_fits_on_training_rows(spark, data_dir):
    columns, rows = run_reference_sql("tabular_samples", data_dir)
    train_df = pd.DataFrame(rows, columns=columns).query("side == 'train'")
    for row in fit_scaler_approx(spark, data_dir).collect():
        values = train_df[row.feature]
        assert row.value_count == values.count()
        assert values.quantile(0.495) <= row.center <= values.quantile(0.505)
        assert row.scale == (row.q3 - row.q1 or 1)


def test_computes_metrics_from_confusion_matrix(spark):
    pairs = [(1, 1)] * 2 + [(0, 1)] + [(1, 0)] * 2 + [(0, 0)] * 5
    counts = metrics.confusion_counts(
        create_small_dataframe(spark, pairs, "label int, prediction int")
    )
    assert_rows_equal(
        metrics.with_scores(counts), [(2, 1, 2, 5, 0.7, 2 / 3, 0.5, 4 / 7)]
    )
    report = metrics.classification_report(counts).select("entry", "recall", "support")
    assert_rows_equal(
        report,
        [("0", 5 / 6, 6), ("1", 0.5, 4), ("macro", 2 / 3, 10), ("weighted", 0.7, 10)],
    )
    empty_counts = metrics.confusion_counts(
        create_small_dataframe(spark, [], "label int, prediction int")
    )
    assert_rows_equal(
        metrics.with_scores(empty_counts), [(0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0)]
    )
