"""Test reading the market-cap matrix from a spreadsheet CSV export."""

from __future__ import annotations

import pytest

from finpanel.plans.panel import build_market_cap
from finpanel.sources.cap_matrix import read_cap_matrix
from tests.helpers import assert_rows_equal


def test_builds_growth_series_from_csv_with_iso_date_headers(spark, tmp_path):
    # Synthetic stocks with a row index column, an empty cell, a NaN and a missing CIK.
    lines = [
        ",CIK,TICKER,Name,2020-03-31,2020-06-30,2020-09-30",
        '0,7,AA,"A, Inc",100,,150',
        "1,8,NA,B,NaN,2500,",
    ]
    (tmp_path / "caps.csv").write_text("\n".join([*lines, "2,,CC,C,1,2,3"]))
    series_df = build_market_cap(spark, str(tmp_path), csv_path=f"{tmp_path}/caps.csv")
    assert_rows_equal(
        series_df.select("cik", "ticker", "quarter", "market_cap", "mc_qtr_growth_pct"),
        [
            (7, "AA", "2020-Q1", 100.0, None),
            (7, "AA", "2020-Q3", 150.0, 0.5),
            (8, "NA", "2020-Q2", 2500.0, None),
        ],
    )


def test_rejects_csv_without_cik_column(spark, tmp_path):
    (tmp_path / "caps.csv").write_text("ticker,2020-03-31\nAA,1")
    with pytest.raises(ValueError, match="cik"):
        read_cap_matrix(spark, f"{tmp_path}/caps.csv")
