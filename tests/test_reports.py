"""Tests for summary reports, coverage lists and box plot statistics against hand-computed results."""

from __future__ import annotations

import json
from datetime import date

from finpanel.plans import filings, macro, market, panel, profiling, statements
from finpanel.plans.inputs import REUSE_SETTING
from finpanel.session import create_small_dataframe
from tests.helpers import (
    assert_rows_equal,
    read_csv_records,
    write_data_folder,
    write_filing_folder,
    settings,
    table,
)
from tests.test_market import FETCHED_AT, make_downloads

# The quartiles are 2, 4 and 6, so the 1.5 * IQR fences are -4 and 12.
AMOUNTS = [-5.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 12.0, 13.0, None]
BOX_PLOT_STATS = (2.0, 4.0, 6.0, 1.0, 12.0, 1, 1)


def write_statement_folder(spark, folder, balance_sheets) -> str:
    empty_tables = {
        name: table(spark, name, []) for name in ("income_statements", "cash_flows")
    }
    return write_data_folder(
        folder,
        balance_sheets=table(spark, "balance_sheets", balance_sheets),
        **empty_tables,
    )


def test_validation_overview_counts_duplicates_and_assigns_boundary_to_worse_class(
    spark, tmp_path
):
    balance_sheets = [
        {"assets": 100, "liabilities": 50, "equity": equity}
        for equity in (50, 50, 50.5, 51, 45, 60, 0, None)
    ]
    overview_df = statements.validation_overview(
        spark, write_statement_folder(spark, tmp_path, balance_sheets)
    )
    expected = [
        ("BS", 3, error_class, count, count / 8)
        for error_class, count in {0: 2, 1: 1, 5: 1, 10: 1, 100: 2, -1: 1}.items()
    ]
    assert_rows_equal(
        overview_df,
        [*expected, *(("BS", identity_no, -1, 8, 1.0) for identity_no in (1, 2, 4))],
    )


def test_value_on_iqr_fence_is_not_an_outlier(spark, tmp_path):
    folder = write_statement_folder(
        spark, tmp_path, [{"equity": amount} for amount in AMOUNTS]
    )
    assert_rows_equal(
        statements.statement_box_stats(spark, folder), [("equity", *BOX_PLOT_STATS)]
    )
    panel_df = create_small_dataframe(
        spark, [(amount, None) for amount in AMOUNTS], "cash double, assets double"
    )
    panel_df.write.parquet(f"{tmp_path}/panel")
    with settings(spark, {REUSE_SETTING: tmp_path}):
        assert_rows_equal(
            profiling.panel_box_stats(spark, folder, features=panel_df.columns),
            [("cash", *BOX_PLOT_STATS)],
        )


def test_standardization_quality_is_measured_after_deriving_missing_items(
    spark, tmp_path
):
    amounts = [
        (adsh, "BS", tag, 0, value)
        for adsh in "ab"
        for tag, value in [("Assets", 100), ("Liabilities", 60)]
    ]
    amounts.append(("b", "BS", "StockholdersEquity", 0, 33))
    folder = write_filing_folder(
        spark, tmp_path, [{"adsh": "a"}, {"adsh": "b"}], amounts
    )
    quality_df = statements.standardization_quality(spark, folder)
    assert_rows_equal(
        quality_df.filter("identity_no = 3"),
        [("BS", 3, 0, 1, 0.5), ("BS", 3, 10, 1, 0.5)],
    )


def test_income_rows_are_grouped_by_number_of_missing_common_tags(spark, tmp_path):
    tags_by_filing = {"a": "XYZ", "b": "XYZ", "c": "XY", "d": "X"}
    amounts = [
        (adsh, "IS", tag, 4, 1) for adsh, tags in tags_by_filing.items() for tag in tags
    ] + [("d", "IS", "Rare", 4, 1)]
    folder = write_filing_folder(
        spark, tmp_path, [{"adsh": adsh} for adsh in tags_by_filing], amounts
    )
    assert_rows_equal(
        filings.income_tag_gaps(spark, folder, max_missing=2),
        [(0, 2, True), (1, 1, True), (2, 1, False)],
    )


def test_export_duplicates_lines_for_relabelled_tag_and_keeps_lines_without_filing(
    spark, tmp_path
):
    amounts = [
        ("a", "BS", "Cash", 0, 1),
        ("a", "CP", "Cash", 0, 1),
        ("unknown", "EQ", "Stock", 0, 1),
    ]
    labels = [
        {"tlabel": "new label"},
        {"tlabel": "own label", "custom": 1},
        {"tlabel": None},
    ]
    extra_tags_df = table(
        spark,
        "filing_tag",
        labels,
        tag="Cash",
        version="us-gaap/2020",
        custom=0,
        datatype="monetary",
    )
    write_filing_folder(spark, tmp_path, [{"adsh": "a"}], amounts)
    lines_df = filings.statement_lines_export(
        spark, write_data_folder(tmp_path, filing_tag=extra_tags_df), tmp_path
    )
    expected = [
        ("BS", "label", "Acme"),
        ("BS", "new label", "Acme"),
        ("EQ", "label", None),
    ]
    assert_rows_equal(lines_df.select("stmt", "tlabel", "name"), expected)
    assert {folder.name for folder in tmp_path.glob("statement_lines/stmt=*")} == {
        "stmt=BS",
        "stmt=EQ",
    }


def test_ticker_is_available_only_with_valid_prices(spark, tmp_path):
    bars = [
        {"ticker": "a", "bar_time": "2020-01-02 00:00:00-05:00"},
        {"ticker": "C", "bar_time": "n/a"},
    ]
    price_files_df = make_downloads(
        spark,
        "price_file",
        [("b.us.txt", "Date,Close\n2020-01-02,1"), ("c.us.txt", "Date,Close\n")],
    )
    folder = write_data_folder(
        tmp_path,
        price_bars=table(spark, "price_bars", bars, batch=1),
        cap_matrix=create_small_dataframe(
            spark, zip([*"AaBCD", None]), "ticker string"
        ),
        market_downloads=price_files_df.union(
            make_downloads(
                spark, "share_info", [(ticker, '{"marketCap": 1}') for ticker in "cz"]
            )
        ),
    )
    expected = {
        "A": (1, 0, 0, 1),
        "B": (0, 1, 0, 1),
        "C": (0, 0, 1, 0),
        "D": (0, 0, 0, 0),
    }
    assert_rows_equal(
        market.ticker_coverage(spark, folder, tmp_path),
        [(ticker, *map(bool, flags)) for ticker, flags in expected.items()],
    )
    assert {
        record["ticker"]
        for record in read_csv_records(tmp_path / "unavailable_tickers")
    } == {"C", "D"}


def test_priced_panel_rows_average_monthly_stats_and_preserve_row_number(
    spark, tmp_path
):
    closes_by_day = {"01-02": 10, "01-03": 10, "02-03": 40}
    bars = [
        {"bar_time": f"2020-{day} 00:00:00-05:00", "close": close}
        for day, close in closes_by_day.items()
    ]
    panel_df = create_small_dataframe(
        spark,
        [("a", 7, "2020-Q1"), ("a", 8, "2020-Q2")],
        "ticker string, row_no int, quarter string",
    )
    panel_df.write.parquet(f"{tmp_path}/panel")
    prices_df = table(spark, "price_bars", bars, ticker="A", volume=100, batch=1)
    with settings(spark, {REUSE_SETTING: tmp_path}):
        priced_df = panel.priced_panel_rows(
            spark,
            write_data_folder(tmp_path, price_bars=prices_df, cap_matrix=panel_df),
        )
    assert_rows_equal(priced_df, [("a", 7, "2020-Q1", 25.0, 150.0, 0.0)])


def test_macro_quarterly_averages_forward_filled_months_including_before_period_start(
    spark, tmp_path
):
    series = {
        "UNRATE": {"2009-10": "1", "2009-12": "4"},
        "FEDFUNDS": {"2009-11": "6", "2010-02": "8"},
    }
    bodies = (
        json.dumps(
            {
                "observations": [
                    {"date": f"{month}-01", "value": value}
                    for month, value in observations.items()
                ]
            }
        )
        for observations in series.values()
    )
    records = [
        {"response_id": n, "series_id": name, "body": body}
        for n, name, body in zip((1, 2), series, bodies)
    ]
    responses_df = table(
        spark, "macro_responses", records, status=200, fetched_at=FETCHED_AT
    )
    assert_rows_equal(
        macro.macro_quarterly(
            spark, write_data_folder(tmp_path, macro_responses=responses_df)
        ),
        [
            (date(2009, 12, 31), None, 6.0, 2.0, None),
            (date(2010, 3, 31), None, 8.0, 4.0, None),
        ],
    )
