"""Tests for as-filed figures, annual figures and size labels against hand-computed results."""

from __future__ import annotations

from datetime import date

from finpanel.operators.financials import get_annual_figures
from finpanel.operators.labels import label_above_median
from finpanel.plans import filings, statements
from finpanel.session import create_small_dataframe
from tests.helpers import assert_rows_equal, write_filing_folder, table


def test_tag_is_frequent_when_row_count_exceeds_one_third_of_filings(spark, tmp_path):
    facts = [(adsh, "BS", "Assets", 0, 1) for adsh in "aabc"]
    facts += [
        ("a", "BS", "Cash", 0, 1),
        ("a", "BS", "Cash", 0, 2),
        ("b", "BS", "Land", 0, 1),
        ("c", "BS", "Land", 0, None),
    ]
    input_dir = write_filing_folder(spark, tmp_path, [{"adsh": "a"}], facts)
    expected = [
        ("BS", "Assets", 3, 3, True),
        ("BS", "Cash", 2, 1, True),
        ("BS", "Land", 1, 1, False),
    ]
    assert_rows_equal(filings.frequent_tags(spark, input_dir), expected)


def test_first_reported_income_uses_earliest_non_null_values(spark, tmp_path):
    reports = [
        {"adsh": "undated", "period": None},
        {"adsh": "later", "period": 20211231},
        {"adsh": "original"},
    ]
    amounts = [
        ("original", "Revenues", 10),
        ("later", "Revenues", 11),
        ("later", "GrossProfit", 4),
    ]
    amounts += [("undated", "GrossProfit", 5), ("undated", "NetIncomeLoss", 1)]
    # Report each amount for two durations so that every tag passes the frequency threshold.
    facts = [
        (adsh, "IS", tag, qtrs, value)
        for adsh, tag, value in amounts
        for qtrs in (1, 4)
    ]
    first_reported = filings.first_reported_income(
        spark, write_filing_folder(spark, tmp_path, reports, facts)
    )
    figures = first_reported.select(
        "filings", "revenues", "gross_profit", "net_income_loss", "cost_of_revenue"
    )
    assert_rows_equal(figures, [(3, 10.0, 4.0, 1.0, None)])


def test_flows_are_averaged_in_millions_for_durations_with_all_three_tags(
    spark, tmp_path
):
    facts = [
        ("Revenues", 4, 8e6),
        ("Revenues", 4, 8e6),
        ("Revenues", 4, 10e6),
        ("COGS", 4, 5e6),
        ("GrossProfit", 4, 5e5),
    ]
    facts += [
        ("Revenues", 1, 1),
        ("COGS", 1, 1),
        *((tag, 0, 1) for tag in ("Revenues", "COGS", "GrossProfit")),
    ]
    input_dir = write_filing_folder(
        spark,
        tmp_path,
        [{"adsh": "a", "period": 20200231}],
        [("a", "IS", *fact) for fact in facts],
    )
    flows = filings.as_filed_flows(spark, input_dir).select(
        "qtrs", "date", "filing_date", "revenues", "cogs", "gross_profit"
    )
    assert_rows_equal(flows, [(4, date(2020, 12, 31), None, 9.0, 5.0, 0.5)])


def test_extended_cash_flows_require_sixteen_complete_statements(spark, tmp_path):
    flows = {
        "NetCashProvidedByUsedInOperatingActivities": 9,
        "Depreciation": 1,
        "ShareBasedCompensation": 1,
        "ProceedsFromIssuanceOfDebt": 2,
        "ProceedsFromIssuanceOfCommonStock": 3,
        "RepaymentsOfDebt": 4,
        "PaymentsOfDividends": -6,
    }
    reports = [{"adsh": str(i), "cik": i // 16} for i in range(32)]
    facts = [
        (str(i), "CF", tag, 4, value) for i in range(32) for tag, value in flows.items()
    ]
    facts += [(str(i), "CF", "Cash", 0, 7) for i in range(31)]
    extended = statements.cash_flow_extended(
        spark, write_filing_folder(spark, tmp_path, reports, facts)
    )
    figures = extended.select(
        "cik", "closing_cash", "proceeds", "payments", "company_rows"
    )
    assert_rows_equal(figures, [(0, 7.0, 5.0, -10.0, 16)] * 16)


def test_annual_figures_use_first_report_of_latest_filing(spark):
    income = [
        {"adsh": "old", "filed": 1, "revenues": 1},
        {"revenues": 2},
        {"report": 2, "revenues": 3},
        {"report": 0, "qtrs": 1, "revenues": 4},
        {"adsh": "interim", "filed": 3, "fp": "Q3", "revenues": 5},
    ]
    defaults = {
        "cik": 1,
        "adsh": "new",
        "filed": 2,
        "fy": 2020,
        "fp": "FY",
        "qtrs": 4,
        "report": 1,
    }
    tables = {
        "IS": table(spark, "income_statements", income, **defaults),
        "BS": table(
            spark,
            "balance_sheets",
            [{"assets": 6}, {"adsh": "old", "assets": 7}],
            **defaults,
        ),
        "CF": table(
            spark, "cash_flows", [{"qtrs": 1, "operating_total": 8}], **defaults
        ),
    }
    assert_rows_equal(
        get_annual_figures(tables).select(
            "fy", "revenues", "assets", "operating_total"
        ),
        [(2020, 2.0, 6.0, None)],
    )


def test_size_labels_compare_future_market_caps_with_training_median(spark):
    caps = {("A", "train"): [1, None, 3, 8, 2], ("B", "test"): [2.5, 99]}
    rows = [
        (*key, date(2020, month, 28), cap)
        for key, values in caps.items()
        for month, cap in enumerate(values, 1)
    ]
    monthly_caps = create_small_dataframe(
        spark, rows, "ticker string, side string, month_end date, avg_cap double"
    )
    labels = label_above_median(monthly_caps, [0, 1]).selectExpr(
        "ticker", "month(month_end)", "months_ahead", "label"
    )
    same_month = [
        ("A", 1, 0, 0),
        ("A", 3, 0, 1),
        ("A", 4, 0, 1),
        ("A", 5, 0, 0),
        ("B", 1, 0, 0),
        ("B", 2, 0, 1),
    ]
    assert_rows_equal(
        labels,
        [*same_month, ("A", 2, 1, 1), ("A", 3, 1, 1), ("A", 4, 1, 0), ("B", 1, 1, 1)],
    )
