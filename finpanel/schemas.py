"""Column groups and the declared schemas of the source tables."""

from __future__ import annotations

from collections.abc import Iterable

BALANCE_MEASURES = (
    "assets",
    "assets_current",
    "cash",
    "assets_noncurrent",
    "liabilities",
    "liabilities_current",
    "liabilities_noncurrent",
    "equity",
    "holder_equity",
    "retained_earnings",
    "additional_paid_in_capital",
    "treasury_stock_value",
    "temporary_equity",
    "redeemable_equity",
    "liabilities_and_equity",
)
OPERATING_MEASURES = (
    "revenues",
    "cost_of_revenue",
    "gross_profit",
    "operating_expenses",
    "operating_income",
)
NET_MEASURES = (
    "pretax_income",
    "income_tax",
    "continuing_income",
    "discontinued_income",
    "profit_loss",
    "minority_income",
    "net_income",
)
INCOME_MEASURES = OPERATING_MEASURES + NET_MEASURES
CASH_FLOW_MEASURES = (
    "operating_continuing",
    "financing_continuing",
    "investing_continuing",
    "operating_total",
    "financing_total",
    "investing_total",
    "operating_discontinued",
    "investing_discontinued",
    "financing_discontinued",
    "exchange_effect",
    "cash_change",
)
MEASURES = BALANCE_MEASURES + INCOME_MEASURES + CASH_FLOW_MEASURES

MACRO_COLUMNS = ("gdp", "interest_rate", "unemployment_rate", "median_cpi")
PRICE_COLUMNS = ("avg_close", "avg_monthly_volume", "avg_volatility")
SIZE_COLUMNS = ("market_cap", "small_cap", "micro_cap")

NUMERIC_FEATURES = MEASURES + MACRO_COLUMNS + SIZE_COLUMNS
CATEGORICAL_FEATURES = ("afs", "sic_2d", "qtr")

SHARE_KEY = ("cik", "ticker")
PANEL_KEY = ("cik", "ticker", "row_no")


def double_columns_ddl(columns: Iterable[str]) -> str:
    """Return a DDL schema string that declares every column as a double."""
    return ", ".join(f"{column} double" for column in columns)


_STATEMENT_HEADER = """
    adsh string, cik bigint, name string, form string, fye string, fy int, fp string, date date,
    filed int, coreg string, report int, ddate int, qtrs int"""

# The market-cap matrix has no fixed schema because it gains a column every quarter.
TABLE_SCHEMAS = {
    "filing_sub": """
        adsh string, cik bigint, name string, sic int, countryba string, stprba string,
        zipba string, countryinc string, former string, changed int, afs string, fye string,
        form string, period int, fy int, fp string, filed int, accepted timestamp, nciks int,
        archive string""",
    "filing_num": """
        adsh string, tag string, version string, coreg string, ddate int, qtrs int, uom string,
        value double, footnote string, archive string""",
    "filing_pre": """
        adsh string, report int, line int, stmt string, inpth int, rfile string, tag string,
        version string, plabel string, negating int, archive string""",
    "filing_tag": """
        tag string, version string, custom int, abstract int, datatype string, iord string,
        tlabel string, doc string, archive string""",
    "balance_sheets": f"{_STATEMENT_HEADER}, {double_columns_ddl(BALANCE_MEASURES)}",
    "income_statements": f"{_STATEMENT_HEADER}, {double_columns_ddl(INCOME_MEASURES)}",
    "cash_flows": f"{_STATEMENT_HEADER}, {double_columns_ddl(CASH_FLOW_MEASURES)}",
    "price_bars": "ticker string, bar_time string, close double, volume bigint, batch int",
    "market_downloads": """
        download_id bigint, kind string, name string, fetched_at timestamp, status int,
        body string""",
    "macro_responses": """
        response_id bigint, series_id string, fetched_at timestamp, status int, body string""",
    "score_requests": """
        request_id bigint, requested_at timestamp, route string, ticker string,
        model_type string, quarter string, seq_length int, horizon string, threshold string,
        small_cap boolean""",
}

SERVING_SCHEMA = f"""
    name string, ticker string, date date, quarter string, {double_columns_ddl(MEASURES)},
    afs string, sic_2d string, {double_columns_ddl(MACRO_COLUMNS)},
    market_cap double, small_cap int, micro_cap int, qtr string"""
