"""Readers for the panel's CSV input files, with columns matched by header name."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day, upper

from finpanel.operators.panel import PanelSources
from finpanel.operators.prices import compute_quarterly_statistics
from finpanel.operators.selection import deduplicate_by_precedence
from finpanel.period import Period
from finpanel.schemas import MACRO_COLUMNS, double_columns_ddl
from finpanel.session import run_concurrently
from finpanel.sources.cap_matrix import read_cap_matrix
from finpanel.sources.delimited import read_csv
from finpanel.sources.statement_files import read_statement_file
from finpanel.sources.tables import STATEMENT_TABLES

# Mappings from column name to CSV header for the macroeconomic series and the monthly prices.
MACRO_HEADERS = {"date": "Date", **{name: name for name in MACRO_COLUMNS}, "gdp": "GDP"}
PRICE_HEADERS = {
    "ticker": "Ticker",
    "month": "Month",
    "avg_close": "Monthly_Avg_Close",
    "volume_total": "Monthly_Volume_Total",
    "volume_avg": "Monthly_Volume_Avg",
    "volatility": "Monthly_Volatility",
}


class PanelFiles(NamedTuple):
    """Paths to the panel's inputs. Each may be a single file or a directory of part files."""

    balance_sheets: str
    income_statements: str
    cash_flows: str
    filing_sub: str
    macro: str
    cap_matrix: str
    monthly_prices: str | None = None

    @classmethod
    def in_folder(cls, folder: str, **overrides: str | None) -> PanelFiles:
        """Default each required path to ``<folder>/<name>.csv``, then apply ``overrides``."""
        return cls(*(f"{folder}/{name}.csv" for name in cls._fields[:-1]))._replace(
            **overrides
        )


def read_panel_sources(spark: SparkSession, files: PanelFiles) -> PanelSources:
    """Read all panel inputs, dropping index columns and treating empty fields and NaN as null."""
    readers = [
        *(
            partial(read_statement_file, spark, getattr(files, table), table)
            for table in STATEMENT_TABLES.values()
        ),
        partial(read_filings, spark, files.filing_sub),
        partial(read_months, spark, files.macro),
        partial(read_cap_matrix, spark, files.cap_matrix),
    ]
    if files.monthly_prices:
        readers.append(
            lambda: compute_quarterly_statistics(
                read_monthly_prices(spark, files.monthly_prices)
            )
        )
    dfs = run_concurrently(spark, readers)
    return PanelSources(dict(zip(STATEMENT_TABLES, dfs)), *dfs[len(STATEMENT_TABLES) :])


def read_filings(spark: SparkSession, path: str) -> DataFrame:
    """Read each filing's filer size class and SIC code. The code may be formatted as a float, such as ``2834.0``."""
    return read_csv(spark, path, "adsh string, afs string, sic double").withColumn(
        "sic", col("sic").cast("int")
    )


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """Read the period's macroeconomic series, dated at month end and deduplicated to the greatest row per month."""
    date_column, *series_columns = MACRO_HEADERS.values()
    df = read_csv(
        spark, path, f"{date_column} date, {double_columns_ddl(series_columns)}"
    ).toDF(*MACRO_HEADERS)
    month_end_df = df.withColumn("date", last_day("date")).filter(
        col("date").between(*Period.of(spark).whole_years)
    )
    return deduplicate_by_precedence(month_end_df, ["date"], MACRO_COLUMNS)


def read_monthly_prices(spark: SparkSession, path: str) -> DataFrame:
    """Read monthly price statistics, keyed by upper-case ticker and ``YYYY-MM`` month."""
    ticker_column, month_column, *metric_columns = PRICE_HEADERS.values()
    df = read_csv(
        spark,
        path,
        f"{ticker_column} string, {month_column} string, {double_columns_ddl(metric_columns)}",
    ).toDF(*PRICE_HEADERS)
    return df.withColumn("ticker", upper("ticker"))
