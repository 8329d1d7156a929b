"""Derived input tables shared by several jobs, built from a data directory.

If ``spark.finpanel.reuseDir`` points to the output directory of earlier jobs, the financials, panel,
fact store and prices found there are read instead of being recomputed.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from finpanel.operators import valuation
from finpanel.operators.facts import FilingTables, PeriodicReports
from finpanel.operators.financials import merge_statements
from finpanel.operators.macro import build_monthly_macro
from finpanel.operators.market_caps import get_listed_tickers
from finpanel.operators.panel import PanelSources, assemble_panel
from finpanel.operators.prices import (
    deduplicate_daily_bars,
    compute_monthly_statistics,
    compute_quarterly_statistics,
)
from finpanel.sources.fact_store import FactStore
from finpanel.sources.payloads import parse_share_info
from finpanel.sources.price_store import get_price_table
from finpanel.sources.tables import load, load_statements
from finpanel.standardize.preparation import prepare_facts
from finpanel.storage import glob_paths

REUSE_SETTING = "spark.finpanel.reuseDir"


def _find_reusable_path(
    spark: SparkSession, name: str, marker: str = "_SUCCESS"
) -> str | None:
    reuse_dir = spark.conf.get(REUSE_SETTING, None)
    return (
        f"{reuse_dir}/{name}"
        if reuse_dir and glob_paths(spark, f"{reuse_dir}/{name}/{marker}")
        else None
    )


def financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged quarterly financial statements."""
    if path := _find_reusable_path(spark, "financials"):
        return spark.read.parquet(path)
    return merge_statements(
        load_statements(spark, data_dir), load(spark, data_dir, "filing_sub")
    )


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the modelling panel."""
    if path := _find_reusable_path(spark, "panel"):
        return spark.read.parquet(path)
    return assemble_panel(load_panel_sources(spark, data_dir))


def build_priced_panel(
    spark: SparkSession, data_dir: str, daily_bars: DataFrame
) -> DataFrame:
    """Build the panel for the quarters that have price statistics in ``daily_bars``."""
    prices = compute_quarterly_statistics(compute_monthly_statistics(daily_bars))
    return assemble_panel(
        replace(load_panel_sources(spark, data_dir), quarterly_prices=prices)
    )


def load_panel_sources(
    spark: SparkSession,
    data_dir: str,
    statements: Mapping[str, DataFrame] | None = None,
) -> PanelSources:
    """Load the panel's source tables; ``statements`` overrides the prebuilt statements in ``data_dir``."""
    return PanelSources(
        statements or load_statements(spark, data_dir),
        load(spark, data_dir, "filing_sub"),
        months(spark, data_dir),
        load(spark, data_dir, "cap_matrix"),
    )


def months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly macroeconomic series."""
    return build_monthly_macro(load(spark, data_dir, "macro_responses"))


def load_prepared_facts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Load the deduplicated, sign-corrected facts of periodic reports; no filing spans multiple DataFrames."""
    if path := _find_reusable_path(spark, "fact_store", "ledger/*/_SUCCESS"):
        return [prepare_facts(FactStore(spark, path).read())]
    return [
        prepare_facts(reports.leading_pairs())
        for reports in PeriodicReports.by_route(FilingTables.load(spark, data_dir))
    ]


def tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed tickers."""
    return get_listed_tickers(load(spark, data_dir, "cap_matrix"))


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price bars, deduplicated to one per listed ticker and day."""
    if path := _find_reusable_path(spark, "prices", "*/_SUCCESS"):
        return get_price_table(spark, path).read()
    return deduplicate_daily_bars(
        load(spark, data_dir, "price_bars"), tickers(spark, data_dir)
    )


def share_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share info parsed from company API responses."""
    return parse_share_info(load(spark, data_dir, "market_downloads"))


def monthly_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly market caps estimated from price bars and share counts."""
    return valuation.monthly_caps(bars(spark, data_dir), share_info(spark, data_dir))
