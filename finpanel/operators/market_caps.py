"""Unpivot the wide market-cap matrix into a quarterly series with growth and size flags."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, expr, lag, try_divide, upper

from finpanel.functions.companies import size_flags
from finpanel.functions.dates import quarter_label
from finpanel.functions.sql import coalesce_sql, quoted
from finpanel.operators.ordered import (
    repartition_unless_skewed,
    has_hot_group,
    with_lookback_window,
)
from finpanel.scenarios import HORIZONS
from finpanel.schemas import SHARE_KEY

DATED_COLUMN_PATTERN = re.compile(r"(?:cap_)?(\d{4})[_-](\d\d)[_-](\d\d)")


def parse_cap_columns(matrix: DataFrame) -> dict[str, dt.date]:
    """Map columns named like ``cap_2010_03_31`` or ``2010-03-31`` to their dates."""
    matches = filter(None, map(DATED_COLUMN_PATTERN.fullmatch, matrix.columns))
    column_dates = {match[0]: dt.date(*map(int, match.groups())) for match in matches}
    if not column_dates:
        raise ValueError("The market-cap matrix has no column named after a date")
    return column_dates


def unpivot_caps(matrix: DataFrame) -> DataFrame:
    """Unpivot to one row per matrix row and date, dropping rows with a null company, ticker or market cap."""
    column_dates = parse_cap_columns(matrix)
    caps_sql = ", ".join(f"double({quoted(column)})" for column in column_dates)
    dates_sql = ", ".join(f"DATE'{date}'" for date in column_dates.values())
    return (
        matrix.selectExpr(
            *SHARE_KEY, f"posexplode(array({caps_sql})) AS (place, market_cap)"
        )
        .selectExpr(*SHARE_KEY, f"array({dates_sql})[place] AS date", "market_cap")
        .dropna()
    )


def _build_growth_columns(history: WindowSpec) -> dict[str, Column]:
    columns = {}
    for horizon in HORIZONS.values():
        lagged_cap = lag("market_cap", horizon.quarters).over(history)
        columns[horizon.change] = col("market_cap") - lagged_cap
        columns[horizon.growth] = try_divide(columns[horizon.change], lagged_cap)
    return columns


def build_cap_series(matrix: DataFrame, *, skewed: bool | None = None) -> DataFrame:
    """Build each share's market-cap series with growth over the last 1, 4 and 8 observations.

    Lags are row-based, so a gap in the listing lengthens the effective horizon.
    """
    if skewed is None:
        skewed = has_hot_group(
            matrix, ["cik"], f"count(cik) * {len(parse_cap_columns(matrix))}"
        )
    # Repartition before unpivoting: shuffling wide rows is far cheaper than shuffling one row per cell.
    shares = repartition_unless_skewed(
        matrix.dropna(subset=list(SHARE_KEY)), "cik", skewed
    )
    caps = unpivot_caps(shares).select(
        *SHARE_KEY, "date", quarter_label("date").alias("quarter"), "market_cap"
    )
    max_lag = max(horizon.quarters for horizon in HORIZONS.values())
    return with_lookback_window(
        caps,
        SHARE_KEY,
        ["date", "market_cap"],
        _build_growth_columns,
        reach=max_lag,
        skewed=skewed,
    ).withColumns(size_flags())


def get_listed_shares(matrix: DataFrame) -> DataFrame:
    """Return the distinct company and ticker pairs with at least one market cap, and their ``active`` flag."""
    any_cap_sql = coalesce_sql(*map(quoted, parse_cap_columns(matrix)))
    return (
        matrix.filter(
            f"cik IS NOT NULL AND ticker IS NOT NULL AND {any_cap_sql} IS NOT NULL"
        )
        .groupBy(*SHARE_KEY)
        .agg(expr("bool_or(active <=> true) AS active"))
    )


def get_listed_tickers(matrix: DataFrame) -> DataFrame:
    """Return the matrix's distinct tickers, uppercased for matching against market data sources."""
    return (
        matrix.filter("ticker IS NOT NULL")
        .select(upper("ticker").alias("ticker"))
        .distinct()
    )
