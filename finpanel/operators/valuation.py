"""Market caps, estimated from closing prices and share counts or taken from reported daily values."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    date_sub,
    datediff,
    explode,
    expr,
    lit,
    month,
    trunc,
    upper,
)

from finpanel.functions.dates import quarter_end, quarter_label
from finpanel.operators.calendars import densify, month_ends
from finpanel.operators.selection import deduplicate_by_precedence
from finpanel.operators.sets import stack
from finpanel.period import Period
from finpanel.sources.payloads import explode_records

# A ticker counts as trading at a quarter end if it has a bar within this many days before or after it.
DAYS_BEFORE_QUARTER_END = 5
DAYS_AFTER_QUARTER_END = 4

_RECENCY_ORDER = ("fetched_at", "download_id")


def get_latest_share_info(share_info: DataFrame) -> DataFrame:
    """Return the latest share info record for each ticker."""
    return deduplicate_by_precedence(share_info, ["ticker"], _RECENCY_ORDER)


def flag_current(share_info: DataFrame) -> DataFrame:
    """Return all share info records, with ``is_current`` marking the latest for each ticker."""
    latest = get_latest_share_info(share_info).selectExpr(
        "download_id", "true AS is_current"
    )
    return share_info.join(latest, "download_id", "left").selectExpr(
        "download_id",
        "ticker",
        "market_cap",
        "shares",
        "is_current IS NOT NULL AS is_current",
    )


def compute_share_count_spread(share_info: DataFrame) -> DataFrame:
    """Compute the standard deviation of each ticker's reported share count, and the maximum across tickers."""
    stats = (
        share_info.groupBy("ticker")
        .agg(
            count("shares").alias("records"),
            expr(
                "IF(min(shares) = max(shares), 0D, stddev_samp(shares)) AS shares_stddev"
            ),
        )
        .filter("records >= 2")
    )
    return stats.withColumn(
        "largest_stddev", stats.select(F.max("shares_stddev")).scalar()
    )


def monthly_caps(bars: DataFrame, share_info: DataFrame) -> DataFrame:
    """Estimate average and month-end caps for every month a ticker's bars span, using its latest share count."""
    monthly_closes = (
        bars.filter(col("trade_date") < Period.of(bars.sparkSession).last_day)
        .groupBy("ticker", trunc("trade_date", "month").alias("month"))
        .agg(
            avg("close").alias("avg_close"),
            expr("max_by(close, IF(close IS NULL, NULL, trade_date)) AS end_close"),
        )
    )
    shares = (
        get_latest_share_info(share_info)
        .filter("shares IS NOT NULL")
        .select("ticker", "shares")
    )
    joined = monthly_closes.join(shares, "ticker")
    return densify(
        joined, ["ticker"], "month", ["avg_close", "end_close"], "month"
    ).selectExpr(
        "ticker",
        "last_day(month) AS month_end",
        "avg_close * shares AS avg_cap",
        "end_close * shares AS end_cap",
        "shares",
    )


def compute_quarterly_caps(monthly_df: DataFrame) -> DataFrame:
    """Compute the unweighted mean of the monthly caps per ticker and calendar quarter."""
    return monthly_df.groupBy(
        "ticker", quarter_label("month_end").alias("quarter")
    ).agg(avg("avg_cap").alias("avg_cap"), F.max("month_end").alias("last_month_end"))


def compute_quarter_end_caps(
    tickers: DataFrame, bars: DataFrame, share_info: DataFrame
) -> DataFrame:
    """Compute each ticker's cap on every exact quarter-end date in the period; ``status`` explains null caps."""
    candidate_quarter_end = quarter_end(date_sub("trade_date", DAYS_AFTER_QUARTER_END))
    closes = (
        bars.withColumn("quarter_end", candidate_quarter_end)
        .filter(datediff("quarter_end", "trade_date") <= DAYS_BEFORE_QUARTER_END)
        .groupBy("ticker", "quarter_end")
        .agg(expr("max(IF(trade_date = quarter_end, close, NULL)) AS close"))
        .withColumn("traded", lit(True))
    )
    quarter_ends = F.filter(
        month_ends(*Period.of(bars.sparkSession).days),
        lambda day: month(day).isin(3, 6, 9, 12),
    )
    shares = get_latest_share_info(share_info).select("ticker", "shares")
    calendar = tickers.join(shares, "ticker", "left").withColumn(
        "quarter_end", explode(quarter_ends)
    )
    status_expr = """CASE WHEN traded IS NULL THEN 'no_prices'
        WHEN close * shares IS NULL THEN 'no_close_or_shares' ELSE 'ok' END"""
    return calendar.join(closes, ["ticker", "quarter_end"], "left").selectExpr(
        "ticker",
        "quarter_end",
        f"{status_expr} AS status",
        "IF(traded, shares, NULL) AS shares",
        "close * shares AS market_cap",
    )


def deduplicate_caps(pages: DataFrame) -> DataFrame:
    """Explode parsed response pages and keep the most recently fetched cap per ticker and date."""
    records = explode_records(pages, "ticker", *_RECENCY_ORDER)
    deduplicated = deduplicate_by_precedence(
        records, ["ticker", "date"], [*_RECENCY_ORDER, "position"]
    )
    return deduplicated.select("ticker", "date", "market_cap")


def densify_daily_caps(caps: DataFrame) -> DataFrame:
    """Reindex reported caps to every day of the period; ``observed`` distinguishes missing days from null caps."""
    return densify(
        caps,
        ["ticker"],
        "date",
        ["market_cap"],
        "day",
        Period.of(caps.sparkSession).days,
    )


def densify_monthly_caps(caps: DataFrame) -> DataFrame:
    """Compute the mean reported cap, rounded to two decimals, for every month of the period."""
    monthly_means = caps.groupBy("ticker", trunc("date", "month").alias("month")).agg(
        bround(avg("market_cap"), 2).alias("avg_cap")
    )
    dense = densify(
        monthly_means,
        ["ticker"],
        "month",
        ["avg_cap"],
        "month",
        Period.of(caps.sparkSession).days,
    )
    return dense.selectExpr("ticker", "last_day(month) AS month_end", "avg_cap")


def compute_source_coverage(
    tickers: DataFrame, sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per listed ticker, with a boolean column per source indicating whether it contains the ticker."""
    ticker_sources = stack(
        df.select(upper("ticker").alias("ticker"), lit(name).alias("source"))
        for name, df in {"listed": tickers, **sources}.items()
    )
    flags = [
        expr(f"bool_or(source = '{name}') AS {name}") for name in ("listed", *sources)
    ]
    return ticker_sources.groupBy("ticker").agg(*flags).filter("listed").drop("listed")
