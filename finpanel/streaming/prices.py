"""Monthly price statistics, updated incrementally from a stream of bars and corrections.

Bars may arrive arbitrarily late, and a corrected close changes the next return. Each micro-batch
therefore stores its bars, recomputes its tickers from the earliest affected month, and upserts the
months that changed. It reads and writes only the buckets that contain its tickers. Both tables
use the batch id as the load number, so a replayed batch overwrites its earlier attempt.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, trunc
from pyspark.sql.streaming import StreamingQuery

from finpanel.functions.dates import month_start
from finpanel.operators.prices import (
    deduplicate_daily_bars,
    summarize_months,
    with_log_returns,
)
from finpanel.operators.sets import stack
from finpanel.sources.keyed_table import KeyedTable
from finpanel.sources.price_store import get_price_table
from finpanel.streaming.triggers import start

_MONTH_SCHEMA = """
    ticker string, month string, trading_days bigint, avg_close double, volume_total bigint,
    volume_avg double, volatility double, last_close double"""


def start_price_stream(
    deliveries: DataFrame, tickers: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the bar and month tables under ``root`` from ``deliveries``."""
    writer = deliveries.writeStream.foreachBatch(
        partial(apply_deliveries, tickers=tickers, root=root)
    )
    return start(writer, f"{root}/progress", interval)


def read_streamed_months(spark: SparkSession, root: str) -> DataFrame:
    """Read the current monthly statistics."""
    return _get_month_table(spark, root).read().drop("last_close")


def apply_deliveries(
    deliveries: DataFrame, batch_id: int, *, tickers: DataFrame, root: str
) -> None:
    """Upsert one micro-batch of bars and recompute the affected months."""
    spark = tickers.sparkSession
    bar_table = get_price_table(spark, f"{root}/bars")
    month_table = _get_month_table(spark, root)
    upserted_bars = bar_table.upsert(
        deduplicate_daily_bars(deliveries, tickers), batch_id
    )
    first_month = trunc(F.min("trade_date"), "month").alias("since")
    affected_tickers = upserted_bars.groupBy("ticker").agg(first_month)
    bucket_starts = dict(upserted_bars.groupBy("bucket").agg(first_month).collect())
    if not bucket_starts:
        return

    # Pass the earliest month as a literal so predicate pushdown can skip files with only older bars.
    bar_versions = bar_table.versions(buckets=bucket_starts).filter(
        col("trade_date") >= min(bucket_starts.values())
    )
    candidate_bars = bar_versions.join(affected_tickers, "ticker")
    recent_bars = bar_table.resolve(
        candidate_bars.filter("trade_date >= since").drop("since")
    )
    stored_months = month_table.resolve(
        month_table.versions(batch_id, bucket_starts).join(
            affected_tickers, "ticker", "left_semi"
        )
    )
    # Seed the returns with the last close before the recomputed months. Its null date sorts first.
    previous_closes = (
        stored_months.join(affected_tickers, "ticker")
        .filter((month_start("month") < col("since")) & col("last_close").isNotNull())
        .groupBy("ticker")
        .agg(max_by("last_close", "month").alias("close"))
    )
    returns = with_log_returns(
        stack([recent_bars, previous_closes]), ["ticker"], "trade_date"
    )
    recomputed_months = summarize_months(
        returns.filter("trade_date IS NOT NULL"), ["ticker"]
    )
    month_table.upsert(
        recomputed_months.select(stored_months.columns).subtract(stored_months),
        batch_id,
    )


def _get_month_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/months", _MONTH_SCHEMA, ["ticker", "month"])
