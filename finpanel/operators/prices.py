"""Clean daily price bars and aggregate them into monthly and quarterly statistics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    last,
    sqrt,
    upper,
)

from finpanel.functions.dates import (
    month_label,
    month_start,
    quarter_label,
    parse_utc_date,
)
from finpanel.functions.parsing import with_pushdown_barrier
from finpanel.operators.selection import deduplicate_by_precedence
from finpanel.period import Period

BAR_SCHEMA = "ticker string, trade_date date, close double, volume bigint, batch int"
BAR_KEY = ("ticker", "trade_date")
BAR_PRECEDENCE = ("batch", "close", "volume")
MONTHLY_MEASURES = ("avg_close", "volume_total", "volume_avg", "volatility")


def normalize_bars(
    raw_bars: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Upper-case tickers, parse UTC trade dates and keep bars from the start of the period onwards.

    ``passthrough_columns`` are preserved, and a row with a non-null value in any of them is kept regardless of date.
    """
    trade_date = with_pushdown_barrier(parse_utc_date(col("bar_time"))).alias(
        "trade_date"
    )
    normalized_df = raw_bars.select(
        upper("ticker").alias("ticker"),
        trade_date,
        "close",
        "volume",
        "batch",
        *passthrough_columns,
    )
    keep_condition = col("trade_date") >= Period.of(raw_bars.sparkSession).first_day
    for column in passthrough_columns:
        keep_condition |= isnotnull(column)
    return normalized_df.filter(keep_condition)


def deduplicate_daily_bars(raw_bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """Keep the bar from the latest batch for each listed ticker and trade date.

    The result has at most one row per ticker and day, even if a bar was delivered multiple times.
    """
    deduplicated_df = deduplicate_by_precedence(
        normalize_bars(raw_bars), BAR_KEY, BAR_PRECEDENCE
    )
    return deduplicated_df.join(tickers, "ticker", "left_semi")


def with_log_returns(
    bars: DataFrame,
    keys: Sequence[str],
    order_by: str,
    initial_close_expr: str = "NULL",
) -> DataFrame:
    """Add ``log_return`` relative to the previous bar, forward-filling missing closes.

    ``initial_close_expr`` is a SQL expression for the last known close before the first bar.
    """
    window = Window.partitionBy(*keys).orderBy(order_by)

    def forward_fill_close(offset: int) -> Column:
        last_close = last("close", True).over(
            window.rowsBetween(Window.unboundedPreceding, offset)
        )
        return coalesce(last_close, expr(initial_close_expr))

    log_return = expr("IF(_now > 0 AND _before > 0, ln(_now / _before), NULL)")
    return (
        bars.withColumns(
            {"_now": forward_fill_close(0), "_before": forward_fill_close(-1)}
        )
        .withColumn("log_return", log_return)
        .drop("_now", "_before")
    )


def summarize_months(returns_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the monthly measures per series, plus the inputs needed to rescale volatility."""
    agg_exprs = (
        "count(*) AS trading_days",
        "avg(close) AS avg_close",
        "coalesce(sum(volume), 0L) AS volume_total",
        "avg(volume) AS volume_avg",
        "coalesce(stddev_samp(log_return) * sqrt(count(log_return)), 0D) AS volatility",
        "stddev_samp(log_return) AS return_stddev",
        "max_by(close, IF(close IS NULL, NULL, trade_date)) AS last_close",
    )
    return returns_df.groupBy(*keys, month_label("trade_date").alias("month")).agg(
        *map(expr, agg_exprs)
    )


def compute_monthly_statistics(bars: DataFrame) -> DataFrame:
    """Compute monthly close, volume and volatility per ticker. Returns span month boundaries and date gaps."""
    returns_df = with_log_returns(bars, ["ticker"], "trade_date")
    return summarize_months(returns_df, ["ticker"]).select(
        "ticker", "month", *MONTHLY_MEASURES
    )


def with_previous_block_close(lines_df: DataFrame) -> DataFrame:
    """Add ``opening``, the last non-null close from the preceding blocks of the same price file."""
    block_keys = ["download_id", "block"]
    block_closes = lines_df.groupBy(*block_keys).agg(
        expr("max_by(close, IF(close IS NULL, NULL, line_no)) AS closing")
    )
    preceding_window = (
        Window.partitionBy("download_id")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return lines_df.join(
        block_closes.select(
            *block_keys, last("closing", True).over(preceding_window).alias("opening")
        ),
        block_keys,
    )


def compute_monthly_file_statistics(lines_df: DataFrame) -> DataFrame:
    """Compute monthly statistics per price file.

    Returns follow line order, and volatility is scaled by the square root of the file's month count.
    Each block of lines starts from its own ``opening``, so a file's blocks can be processed in parallel.
    """
    file_keys = ["download_id", "ticker"]
    monthly_df = summarize_months(
        with_log_returns(lines_df, ["download_id", "block"], "line_no", "opening"),
        file_keys,
    )
    scale_factor = sqrt(count("*").over(Window.partitionBy("download_id")))
    rescaled_df = monthly_df.withColumn(
        "volatility", col("return_stddev") * scale_factor
    )
    return rescaled_df.select(*file_keys, "month", *MONTHLY_MEASURES)


def compute_quarterly_statistics(monthly_df: DataFrame) -> DataFrame:
    """Compute unweighted means of the monthly statistics per ticker and calendar quarter."""
    return monthly_df.groupBy(
        "ticker", quarter_label(month_start("month")).alias("quarter")
    ).agg(
        avg("avg_close").alias("avg_close"),
        avg("volume_total").alias("avg_monthly_volume"),
        avg("volatility").alias("avg_volatility"),
    )
