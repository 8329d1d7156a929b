"""Jobs that ingest and aggregate prices, share counts and daily market caps."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, upper

from finpanel.operators import prices, valuation
from finpanel.operators.sets import stack
from finpanel.plans import inputs
from finpanel.plans.registry import job
from finpanel.session import run_concurrently
from finpanel.sources.delimited import write_csv
from finpanel.sources.payloads import parse_cap_histories, get_unusable_responses
from finpanel.sources.price_file_store import PriceFileStore
from finpanel.sources.price_files import PriceFiles, PriceFolder
from finpanel.sources.price_store import (
    PriceBatchFiles,
    PriceStore,
    compare_coverage,
    read_ticker_list,
)
from finpanel.sources.tables import load
from finpanel.storage import rebalance_by, materialize, resolve_run_dir, write_table


def _load_price_files(spark: SparkSession, data_dir: str) -> PriceFiles:
    return PriceFiles.landed(load(spark, data_dir, "market_downloads"))


def _load_cap_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_cap_histories(load(spark, data_dir, "market_downloads"))


@job
def price_batch_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_dir: str | None = None,
    skip_malformed: bool = False,
) -> DataFrame:
    """Merge cumulative download batches into one bar per listed ticker and day.

    Upserts new and corrected bars into ``prices``, reading only the files that have changed since the last run.
    With ``csv_dir``, batches are read from the CSV files there, whose headers must match ``price_bars``. A malformed
    CSV line fails the job unless ``skip_malformed`` is set, in which case it is reported in ``rejected_lines``.
    """
    run_dir = resolve_run_dir(spark, output_dir)
    store = PriceStore(spark, f"{run_dir}/prices")
    if csv_dir:
        batch_files = PriceBatchFiles.of_csv(
            spark, csv_dir, skip_malformed=skip_malformed
        )
    else:
        batch_files = PriceBatchFiles.of_table(spark, data_dir)
    store.refresh(batch_files, inputs.tickers(spark, data_dir))
    if skip_malformed:
        write_csv(store.rejected_lines(), f"{run_dir}/rejected_lines")
    return store.bars.read()


@job
def update_prices(
    spark: SparkSession,
    download_dir: str,
    output_dir: str | None = None,
    *,
    ticker_file: str | None = None,
    skip_malformed: bool = False,
) -> DataFrame:
    """Incrementally update the price table from a downloader's numbered batch files, and report coverage per ticker.

    Reads ``*_batch_N.csv`` and ``ticker_file``, which defaults to ``tickers.csv`` in ``download_dir``. Updates
    ``prices`` and publishes a full copy to the subdirectories of ``complete_prices``. Only new and appended-to files
    are parsed, and only their tickers' buckets are read and rewritten. ``bars_before`` is a ticker's bar count before
    this run. A malformed line fails the job unless ``skip_malformed`` is set, in which case it is reported in
    ``rejected_lines``.
    """
    run_dir = resolve_run_dir(spark, output_dir)
    store = PriceStore(spark, f"{run_dir}/prices")
    tickers = materialize(
        read_ticker_list(spark, ticker_file or f"{download_dir}/tickers.csv")
    )
    previous_coverage = materialize(store.coverage.read())
    store.refresh(
        PriceBatchFiles.of_downloader(
            spark, download_dir, skip_malformed=skip_malformed
        ),
        tickers,
    )
    store.publish(f"{run_dir}/complete_prices")
    if skip_malformed:
        write_csv(store.rejected_lines(), f"{run_dir}/rejected_lines")
    return compare_coverage(tickers, previous_coverage, store.coverage.read())


@job
def monthly_price_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each ticker's monthly close, volume and volatility of daily log returns.

    Writes ``monthly_prices``.
    """
    monthly_stats = prices.compute_monthly_statistics(inputs.bars(spark, data_dir))
    return write_table(
        monthly_stats, f"{resolve_run_dir(spark, output_dir)}/monthly_prices"
    )


@job
def price_file_monthly_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    file_dir: str | None = None,
    nested: bool = False,
) -> DataFrame:
    """Compute monthly statistics from the price files in ``market_downloads``, or in ``file_dir`` if given.

    Writes ``monthly_file_prices``, ``file_tickers``, and ``skipped_files`` with each skip reason. Files in
    ``file_dir`` may be compressed, and subdirectories are included if ``nested`` is set. Their results are cached in
    ``file_summaries``, so later runs parse only new and changed files.
    """
    run_dir = resolve_run_dir(spark, output_dir)
    path = f"{run_dir}/monthly_file_prices"
    if file_dir:
        summaries = PriceFileStore(spark, f"{run_dir}/file_summaries").refresh(
            PriceFolder.at(spark, file_dir, nested=nested)
        )
        stored = write_table(summaries.months, path)
        skipped = summaries.skipped
    else:
        files = _load_price_files(spark, data_dir)
        stored = write_table(prices.compute_monthly_file_statistics(files.lines), path)
        skipped = files.skipped(stored)
    reports = {
        "file_tickers": stored.select("ticker").distinct(),
        "skipped_files": skipped,
    }
    run_concurrently(
        spark,
        [partial(write_csv, df, f"{run_dir}/{name}") for name, df in reports.items()],
    )
    return stored


@job
def quarterly_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the monthly price statistics by calendar quarter."""
    return prices.compute_quarterly_statistics(
        prices.compute_monthly_statistics(inputs.bars(spark, data_dir))
    )


@job
def combined_monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the monthly statistics from price bars and price files."""
    lines = _load_price_files(spark, data_dir).lines
    sources = {
        "bars": prices.compute_monthly_statistics(inputs.bars(spark, data_dir)),
        "files": prices.compute_monthly_file_statistics(lines).withColumn(
            "ticker", upper("ticker")
        ),
    }
    combined = stack(df.withColumn("source", lit(name)) for name, df in sources.items())
    return combined.select(
        "source", "download_id", "ticker", "month", *prices.MONTHLY_MEASURES
    )


@job
def ticker_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which market data sources contain each listed ticker.

    Writes tickers with prices to ``available_tickers`` and the rest to ``unavailable_tickers``.
    """
    run_dir = resolve_run_dir(spark, output_dir)
    sources = {
        "in_bars": prices.normalize_bars(load(spark, data_dir, "price_bars")),
        "in_price_files": _load_price_files(spark, data_dir).lines,
        "in_share_info": inputs.share_info(spark, data_dir),
    }
    flags = valuation.compute_source_coverage(inputs.tickers(spark, data_dir), sources)
    coverage = materialize(
        flags.withColumn("available", expr("in_bars OR in_price_files"))
    )
    write_csv(
        coverage.filter("available").select("ticker"), f"{run_dir}/available_tickers"
    )
    write_csv(
        coverage.filter("NOT available").select("ticker"),
        f"{run_dir}/unavailable_tickers",
    )
    return coverage


@job
def share_info_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract market cap and shares outstanding from raw company API responses.

    Writes ``share_info``.
    """
    share_info = materialize(inputs.share_info(spark, data_dir))
    return write_table(
        valuation.flag_current(share_info),
        f"{resolve_run_dir(spark, output_dir)}/share_info",
    )


@job
def share_count_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure share count variation, to check whether one count can be applied to a ticker's full price history."""
    return valuation.compute_share_count_spread(
        materialize(inputs.share_info(spark, data_dir))
    )


@job
def monthly_market_cap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate monthly market caps from daily closes and the current share count.

    Writes ``monthly_caps``.
    """
    return write_table(
        inputs.monthly_caps(spark, data_dir),
        f"{resolve_run_dir(spark, output_dir)}/monthly_caps",
    )


@job
def quarterly_cap_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the estimated monthly market caps by calendar quarter."""
    return valuation.compute_quarterly_caps(inputs.monthly_caps(spark, data_dir))


@job
def quarter_end_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    per_ticker: bool = False,
) -> DataFrame:
    """Compute each listed ticker's market cap on every exact quarter-end date; ``status`` explains null caps.

    Writes ``quarter_end_caps``. With ``per_ticker``, also writes a CSV copy partitioned by ticker.
    """
    run_dir = resolve_run_dir(spark, output_dir)
    caps = valuation.compute_quarter_end_caps(
        inputs.tickers(spark, data_dir),
        inputs.bars(spark, data_dir),
        inputs.share_info(spark, data_dir),
    )
    stored = write_table(caps, f"{run_dir}/quarter_end_caps")
    if per_ticker:
        write_csv(
            rebalance_by(stored, ["ticker"]),
            f"{run_dir}/quarter_end_caps_by_ticker",
            partition_by=["ticker"],
        )
    return stored


@job
def cap_history_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reindex market caps from paginated API responses to a complete daily calendar per ticker.

    Writes responses with no records to ``unusable_cap_responses``.
    """
    pages = materialize(_load_cap_histories(spark, data_dir))
    write_csv(
        get_unusable_responses(pages),
        f"{resolve_run_dir(spark, output_dir)}/unusable_cap_responses",
    )
    return valuation.densify_daily_caps(valuation.deduplicate_caps(pages))


@job
def monthly_cap_average(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Average the reported daily market caps by month, keeping months with no data.

    Writes ``monthly_cap_averages``.
    """
    monthly_caps = valuation.densify_monthly_caps(
        valuation.deduplicate_caps(_load_cap_histories(spark, data_dir))
    )
    return write_table(
        monthly_caps, f"{resolve_run_dir(spark, output_dir)}/monthly_cap_averages"
    )
