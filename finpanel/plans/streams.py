"""Streaming jobs that process all available input files and then stop.

When rerun with the same ``output_dir``, each job resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from finpanel.operators.facts import FilingTables
from finpanel.operators.panel import get_latest_figures
from finpanel.plans import inputs
from finpanel.plans.registry import job
from finpanel.session import create_small_dataframe
from finpanel.sources.delimited import write_csv
from finpanel.sources.fact_batches import FactBatches
from finpanel.sources.tables import load_stream
from finpanel.storage import resolve_run_dir, write_table
from finpanel.streaming.facts import (
    COMPACT_EVERY_N_BATCHES,
    start_fact_stream,
    read_streamed_facts,
)
from finpanel.streaming.prices import start_price_stream, read_streamed_months
from finpanel.streaming.requests import start_answer_stream, read_streamed_answers


@job
def stream_fact_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    merge_every: int = COMPACT_EVERY_N_BATCHES,
) -> DataFrame:
    """Append incoming filing facts to ``fact_stream`` and summarize it per statement and tag.

    Every ``merge_every`` micro-batches are compacted into one directory per statement and archive.
    """
    root = f"{resolve_run_dir(spark, output_dir)}/fact_stream"
    stream_df = load_stream(spark, data_dir, "filing_num", files_per_batch)
    start_fact_stream(
        stream_df, FilingTables.load(spark, data_dir), root, merge_every=merge_every
    ).awaitTermination()
    facts = read_streamed_facts(spark, root)
    return facts.groupBy("stmt", "tag").agg(
        count("*").alias("fact_rows"),
        count_distinct("adsh").alias("filings"),
        expr("count_if(value IS NULL) AS null_values"),
        F.max("ddate").alias("last_ddate"),
    )


@job
def merge_fact_stream(spark: SparkSession, stream_dir: str) -> DataFrame:
    """Compact all batches of a stopped ``fact_stream`` and count the files and facts per statement and archive.

    Lists the directories that are now safe to archive in ``superseded_folders``. Nothing is deleted.
    """
    store = FactBatches(spark, resolve_run_dir(spark, stream_dir))
    store.merge()
    write_csv(
        create_small_dataframe(spark, zip(store.superseded()), "folder string"),
        f"{store.root}/superseded_folders",
    )
    grouped = store.read().groupBy("stmt", "archive")
    return grouped.agg(
        count_distinct("path").alias("files"), count("*").alias("fact_rows")
    )


@job
def stream_monthly_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update the monthly statistics in ``price_stream`` from incoming price bars."""
    root = f"{resolve_run_dir(spark, output_dir)}/price_stream"
    stream_df = load_stream(spark, data_dir, "price_bars", files_per_batch)
    start_price_stream(
        stream_df, inputs.tickers(spark, data_dir), root
    ).awaitTermination()
    return read_streamed_months(spark, root)


@job
def stream_info_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process incoming company-information requests exactly once and write the responses to ``info_stream``."""
    root = f"{resolve_run_dir(spark, output_dir)}/info_stream"
    snapshot = write_table(
        get_latest_figures(inputs.panel(spark, data_dir)), f"{root}/snapshot"
    )
    stream_df = load_stream(spark, data_dir, "score_requests", files_per_batch)
    start_answer_stream(stream_df, snapshot, root).awaitTermination()
    return read_streamed_answers(spark, root)
