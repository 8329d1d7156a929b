"""Streaming ingestion of filing facts into the joined fact store.

A plain stream-static join would scan and shuffle the lines of all filings in every micro-batch. Instead,
the three static tables are joined once at stream startup and partitioned by filing hash bucket. Each batch
reads only the buckets for its filings and writes to its own directory, so replays are idempotent.
Committed batches are compacted periodically; see ``sources.fact_batches``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from finpanel.operators.facts import (
    JOINED_COLUMNS,
    LINE_KEY,
    FilingTables,
    PeriodicReports,
    filter_main_registrant,
    drop_foreign_currencies,
)
from finpanel.operators.joins import broadcast_if_small
from finpanel.operators.sets import stack
from finpanel.sources.fact_batches import FactBatches
from finpanel.storage import (
    get_bucket_count,
    compute_bucket,
    rebalance_by,
    materialize,
    write_table,
)
from finpanel.streaming.triggers import start

COMPACT_EVERY_N_BATCHES = 16


def start_fact_stream(
    fact_stream: DataFrame,
    tables: FilingTables,
    root: str,
    interval: str | None = None,
    merge_every: int = COMPACT_EVERY_N_BATCHES,
) -> StreamingQuery:
    """Start a stateless query that filters and joins ``fact_stream`` exactly as the batch store does.

    Batches are compacted once ``merge_every`` have accumulated, to avoid the small files problem.
    """
    buckets = get_bucket_count(fact_stream.sparkSession)
    lines = write_bucketed_lines(tables, f"{root}/lines", buckets)
    # Filters inside foreachBatch are not pushed down to the scan, so apply them to the stream itself.
    facts = drop_foreign_currencies(filter_main_registrant(fact_stream)).drop(
        "footnote", "archive"
    )
    batch_store = FactBatches(fact_stream.sparkSession, root)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Earlier batches are safe to compact: Spark has committed them and will not replay them.
        if len(batch_store.unmerged()) >= merge_every:
            batch_store.merge(before=batch_id)
        batch_store.add(join_fact_batch(batch_df, lines, buckets), batch_id)

    return start(
        facts.writeStream.foreachBatch(write_batch), f"{root}/progress", interval
    )


def write_bucketed_lines(tables: FilingTables, path: str, buckets: int) -> DataFrame:
    """Write the statement lines that facts can join to, partitioned by their filing's ``bucket``."""
    lines = stack(
        reports.lines
        for reports in PeriodicReports.by_route(
            replace(tables, facts=tables.facts.limit(0))
        )
    )
    bucketed_lines = lines.select(
        *LINE_KEY,
        "ddate",
        "archive",
        "stmt",
        "report",
        "line",
        compute_bucket("adsh", buckets),
    )
    return write_table(rebalance_by(bucketed_lines, ["bucket"]), path, ["bucket"])


def read_streamed_facts(spark: SparkSession, root: str) -> DataFrame:
    """Read the joined facts that the stream has committed."""
    return FactBatches(spark, root).read().drop("path")


def join_fact_batch(facts: DataFrame, lines: DataFrame, buckets: int) -> DataFrame:
    """Join a batch of facts to the stored lines, pruned to the buckets and filings in the batch."""
    filing_ids = materialize(facts.select("adsh").distinct())
    filings_per_bucket = dict(
        filing_ids.groupBy(compute_bucket("adsh", buckets)).count().collect()
    )
    pruned_lines = lines.filter(col("bucket").isin(list(filings_per_bucket)))
    matched_lines = pruned_lines.join(
        broadcast_if_small(filing_ids, sum(filings_per_bucket.values())),
        "adsh",
        "left_semi",
    )
    return (
        facts.drop("archive")
        .join(matched_lines, [*LINE_KEY, "ddate"])
        .select(JOINED_COLUMNS)
    )
