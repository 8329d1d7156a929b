"""Trigger and checkpoint configuration for streaming queries."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a checkpointed query that resumes where it left off after a restart.

    The query triggers every ``interval``, such as ``"5 minutes"``. Without an interval, it
    processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )
