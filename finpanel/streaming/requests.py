"""Answer a stream of company-information requests.

A duplicate request may arrive at any time, so a watermark cannot bound the deduplication state.
The answer table serves as that state instead: each micro-batch drops ids that are already answered
and writes its answers under its batch id, so a replayed batch overwrites its earlier attempt.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from finpanel.operators.requests import answer_information, information_requests
from finpanel.sources.keyed_table import KeyedTable
from finpanel.storage import materialize
from finpanel.streaming.triggers import start

_ANSWER_SCHEMA = """
    request_id bigint, ticker string, status string, name string, market_cap double,
    revenues double, gross_profit double, net_income double, operating_cash_flow double"""


def start_answer_stream(
    requests: DataFrame, snapshot: DataFrame, root: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that answers each request exactly once from ``snapshot``."""
    writer = requests.writeStream.foreachBatch(
        partial(_answer_batch, snapshot=snapshot, root=root)
    )
    return start(writer, f"{root}/progress", interval)


def read_streamed_answers(spark: SparkSession, root: str) -> DataFrame:
    """Read the answers committed by the stream."""
    return _get_answer_table(spark, root).versions().drop("load")


def _answer_batch(
    requests: DataFrame, batch_id: int, *, snapshot: DataFrame, root: str
) -> None:
    answer_table = _get_answer_table(snapshot.sparkSession, root)
    info_requests = materialize(information_requests(requests))
    # Pass the batch's id range as literals so predicate pushdown can skip most earlier answers.
    min_id, max_id = map(
        lit, info_requests.select(F.min("request_id"), F.max("request_id")).collect()[0]
    )
    existing_answers = answer_table.versions(before=batch_id).filter(
        col("request_id").between(min_id, max_id)
    )
    answer_table.upsert(
        answer_information(
            info_requests.join(existing_answers, "request_id", "left_anti"), snapshot
        ),
        batch_id,
    )


def _get_answer_table(spark: SparkSession, root: str) -> KeyedTable:
    return KeyedTable(spark, f"{root}/answers", _ANSWER_SCHEMA, ["request_id"])
