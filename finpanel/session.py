"""SparkSession configuration and helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These settings only affect performance, not results.
PLANNER_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow tables co-partitioned by company or filing to join without another shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Most aggregations here have wide, nearly unique keys, so the two-level hash map only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}
# JSON objects may contain duplicate keys. Keep the last value instead of dropping the response.
PARSER_DEFAULTS = {"spark.sql.variant.allowDuplicateKeys": "true"}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The panel alone generates more classes than fit in the default codegen cache of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 12
SHUFFLE_PARTITIONS_PER_CORE = 16


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("finpanel")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shuffle_defaults(spark: SparkSession) -> dict[str, str]:
    """Return settings that scale the initial shuffle partition count to the cluster size.

    Spark's default of 200 partitions would leave most of a large cluster idle. Adaptive query
    execution coalesces the small partitions.
    """
    num_partitions = SHUFFLE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    if spark.conf.get("spark.sql.shuffle.partitions", None) or num_partitions <= 200:
        return {}
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(num_partitions)
    }


def apply_planner_defaults(spark: SparkSession) -> None:
    """Apply the planner, shuffle and parser defaults to a session without overriding explicit settings."""
    for key, value in {
        **PLANNER_DEFAULTS,
        **get_shuffle_defaults(spark),
        **PARSER_DEFAULTS,
    }.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of parameters or statistics, with a size known to the optimizer."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
