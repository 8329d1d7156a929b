"""Skew-tolerant row numbering and window functions.

A standard window sorts each group in a single task. That is the cheapest plan for small groups,
so it is used when a size check finds no skew. Otherwise, groups are split into consecutive ranges
that are processed independently. Both plans return the same rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from finpanel.operators.joins import broadcast_if_small, join_null_safe
from finpanel.session import run_concurrently
from finpanel.storage import materialize

GROUP_LIMIT_SETTING = "spark.finpanel.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000
TASK_ROWS_SETTING = "spark.finpanel.rowsPerTask"
DEFAULT_TASK_ROWS = 250_000

_BLOCK_ROWS = 4096
_COMPRESSED_ROW_BYTES = 32
_READ_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize",
)
_SHUFFLE_WIDTH_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task may process."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def has_hot_group(rows: DataFrame, keys: Sequence[str], size: str = "count(*)") -> bool:
    """Return whether the aggregate expression ``size`` exceeds the group limit for any group."""
    group_sizes = rows.groupBy(*keys).agg(expr(size).alias("size"))
    max_size = group_sizes.agg(F.max("size")).collect()[0][0]
    return (max_size or 0) > get_group_limit(rows.sparkSession)


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys of groups over the limit, with a broadcast hint if small, or None if there are none."""
    if not has_hot_group(rows, keys):
        return None
    group_sizes = rows.groupBy(*keys).agg(count("*").alias("size"))
    skewed_keys = materialize(
        group_sizes.filter(col("size") > get_group_limit(rows.sparkSession)).select(
            *keys
        )
    )
    return broadcast_if_small(skewed_keys, skewed_keys.count())


def by_group_size(
    spark: SparkSession, is_skewed: Callable[[], bool], plan: Callable[..., DataFrame]
) -> DataFrame:
    """Return ``plan(skewed=is_skewed())``.

    Analysing a wide plan is slow, so the non-skewed plan is built concurrently with the skew check.
    Building that plan must not trigger a Spark job.
    """
    skewed, default_df = run_concurrently(
        spark, [is_skewed, partial(plan, skewed=False)]
    )
    return plan(skewed=True) if skewed else default_df


def tasks_for(*tables: DataFrame) -> int:
    """Return the number of tasks needed to aggregate the stored ``tables`` within the per-task row limit.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, so it can give one task millions
    of highly compressible rows.
    """
    spark = tables[0].sparkSession
    total_rows = sum(run_concurrently(spark, [table.count for table in tables]))
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return max(
        math.ceil(total_rows / rows_per_task),
        min(total_rows // _BLOCK_ROWS + 1, spark.sparkContext.defaultParallelism),
    )


@contextmanager
def limited_reads(spark: SparkSession, tasks: int = 0) -> Iterator[None]:
    """Temporarily lower the partition size settings to match the per-task row limit.

    A task feeding a wide shuffle sorts its entire input, and a default file split holds tens of millions of facts.
    Likewise, shuffle partitions coalesced to the default size put millions of keys into one hash table.
    Coalescing cannot shrink oversized partitions, so shuffles start with at least ``tasks`` partitions.
    """
    max_bytes = (
        int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
        * _COMPRESSED_ROW_BYTES
    )
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    overrides = {
        key: min(max_bytes, parse_bytes(spark.conf.get(key)))
        for key in _READ_SIZE_SETTINGS
    }
    if tasks > int(
        spark.conf.get(_SHUFFLE_WIDTH_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[_SHUFFLE_WIDTH_SETTING] = tasks
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize_in_bounded_tasks(rows: DataFrame, *sources: DataFrame) -> DataFrame:
    """Materialize ``rows`` with a bounded task size, regardless of the size of its stored ``sources``.

    Unlike an explicit repartition, this still allows AQE to split skewed join partitions.
    """
    with limited_reads(rows.sparkSession, tasks_for(*sources)):
        return materialize(rows)


def repartition_unless_skewed(
    rows: DataFrame, key: str, skewed: bool, tasks: int | None = None
) -> DataFrame:
    """Repartition by ``key`` unless the data is skewed, so later per-key operations avoid a shuffle."""
    if skewed:
        return rows
    return rows.repartition(tasks, key) if tasks else rows.repartition(key)


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    position_col: str,
    *,
    size: str | None = None,
    skewed: bool | None = None,
) -> DataFrame:
    """Add a 1-based row number per group as ``position_col``, and optionally the group size as ``size``.

    Rows are sorted by ``order_by``, ascending with nulls first. ``skewed`` indicates whether a group
    may exceed the group limit; if None, it is detected from the data.
    """
    if skewed is None:
        skewed = has_hot_group(rows, keys)
    if skewed:
        numbered_df = _number_rows_by_range(rows, keys, order_by, position_col)
    else:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        numbered_df = rows.withColumns(
            {
                position_col: row_number().over(window).cast("bigint"),
                "_size": count("*").over(unbounded_window),
            }
        )
    return (
        numbered_df.withColumnRenamed("_size", size)
        if size
        else numbered_df.drop("_size")
    )


def _number_rows_by_range(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], position_col: str
) -> DataFrame:
    """Range-partition and sort the rows, then offset each partition by the group's rows in earlier partitions."""
    # The unique ID lets a partition boundary fall between duplicate rows. IDs and boundaries would
    # change if a lost task were recomputed, so both are materialized to shared storage before use.
    with_ids_df = materialize(rows.withColumn("_serial", monotonically_increasing_id()))
    sort_key = [*keys, *order_by, "_serial"]
    sorted_df = materialize(
        with_ids_df.repartitionByRange(*sort_key)
        .sortWithinPartitions(*sort_key)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    window = Window.partitionBy(*keys)
    offsets_df = (
        sorted_df.groupBy(*keys, "_range")
        .agg(count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select(
            *keys,
            "_range",
            (F.sum("_rows").over(window.orderBy("_range")) - col("_last")).alias(
                position_col
            ),
            F.sum("_rows").over(window).alias("_size"),
        )
    )
    return (
        join_null_safe(sorted_df, offsets_df, ["_range"], nullable=keys)
        .withColumn(position_col, col(position_col) + col("_serial"))
        .drop("_range", "_serial")
    )


def split_into_overlapping_blocks(
    rows: DataFrame,
    position_col: str,
    block_size: int,
    *,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Split numbered groups into overlapping blocks of ``block_size`` rows.

    Adds ``_block`` and ``_borrowed``. Each block is padded with copies of the ``before`` preceding
    rows and the ``after`` following rows, which are flagged as ``_borrowed``.
    """
    first_block = f"greatest({position_col} - {after}, 0) DIV {block_size}"
    last_block = f"({position_col} + {before}) DIV {block_size}"
    return rows.selectExpr(
        "*", f"explode(sequence({first_block}, {last_block})) AS _block"
    ).selectExpr("*", f"_block != {position_col} DIV {block_size} AS _borrowed")


def with_bounded_window(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    build_columns: WindowColumns,
    *,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns whose frame spans at most ``before`` preceding and ``after`` following rows.

    ``position_col`` must number each group without gaps. Input that is already partitioned by
    ``keys`` is not shuffled again.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(position_col)
    block_size = max(
        min(get_group_limit(rows.sparkSession), _BLOCK_ROWS), before, after
    )
    return (
        split_into_overlapping_blocks(
            rows, position_col, block_size, before=before, after=after
        )
        .withColumns(build_columns(block_window))
        .filter("NOT _borrowed")
        .drop("_block", "_borrowed")
    )


def with_lookback_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    build_columns: WindowColumns,
    *,
    reach: int,
    skewed: bool | None = None,
) -> DataFrame:
    """Add window columns that look back at most ``reach`` rows. The input needs no row numbers."""
    if skewed is None:
        skewed = has_hot_group(rows, keys)
    if not skewed:
        return rows.withColumns(
            build_columns(Window.partitionBy(*keys).orderBy(*order_by))
        )
    numbered_df = number_rows(rows, keys, order_by, "_position", skewed=True)
    return with_bounded_window(
        numbered_df, keys, "_position", build_columns, before=reach
    ).drop("_position")
