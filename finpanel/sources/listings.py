"""File listings as DataFrames, so that the number of Spark jobs does not grow with the number of files.

A ``path`` is a file's URI as reported by Spark's ``_metadata.file_path`` column.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    conv,
    explode,
    expr,
    getbit,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    shiftright,
    substring,
    when,
    xxhash64,
)

from finpanel.operators.joins import broadcast_if_small
from finpanel.session import create_small_dataframe
from finpanel.storage import escape_glob

FILE_METADATA_SCHEMA = "path string, size bigint, modified timestamp"
MAX_FILTER_BYTES = 1 << 20

_BLOOM_BYTES_PER_FILE = 4
_BLOOM_NUM_HASHES = 3


class FileSet(NamedTuple):
    """A subset of a scan's files. Spark pushes the ``admitted`` predicate down to the listing and skips other files.

    If ``members`` is set, the predicate can have false positives, whose rows must be dropped by a join on ``path``.
    """

    admitted: Column
    members: DataFrame | None = None

    @classmethod
    def of_table(cls, files: DataFrame, count: int) -> FileSet:
        """Build a file set from ``count`` distinct materialized paths, collecting only a size-capped Bloom filter."""
        size = min(max(count, 1) * _BLOOM_BYTES_PER_FILE, MAX_FILTER_BYTES)
        bit_positions_df = files.select(
            explode(array(_slots("path", size))).alias("slot")
        )
        nonzero_bytes = (
            bit_positions_df.groupBy(shiftright("slot", 3))
            .agg(expr("bit_or(shiftleft(1, slot % 8))"))
            .toArrow()
        )
        bitmap = np.zeros(size, np.uint8)
        bitmap[nonzero_bytes[0].to_numpy()] = nonzero_bytes[1].to_numpy()
        bloom_filter = lit(bytearray(bitmap))

        def is_bit_set(position: Column) -> Column:
            byte = conv(
                F.hex(substring(bloom_filter, shiftright(position, 3) + 1, 1)), 16, 10
            ).cast("int")
            return getbit(byte, position % 8) == 1

        might_contain = reduce(
            and_, map(is_bit_set, _slots("_metadata.file_path", size))
        )
        return cls(might_contain, broadcast_if_small(files.select("path"), count))


def _slots(path: str, size: int) -> list[Column]:
    """Return the bit positions that a path hashes to in a Bloom filter of ``size`` bytes."""
    return [
        pmod(xxhash64(lit(seed), path), lit(8 * size)).cast("int")
        for seed in range(_BLOOM_NUM_HASHES)
    ]


def list_file_metadata(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path``, ``size`` and ``modified`` time of files at or under a glob pattern, without opening them.

    Like Spark's readers, this skips hidden and empty files.
    """
    try:
        files_df = spark.read.load(
            pattern, format="binaryFile", recursiveFileLookup=True
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return create_small_dataframe(spark, [], FILE_METADATA_SCHEMA)
    metadata_df = files_df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return metadata_df.toDF("path", "size", "modified").coalesce(
        spark.sparkContext.defaultParallelism
    )


def list_scan_paths(scan_df: DataFrame) -> DataFrame:
    """Return the ``path`` of every input file of a scan, including empty files, for which Spark schedules no task.

    This reuses the listing that Spark holds for query planning and converts it to a DataFrame inside the JVM.
    """
    spark = scan_df.sparkSession
    jvm_paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    jvm_dataset = spark._jsparkSession.createDataset(
        jvm_paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    # Normalize URIs without a host: the listing has ``file:///data`` where ``_metadata.file_path`` has ``file:/data``.
    return DataFrame(jvm_dataset.toDF(), spark).select(
        regexp_replace("value", "^([^/]+:)///", "$1/").alias("path")
    )


def read_first_lines(scan_df: DataFrame, mark: Column | None = None) -> DataFrame:
    """Return the ``first_line`` of each ``path`` in a text scan, with ``marked`` true if any line matches ``mark``.

    Each file block is read by its own task, which emits at most one row for it.
    """
    mark = lit(False) if mark is None else mark
    in_first_block = col("_metadata.file_block_start") == 0
    lines_df = scan_df.filter(in_first_block | mark).select(
        col("_metadata.file_path").alias("path"),
        "value",
        when(in_first_block, monotonically_increasing_id()).alias("place"),
        when(mark, True).alias("mark"),
    )
    # collect_set makes Spark use hash aggregation; a string aggregate alone would make it sort all lines.
    is_marked = F.size(collect_set("mark")) > 0
    return lines_df.groupBy("path").agg(
        min_by("value", "place").alias("first_line"), is_marked.alias("marked")
    )


def in_files(paths: Sequence[str]) -> Column:
    """Build a path predicate that Spark pushes down to the file listing, so other files are never opened."""
    return col("_metadata.file_path").isin(list(paths))


def to_reader_paths(paths: Sequence[str]) -> list[str]:
    """URL-decode and glob-escape file URIs so that they can be passed to Spark's readers."""
    return [escape_glob(unquote(path)) for path in paths]
