"""Shared storage utilities for run directories, reliable checkpoints and Parquet tables.

Paths are resolved through the Hadoop FileSystem API, so any URI scheme that Spark can write to is supported.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from finpanel.functions.sql import quoted
from finpanel.operators.sets import stack
from finpanel.session import create_small_dataframe

BUCKETS_SETTING = "spark.finpanel.storeBuckets"
DEFAULT_BUCKETS = 16


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may leave it unset."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="finpanel-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_run_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return the fully qualified path of ``output_dir``, defaulting to a unique path on shared storage."""
    run_dir = str(output_dir or f"{get_shared_dir(spark)}/finpanel-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, run_dir)
    return fs.makeQualified(hadoop_path).toString()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_together(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize several DataFrames in one query so that common scans and shuffles are reused."""
    names = [f"table_{i}" for i in range(len(dfs))]
    checkpointed = materialize(
        stack(df.select(struct("*").alias(name)) for name, df in zip(names, dfs))
    )
    return [checkpointed.filter(isnotnull(name)).select(f"{name}.*") for name in names]


def claim(spark: SparkSession, path: str) -> None:
    """Mark ``path`` as an output that reruns may overwrite; raise if it holds files finpanel did not write.

    A hidden marker file next to the directory records ownership. It is written before the data, so
    partial output from an interrupted run is also recognized.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    marker_path = f"{fs.makeQualified(hadoop_path).getParent().toString()}/.{hadoop_path.getName()}.finpanel"
    if exists(spark, marker_path):
        return
    if fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext():
        raise FileExistsError(
            f"{path} holds files that finpanel did not write; choose another output folder"
        )
    write_bytes(spark, marker_path, b"")


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any previous version, and return a DataFrame that reads from it."""
    claim(rows.sparkSession, path)
    rows.write.partitionBy(*partition_by).parquet(path, mode="overwrite")
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.selectExpr(*map(quoted, rows.columns))


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table in schema column order, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    parsed_schema = StructType.fromDDL(schema)
    return (
        spark.read.schema(parsed_schema)
        .parquet(path)
        .selectExpr(*map(quoted, parsed_schema.names))
    )


def rebalance_by(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance by ``columns`` before a partitioned write, colocating rows and splitting skewed partitions."""
    return rows.hint("rebalance", *columns)


def get_bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets a new store uses to partition its tickers or filings."""
    return int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))


def compute_bucket(key: str, num_buckets: int) -> Column:
    """Return the hash bucket of ``key`` as a column named ``bucket``."""
    return pmod(xxhash64(key), lit(num_buckets)).cast("int").alias("bucket")


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``rows``, replacing any partial writes to them."""
    claim(rows.sparkSession, path)
    rows.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=list(partition_by)
    )


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file or a directory with a ``_SUCCESS`` marker."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path) or exists(spark, f"{path}/_SUCCESS")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", str(path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, such as fitted weights or a completion marker."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first non-blank line of a text file, or an empty string, without reading the rest."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    java_io = spark._jvm.java.io
    reader = java_io.BufferedReader(
        java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8")
    )
    try:
        return next(filter(str.strip, iter(reader.readLine, None)), "").removeprefix(
            "\ufeff"
        )
    finally:
        reader.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON document."""
    write_bytes(spark, path, json.dumps(document).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a small JSON document."""
    return json.loads(read_bytes(spark, path))


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write a ``_SUCCESS`` marker to indicate that all output under ``path`` has been written."""
    write_bytes(spark, f"{path}/_SUCCESS", b"")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
