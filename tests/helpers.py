"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import csv
import itertools
import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from finpanel.plans import sql
from finpanel.schemas import TABLE_SCHEMAS
from finpanel.session import create_small_dataframe

TABLES = (*TABLE_SCHEMAS, "cap_matrix")


def table(
    spark: SparkSession, schema: str, records: Iterable[Mapping], /, **defaults
) -> DataFrame:
    """Build a DataFrame for a DDL schema or source table name; missing fields use ``defaults`` or null."""
    schema = TABLE_SCHEMAS.get(schema, schema)
    columns = StructType.fromDDL(schema).names
    rows = [
        [{**defaults, **record}.get(name) for name in columns] for record in records
    ]
    return create_small_dataframe(spark, rows, schema)


def write_data_folder(folder: Path, **tables: DataFrame) -> str:
    """Write source tables into a data folder."""
    for name, df in tables.items():
        append_table_file(folder, name, df.toArrow())
    return str(folder)


def write_filing_folder(
    spark: SparkSession,
    folder: Path,
    filings: Iterable[Mapping],
    amounts: Iterable[tuple],
) -> str:
    """Write a data folder of annual reports with USD ``amounts`` as (filing, statement, tag, quarters, value)."""
    facts = [
        dict(zip(("adsh", "stmt", "tag", "qtrs", "value"), amount))
        for amount in amounts
    ]
    defaults = {"version": "us-gaap/2020", "archive": "2021q1"}
    filing_defaults = {
        "cik": 1,
        "name": "Acme",
        "form": "10-K",
        "fye": "1231",
        "fy": 2020,
        "fp": "FY",
        "filed": 20210301,
    }
    return write_data_folder(
        folder,
        filing_sub=table(
            spark, "filing_sub", filings, period=20201231, **filing_defaults, **defaults
        ),
        filing_num=table(
            spark, "filing_num", facts, ddate=20201231, uom="USD", **defaults
        ),
        filing_pre=table(
            spark,
            "filing_pre",
            facts,
            report=1,
            line=1,
            inpth=0,
            negating=0,
            **defaults,
        ).distinct(),
        filing_tag=table(
            spark,
            "filing_tag",
            facts,
            custom=0,
            datatype="monetary",
            tlabel="label",
            **defaults,
        ),
    )


def append_table_file(folder: Path, name: str, arrow_table: pa.Table) -> None:
    """Append a Parquet file to a source table in a data folder."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def link_data_folder(folder: Path, data_dir: str, *, without: Iterable[str]) -> str:
    """Create a data folder that symlinks every table in ``data_dir`` except those in ``without``."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in set(TABLES) - set(without):
        (folder / f"{name}.parquet").symlink_to(Path(data_dir, f"{name}.parquet"))
    return str(folder)


def read_csv_records(folder: Path, sep: str = ",") -> list[dict]:
    """Read the records from all CSV part files that Spark wrote to a folder."""
    parts = (
        part.read_text(encoding="utf-8").splitlines()
        for part in sorted(folder.glob("*.csv"))
    )
    return [
        record for lines in parts for record in csv.DictReader(lines, delimiter=sep)
    ]


def file_stamps(folder: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under a folder."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each source table in the folder."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
            )
    return connection


def run_reference_sql(name: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run the named reference query in DuckDB and return its columns and rows."""
    result = connect_duckdb(data_dir).sql(sql.statement(name))
    return list(result.columns), result.fetchall()


def assert_matches_sql(result: DataFrame, name: str, data_dir: str | Path) -> None:
    """Assert that a job's columns and rows match its reference SQL."""
    expected_columns, expected_rows = run_reference_sql(name, data_dir)
    assert result.columns == expected_columns
    assert_rows_equal(result, expected_rows)


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that two multisets of rows are equal within floating-point tolerance."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        "" if isinstance(value, (float, list)) else repr(value) for value in row
    ]
    return exact_values, [
        float(f"{value:.9g}") for value in row if isinstance(value, float)
    ]


def _is_close(got, wanted) -> bool:
    if got == wanted:
        return True
    if isinstance(got, (tuple, list)) and isinstance(wanted, (tuple, list)):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return False


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def corrupt_file(path: Path) -> None:
    """Corrupt a file while preserving its size and timestamps, so that a test fails if it is read."""
    original_stat = path.stat()
    path.write_bytes(b"?" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the process running a job."""


@contextmanager
def stopped_at(monkeypatch, owner, name: str, call: int = 1) -> Iterator[None]:
    """Inject a ``SimulatedCrash`` on the n-th ``call`` of a function and expect the block to raise it."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def crash_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, name, crash_on_nth_call)
        yield


def reference_roc_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC as the probability that a positive outscores a negative, counting ties as half."""
    labels, scores = np.array(list(labels)), np.array(list(scores))
    negative_scores = np.sort(scores[labels == 0])
    ranks = [
        np.searchsorted(negative_scores, scores[labels == 1], side)
        for side in ("left", "right")
    ]
    return float(np.mean(ranks) / len(negative_scores))


def mean_log_loss(labels: Iterable[int], probabilities) -> float:
    """Compute the mean log loss for a constant probability or per-sample probabilities."""
    labels = np.array(list(labels))
    probabilities = np.asarray(probabilities)
    return float(
        -np.mean(
            np.log(
                np.maximum(
                    np.where(labels == 1, probabilities, 1 - probabilities), 1e-15
                )
            )
        )
    )


def spy_on(monkeypatch, owner, name: str) -> list[tuple]:
    """Patch a function and return a list that records each call's positional arguments and result."""
    calls, original = [], getattr(owner, name)

    def record_call(*args, **kwargs):
        result = original(*args, **kwargs)
        calls.append((args, result))
        return result

    monkeypatch.setattr(owner, name, record_call)
    return calls
