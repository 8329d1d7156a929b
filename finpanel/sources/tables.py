"""Readers for source tables, each stored as a ``<name>.parquet`` file or directory in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finpanel.functions.sql import quoted
from finpanel.schemas import TABLE_SCHEMAS
from finpanel.storage import escape_glob

STATEMENT_TABLES = {
    "BS": "balance_sheets",
    "IS": "income_statements",
    "CF": "cash_flows",
}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since Spark sorts NaN above every number."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if dtype == "double"
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a source table, with its declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[table])
        if table in TABLE_SCHEMAS
        else spark.read
    )
    return nan_to_null(reader.parquet(f"{data_dir}/{table}.parquet"))


def load_statements(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three prebuilt statement tables, keyed by statement code."""
    return {
        code: load(spark, data_dir, table) for code, table in STATEMENT_TABLES.items()
    }


def load_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a streaming file source."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal streaming path must be a directory, whereas a glob can also match a single file.
    return nan_to_null(reader.parquet(f"{escape_glob(data_dir)}/{{{table}.parquet}}"))
