"""Load Spark catalog tables with schema enforcement."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from finpanel.storage import claim

logger = logging.getLogger(__name__)


class LoadReport(NamedTuple):
    """Summary of a table load."""

    table: str
    mode: str
    rows: int
    columns: int


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to the declared types."""
    fields = StructType.fromDDL(schema)
    return df.selectExpr(
        *(
            f"CAST({field.name} AS {field.dataType.simpleString()}) AS {field.name}"
            for field in fields
        )
    )


def load_table(
    df: DataFrame, table: str, schema: str, *, replace: bool, path: str | None = None
) -> LoadReport:
    """Overwrite or append to a catalog table.

    Raises ``ValueError`` before writing anything if the column names or types differ from ``schema``.
    """
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }
    mismatched_columns = {
        name for name, _ in set(df.dtypes) ^ set(expected_types.items())
    }
    if mismatched_columns:
        raise ValueError(
            f"These columns do not fit the schema of {table}: {', '.join(sorted(mismatched_columns))}"
        )

    mode = "overwrite" if replace else "append"
    writer = df.selectExpr(*expected_types).write
    if path:
        claim(df.sparkSession, path)
        writer = writer.option("path", path)
    writer.saveAsTable(table, format="parquet", mode=mode)
    report = LoadReport(table, mode, df.count(), len(expected_types))
    logger.info("Loaded %s", report)
    return report
