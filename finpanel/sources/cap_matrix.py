"""Reader for the market-cap matrix, a spreadsheet CSV export with a header row and one column per quarter end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from finpanel.functions.sql import quoted
from finpanel.operators.market_caps import DATED_COLUMN_PATTERN
from finpanel.sources.delimited import CsvFiles

_KEY_TYPES = {"cik": "bigint", "ticker": "string"}


def read_cap_matrix(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Read ``cik`` and ``ticker`` (matched case-insensitively) and every date-named column found in any file."""
    files = CsvFiles.inspected(spark, path, sep)
    key_types = {
        name: _KEY_TYPES[name.lower()]
        for name in files.headings
        if name.lower() in _KEY_TYPES
    }
    if sorted(map(str.lower, key_types)) != sorted(_KEY_TYPES):
        raise ValueError(
            f"The market-cap matrix at {path} needs one column each for cik and ticker"
        )
    date_columns = list(filter(DATED_COLUMN_PATTERN.fullmatch, files.headings))
    column_types = {**key_types, **dict.fromkeys(date_columns, "double")}
    schema = ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )
    return files.read(schema, optional=date_columns).toDF(*map(str.lower, column_types))
