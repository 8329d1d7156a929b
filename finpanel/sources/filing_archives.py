"""Quarterly filing archives: one directory per quarter, containing four tab-separated tables.

Two layouts are supported. An extracted download has ``<root>/2015q2/num.txt``, with one record per line.
Spark writes the same content as part files with CSV quoting, under ``<root>/archive=2015q2/table=num/``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr, substring_index, when
from pyspark.sql.types import StructType

from finpanel.functions.parsing import percent_decode
from finpanel.operators.sets import stack
from finpanel.schemas import TABLE_SCHEMAS
from finpanel.session import run_concurrently, create_small_dataframe
from finpanel.sources.delimited import (
    group_paths_by_header,
    read_csv,
    read_tsv_lines,
    write_csv,
)
from finpanel.sources.tables import load
from finpanel.storage import (
    claim,
    rebalance_by,
    exists,
    is_complete,
    glob_paths,
    overwrite_partitions,
    write_bytes,
)

logger = logging.getLogger(__name__)

SOURCES = ("sub", "num", "pre", "tag")
_INGESTED_MARKER = "_held"


def write_archives(tables: Mapping[str, DataFrame], root: str) -> None:
    """Append tables, keyed by source name, to the quarterly partitions under ``root``."""
    for source, df in tables.items():
        output_df = rebalance_by(df, ["archive"]).withColumn("table", lit(source))
        write_csv(
            output_df, root, sep="\t", partition_by=["archive", "table"], mode="append"
        )


def read_archives(
    spark: SparkSession, root: str, source: str, archives: Sequence[str] | None = None
) -> DataFrame:
    """Read one source table from every archive that contains it, with the archive name as ``archive``.

    If ``archives`` is given, only those are read. An additional ``malformed_line`` column holds the raw text
    of downloaded lines that could only be partially parsed.
    """
    schema = StructType.fromDDL(TABLE_SCHEMAS[f"filing_{source}"])
    file_schema = StructType([field for field in schema if field.name != "archive"])
    paths = _list_source_files(spark, root, source, archives)
    # The schema of the downloads has changed over the years, so each file is read using its own header.
    downloads_by_header = group_paths_by_header(
        spark, [path for path in paths if path.endswith(".txt")], "\t"
    )
    dfs = [
        read_tsv_lines(spark, download_paths, header, file_schema)
        for header, download_paths in downloads_by_header.items()
    ]
    if partition_paths := [path for path in paths if not path.endswith(".txt")]:
        # Each part file was written by a single task, so it does not need to be splittable.
        dfs.append(
            read_csv(
                spark,
                partition_paths,
                file_schema,
                sep="\t",
                multiline=True,
                path_column="path",
            )
        )
    empty_df = create_small_dataframe(
        spark,
        [],
        f"{TABLE_SCHEMAS[f'filing_{source}']}, malformed_line string, path string",
    )
    return (
        stack([empty_df, *dfs])
        .withColumn("archive", _archive_name_column(col("path"), source))
        .drop("path")
    )


def _list_source_files(
    spark: SparkSession, root: str, source: str, archives: Sequence[str] | None
) -> list[str]:
    paths = (
        path
        for name in (f"{source}.txt", f"table={source}")
        for path in glob_paths(spark, f"{root}/*/{name}")
    )
    return [
        path
        for path in paths
        if archives is None or _parse_archive_name(path) in archives
    ]


def _parse_archive_name(path: str) -> str:
    dir_name = path.split("/")[-2]
    return (
        unquote(dir_name.removeprefix("archive="))
        if dir_name.startswith("archive=")
        else dir_name
    )


def _archive_name_column(path: Column, source: str) -> Column:
    def get_path_segment(offset_from_end: int) -> Column:
        return percent_decode(
            substring_index(substring_index(path, "/", -offset_from_end), "/", 1)
        )

    # Decode twice: file paths are URL-encoded, and Spark also escapes partition values.
    partition_value = percent_decode(
        substr(get_path_segment(3), lit(len("archive=") + 1))
    )
    return when(path.endswith(f"/{source}.txt"), get_path_segment(2)).otherwise(
        partition_value
    )


def consolidate(
    spark: SparkSession, root: str, data_dir: str, archives: Sequence[str] | None = None
) -> dict[str, DataFrame]:
    """Ingest all quarterly archives, or only the given ``archives``, into the four filing tables in ``data_dir``.

    Each table is partitioned by archive and gets a marker file once an archive is fully written. A run adds
    only the archives that a table has not ingested yet.
    """

    def consolidate_source(source: str) -> DataFrame:
        target_path = f"{data_dir}/filing_{source}.parquet"
        available = set(
            map(_parse_archive_name, _list_source_files(spark, root, source, archives))
        )
        if is_complete(spark, target_path) and not exists(
            spark, f"{target_path}/{_INGESTED_MARKER}"
        ):
            _require_archives(
                load(spark, data_dir, f"filing_{source}"), available, target_path
            )
        else:
            claim(spark, target_path)
            write_bytes(spark, f"{target_path}/{_INGESTED_MARKER}/.keep", b"")
            markers = glob_paths(spark, f"{target_path}/{_INGESTED_MARKER}/archive-*")
            ingested = {unquote(marker.rsplit("/archive-", 1)[1]) for marker in markers}
            logger.info(
                "%s holds %d archives and lacks %d",
                target_path,
                len(ingested),
                len(available - ingested),
            )
            if pending := sorted(available - ingested):
                overwrite_partitions(
                    read_archives(spark, root, source, pending),
                    target_path,
                    ["archive"],
                )
            for archive in pending:
                write_bytes(
                    spark,
                    f"{target_path}/{_INGESTED_MARKER}/archive-{quote(archive, safe='')}",
                    b"",
                )
        return load(spark, data_dir, f"filing_{source}")

    tables = run_concurrently(
        spark, [partial(consolidate_source, source) for source in SOURCES]
    )
    return dict(zip(SOURCES, tables))


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines recorded in the consolidated tables, with their ``source`` and ``archive``."""
    reader = spark.read.schema("malformed_line string, archive string")
    return stack(
        reader.parquet(f"{data_dir}/filing_{source}.parquet")
        .filter("malformed_line IS NOT NULL")
        .selectExpr(f"'{source}' AS source", "archive", "malformed_line AS line")
        for source in SOURCES
    )


def _require_archives(df: DataFrame, archives: set[str], path: str) -> None:
    """Check that an externally created table already contains all ``archives``, since it cannot be appended to."""
    if missing := archives - {
        row.archive for row in df.select("archive").distinct().collect()
    }:
        raise FileExistsError(
            f"{path} was not consolidated here and lacks {', '.join(sorted(missing))}"
        )
