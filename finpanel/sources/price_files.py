"""Readers for price files: one CSV file per ticker, each with its own header.

Spark's CSV reader maps columns by position across files, so the files are read as text instead, and each line's
fields are looked up using the header of its own file.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_position,
    col,
    endswith,
    get,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_replace,
    split,
    substring_index,
    when,
    xxhash64,
)

from finpanel.functions.dates import parse_iso_date
from finpanel.functions.parsing import (
    parse_double,
    with_pushdown_barrier,
    percent_decode,
    parse_long,
)
from finpanel.operators.joins import broadcast_if_small
from finpanel.operators.prices import with_previous_block_close
from finpanel.period import Period
from finpanel.sources.listings import (
    list_file_metadata,
    read_first_lines,
    list_scan_paths,
)
from finpanel.sources.payloads import HTTP_OK
from finpanel.storage import materialize, resolve_run_dir, write_table

FILE_PATTERN = "*.{txt,txt.gz,txt.bz2}"

_LINE_END = r"\r?\n"


class PriceFolder(NamedTuple):
    """A text ``scan`` of plain or compressed price files, and a ``listing`` built without opening them.

    The listing has each file's ``path``, ``name``, ``download_id``, ``size`` and ``modified`` time; the last two are
    null for an empty file.
    """

    scan: DataFrame
    listing: DataFrame

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        directory: str,
        pattern: str = FILE_PATTERN,
        *,
        nested: bool = False,
    ) -> PriceFolder:
        """Find the files whose name matches ``pattern``, searching recursively if ``nested`` is set.

        ``download_id`` is a hash of the relative path, since two venues may use the same file name.
        """
        # Capture metadata first, so the next run detects a file that grows in the meantime as changed.
        file_metadata = list_file_metadata(spark, directory)
        scan = spark.read.text(
            directory, lineSep="\n", pathGlobFilter=pattern, recursiveFileLookup=nested
        )
        depth = len(resolve_run_dir(spark, directory).rstrip("/").split("/"))
        relative_path = percent_decode(
            regexp_replace("path", f"^([^/]*/){{0,{depth}}}", "")
        )
        columns = {
            "name": substring_index(relative_path, "/", -1),
            "download_id": xxhash64(relative_path),
        }
        return cls(
            scan,
            list_scan_paths(scan)
            .withColumns(columns)
            .join(file_metadata, "path", "left"),
        )


class PriceFiles(NamedTuple):
    """Price file metadata and parsed lines.

    ``files`` has each file's ``download_id``, ``name``, ``status`` and ``header`` (null for an empty file).
    ``lines`` has the dated lines of the usable files, whose order is given by ``block`` and ``line_no``. Missing or
    malformed fields are null, and ``opening`` is the file's last non-null close before the block.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def landed(cls, downloads: DataFrame) -> PriceFiles:
        """Parse the price files in landed downloads. Each body is a single value, so it fits in one task and block."""
        first_line = get(split(nullif("body", lit("")), _LINE_END, 2), 0)
        files = downloads.filter("kind = 'price_file'").withColumn(
            "header", split(first_line, ",")
        )
        bodies = _filter_usable_files(files, "body").repartition("download_id")
        lines = bodies.select(
            "*", lit(0).alias("block"), posexplode(split("body", _LINE_END))
        )
        parsed_df = _parse_price_lines(
            lines.withColumnsRenamed({"pos": "line_no", "col": "line"})
        )
        return cls(files, parsed_df.withColumn("opening", lit(None).cast("double")))

    @classmethod
    def in_folder(
        cls, spark: SparkSession, directory: str, pattern: str = FILE_PATTERN
    ) -> PriceFiles:
        """Read all price files in a directory, keyed by a hash of the file name."""
        return cls.listed(*PriceFolder.at(spark, directory, pattern))

    @classmethod
    def listed(cls, scan: DataFrame, listing: DataFrame) -> PriceFiles:
        """Read the files in ``listing``, which may be a subset of the :class:`PriceFolder` listing for ``scan``.

        One scan reads the headers, and a second joins each line to its file's header. Large files are read in
        blocks identified by byte offset, and are never shuffled into a single task.
        """
        spark = scan.sparkSession
        columns = {
            "status": lit(HTTP_OK),
            "header": split(_strip_carriage_return("first_line"), ","),
        }
        files = materialize(
            listing.join(read_first_lines(scan), "path", "left").withColumns(columns)
        )
        lines = scan.select(
            col("_metadata.file_path").alias("path"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("line_no"),
            _strip_carriage_return("value").alias("line"),
        )
        parsed_df = _parse_price_lines(
            lines.join(
                broadcast_if_small(_filter_usable_files(files, "path"), files.count()),
                "path",
            )
        )
        # A rescan could split the files differently, so persist the blocks before deriving ``opening``.
        return cls(
            files,
            with_previous_block_close(
                write_table(parsed_df, resolve_run_dir(spark, None))
            ),
        )

    def skipped(self, used_df: DataFrame) -> DataFrame:
        """Return the files whose ``download_id`` is not in ``used_df``, with a ``reason`` column."""
        has_required_columns = array_contains("header", "Date") & array_contains(
            "header", "Close"
        )
        reason = (
            when(~col("status").eqNullSafe(HTTP_OK), "failed")
            .when(isnull("header"), "empty")
            .when(~has_required_columns, "missing_columns")
            .otherwise("no_dated_lines")
        )
        reasons_df = self.files.select("download_id", "name", reason.alias("reason"))
        return reasons_df.join(
            used_df.select("download_id").distinct(), "download_id", "left_anti"
        )


def _strip_carriage_return(column: str) -> Column:
    return when(
        endswith(column, lit("\r")), left(column, length(column) - 1)
    ).otherwise(col(column))


def _filter_usable_files(files: DataFrame, passthrough_column: str) -> DataFrame:
    """Return the successfully downloaded files that have the required columns, with the column indices."""
    column_indices = (
        (array_position("header", column) - 1).cast("int").alias(f"{column}_at")
        for column in ("Date", "Close", "Volume")
    )
    ticker = substring_index("name", ".", 1).alias("ticker")
    successful_df = files.filter(col("status") == HTTP_OK)
    return successful_df.select(
        "download_id", ticker, passthrough_column, *column_indices
    ).filter("Date_at >= 0 AND Close_at >= 0")


def _parse_price_lines(lines: DataFrame) -> DataFrame:
    def get_field(column: str) -> Column:
        return get("cells", f"{column}_at")

    return (
        lines.withColumn("cells", with_pushdown_barrier(split("line", ",")))
        .select(
            "download_id",
            "ticker",
            "block",
            "line_no",
            with_pushdown_barrier(parse_iso_date(get_field("Date"))).alias(
                "trade_date"
            ),
            parse_double(get_field("Close")).alias("close"),
            parse_long(get_field("Volume")).alias("volume"),
        )
        .filter(col("trade_date") >= Period.of(lines.sparkSession).first_day)
    )
