"""A table of daily bars, loaded incrementally from new and appended download files.

Layout under the root::

    load_3/bucket=5/   bars of the listed tickers
    unlisted/          bars of all other tickers, staged until they are listed
    tickers/           ticker list of the last run
    files/             manifest: path, size, modification time and period start date of every file read
    coverage/          coverage statistics per ticker
    rejects/           quarantined malformed lines, with the metadata of their file

The cost of a run scales with the changed data. Only files whose metadata is not in the manifest are parsed, and only
the buckets of their tickers are read. Merges are idempotent and the manifest is written after the bars, so an
interrupted run can safely be rerun.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnotnull,
    lit,
    pmod,
    regexp_extract,
    struct,
    when,
    xxhash64,
)

from finpanel.operators.joins import broadcast_if_small
from finpanel.operators.market_caps import get_listed_tickers
from finpanel.operators.prices import (
    BAR_KEY,
    BAR_PRECEDENCE,
    BAR_SCHEMA,
    deduplicate_daily_bars,
    normalize_bars,
)
from finpanel.operators.selection import deduplicate_by_precedence
from finpanel.operators.sets import stack
from finpanel.period import Period
from finpanel.schemas import TABLE_SCHEMAS
from finpanel.session import run_concurrently
from finpanel.sources.delimited import read_csv, write_csv
from finpanel.sources.keyed_table import KeyedTable
from finpanel.sources.listings import (
    FILE_METADATA_SCHEMA,
    list_file_metadata,
    in_files,
    to_reader_paths,
)
from finpanel.sources.tables import load
from finpanel.storage import rebalance_by, exists, escape_glob, materialize

logger = logging.getLogger(__name__)

FILES_PER_PASS = 10_000

_BATCH_NUMBER = r"_batch_(-?\d+)\.csv(/[^/]*)?$"
_COVERAGE_AGGREGATES = {
    "bars bigint": "count(*)",
    "first_date date": "min(trade_date)",
    "last_date date": "max(trade_date)",
    "last_batch int": "max(batch)",
    "avg_close double": "avg(close)",
    "avg_volume double": "avg(volume)",
}


class PriceBatchFiles(NamedTuple):
    """File metadata (``stamps``) and a function to ``read`` any of those files into the ``price_bars`` schema.

    By default, a malformed line in a text file fails the run. With ``skip_malformed`` it becomes a row with a
    ``reject`` struct holding its path and text, so one corrupt or partially written download does not block the rest.
    """

    stamps: DataFrame
    read: Callable[[list[str]], DataFrame]

    @classmethod
    def of_table(cls, spark: SparkSession, data_dir: str) -> PriceBatchFiles:
        """Create a source from the Parquet files of the ``price_bars`` table in ``data_dir``."""
        bars = load(spark, data_dir, "price_bars")
        return cls(
            list_file_metadata(spark, f"{data_dir}/price_bars.parquet"),
            lambda paths: bars.filter(in_files(paths)),
        )

    @classmethod
    def of_csv(
        cls, spark: SparkSession, directory: str, *, skip_malformed: bool = False
    ) -> PriceBatchFiles:
        """Create a source from CSV files whose headers match the ``price_bars`` columns."""
        read = partial(
            _read_lines,
            spark,
            schema=TABLE_SCHEMAS["price_bars"],
            skip_malformed=skip_malformed,
        )
        return cls(_list_folder_metadata(spark, directory, ""), read)

    @classmethod
    def of_downloader(
        cls, spark: SparkSession, directory: str, *, skip_malformed: bool = False
    ) -> PriceBatchFiles:
        """Create a source from a downloader's ``*_batch_N.csv`` files.

        The batch number appears only in the file name. Each match may also be a directory of part files.
        """

        def read(paths: list[str]) -> DataFrame:
            # Volumes are written like 1200.0 when the column has missing values.
            csv_schema = (
                "Ticker string, Date string, Close double, Volume decimal(38, 0)"
            )
            raw_df = _read_lines(
                spark, paths, csv_schema, skip_malformed=skip_malformed
            )
            bars = raw_df.toDF(
                "ticker", "bar_time", "close", "volume", *raw_df.columns[4:]
            )
            batch = regexp_extract("path", _BATCH_NUMBER, 1).cast("int")
            return bars.withColumns(
                {"volume": col("volume").cast("bigint"), "batch": batch}
            )

        return cls(
            _list_folder_metadata(spark, directory, "/*_batch_*.csv").filter(
                col("path").rlike(_BATCH_NUMBER)
            ),
            read,
        )


@dataclass(frozen=True)
class PriceStore:
    """Daily bar store at ``root``. Concurrent writers are not supported."""

    spark: SparkSession
    root: str

    @property
    def bars(self) -> KeyedTable:
        """One bar per listed ticker and day. Existing bars are retained when a ticker is removed from the list."""
        return get_price_table(self.spark, self.root)

    @property
    def manifest(self) -> KeyedTable:
        """Each file's metadata when it was last read, and the ``first_day`` from which its bars were loaded."""
        return KeyedTable(
            self.spark,
            f"{self.root}/files",
            f"{FILE_METADATA_SCHEMA}, first_day date",
            ["path"],
        )

    @property
    def coverage(self) -> KeyedTable:
        """Coverage statistics per ticker as of the last ``publish``."""
        return KeyedTable(
            self.spark,
            f"{self.root}/coverage",
            ", ".join(["ticker string", *_COVERAGE_AGGREGATES]),
            ["ticker"],
        )

    @property
    def _rejects(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.root}/rejects",
            f"{FILE_METADATA_SCHEMA}, line string",
            ["path", "line"],
        )

    @property
    def _unlisted(self) -> KeyedTable:
        return get_price_table(self.spark, f"{self.root}/unlisted")

    def refresh(
        self,
        source: PriceBatchFiles,
        tickers: DataFrame,
        files_per_pass: int = FILES_PER_PASS,
    ) -> int:
        """Ingest new and changed files for a list of distinct ``tickers``, and return the number of such files.

        Newly listed tickers are backfilled from the store, so ingested files may be archived.
        A backlog is processed in passes of about ``files_per_pass`` files; a failure loses only the current pass.
        A file also counts as changed if the period now starts earlier than it did when the file was read.
        """
        first_day = lit(Period.of(self.spark).first_day)
        processed_files = self.manifest.read().filter(col("first_day") <= first_day)
        unprocessed_files = source.stamps.join(
            processed_files, source.stamps.columns, "left_anti"
        )
        pending_files, listed_tickers = run_concurrently(
            self.spark,
            [
                partial(materialize, unprocessed_files),
                partial(self._adopt_list, tickers),
            ],
        )
        num_pending = pending_files.count()
        logger.info("%s lacks %d new or changed files", self.root, num_pending)
        num_passes = math.ceil(num_pending / files_per_pass)
        for pass_index in range(num_passes):
            files = pending_files.filter(
                pmod(xxhash64("path"), lit(num_passes)) == pass_index
            )
            if paths := [row.path for row in files.collect()]:
                self._merge(source.read(paths), listed_tickers, files)
                self.manifest.upsert(files.withColumn("first_day", first_day))
        return num_pending

    def rejected_lines(self) -> DataFrame:
        """Return each distinct malformed ``line`` and its ``path`` as of the last read, excluding corrected lines."""
        current_files = self.manifest.read().drop("first_day")
        return (
            self._rejects.read()
            .join(current_files, current_files.columns, "left_semi")
            .select("path", "line")
        )

    def publish(self, path: str) -> None:
        """Update ``coverage`` and the CSV export of all bars at ``path``, writing one partition per changed bucket."""
        bars, coverage = self.bars, self.coverage
        last_published_load = coverage.last_load() if exists(self.spark, path) else -1
        if buckets := bars.changed_after(last_published_load):
            changed_df = materialize(bars.read(buckets))
            export_df = rebalance_by(changed_df.select("*", bars.bucket()), ["bucket"])
            write_csv(
                export_df,
                path,
                partition_by=["bucket"],
                keep_other_folders=last_published_load >= 0,
            )
            aggregates = (
                expr(sql).alias(column.split()[0])
                for column, sql in _COVERAGE_AGGREGATES.items()
            )
            coverage.upsert(
                changed_df.groupBy("ticker").agg(*aggregates), bars.last_load()
            )

    def _adopt_list(self, tickers: DataFrame) -> DataFrame:
        """Backfill newly listed tickers from the staged bars, save the list, and return it (broadcast if small)."""
        ticker_table = KeyedTable(
            self.spark,
            f"{self.root}/tickers",
            "ticker string, listed boolean",
            ["ticker"],
        )
        previous_df = ticker_table.read().selectExpr("ticker", "listed AS was_listed")
        current_df = tickers.selectExpr("ticker", "true AS listed")
        status_df = materialize(
            current_df.join(previous_df, "ticker", "full").fillna(False)
        )
        is_added = "listed AND NOT was_listed"
        is_changed = "listed != was_listed"
        count_exprs = (
            f"count_if({condition})" for condition in ("listed", is_added, is_changed)
        )
        num_listed, num_added, num_changed = status_df.selectExpr(*count_exprs).first()
        if num_added and not self._unlisted.is_new():
            added_tickers = status_df.filter(is_added).select("ticker")
            _upsert_bars(
                self.bars,
                materialize(
                    self._unlisted.resolve(
                        _read_ticker_versions(self._unlisted, added_tickers)
                    )
                ),
            )
        if num_changed:
            ticker_table.upsert(status_df.filter(is_changed).drop("was_listed"))
        return broadcast_if_small(
            status_df.filter("listed").drop("was_listed"), num_listed
        )

    def _merge(
        self, raw_bars: DataFrame, listed_tickers: DataFrame, files: DataFrame
    ) -> None:
        """Deduplicate and upsert bars. Rejects go through the same aggregation, so the files are parsed only once."""
        reject_columns = ["reject"] if "reject" in raw_bars.columns else []
        deduplicated_df = deduplicate_by_precedence(
            normalize_bars(raw_bars, reject_columns),
            [*BAR_KEY, *reject_columns],
            BAR_PRECEDENCE,
        )
        incoming_df = materialize(
            deduplicated_df.join(listed_tickers, "ticker", "left")
        )
        if reject_columns:
            self._set_aside(
                incoming_df.filter("reject IS NOT NULL").select("reject.*"), files
            )
            incoming_df = incoming_df.filter("reject IS NULL").drop("reject")
        bars = incoming_df.filter("ticker IS NOT NULL")
        targets = {"listed": self.bars, "listed IS NULL": self._unlisted}
        upsert_tasks = [
            partial(_upsert_bars, table, bars.filter(condition).drop("listed"))
            for condition, table in targets.items()
        ]
        run_concurrently(self.spark, upsert_tasks)

    def _set_aside(self, rejects: DataFrame, files: DataFrame) -> None:
        if num_rejects := rejects.count():
            logger.warning("%s sets %d malformed lines aside", self.root, num_rejects)
            self._rejects.upsert(files.join(rejects, "path"))


def get_price_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the bar table at ``path``. Duplicates are resolved by batch number, not load order."""
    return KeyedTable(spark, path, BAR_SCHEMA, BAR_KEY, BAR_PRECEDENCE)


def merge_batches(
    table: KeyedTable, raw_bars: DataFrame, tickers: DataFrame
) -> DataFrame:
    """Upsert bars from a non-file source into ``table`` by ticker and day, and return the table's current rows."""
    _upsert_bars(table, materialize(deduplicate_daily_bars(raw_bars, tickers)))
    return table.read()


def read_ticker_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct, upper-cased tickers from the ``TICKER`` column of a CSV file."""
    return get_listed_tickers(
        read_csv(spark, path, "TICKER string").toDF("ticker").filter("ticker != ''")
    )


def compare_coverage(
    tickers: DataFrame, previous_coverage: DataFrame, coverage: DataFrame
) -> DataFrame:
    """Return each ticker's bar count from ``previous_coverage`` alongside its current ``coverage``."""
    previous_counts = tickers.join(
        previous_coverage.selectExpr("ticker", "bars AS bars_before"), "ticker", "left"
    )
    return previous_counts.join(coverage, "ticker", "left").fillna(
        0, ["bars_before", "bars"]
    )


def _read_lines(
    spark: SparkSession, paths: list[str], schema: str, *, skip_malformed: bool
) -> DataFrame:
    """Read the ``schema`` columns from CSV files, adding ``path`` and, with ``skip_malformed``, ``reject``."""
    line_column = "line" if skip_malformed else None
    df = read_csv(
        spark,
        to_reader_paths(paths),
        schema,
        path_column="path",
        malformed_column=line_column,
    )
    return (
        df.withColumn(
            "reject", when(isnotnull(line_column), struct("path", line_column))
        ).drop(line_column)
        if line_column
        else df
    )


def _list_folder_metadata(
    spark: SparkSession, directory: str, pattern: str
) -> DataFrame:
    """List the metadata of matching files. An empty directory is allowed, but a missing one is an error."""
    if not exists(spark, directory):
        raise FileNotFoundError(f"There is no folder {directory}")
    return list_file_metadata(spark, escape_glob(directory) + pattern)


def _upsert_bars(table: KeyedTable, arrived: DataFrame) -> None:
    """Upsert the materialized bars that take precedence over stored ones. If none do, an existing table is unchanged."""
    if not table.is_new():
        candidates_df = stack(
            [arrived, _read_ticker_versions(table, arrived.select("ticker").distinct())]
        )
        deduplicated_df = deduplicate_by_precedence(
            candidates_df, BAR_KEY, [*BAR_PRECEDENCE, "load"]
        )
        arrived = materialize(deduplicated_df.filter("load IS NULL").drop("load"))
    if table.last_load() < 0 or not arrived.isEmpty():
        table.upsert(arrived)


def _read_ticker_versions(table: KeyedTable, tickers: DataFrame) -> DataFrame:
    """Read the stored row versions for the distinct ``tickers``, scanning only their buckets."""
    counts_by_bucket = dict(tickers.groupBy(table.bucket()).count().collect())
    return table.versions(buckets=counts_by_bucket).join(
        broadcast_if_small(tickers, sum(counts_by_bucket.values())),
        "ticker",
        "left_semi",
    )
