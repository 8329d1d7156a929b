"""Monthly statistics for a directory of price files, persisted between runs so that only changed files are re-read.

A file's statistics depend only on that file and the period start date. The store has one row per file, with the
file's fingerprint (``stamp``) at read time and either its monthly statistics or a skip reason. Fingerprint and result
are committed together, so an interrupted run leaves no partial state. Row size is bounded by the number of months.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    collect_list,
    concat_ws,
    inline,
    lit,
    struct,
    unix_micros,
)

from finpanel.operators.prices import compute_monthly_file_statistics
from finpanel.period import Period
from finpanel.sources.keyed_table import KeyedTable
from finpanel.sources.listings import FileSet
from finpanel.sources.price_files import PriceFiles, PriceFolder
from finpanel.storage import materialize

logger = logging.getLogger(__name__)

_SUMMARY_SCHEMA = """
    path string, stamp string, download_id bigint, name string, reason string,
    months array<struct<
        ticker string, month string, avg_close double, volume_total bigint, volume_avg double, volatility double
    >>"""


class FolderStatistics(NamedTuple):
    """Monthly statistics of the usable files (``months``), ``skipped`` files with reasons, and the ``parsed`` count."""

    months: DataFrame
    skipped: DataFrame
    parsed: int


@dataclass(frozen=True)
class PriceFileStore:
    """Store of per-file statistics at ``root``. Concurrent writers are not supported."""

    spark: SparkSession
    root: str

    def refresh(self, folder: PriceFolder) -> FolderStatistics:
        """Return statistics for the files currently in ``folder``, parsing only new and changed files.

        A changed file has all its months replaced, and deleted files are excluded. The file list is never collected
        to the driver: a bounded-size filter prunes nearly all unchanged files from the scan, and a join drops the
        lines of the rest.
        """
        table = KeyedTable(self.spark, self.root, _SUMMARY_SCHEMA, ["path"])
        first_day = lit(str(Period.of(self.spark).first_day))
        fingerprint = concat_ws(
            " ", "size", unix_micros("modified"), "download_id", first_day
        )
        current_files = materialize(
            folder.listing.select(
                "path", fingerprint.alias("stamp"), "download_id", "name"
            )
        )
        pending_files = materialize(
            current_files.join(table.read(), ["path", "stamp"], "left_anti")
        )
        num_pending = pending_files.count()
        logger.info("%s lacks %d new or changed files", self.root, num_pending)
        if num_pending:
            table.upsert(
                _summarize_files(
                    folder.scan.filter(
                        FileSet.of_table(pending_files, num_pending).admitted
                    ),
                    pending_files,
                )
            )
        summaries = table.read().join(current_files, ["path", "stamp"], "left_semi")
        skipped_files = summaries.filter("reason IS NOT NULL").select(
            "download_id", "name", "reason"
        )
        return FolderStatistics(
            summaries.select("download_id", inline("months")),
            skipped_files,
            num_pending,
        )


def _summarize_files(scan: DataFrame, listing: DataFrame) -> DataFrame:
    files = PriceFiles.listed(scan, listing)
    monthly_stats = compute_monthly_file_statistics(files.lines)
    month_struct = struct(*monthly_stats.drop("download_id").columns)
    stats_by_file = materialize(
        monthly_stats.groupBy("download_id").agg(
            collect_list(month_struct).alias("months")
        )
    )
    skip_reasons = files.skipped(stats_by_file).drop("name")
    return listing.join(skip_reasons, "download_id", "left").join(
        stats_by_file, "download_id", "left"
    )
