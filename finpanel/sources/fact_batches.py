"""Storage for joined facts that arrive in small batches and are compacted into one partition per statement and archive.

Layout under the root::

    joined/batch=21/stmt=BS/archive=2015q2/    the facts of one batch
    merged/batch=15/stmt=BS/archive=2015q2/    all facts for that statement and archive up to a batch

A merge rewrites only the partitions affected by the new batches. Nothing is modified in place or deleted: readers
switch over when Spark commits the merge, so an interruption at any point neither loses nor duplicates rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from finpanel.operators.facts import JOINED_COLUMNS, JOINED_FACTS_SCHEMA
from finpanel.operators.sets import stack
from finpanel.session import create_small_dataframe
from finpanel.storage import rebalance_by, escape_glob, glob_paths, write_table

_PARTITION_COLUMNS = ["stmt", "archive"]


@dataclass(frozen=True)
class FactBatches:
    """Fact batches stored under ``root``, numbered in arrival order. Supports one writer at a time."""

    spark: SparkSession
    root: str

    def add(self, joined_df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any earlier attempt. Do nothing if the batch has already been merged."""
        if batch_id > self._merged_up_to():
            self._write(joined_df, f"joined/batch={batch_id}")

    def read(self) -> DataFrame:
        """Read all committed facts with their file ``path``. Filters on ``stmt`` and ``archive`` prune partitions."""
        return self._read(self._merged_folders().values(), self.unmerged())

    def unmerged(self) -> list[int]:
        """Return the IDs of committed batches that have not been merged yet."""
        last_merged_id = self._merged_up_to()
        return [
            batch_id
            for batch_id in self._committed("joined")
            if batch_id > last_merged_id
        ]

    def merge(self, before: float = math.inf) -> None:
        """Compact unmerged batches into the merged partitions, optionally only those with an ID below ``before``."""
        if batch_ids := [batch_id for batch_id in self.unmerged() if batch_id < before]:
            affected_partitions = {
                partition
                for batch_id in batch_ids
                for partition in self._parts(f"joined/batch={batch_id}")
            }
            existing_dirs = [
                directory
                for partition, directory in self._merged_folders().items()
                if partition in affected_partitions
            ]
            self._write(
                self._read(existing_dirs, batch_ids).drop("path"),
                f"merged/batch={batch_ids[-1]}",
            )

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer use and that can therefore be archived."""
        last_merged_id = self._merged_up_to()
        current_dirs = set(self._merged_folders().values())
        batch_dirs = [
            f"joined/batch={batch_id}"
            for batch_id in self._committed("joined")
            if batch_id <= last_merged_id
        ]
        stale_dirs = [
            directory
            for _, directory in self._merged_versions()
            if directory not in current_dirs
        ]
        return [f"{self.root}/{directory}" for directory in (*batch_dirs, *stale_dirs)]

    def _write(self, joined_df: DataFrame, directory: str) -> None:
        write_table(
            rebalance_by(joined_df, _PARTITION_COLUMNS),
            f"{self.root}/{directory}",
            _PARTITION_COLUMNS,
        )

    def _read(self, merged_dirs: Iterable[str], batch_ids: Iterable[int]) -> DataFrame:
        dfs = [
            create_small_dataframe(
                self.spark, [], f"{JOINED_FACTS_SCHEMA}, path string"
            )
        ]
        for stage, directories in {
            "merged": merged_dirs,
            "joined": (f"joined/batch={batch_id}" for batch_id in batch_ids),
        }.items():
            if paths := [
                escape_glob(f"{self.root}/{directory}") for directory in directories
            ]:
                reader = self.spark.read.schema(JOINED_FACTS_SCHEMA).option(
                    "basePath", f"{self.root}/{stage}"
                )
                dfs.append(
                    reader.parquet(*paths).selectExpr(
                        *JOINED_COLUMNS, "_metadata.file_path AS path"
                    )
                )
        return stack(dfs)

    def _committed(self, stage: str) -> list[int]:
        markers = glob_paths(self.spark, f"{self.root}/{stage}/batch=*/_SUCCESS")
        return sorted(
            int(marker.split("/")[-2].removeprefix("batch=")) for marker in markers
        )

    def _merged_up_to(self) -> int:
        return max(self._committed("merged"), default=-1)

    def _parts(self, directory: str) -> list[str]:
        """List partitions such as ``stmt=BS/archive=2015q2``. The number of calendar quarters bounds their count."""
        paths = glob_paths(self.spark, f"{self.root}/{directory}/stmt=*/archive=*")
        return ["/".join(path.split("/")[-2:]) for path in paths]

    def _merged_versions(self) -> list[tuple[str, str]]:
        """Return ``(partition, directory)`` for every version of each merged partition, oldest first."""
        merge_dirs = (
            f"merged/batch={batch_id}" for batch_id in self._committed("merged")
        )
        return [
            (partition, f"{merge_dir}/{partition}")
            for merge_dir in merge_dirs
            for partition in self._parts(merge_dir)
        ]

    def _merged_folders(self) -> dict[str, str]:
        """Map each merged partition to its latest directory."""
        return dict(self._merged_versions())
