"""Upserts on plain Parquet."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from finpanel.operators.selection import deduplicate_by_precedence
from finpanel.session import create_small_dataframe
from finpanel.storage import (
    get_bucket_count,
    compute_bucket,
    rebalance_by,
    glob_paths,
    read_json,
    write_json,
    write_table,
)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as numbered loads of changed rows.

    Readers keep the highest-ranking row per key by ``precedence``, which may include the ``load``
    number. A load becomes visible once Spark commits it, and rewriting the latest load number replaces
    that load, so interrupted or retried writes are safe.

    Loads are bucketed by the first key column, so operations on a few keys skip most directories.
    Once a bucket accumulates ``max_loads`` loads, they are compacted into a snapshot that readers use
    instead; the bucket's earlier directories can then be archived.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    precedence: Sequence[str] = ("load",)
    max_loads: int = 32

    def is_new(self) -> bool:
        """Return whether the table has no committed rows yet."""
        return not self._folders()

    def last_load(self) -> int:
        """Return the ID of the latest committed load, or -1 if there is none."""
        return max((load_id for load_id, _ in self._committed()), default=-1)

    def upsert(self, df: DataFrame, load_id: int | None = None) -> DataFrame:
        """Write rows with unique keys as the next load, or as ``load_id``; return the stored rows with their ``bucket``."""
        if load_id is None:
            load_id = self.last_load() + 1
        existing_paths = self._folders(before=load_id)
        if not existing_paths:
            write_json(
                self.spark,
                f"{self.path}/layout.json",
                {"buckets": get_bucket_count(self.spark)},
            )
        written_df = self._write(
            df.withColumn("load", lit(load_id).cast("bigint")), f"load_{load_id}"
        )
        if buckets_to_compact := [
            bucket
            for bucket in self._buckets_in(f"load_{load_id}")
            if len(existing_paths[bucket]) >= self.max_loads
        ]:
            self._write(
                deduplicate_by_precedence(
                    self.versions(load_id, buckets_to_compact),
                    self.keys,
                    self.precedence,
                ),
                f"snapshot_{load_id - 1}",
            )
        return written_df.drop("load")

    def versions(
        self, before: float = math.inf, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read row versions and their ``load`` without deduplicating, optionally for earlier loads or some buckets."""
        schema = f"{self.schema}, load bigint"
        paths_by_bucket = self._folders(before)
        paths = [
            path
            for bucket in (list(paths_by_bucket) if buckets is None else buckets)
            for path in paths_by_bucket[bucket]
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_small_dataframe(self.spark, [], schema)
        )

    def resolve(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate ``versions_df`` to the highest-precedence row per key. The input may be pre-filtered by key."""
        return deduplicate_by_precedence(versions_df, self.keys, self.precedence).drop(
            "load"
        )

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current row for each key, optionally limited to ``buckets``."""
        versions_df = self.versions(buckets=buckets)
        is_deduplicated = all(len(paths) == 1 for paths in self._folders().values())
        return (
            versions_df.drop("load") if is_deduplicated else self.resolve(versions_df)
        )

    def bucket(self) -> Column:
        """Return the expression that computes a row's ``bucket``. Available only after the first load."""
        return compute_bucket(
            self.keys[0], read_json(self.spark, f"{self.path}/layout.json")["buckets"]
        )

    def changed_after(self, load_id: int) -> set[int]:
        """Return the buckets written to by loads after ``load_id``."""
        return {
            bucket
            for commit_id, dir_name in self._committed()
            if commit_id > load_id
            for bucket in self._buckets_in(dir_name)
        }

    def _write(self, df: DataFrame, dir_name: str) -> DataFrame:
        return write_table(
            rebalance_by(df.select("*", self.bucket()), ["bucket"]),
            f"{self.path}/{dir_name}",
            ["bucket"],
        )

    def _committed(self) -> list[tuple[int, str]]:
        """Return the load ID and directory name of each committed load and snapshot, oldest first."""
        dir_names = (
            marker.split("/")[-2]
            for marker in glob_paths(self.spark, f"{self.path}/*_*/_SUCCESS")
        )
        return sorted((int(dir_name.split("_")[1]), dir_name) for dir_name in dir_names)

    def _buckets_in(self, dir_name: str) -> list[int]:
        return [
            int(path.rsplit("=", 1)[1])
            for path in glob_paths(self.spark, f"{self.path}/{dir_name}/bucket=*")
        ]

    def _folders(self, before: float = math.inf) -> dict[int, list[str]]:
        """Map each bucket to the paths of its latest snapshot, if any, and all subsequent loads."""
        commit_order = {
            dir_name: position
            for position, (load_id, dir_name) in enumerate(self._committed())
            if load_id < before
        }
        partition_dirs = (
            path.rsplit("/", 2)[1:]
            for path in glob_paths(self.spark, f"{self.path}/*_*/bucket=*")
        )
        paths_by_bucket = defaultdict(list)
        for _, dir_name, partition in sorted(
            (commit_order[dir_name], dir_name, partition)
            for dir_name, partition in partition_dirs
            if dir_name in commit_order
        ):
            bucket_paths = paths_by_bucket[int(partition.removeprefix("bucket="))]
            if dir_name.startswith("snapshot"):
                bucket_paths.clear()
            bucket_paths.append(f"{self.path}/{dir_name}/{partition}")
        return paths_by_bucket
