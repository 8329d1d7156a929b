"""One-hot encoding for categorical features of any cardinality.

Categories are kept in a lookup table, indexed with a distributed sort and joined to the input. Each row stores only
the indices (slots) of its own categories, so row size is independent of cardinality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    expr,
    lit,
    octet_length,
    when,
)

from finpanel.functions.sql import quoted
from finpanel.operators.joins import broadcast_if_small
from finpanel.operators.ordered import number_rows
from finpanel.storage import materialize

ENTRY_SCHEMA = "feature string, category string, slot int, is_fill boolean"
MAX_BROADCAST_BYTES = 32 << 20

_BYTES_PER_ENTRY = 48


class _FeatureMetadata(NamedTuple):
    """A feature's name, the slot used to impute nulls, and the estimated size of its entries in bytes."""

    name: str
    fill: int
    entry_bytes: int


@dataclass(frozen=True)
class CategoryDictionary:
    """A materialized lookup table of ``size`` ``entries``, with zero-based slots ordered by feature, then category."""

    entries: DataFrame
    size: int
    features: tuple[_FeatureMetadata, ...]

    @classmethod
    def of_entries(cls, entries: DataFrame) -> CategoryDictionary:
        """Build a dictionary from a table of entries. Only one row per feature is collected to the driver."""
        summary_df = entries.groupBy("feature").agg(
            expr("max(IF(is_fill, slot, NULL)) AS fill"),
            F.sum(octet_length("category") + _BYTES_PER_ENTRY),
            count("*").alias("slots"),
        )
        rows = sorted(summary_df.collect(), key=lambda row: row.fill)
        return cls(
            entries,
            sum(row.slots for row in rows),
            tuple(_FeatureMetadata(*row[:3]) for row in rows),
        )

    @classmethod
    def of_counts(
        cls, counts_df: DataFrame, features: Sequence[str]
    ) -> CategoryDictionary:
        """Build a dictionary from value counts with columns ``place`` (the feature index), ``value`` and ``count``.

        Nulls are imputed with the feature's most frequent value; ties go to the smallest value.
        """
        counts_df = materialize(counts_df)
        # Safe to broadcast: there is only one row per feature.
        modes_df = broadcast(
            counts_df.groupBy("place").agg(
                expr("min(struct(-count, value)).value AS fill")
            )
        )
        numbered_df = number_rows(
            counts_df.withColumn("all", lit(0)),
            ["all"],
            ["place", "value"],
            "number",
            skewed=True,
        )
        entries = numbered_df.join(modes_df, "place").select(
            lit(list(features))[col("place")].alias("feature"),
            col("value").alias("category"),
            expr("int(number - 1) AS slot"),
            expr("value = fill AS is_fill"),
        )
        return cls.of_entries(materialize(entries))

    def with_slots(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add an ascending array of each row's category slots. Nulls get the fill slot; unseen values are omitted.

        A feature's entries are broadcast if their estimated size is small enough. Otherwise a shuffle join is used,
        and adaptive query execution splits partitions skewed by a hot category.
        """
        slot_cols = []
        for feature in self.features:
            join_key = f"_category_{len(slot_cols)}"
            slot_col = f"_slot_{len(slot_cols)}"
            feature_entries = (
                self.entries.filter(col("feature") == feature.name)
                .select("category", "slot")
                .toDF(join_key, slot_col)
            )
            lookup_df = broadcast_if_small(
                feature_entries, feature.entry_bytes, MAX_BROADCAST_BYTES
            )
            value = col(quoted(feature.name)).cast("string")
            df = df.join(lookup_df, value == col(join_key), "left").drop(join_key)
            df = df.withColumn(
                slot_col, when(value.isNull(), feature.fill).otherwise(col(slot_col))
            )
            slot_cols.append(slot_col)
        return df.withColumn(
            output_col, array_compact(array(*slot_cols).cast("array<int>"))
        ).drop(*slot_cols)
