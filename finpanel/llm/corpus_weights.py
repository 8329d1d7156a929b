"""Count the keys in a corpus, such as words or byte n-grams, and sum their weights per document.

The key table grows with the corpus and stays distributed. Only a bounded number of the most frequent keys
are broadcast. They cover most occurrences and all hot keys; the remaining rare keys are looked up with a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    explode,
    floor,
    length,
    log2,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from finpanel.llm.texts import (
    TextBatch,
    dictionary_encode_lists,
    lengths_to_offsets,
    broadcast_with_worker_cache,
    segment_sums,
    select_text_bytes,
    iter_text_slices,
)
from finpanel.storage import materialize, resolve_run_dir, write_table

MAX_BROADCAST_KEYS = 500_000
MAX_BROADCAST_KEY_LENGTH = 64
_SLICE_BYTES = 3 << 20


class KeyExtractor(NamedTuple):
    """A function that extracts the keys from each text, and the SQL type of those keys."""

    of: Callable[[TextBatch], pa.LargeListArray]
    sql_type: str


class WeightTable(NamedTuple):
    """A key extractor and a ``table`` with one row per corpus key: ``key``, ``frequency`` and weight columns."""

    keys: KeyExtractor
    table: DataFrame

    @property
    def names(self) -> list[str]:
        """The names of the weight columns."""
        return [name for name in self.table.columns if name not in ("key", "frequency")]


def count_keys(
    documents: DataFrame, is_training: Column, extractor: KeyExtractor
) -> DataFrame:
    """Count each ``key`` across all documents (``frequency``) and across the training documents (``learned``)."""
    schema = StructType.fromDDL(
        f"key {extractor.sql_type}, frequency long, learned long"
    )
    arrow_schema = to_arrow_schema(schema)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches, _SLICE_BYTES):
            unique_keys, indices, offsets = dictionary_encode_lists(extractor.of(texts))
            training_mask = np.repeat(
                rows["learn"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            counts = np.bincount(
                2 * indices + training_mask, minlength=2 * len(unique_keys)
            ).reshape(-1, 2)
            yield pa.record_batch(
                [unique_keys, counts.sum(axis=1), counts[:, 1]], schema.names
            ).cast(arrow_schema)

    partial_df = select_text_bytes(
        documents, is_training.eqNullSafe(True).alias("learn")
    ).mapInArrow(count_partition, schema)
    return materialize(
        partial_df.groupBy("key").agg(
            *(F.sum(name).alias(name) for name in ("frequency", "learned"))
        )
    )


def sum_weights(
    documents: DataFrame,
    weight_tables: list[WeightTable],
    broadcast_limit: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Sum each weight column over the keys in each row's text, returning ``doc_id`` and the sums as doubles."""
    spark = documents.sparkSession
    lookups = [
        (
            weights.keys.of,
            broadcast_with_worker_cache(
                spark,
                _BroadcastWeights,
                _select_frequent_keys(weights, broadcast_limit).toArrow(),
            ),
        )
        for weights in weight_tables
    ]
    fields = [
        [
            f"rare_{index} array<{weights.keys.sql_type}>",
            *(f"{name} double" for name in weights.names),
        ]
        for index, weights in enumerate(weight_tables)
    ]
    schema = StructType.fromDDL(", ".join(sum(fields, ["doc_id long"])))
    arrow_schema = to_arrow_schema(schema)

    def sum_frequent_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches):
            columns = [
                column
                for extract_keys, lookup in lookups
                for column in lookup().split(extract_keys(texts))
            ]
            yield pa.record_batch([rows["doc_id"], *columns], schema.names).cast(
                arrow_schema
            )

    frequent_sums = select_text_bytes(documents).mapInArrow(
        sum_frequent_weights, schema
    )
    totals = partial_sums = write_table(
        frequent_sums.withColumn("row", monotonically_increasing_id()),
        resolve_run_dir(spark, None),
    )
    for index, weights in enumerate(weight_tables):
        rare_weights = partial_sums.select(
            "row", explode(f"rare_{index}").alias("key")
        ).join(weights.table, "key")
        rare_sums = rare_weights.groupBy("row").agg(
            *(F.sum(name).alias(f"rest_{name}") for name in weights.names)
        )
        totals = totals.join(rare_sums, "row", "left")
    weight_cols = [name for weights in weight_tables for name in weights.names]
    return totals.selectExpr(
        "doc_id",
        *(f"{name} + coalesce(rest_{name}, 0) AS {name}" for name in weight_cols),
    )


class _BroadcastWeights:
    """Lookup table of the broadcast keys and their weights."""

    def __init__(self, table: pa.Table):
        self._keys = pd.Index(table["key"].to_numpy())
        # A missing key gets index -1, which selects the appended weight of 0.
        self._weights = [
            np.append(column.to_numpy(), 0.0)
            for column in table.drop_columns("key").columns
        ]

    def split(self, key_lists: pa.LargeListArray) -> list:
        """Return each list's unmatched keys, followed by each weight column summed over its matched keys."""
        unique_keys, indices, offsets = dictionary_encode_lists(key_lists)
        positions = self._keys.get_indexer(unique_keys.to_numpy(zero_copy_only=False))
        indices = indices.astype(np.intp)
        is_rare = (positions < 0)[indices]
        rare_keys = pa.LargeListArray.from_arrays(
            lengths_to_offsets(segment_sums(is_rare, offsets)),
            unique_keys.take(indices[is_rare]),
        )
        return [
            rare_keys,
            *(
                segment_sums(weights[positions][indices], offsets)
                for weights in self._weights
            ),
        ]


def _select_frequent_keys(weights: WeightTable, limit: int) -> DataFrame:
    """Select the short keys that meet the lowest power-of-two frequency threshold leaving at most ``limit`` keys."""
    short_keys = (
        weights.table.where(length("key") <= MAX_BROADCAST_KEY_LENGTH)
        if weights.keys.sql_type == "binary"
        else weights.table
    )
    frequency_bucket = floor(log2("frequency"))
    histogram = sorted(
        short_keys.groupBy(frequency_bucket).count().collect(), reverse=True
    )
    eligible_buckets = [
        row[0]
        for row, total in zip(histogram, np.cumsum([row[1] for row in histogram]))
        if total <= limit
    ]
    return short_keys.where(
        frequency_bucket >= min(eligible_buckets, default=64)
    ).select("key", *weights.names)
