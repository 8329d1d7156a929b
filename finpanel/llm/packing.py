"""Pack documents into fixed-capacity training sequences with minimal padding.

The packing plan is computed once for the whole corpus from the histogram of piece lengths. Pieces of
equal length are interchangeable, so a piece's rank within its length determines its slot in the plan.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    row_number,
    sort_array,
    struct,
)

from finpanel.llm.packing_plan import Lengths, plan_sequences
from finpanel.llm.texts import (
    to_binary_array,
    lengths_to_offsets,
    broadcast_with_worker_cache,
    offsets_to_segment_ids,
    select_text_bytes,
    iter_text_slices,
)
from finpanel.llm.tokens import TOKEN_SLICE_BYTES, document_encoder
from finpanel.operators.joins import join_aggregated
from finpanel.session import create_small_dataframe
from finpanel.storage import resolve_run_dir

_SLOT_SCHEMA = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def pack(
    documents: DataFrame, tokenizer_definition: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize the documents, split them into pieces and assign each piece to a sequence.

    Returns ``doc_id``, ``piece``, ``start`` (within the document), ``length``, ``ids`` (little-endian
    unsigned 32-bit), their ``ids_crc32``, ``sequence_id`` (contiguous from 0) and ``offset``. Only
    documents longer than ``capacity`` are split, and only their first piece may be short. A null or empty
    text yields one piece containing only ``end_id``. Duplicate rows are packed once per occurrence.
    """
    spark = documents.sparkSession
    pieces = split_documents(documents, tokenizer_definition, end_id, capacity)
    path = resolve_run_dir(spark, None)
    pieces.write.option("parquet.compression.codec.zstd.level", 1).parquet(
        path, compression="zstd"
    )
    return assign_sequences(spark.read.schema(pieces.schema).parquet(path), capacity)


def split_documents(
    documents: DataFrame, tokenizer_definition: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document and split it into pieces of at most ``capacity`` tokens."""
    get_encoder = broadcast_with_worker_cache(
        documents.sparkSession, document_encoder, tokenizer_definition, end_id
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches, TOKEN_SLICE_BYTES):
            ids, offsets = get_encoder()(texts)
            piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            doc_index = offsets_to_segment_ids(piece_offsets)
            piece_index = np.arange(piece_offsets[-1])
            remaining_pieces = piece_offsets[doc_index + 1] - piece_index
            starts = np.maximum(
                offsets[doc_index + 1] - capacity * remaining_pieces, offsets[doc_index]
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_index),
                    "piece": (piece_index - piece_offsets[doc_index]).astype(np.int32),
                    "start": starts - offsets[doc_index],
                    "ids": to_binary_array(
                        ids.astype("<u4", copy=False), np.append(starts, len(ids))
                    ).cast(pa.binary()),
                }
            )

    pieces = select_text_bytes(documents).mapInArrow(
        tokenize_and_split, "doc_id long, piece int, start long, ids binary"
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length(ids) DIV 4 AS length",
        "ids",
        "crc32(ids) AS ids_crc32",
    )


def assign_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to materialized pieces. Broadcast tables have O(``capacity``) rows."""
    length_counts = dict(pieces.groupBy("length").count().collect())
    slots = create_small_dataframe(
        pieces.sparkSession,
        _slots(plan_sequences(length_counts, capacity)),
        _SLOT_SCHEMA,
    )
    return (
        _rank_within_length(pieces, length_counts)
        .join(broadcast(slots), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            *pieces.columns,
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def build_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (done, next) -> concat(done, next)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _rank_within_length(pieces: DataFrame, length_counts: dict[int, int]) -> DataFrame:
    """Add a 0-based ``rank`` per length. To limit skew, n pieces of one length are salted into ~sqrt(n) buckets."""
    salt_counts = [
        (length, math.isqrt(count)) for length, count in length_counts.items()
    ]
    salted = pieces.join(
        broadcast(
            create_small_dataframe(
                pieces.sparkSession, salt_counts, "length long, salts long"
            )
        ),
        "length",
    )
    salted = salted.withColumn(
        "salt", expr("pmod(xxhash64(doc_id, piece, ids_crc32), salts)")
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    bucket_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .withColumn("before", running_count - col("count"))
        .drop("count")
    )
    bucket_rank = row_number().over(
        Window.partitionBy("length", "salt").orderBy(
            "doc_id", "piece", "start", "ids_crc32"
        )
    )
    return join_aggregated(salted, bucket_offsets, ["length", "salt"]).withColumn(
        "rank", col("before") + bucket_rank - 1
    )


def _slots(plan: dict[Lengths, int]) -> Iterator[tuple[int, ...]]:
    """Yield a row per distinct length in each combination, mapping a rank range to sequence IDs and offsets."""
    next_rank, sequence_id = Counter(), 0
    for lengths, copies in sorted(plan.items(), reverse=True):
        offset = 0
        for length, per_sequence in Counter(lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * copies, per_sequence, sequence_id, offset
            next_rank[length] += per_sequence * copies
            offset += per_sequence * length
        sequence_id += copies
