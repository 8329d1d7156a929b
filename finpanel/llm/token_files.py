"""Read and write a corpus as entropy-coded token ids, sorted by ascending ``doc_id``.

The output directory contains two Parquet tables. ``frequencies`` is the coding table for the whole corpus.
``blocks`` has one file per ``doc_id`` range and one row per block of whole documents, with their ids
and lengths, the block's token offset in the corpus, its checkpoints and its rANS stream. Blocks can be
decoded independently by any task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from tokenizers import Tokenizer

from finpanel.llm.rans import Checkpoint, RansCoder, normalize_frequencies
from finpanel.llm.texts import (
    to_binary_array,
    lengths_to_offsets,
    broadcast_with_worker_cache,
    select_text_bytes,
    iter_text_slices,
)
from finpanel.llm.tokens import TOKEN_SLICE_BYTES, document_encoder
from finpanel.storage import is_complete

# Past this limit, files grow in size rather than number. This caps the broadcast partition bounds and file offsets.
MAX_FILES = 1 << 18
_SAMPLED_IDS_PER_FILE = 32

BLOCK_SCHEMA = """
    start long, first_doc_id long, last_doc_id long, doc_ids array<long>, lengths array<long>,
    checkpoints array<struct<n_tokens: long, first_word: long, states: binary, checksum: long>>, stream binary
"""


def write_tokens(
    documents: DataFrame,
    tokenizer_json: str,
    path: str,
    end_id: int,
    documents_per_file: int = 8192,
    block_tokens: int = 1 << 21,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to the new directory ``path``.

    A null or empty text encodes to just ``end_id``. Null document ids sort last, and rows with duplicate ids are
    adjacent in unspecified order. A block ends with the document that brings it to at least ``block_tokens`` tokens.
    """
    spark = documents.sparkSession
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    token_dtype = np.min_scalar_type(vocab_size - 1)

    # Counting and encoding are separate jobs. Using one RDD lets them share the shuffle, so texts are tokenized once.
    sorted_rdd = _tokenize_and_partition(
        documents, tokenizer_json, end_id, token_dtype, documents_per_file
    ).rdd

    def count_tokens(partition_id: int, rows: Iterable[tuple]):
        counts = np.zeros(vocab_size, np.int64)
        for _, _, tokens in _iter_blocks(rows, token_dtype, block_tokens):
            counts += np.bincount(tokens, minlength=vocab_size)
        yield counts, {partition_id: int(counts.sum())}

    def merge(left: tuple, right: tuple) -> tuple:
        return left[0] + right[0], left[1] | right[1]

    counts, sizes = sorted_rdd.mapPartitionsWithIndex(count_tokens).treeAggregate(
        (np.zeros(vocab_size, np.int64), {}), merge, merge, 3
    )
    frequencies = normalize_frequencies(counts)
    get_coder = broadcast_with_worker_cache(spark, RansCoder, frequencies)
    file_offsets = spark.sparkContext.broadcast(
        lengths_to_offsets([sizes[partition_id] for partition_id in sorted(sizes)])
    )

    def encode_partition(partition_id: int, rows: Iterable[tuple]):
        start = int(file_offsets.value[partition_id])
        for doc_ids, lengths, tokens in _iter_blocks(rows, token_dtype, block_tokens):
            checkpoints, stream = get_coder().encode(tokens)
            last_doc_id = max(
                (doc_id for doc_id in doc_ids if doc_id is not None), default=None
            )
            yield start, doc_ids[0], last_doc_id, doc_ids, lengths, list(
                map(tuple, checkpoints)
            ), stream
            start += len(tokens)

    blocks_df = spark.createDataFrame(
        sorted_rdd.mapPartitionsWithIndex(encode_partition),
        BLOCK_SCHEMA,
        verifySchema=False,
    )
    blocks_df.write.parquet(f"{path}/blocks", compression="none")
    frequencies_df = spark.createDataFrame(
        pa.table({"token": np.arange(vocab_size), "frequency": frequencies})
    )
    frequencies_df.coalesce(1).write.parquet(f"{path}/frequencies")


def read_tokens(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the document's token offset in the corpus) and ``ids`` (little-endian uint32).

    If an inclusive ``id_range`` is given, only the segments containing those documents are decoded. Corrupt
    blocks and incomplete output directories raise an error.
    """
    if not is_complete(spark, f"{path}/frequencies"):
        raise FileNotFoundError(f"{path} holds no finished token files")
    frequency_table = (
        spark.read.parquet(f"{path}/frequencies").toArrow().sort_by("token")
    )
    get_coder = broadcast_with_worker_cache(
        spark, RansCoder, frequency_table["frequency"].to_numpy()
    )
    blocks_df = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    if id_range:
        blocks_df = blocks_df.filter(
            (col("last_doc_id") >= id_range[0]) & (col("first_doc_id") <= id_range[1])
        )

    def decode_block(block: dict) -> pa.RecordBatch:
        doc_ids, offsets = block["doc_ids"], lengths_to_offsets(block["lengths"])
        if id_range:
            non_null_ids = [doc_id for doc_id in doc_ids if doc_id is not None]
            start = np.searchsorted(non_null_ids, id_range[0])
            end = max(start, np.searchsorted(non_null_ids, id_range[1], "right"))
            doc_ids, offsets = doc_ids[start:end], offsets[start : end + 1]
        checkpoints = [Checkpoint(**fields) for fields in block["checkpoints"]]
        tokens = get_coder().decode_range(
            checkpoints, block["stream"], offsets[0], offsets[-1]
        )
        ids = to_binary_array(tokens, offsets - offsets[0]).cast(pa.binary())
        return pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": block["start"] + offsets[:-1],
                "ids": ids,
            }
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield decode_block(batch.slice(row_index, 1).to_pylist()[0])

    return blocks_df.mapInArrow(decode_partition, "doc_id long, start long, ids binary")


def _tokenize_and_partition(
    documents: DataFrame,
    tokenizer_json: str,
    end_id: int,
    token_dtype: np.dtype,
    documents_per_file: int,
) -> DataFrame:
    """Return ``doc_id`` and packed token ``ids``, sorted and range-partitioned with one partition per output file.

    Partition bounds are sampled from ``doc_id`` alone: a plain ``orderBy`` would tokenize twice to sample them.
    """
    texts_df = select_text_bytes(documents, xxhash64("text").alias("lot"))
    bounds = _sample_partition_bounds(texts_df, documents_per_file)
    broadcast_bounds = documents.sparkSession.sparkContext.broadcast(bounds)
    get_encoder = broadcast_with_worker_cache(
        documents.sparkSession, document_encoder, tokenizer_json, end_id
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, TOKEN_SLICE_BYTES):
            ids, offsets = get_encoder()(texts)
            # An id that is the upper bound of several partitions is a hot key. Salt its rows across only those.
            low, high = (
                np.searchsorted(broadcast_bounds.value, _to_sort_keys(batch), side)
                for side in ("left", "right")
            )
            partition_ids = low + batch["lot"].to_numpy() % np.maximum(high - low, 1)
            packed_ids = to_binary_array(ids.astype(token_dtype), offsets).cast(
                pa.binary()
            )
            yield pa.record_batch(
                {
                    "file": partition_ids.astype(np.int32),
                    "doc_id": batch["doc_id"],
                    "ids": packed_ids,
                }
            )

    tokenized_df = texts_df.mapInArrow(tokenize, "file int, doc_id long, ids binary")
    partitioned_df = tokenized_df.repartitionById(len(bounds) + 1, col("file")).drop(
        "file"
    )
    return partitioned_df.sortWithinPartitions(col("doc_id").asc_nulls_last(), "ids")


def _sample_partition_bounds(df: DataFrame, documents_per_file: int) -> np.ndarray:
    """Estimate the ``doc_id`` partition bounds from a sample whose size is bounded by the number of files."""
    n_rows = df.count()
    n_files = min(math.ceil(n_rows / documents_per_file), MAX_FILES)
    fraction = min(_SAMPLED_IDS_PER_FILE * n_files / max(n_rows, 1), 1.0)
    sample = np.sort(
        _to_sort_keys(df.select("doc_id").sample(fraction, seed=0).toArrow())
    )
    return sample[
        np.arange(1, min(n_files, len(sample))) * len(sample) // max(n_files, 1)
    ]


def _to_sort_keys(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Cast ``doc_id`` to doubles, which never inverts the order. Nulls become NaN, which NumPy sorts last."""
    return rows["doc_id"].to_numpy(zero_copy_only=False).astype(float)


def _iter_blocks(
    rows: Iterable[tuple], token_dtype: np.dtype, block_tokens: int
) -> Iterator[tuple[list, list, np.ndarray]]:
    """Group rows into blocks and yield each block's document ids, document lengths and tokens."""
    rows = iter(rows)
    while True:
        doc_ids, lengths, buffer = [], [], bytearray()
        for doc_id, ids in rows:
            doc_ids.append(doc_id)
            lengths.append(len(ids) // token_dtype.itemsize)
            buffer += ids
            if len(buffer) >= block_tokens * token_dtype.itemsize:
                break
        if not doc_ids:
            return
        yield doc_ids, lengths, np.frombuffer(buffer, token_dtype)
