"""Text utilities for Spark tasks. Texts are batched into one byte array so NumPy can vectorize over them."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64

SLICE_BYTES = 2 << 20
WHITESPACE = b" \t\n\v\f\r"


def build_byte_class_table(*byte_groups: bytes, default_class: int = 0) -> bytes:
    """Build a lookup table that maps the bytes of the first group to class 1, the second to class 2, and so on."""
    classes = {
        byte: class_id
        for class_id, group in enumerate(byte_groups, 1)
        for byte in group
    }
    return bytes(classes.get(byte, default_class) for byte in range(256))


WORD_BYTE_CLASSES = build_byte_class_table(
    bytes(byte for byte in range(256) if byte not in WHITESPACE)
)


@dataclass(frozen=True)
class TextBatch:
    """Byte strings stored in one contiguous buffer; string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> TextBatch:
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        values = values.cast(pa.large_binary())
        _, offsets_buffer, data_buffer = values.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
        )
        return cls(
            np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    def slices(self, max_bytes: int = SLICE_BYTES) -> Iterator[TextBatch]:
        """Yield slices of whole texts totalling at most ``max_bytes``; a longer text gets its own slice."""
        start = 0
        while start < len(self):
            end = max(
                start + 1,
                np.searchsorted(self.offsets, self.offsets[start] + max_bytes, "right")
                - 1,
            )
            offsets = self.offsets[start : end + 1]
            yield TextBatch(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])
            start = end

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.offsets
        )

    def classes(self, table: bytes) -> np.ndarray:
        """Map each byte to its class in ``table``."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def cut(
        self, start_mask: np.ndarray, keep_mask: np.ndarray | None = None
    ) -> pa.LargeListArray:
        """Split each text wherever ``start_mask`` is set, keeping only the bytes in ``keep_mask`` if given."""
        start_mask = start_mask.copy()
        start_mask[self.offsets[self.offsets < len(start_mask)]] = True
        if keep_mask is not None:
            start_mask &= keep_mask
        starts = np.flatnonzero(start_mask)
        data, bounds = (
            (self.data, starts)
            if keep_mask is None
            else (self.data[keep_mask], np.flatnonzero(start_mask[keep_mask]))
        )
        segments = to_binary_array(data, np.append(bounds, len(data)))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(starts, self.offsets), segments
        )

    def runs(self, table: bytes = WORD_BYTE_CLASSES) -> pa.LargeListArray:
        """Split each text into runs of same-class bytes, dropping class 0. The default table splits into words."""
        classes = self.classes(table)
        return self.cut(classes != np.roll(classes, 1), classes != 0)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap the raw bytes of ``values`` as an Arrow binary array, split at ``offsets``."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def dictionary_encode_lists(
    lists: pa.LargeListArray,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the list items, returning the dictionary, the item indices and the list offsets."""
    encoded = lists.values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), lists.offsets.to_numpy()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each position."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment independently of its neighbours. Empty segments sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def encode_utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, replacing nulls with empty bytes."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def identity() -> Column:
    """Return a null-safe document join key that distinguishes different texts with the same ``doc_id``."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(encode_utf8("text")).alias("text_hash"),
    )


def select_text_bytes(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as bytes, and any ``extra_cols``."""
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        encode_utf8("text").alias("text"),
        *extra_cols,
    )


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, TextBatch]]:
    """Yield a task's rows as ``(rows, texts)`` slices with at most ``max_bytes`` of text each."""
    for batch in batches:
        row_offset = 0
        for texts in TextBatch.of(batch["text"]).slices(max_bytes):
            yield batch.slice(row_offset, len(texts)), texts
            row_offset += len(texts)
    _release_memory()


def apply_text_udf(
    func: Callable[[TextBatch], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF over size-bounded slices of texts, producing one value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, TextBatch.of(batch).slices())
        _release_memory()

    return arrow_udf(apply, return_type)(encode_utf8(text))


def broadcast_with_worker_cache(
    spark: SparkSession, factory: Callable[..., Any], *args
) -> Callable[[], Any]:
    """Broadcast ``args`` (plain data of bounded size) and return a getter that tasks call for ``factory(*args)``.

    The result is cached in the broadcast value, which a Python worker retains across the tasks that use it.
    """
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_build():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["data"])
        return cache["built"]

    return get_or_build


def _release_memory() -> None:
    """Return freed memory to the OS. Spark keeps idle Python workers alive, and each would retain its peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
