"""Filter documents by an id table that is too large to broadcast, without shuffling the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, shiftrightunsigned, xxhash64

MAX_FILTER_BYTES = 32 << 20

_IDS_PER_WORD = 4
# The low bits of an id's hash select four bits in a 64-bit word; the remaining bits select the word.
_SHIFTS = range(0, 24, 6)


def filter_by_ids(documents: DataFrame, ids: DataFrame, num_ids: int) -> DataFrame:
    """Return the rows of ``documents`` whose ``doc_id`` is in ``ids``, with all columns. Null ids never match.

    ``num_ids`` is the approximate row count of ``ids``. A Bloom filter drops nearly all non-matching rows during
    the scan, and a semi join removes the false positives.
    """
    return documents.filter(build_bloom_predicate(ids, num_ids)).join(
        ids.select("doc_id"), "doc_id", "left_semi"
    )


def build_bloom_predicate(
    ids: DataFrame, num_ids: int, max_bytes: int = MAX_FILTER_BYTES
) -> Column:
    """Build a predicate that is true for every ``doc_id`` in ``ids``, with a false positive rate of about 0.5%.

    Uses a blocked Bloom filter (Putze et al., 2007) with two bytes per id. Its size is capped at ``max_bytes``,
    beyond which the false positive rate rises.
    """
    num_words = min(num_ids // _IDS_PER_WORD + 1, max_bytes // 8)
    id_hash = xxhash64(col("doc_id").cast("long"))
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _SHIFTS
    )
    by_word = ids.select(id_hash.alias("key")).groupBy(
        shiftrightunsigned("key", _SHIFTS.stop) % num_words
    )
    indices, masks = (
        column.to_numpy()
        for column in by_word.agg(expr(f"bit_or({mask_sql})")).toArrow().columns
    )
    words = np.zeros(num_words, np.int64)
    words[indices] = masks
    broadcast_words = ids.sparkSession.sparkContext.broadcast(words.view(np.uint64))

    def might_contain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for hashes in (batch.to_numpy().view(np.uint64) for batch in batches):
            probed_words = broadcast_words.value[(hashes >> _SHIFTS.stop) % num_words]
            yield pa.array(
                np.all(
                    [probed_words >> (hashes >> shift & 63) & 1 for shift in _SHIFTS],
                    axis=0,
                )
            )

    return arrow_udf(might_contain, "boolean")(id_hash)
