"""Prediction by partial matching (PPM): the probability of each byte given the preceding bytes.

The model is a context trie, indexed backwards from the predicted byte. Each node counts the bytes
that followed its context. Coding starts at the longest context. A node that has not seen the byte
escapes to its parent, with an escape count equal to its number of distinct bytes (method C), and its bytes
are excluded from all shorter contexts. Escaping from the root falls back to a uniform distribution over the
remaining bytes.

An n-gram is packed into a long, with the predicted byte in the lowest position and the context above it.
The top two trie levels have at most 65,792 entries and are broadcast. Each subtree below them is
built and scored within a single task, and holds at most 256**3 n-grams regardless of corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from finpanel.llm.corpus_weights import KeyExtractor
from finpanel.llm.groups import rebatch_by_key
from finpanel.llm.texts import TextBatch, broadcast_with_worker_cache
from finpanel.storage import materialize

SUPPORTED_ORDERS = range(2, 5)
# Bytes FE and FF never occur in UTF-8, so FE marks the end of a text and FF pads contexts before its start.
END = 0xFE
NGRAMS_PER_BATCH = 200_000


def make_byte_ngram_extractor(order: int) -> KeyExtractor:
    """Build an extractor that emits one n-gram per byte of a text, plus one for the end marker.

    Each n-gram includes the preceding ``order`` bytes as context. ASCII letters are lowercased.
    """
    if order not in SUPPORTED_ORDERS:
        raise ValueError(
            f"order must be {SUPPORTED_ORDERS[0]} to {SUPPORTED_ORDERS[-1]}"
        )

    def extract_ngrams(texts: TextBatch) -> pa.LargeListArray:
        offsets = texts.offsets + np.arange(len(texts) + 1)
        symbols = np.insert(texts.lowered().data, texts.offsets[1:], END)
        padded = np.concatenate([np.zeros(7, np.uint8), symbols])
        grams = np.ndarray(len(symbols), ">i8", padded, strides=1) & _mask(order)
        for position in range(order):
            indices_to_pad = offsets[:-1][np.diff(offsets) > position] + position
            grams[indices_to_pad] |= _mask(order) ^ _mask(position)
        return pa.LargeListArray.from_arrays(offsets, pa.array(grams))

    return KeyExtractor(extract_ngrams, "long")


def score_ngrams(counts: DataFrame, order: int) -> DataFrame:
    """Score each n-gram ``key`` with the log10 probability of its last byte, based on the ``learned`` counts."""
    bigram_counts = (
        counts.groupBy(col("key").bitwiseAND(_mask(1))).sum("learned").toArrow()
    )
    get_top_levels = broadcast_with_worker_cache(
        counts.sparkSession,
        _extend_trie,
        [],
        *(column.to_numpy() for column in bigram_counts.columns),
        1,
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "subtree", NGRAMS_PER_BATCH):
            grams = batch["key"].to_numpy()
            trie = _extend_trie(
                get_top_levels(), grams, batch["learned"].to_numpy(), order
            )
            yield pa.record_batch(
                {
                    "key": grams,
                    "frequency": batch["frequency"],
                    "score": _compute_log_probs(trie, grams),
                }
            )

    subtrees = counts.withColumn(
        "subtree", expr("shiftright(key, 8) & 65535")
    ).repartition("subtree")
    scores = subtrees.sortWithinPartitions("subtree").mapInArrow(
        score_partition, "key long, frequency long, score double"
    )
    return materialize(scores)


class _TrieLevel:
    """All trie nodes at one depth, stored as sorted arrays."""

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        depth: int,
        parent: _TrieLevel | None,
    ):
        self._mask = _mask(depth)
        self._grams, gram_indices = np.unique(grams & self._mask, return_inverse=True)
        self._counts = np.bincount(gram_indices, counts, len(self._grams) + 1)
        self._contexts, node_indices = np.unique(self._grams >> 8, return_inverse=True)
        parent_counts = parent.count(self._grams) if parent else None
        self._nodes = [
            np.bincount(node_indices, weights, len(self._contexts) + 1)
            for weights in (self._counts[:-1], None, parent_counts)
        ]

    def count(self, grams: np.ndarray) -> np.ndarray:
        """Return how often each n-gram's last byte followed its context at this depth."""
        return self._counts[_places(self._grams, grams & self._mask)]

    def node(self, grams: np.ndarray) -> list[np.ndarray]:
        """Return each context's total count, number of distinct bytes, and those bytes' total count in the parent."""
        indices = _places(self._contexts, (grams & self._mask) >> 8)
        return [values[indices] for values in self._nodes]


def _extend_trie(
    trie: list[_TrieLevel], grams: np.ndarray, counts: np.ndarray, order: int
) -> list[_TrieLevel]:
    """Return a copy of the trie with levels added for contexts of up to ``order`` bytes."""
    trie, seen = list(trie), counts > 0
    for depth in range(len(trie), order + 1):
        trie.append(
            _TrieLevel(grams[seen], counts[seen], depth, trie[-1] if trie else None)
        )
    return trie


def _compute_log_probs(trie: list[_TrieLevel], grams: np.ndarray) -> np.ndarray:
    """Compute the log10 probability of each n-gram's last byte.

    A node's bytes are a superset of its children's, so the last node escaped from determines the full exclusion set.
    """
    probs = np.ones(len(grams))
    uncoded = np.ones(len(grams), bool)
    excluded_count = excluded_bytes = 0
    for level in reversed(trie):
        count, (total, n_distinct, parent_count) = level.count(grams), level.node(grams)
        escape_count = n_distinct - excluded_bytes
        active = uncoded & (escape_count > 0)
        probs[active] *= (
            np.where(count > 0, count, escape_count)[active]
            / (total - excluded_count + escape_count)[active]
        )
        uncoded &= count == 0
        excluded_count = parent_count
        excluded_bytes = n_distinct
    probs[uncoded] /= 256 - excluded_bytes[uncoded]
    return np.log10(probs)


def _places(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    indices = np.searchsorted(sorted_keys, values)
    return np.where(
        np.append(sorted_keys, -1)[indices] == values, indices, len(sorted_keys)
    )


def _mask(depth: int) -> int:
    return (1 << 8 * (depth + 1)) - 1
