"""Quality filtering: heuristic rules on length and repetition, followed by similarity to trusted text.

Similarity is the log-likelihood ratio of two multinomials over hashed unigrams and bigrams, one fitted on
trusted documents and one on the raw corpus, normalised by the document's n-gram count. Both are counted
into fixed-size tables in a single pass over all documents, and scoring requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit
from xxhash import xxh64_intdigest

from finpanel.llm.id_filter import filter_by_ids
from finpanel.llm.texts import (
    WHITESPACE,
    TextBatch,
    build_byte_class_table,
    dictionary_encode_lists,
    apply_text_udf,
    offsets_to_segment_ids,
    segment_sums,
    iter_text_slices,
    encode_utf8,
)

NUM_BUCKETS = 1 << 14
# Average pseudo-count per bucket for smoothing the trusted distribution, with the raw distribution as the prior.
SMOOTHING = 4.0
# Text similar to the trusted set scores around 0 or slightly above; the margin allows for noise in short documents.
MIN_LOG_RATIO = -0.18
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_BROADCAST_IDS = 1_000_000

_PUNCTUATION = string.punctuation.encode()
_TOKEN_BYTE_CLASSES = build_byte_class_table(
    bytes(byte for byte in range(256) if byte not in WHITESPACE), _PUNCTUATION
)
_CHAR_START_BYTES = build_byte_class_table(
    bytes(byte for byte in range(256) if byte not in WHITESPACE and byte >> 6 != 2)
)
_SYMBOL_BYTES = build_byte_class_table(b"#*$%&|<>")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ASSESSMENT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, log_ratio double
"""


def fit_log_ratios(
    documents: DataFrame,
    is_trusted: Column,
    is_raw: Column | bool = True,
    buckets: int = NUM_BUCKETS,
) -> np.ndarray:
    """Return the natural log of each bucket's probability ratio between ``is_trusted`` rows and ``is_raw`` rows.

    A row may match both conditions or neither, and null is treated as false. If either class has no words,
    all log ratios are 0.
    """
    trusted_counts, raw_counts = _count_ngrams_by_bucket(
        documents, [is_trusted, lit(is_raw)], buckets
    )
    if not trusted_counts.any() or not raw_counts.any():
        return np.zeros(buckets)
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    prior_weight = SMOOTHING * buckets
    return np.log(
        (trusted_counts + prior_weight * raw_probs)
        / (trusted_counts.sum() + prior_weight)
        / raw_probs
    )


def fit_on_trusted_ids(
    documents: DataFrame,
    trusted_ids: DataFrame,
    max_broadcast_ids: int = MAX_BROADCAST_IDS,
) -> np.ndarray:
    """Fit log ratios for the documents whose ``doc_id`` is in ``trusted_ids``, against the whole corpus.

    Duplicate, null and unmatched ids are ignored. Up to ``max_broadcast_ids`` ids use a broadcast join. Above that,
    a second scan selects the trusted texts to avoid shuffling most of the corpus. Both paths give the same ratios.
    """
    texts = documents.select("doc_id", "text")
    ids = trusted_ids.selectExpr("doc_id", "true AS trusted").distinct()
    n_ids = ids.count()
    if n_ids <= max_broadcast_ids:
        return fit_log_ratios(
            texts.join(broadcast(ids), "doc_id", "left"), col("trusted")
        )
    trusted_texts = filter_by_ids(texts, ids, n_ids).selectExpr(
        "text", "true AS trusted"
    )
    return fit_log_ratios(
        trusted_texts.union(texts.selectExpr("text", "false")),
        col("trusted"),
        ~col("trusted"),
    )


def assess_quality(
    documents: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the ``doc_id``, quality metrics and filter decision for each row.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by repeated trigrams. ``base_failed`` flags rows with fewer
    than 50 words, or with more than half of their words repeated. Any other row is ``kept`` if its ``log_ratio``
    is at least ``min_log_ratio``. Null or empty texts score zero on every metric and are not kept.
    """
    return documents.select(
        "doc_id", _build_assessment_column(log_ratios, min_log_ratio).alias("found")
    ).select("doc_id", "found.*")


def drop_low_quality(
    documents: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as ``kept``, preserving all input columns."""
    return documents.filter(_build_assessment_column(log_ratios, min_log_ratio)["kept"])


def hash_ngrams(texts: TextBatch, buckets: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hash n-grams into buckets, returning (bucket ids, per-text offsets) for unigrams and then for bigrams.

    Tokens are case-sensitive runs of either punctuation or other non-whitespace characters.
    """
    tokens, indices, offsets = dictionary_encode_lists(texts.runs(_TOKEN_BYTE_CLASSES))
    unigram_hashes = np.fromiter(
        map(xxh64_intdigest, tokens.to_numpy(zero_copy_only=False)), np.uint64
    )[indices]
    text_indices = offsets_to_segment_ids(offsets)
    bigram_starts = np.flatnonzero(text_indices[:-1] == text_indices[1:])
    bigram_hashes = (
        unigram_hashes[bigram_starts] * _HASH_MULTIPLIER
        + unigram_hashes[bigram_starts + 1]
    )
    ngrams = [
        (unigram_hashes, offsets),
        (bigram_hashes, np.searchsorted(bigram_starts, offsets)),
    ]
    return [
        (((hashes >> 32) * buckets >> 32).astype(np.intp), ngram_offsets)
        for hashes, ngram_offsets in ngrams
    ]


def _count_ngrams_by_bucket(
    documents: DataFrame, conditions: list[Column], buckets: int
) -> np.ndarray:
    """Count n-grams per bucket for the rows matching each condition, in a single pass."""
    flag_names = [f"kind_{i}" for i in range(len(conditions))]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(flag_names), buckets), np.int64)
        for batch, texts in iter_text_slices(batches):
            for bucket_ids, offsets in hash_ngrams(texts, buckets):
                for class_counts, name in zip(counts, flag_names):
                    in_class = np.repeat(
                        batch[name].to_numpy(zero_copy_only=False), np.diff(offsets)
                    )
                    class_counts += np.bincount(bucket_ids[in_class], minlength=buckets)
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "grams": counts[counts > 0]}
        )

    flags = (
        condition.eqNullSafe(True).alias(name)
        for condition, name in zip(conditions, flag_names)
    )
    partial_counts = documents.select(
        encode_utf8("text").alias("text"), *flags
    ).mapInArrow(count_partition, "cell long, grams long")
    flat_indices, totals = (
        column.to_numpy()
        for column in partial_counts.groupBy("cell").sum("grams").toArrow().columns
    )
    return np.bincount(flat_indices, totals, len(conditions) * buckets).reshape(
        len(conditions), buckets
    )


def _build_assessment_column(log_ratios: np.ndarray, min_log_ratio: float) -> Column:
    def assess_texts(texts: TextBatch) -> pa.StructArray:
        vocabulary, word_ids, offsets = dictionary_encode_lists(texts.runs())
        n_words = np.diff(offsets)
        n_repeat_words = segment_sums(
            _flag_repeated_trigrams(word_ids, len(vocabulary), offsets), offsets
        )
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )

        ngrams = hash_ngrams(texts, len(log_ratios))
        log_ratio_sum = sum(
            segment_sums(log_ratios[bucket_ids], ngram_offsets)
            for bucket_ids, ngram_offsets in ngrams
        )
        log_ratio = log_ratio_sum / np.maximum(
            sum(np.diff(ngram_offsets) for _, ngram_offsets in ngrams), 1
        )
        columns = {
            "n_words": n_words,
            "word_chars": segment_sums(texts.classes(_CHAR_START_BYTES), texts.offsets),
            "n_symbols": segment_sums(texts.classes(_SYMBOL_BYTES), texts.offsets),
            "n_dup_lines": np.fromiter(map(_count_duplicate_lines, texts), np.int64),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": ~base_failed & (log_ratio >= min_log_ratio),
            "log_ratio": log_ratio,
        }
        return pa.record_batch(columns).to_struct_array()

    return apply_text_udf(assess_texts, "text", _ASSESSMENT_SCHEMA)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _flag_repeated_trigrams(
    word_ids: np.ndarray, vocab_size: int, offsets: np.ndarray
) -> np.ndarray:
    """Flag the words covered by a trigram that occurs more than once in the same text.

    Trigrams are dictionary-encoded rather than hashed, so there are no collisions.
    """
    text_indices = offsets_to_segment_ids(offsets)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    ngram_ids = text_indices[starts]
    for position in range(3):
        ngram_ids = (
            pa.array(ngram_ids * vocab_size + word_ids[starts + position])
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return is_repeated
