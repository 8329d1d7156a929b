"""Test quality metrics against a Python reference, and filtering on synthetic clean and low-quality documents."""

from __future__ import annotations

import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from finpanel.llm.quality import assess_quality, drop_low_quality, fit_log_ratios
from tests.helpers import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, prose


def reference_quality_metrics(text: str | None) -> tuple:
    def split_words(segment: str) -> list[str]:
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text or "")
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def junk(seed: int) -> str:
    """Generate low-quality text by adding one of three kinds of synthetic noise to prose."""
    words = prose(seed).split()
    return [" | ".join(words), "!! ".join(words).upper(), "$$$ ".join(words)][seed % 3]


def test_metrics_match_reference_and_only_rules_apply_without_trusted_documents(spark):
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words,
        unique_words[:49],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:16],
        ["a#<b>"] * 60,
    ]
    rows = [
        *make_edge_case_rows(long_words=450_000),
        *enumerate(map(" ".join, boundary_cases), 200),
    ]
    df = documents(spark, rows)
    metrics = [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    assert [row[-1] for row in metrics[-5:]] == [False, True, False, True, True]
    assert_rows_equal(
        assess_quality(df, fit_log_ratios(df, lit(None))),
        [(*row, not row[-1], 0.0) for row in metrics],
    )


def test_drops_low_quality_text_and_keeps_clean_text_even_outside_trusted_set(spark):
    df = documents(
        spark,
        [
            *((seed, prose(seed)) for seed in range(900)),
            *((seed, junk(seed)) for seed in range(900, 990)),
        ],
    )
    filtered_df = drop_low_quality(df, fit_log_ratios(df, col("doc_id") < 400))
    assert filtered_df.columns == df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(900))


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    df = documents(spark, [(0, "a b"), (1, "a b"), (2, "a!")])
    is_trusted = col("doc_id") == 0
    n_buckets, prior = 1024, 4 * 1024

    def log_ratio(trusted_count: int, raw_count: int) -> float:
        raw_prob = (raw_count + 1) / (6 + n_buckets)
        return np.log((trusted_count + prior * raw_prob) / (3 + prior) / raw_prob)

    scores = dict(
        assess_quality(df, fit_log_ratios(df, is_trusted, ~is_trusted, n_buckets))
        .select("doc_id", "log_ratio")
        .collect()
    )
    assert scores[1] == pytest.approx((log_ratio(1, 2) + 2 * log_ratio(1, 1)) / 3)
    assert scores[2] == pytest.approx((log_ratio(1, 2) + 2 * log_ratio(0, 1)) / 3)


def test_log_ratios_match_reference_hashed_ngram_counts(spark):
    def hash_ngrams(text: str | None) -> list[int]:
        punct = re.escape(string.punctuation)
        keys = [
            xxh64_intdigest(token.encode())
            for token in re.findall(rf"(?a)[{punct}]+|[^{punct}\s]+", text or "")
        ]
        keys += [
            (left * 0x9E3779B97F4A7C15 + right) % 2**64
            for left, right in zip(keys, keys[1:])
        ]
        return [key >> 56 for key in keys]

    texts = [*(text for _, text in make_edge_case_rows()), *map(junk, range(9))]
    trusted, raw = (
        Counter(bucket for text in subset for bucket in hash_ngrams(text))
        for subset in (texts[:25], texts)
    )
    raw_probs = {
        bucket: (count + 1) / (raw.total() + 256) for bucket, count in raw.items()
    }
    ratios = {
        b: (trusted[b] + 1024 * prob) / (trusted.total() + 1024) / prob
        for b, prob in raw_probs.items()
    }
    expected = (
        float(np.log([ratios[bucket] for bucket in hash_ngrams(text)] or [1]).mean())
        for text in texts
    )
    df = documents(spark, enumerate(texts))
    scores_df = assess_quality(df, fit_log_ratios(df, col("doc_id") < 25, buckets=256))
    assert_rows_equal(scores_df.select("doc_id", "log_ratio"), enumerate(expected))


def test_log_ratio_threshold_is_inclusive(spark):
    df = documents(spark, [(1, prose(1))])
    log_ratios = np.full(16, -0.25)
    assert [
        assess_quality(df, log_ratios, threshold).first().kept
        for threshold in (-0.25, np.nextafter(-0.25, 0))
    ] == [True, False]


def test_assess_quality_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert assess_quality(empty_df, fit_log_ratios(empty_df, lit(True))).collect() == []
