"""Test language-model scores against a reference byte-level PPM model and unigram counts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from finpanel.llm.language_model import score_documents
from tests.helpers import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, prose


def steps(text: str | None, order: int) -> list[tuple[bytes, int]]:
    padded = b"\xff" * order + (text or "").encode().lower() + b"\xfe"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


def reference_ppm(texts: list[str | None], order: int):
    counts_by_context = defaultdict(Counter)
    for context, byte in (ngram for text in texts for ngram in steps(text, order)):
        for backoff in range(order + 1):
            counts_by_context[context[backoff:]][byte] += 1

    def get_probability(context: bytes, byte: int) -> float:
        probability, excluded = 1.0, set()
        for backoff in range(order + 1):
            counts = {
                symbol: count
                for symbol, count in counts_by_context[context[backoff:]].items()
                if symbol not in excluded
            }
            if counts:
                probability *= counts.get(byte, len(counts)) / (
                    sum(counts.values()) + len(counts)
                )
            if byte in counts:
                return probability
            excluded |= counts.keys()
        return probability / (256 - len(excluded))

    return get_probability


def test_reference_ppm_probabilities_sum_to_one():
    get_probability = reference_ppm([prose(1), prose(2)], 3)
    for context in (b"the", b"e t", b"zzz", b"\xff\xff\xff"):
        assert sum(
            get_probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize(("order", "broadcast_keys"), [(4, 500_000), (4, 60), (2, 0)])
def test_scores_match_reference_regardless_of_broadcast_limit(
    spark, order, broadcast_keys
):
    rows = make_edge_case_rows(long_words=1500)
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 3]

    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    get_probability = reference_ppm(train_texts, order)
    counts = Counter(token for text in train_texts for token in tokenize(text))
    expected = []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        unigram_log_prob = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        bits = [-math.log2(get_probability(*ngram)) for ngram in steps(text, order)]
        num_known = sum(map(bool, token_counts))
        expected.append(
            (
                doc_id,
                len(token_counts),
                num_known,
                counts.total(),
                unigram_log_prob,
                -sum(bits) * math.log10(2),
                sum(bits) / len(bits),
            )
        )
    assert_rows_equal(
        score_documents(
            documents(spark, rows), col("doc_id") % 3 != 0, order, broadcast_keys
        ),
        expected,
    )


def test_held_out_prose_compresses_better_than_shuffled_text_and_long_texts_are_not_truncated(
    spark,
):
    held_out = prose(500)
    rows = [
        (1, prose(0, 700_000)),
        (-1, held_out),
        (-2, "".join(random.Random(0).sample(held_out, len(held_out)))),
    ]
    scores = {
        row.doc_id: row
        for row in score_documents(documents(spark, rows), col("doc_id") > 0).collect()
    }
    assert scores[-1].bits_per_byte < 2.5 < 5 < scores[-2].bits_per_byte
    assert scores[1].n_tokens == scores[1].n_known == scores[1].train_tokens == 700_001


def test_byte_distribution_is_uniform_without_training_data(spark):
    scores_df = score_documents(documents(spark, [(1, "ab c")]), lit(False))
    assert_rows_equal(scores_df, [(1, 3, 0, 0, 0.0, -5 * math.log10(256), 8.0)])
    assert score_documents(documents(spark, []), lit(True)).collect() == []
