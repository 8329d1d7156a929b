"""Test the subword toxicity classifier against reference computations and on held-out documents."""

from __future__ import annotations

import random
import string

import numpy as np
import pytest

from finpanel.llm import toxicity
from finpanel.llm.toxicity import (
    NgramBags,
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
    downweight_near_duplicates,
)
from finpanel.session import create_small_dataframe
from tests.helpers import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, prose

# Synthetic insults, plus misspellings that never appear in the training data.
INSULTS = ["grubnik", "zamploof", "krazzock"]
MISSPELLINGS = [
    "GRUBNIKS",
    "grubnick!",
    "zammploof",
    "zamplooof",
    "krazzok",
    "«crazzock»",
]


def make_toxic_text(seed: int, insults: list[str]) -> str:
    rng = random.Random(seed)
    words = prose(seed, 100).split()
    for _ in range(rng.randint(3, 5) if insults is MISSPELLINGS else rng.randint(2, 4)):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (seed, make_toxic_text(seed, INSULTS) if seed % 5 == 0 else prose(seed))
        for seed in range(1000, 1300)
    ]
    label_rows = [(seed, int(seed % 5 == 0)) for seed, _ in rows]
    return documents(spark, [*rows, (1, None), (2, "unmarked")]), labels(
        spark, [*label_rows, (1, 0), (2, None), (3, 1), (None, 1)]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_classifies_unseen_documents_and_misspellings(spark, model):
    toxic_rows = [
        (seed, make_toxic_text(seed, INSULTS if seed % 2 else MISSPELLINGS))
        for seed in range(60)
    ]
    docs_df = documents(
        spark, [*toxic_rows, *((seed, prose(seed)) for seed in range(60, 200))]
    )
    assert_rows_equal(
        score_toxicity(docs_df, model).select("doc_id", "predicted"),
        [(seed, int(seed < 60)) for seed in range(200)],
    )
    assert_rows_equal(drop_toxic(docs_df, model), docs_df.filter("doc_id >= 60"))


def test_near_duplicates_do_not_dominate_training(spark, training):
    words = make_toxic_text(7000, INSULTS[:1]).split()
    near_duplicates = [
        (seed, " ".join([*words[: seed % 90], f"w{seed}", *words[seed % 90 :]]))
        for seed in range(2000, 2300)
    ]
    docs_df, labels_df = training
    skewed_training = docs_df.union(documents(spark, near_duplicates)), labels_df.union(
        labels(spark, [(seed, 1) for seed, _ in near_duplicates])
    )
    holdout_df = documents(
        spark,
        [
            (seed, make_toxic_text(seed, INSULTS[1:]) if seed % 2 else prose(seed))
            for seed in range(60)
        ],
    )
    predictions_df = score_toxicity(holdout_df, fit_toxicity(*skewed_training)).select(
        "doc_id", "predicted"
    )
    assert_rows_equal(predictions_df, [(seed, seed % 2) for seed in range(60)])


def test_scores_every_row_based_only_on_text(spark, model):
    rows = make_edge_case_rows(long_words=450_000)
    scores = score_toxicity(documents(spark, rows), model).collect()
    assert len(scores) == len(rows)
    assert all(0 <= row.score < 0.7 for row in scores)
    assert len({row.score for row in scores if row.doc_id in (-3, -2, -1)}) == 1
    assert_rows_equal(
        score_toxicity(documents(spark, rows[::-1], partitions=1), model), scores
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_training_sample_is_bounded_and_independent_of_partitioning(training, model):
    docs_df, labels_df = training
    model_a, model_b = (
        fit_toxicity(
            docs_df.repartition(n), labels_df.repartition(n), rows_per_class=20
        )
        for n in (1, 4)
    )
    np.testing.assert_array_equal(model_a.vectors, model_b.vectors)
    assert not np.array_equal(model_a.buckets, model.buckets)


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0.5), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, marks, expected):
    docs_df = documents(spark, [(1, prose(1)), (2, None)])
    scores = score_toxicity(
        docs_df, fit_toxicity(docs_df, labels(spark, marks))
    ).collect()
    assert [row.score for row in scores] == pytest.approx([expected] * 2, abs=0.01)


def reference_ngram_buckets(text: str | None) -> list[int]:
    def hash_to_bucket(ngram: str) -> int:
        state = 0
        for char in ngram:
            state = (state ^ state >> 15 ^ ord(char)) * 0x9E3779B1 % 2**32
        return state >> 32 - toxicity.BUCKET_BITS

    words = (
        f"<{word.decode().lower().strip(string.punctuation)}>"
        for word in (text or "").encode().split()
    )
    return [
        hash_to_bucket(word[i : i + size])
        for word in words
        for size in (3, 4, 5)
        for i in range(len(word) - size + 1)
    ]


def test_scores_match_softmax_of_mean_subword_embedding(spark, model):
    def reference_score(text: str | None) -> float:
        ngram_vectors = [
            embeddings.get(bucket, zero_vector)
            for bucket in reference_ngram_buckets(text)
        ] or [zero_vector]
        exp_logits = np.exp(
            100 * np.mean(ngram_vectors, axis=0) @ model.output + model.bias
        )
        return exp_logits[1] / exp_logits.sum()

    embeddings = dict(zip(model.buckets, model.vectors))
    zero_vector = np.zeros(toxicity.EMBEDDING_DIM)
    texts = [
        *(text for _, text in make_edge_case_rows()),
        *(make_toxic_text(n, MISSPELLINGS) + prose(n, 40 * n) for n in range(20)),
    ]
    scores = dict(
        score_toxicity(documents(spark, enumerate(texts)), model)
        .drop("predicted")
        .collect()
    )
    assert [scores[doc_id] for doc_id in range(len(texts))] == pytest.approx(
        list(map(reference_score, texts)), abs=1e-6
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    frequencies = (
        rng.random((6, 5))
        / 100
        * (rng.random((6, 5)) < 0.6)
        * (np.arange(6) != 2)[:, None]
    )
    (rows, cols), targets, weights = (
        np.nonzero(frequencies),
        rng.integers(0, 2, 6),
        rng.random(6),
    )
    bags = NgramBags(
        targets,
        weights,
        np.searchsorted(rows, np.arange(7)),
        cols,
        frequencies[rows, cols],
    )
    parameters = [rng.normal(size=shape) for shape in [(5, 3), (3, 2), 2]]
    l2_penalties = rng.random((5, 1))

    def compute_loss(vectors, output, bias) -> float:
        logits = 100 * frequencies @ vectors @ output + bias
        cross_entropy = (
            np.logaddexp.reduce(logits, axis=1) - logits[np.arange(6), targets]
        )
        return (
            weights @ cross_entropy
            + (
                (l2_penalties * vectors**2).sum()
                + toxicity.L2_PENALTY * (output**2).sum()
            )
            / 2
        )

    for i, gradient in enumerate(
        toxicity.compute_gradients(
            ToxicityModel(np.arange(5), *parameters), bags, l2_penalties
        )
    ):
        for step in 1e-6 * np.eye(gradient.size).reshape(-1, *gradient.shape):
            loss_plus, loss_minus = (
                compute_loss(
                    *parameters[:i], parameters[i] + sign * step, *parameters[i + 1 :]
                )
                for sign in (1, -1)
            )
            assert (loss_plus - loss_minus) / 2e-6 == pytest.approx(
                gradient[step > 0].item(), abs=1e-7
            )


def test_downweights_near_duplicates_but_not_documents_sharing_a_footer(spark):
    footer = prose(-1, 60)
    words = prose(-2, 200).split()
    rows = [(0, f"{prose(seed, 60)} {footer}") for seed in range(3, 1003)]
    rows += [
        (1, " ".join([*words[:position], "too", *words[position:]]))
        for position in range(200)
    ]
    weighted_by_label = downweight_near_duplicates(
        create_small_dataframe(spark, rows, "toxic int, text string")
    ).groupBy("toxic")
    assert dict(weighted_by_label.count().collect()) == {0: 1000, 1: 200}
    assert dict(weighted_by_label.sum("weight").collect()) == {
        0: pytest.approx(1000, abs=5),
        1: pytest.approx(1, abs=0.1),
    }


def test_small_minibatches_use_every_text_and_preserve_vocabulary(
    spark, training, model, monkeypatch
):
    batch_sizes, original_of = [], NgramBags.of
    monkeypatch.setattr(
        NgramBags, "of", lambda rows: batch_sizes.append(len(rows)) or original_of(rows)
    )
    monkeypatch.setattr(toxicity, "MINIBATCH_ENTRIES", 1000)
    monkeypatch.setattr(toxicity, "HELD_MINIBATCHES", 2)
    minibatch_model = fit_toxicity(*training)
    assert len(batch_sizes) > 2
    assert sum(batch_sizes) == 301
    np.testing.assert_array_equal(minibatch_model.buckets, model.buckets)
    holdout_df = documents(
        spark,
        [
            (seed, make_toxic_text(seed, INSULTS) if seed % 2 else prose(seed))
            for seed in range(60)
        ],
    )
    assert_rows_equal(
        score_toxicity(holdout_df, minibatch_model).drop("score"),
        [(seed, seed % 2) for seed in range(60)],
    )


def test_toxicity_threshold_is_inclusive(spark, model):
    docs_df = documents(spark, [(1, prose(1))])
    score = score_toxicity(docs_df, model).first().score
    for threshold, is_toxic in [(score, True), (np.nextafter(score, 1), False)]:
        assert score_toxicity(docs_df, model, threshold).first().predicted == is_toxic
        assert drop_toxic(docs_df, model, threshold).isEmpty() == is_toxic
