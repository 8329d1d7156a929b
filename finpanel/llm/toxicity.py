"""A toxicity classifier on bags of subwords, in the style of fastText (Joulin et al., 2017).

Each text is represented by the mean embedding of its words' character n-grams and classified by a linear softmax
layer. The embeddings and the layer are trained jointly. A misspelt or inflected insult shares most of its n-grams
with the forms seen in training, so it scores similarly. Only n-grams significantly associated with the label get an
embedding; all others count as zero, which keeps the model small and stops it from memorising documents.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, lit, pmod, xxhash64

from finpanel.llm.fitting import bounded_sample, minimize_with_adam
from finpanel.llm.simhash import hash_shingles
from finpanel.llm.texts import (
    TextBatch,
    dictionary_encode_lists,
    lengths_to_offsets,
    apply_text_udf,
    offsets_to_segment_ids,
    segment_sums,
    iter_text_slices,
    encode_utf8,
)
from finpanel.storage import materialize
from finpanel.workers import sigmoid

NGRAM_SIZES = range(3, 6)
BUCKET_BITS = 21
DEFAULT_THRESHOLD = 0.7
EMBEDDING_DIM = 16
# Critical value of the G-test (likelihood-ratio test) at p = 0.01.
MIN_G_STATISTIC = 6.63
# Approximate number of bag entries per minibatch, and the number of minibatches held in memory at a time.
MINIBATCH_ENTRIES = 1_000_000
HELD_MINIBATCHES = 12
# Insults make up only a few percent of a text, so the mean is scaled by 100 to keep the embeddings near unit size.
_GAIN = 100.0
L2_PENALTY = 2e-5
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TRAINING_SLICE_BYTES = 1 << 19
_DEDUP_SHINGLE_WORDS = 5
_DEDUP_NUM_HASHES = 32


class ToxicityModel(NamedTuple):
    """Embeddings (``vectors``) of the n-gram ``buckets``, and the softmax ``output`` weights and ``bias`` per class."""

    buckets: np.ndarray
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: TextBatch) -> np.ndarray:
        """Return the probability that each text is toxic.

        The output layer is linear, so embeddings are projected before averaging.
        """
        margins = np.zeros(1 << BUCKET_BITS, np.float32)
        margins[self.buckets] = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        ngrams, ngram_offsets, word_ids, word_offsets = _hash_subwords(texts)
        margin_sums = segment_sums(
            segment_sums(margins[ngrams], ngram_offsets)[word_ids], word_offsets
        )
        ngram_counts = segment_sums(np.diff(ngram_offsets)[word_ids], word_offsets)
        return sigmoid(
            _GAIN * margin_sums / np.maximum(ngram_counts, 1)
            + self.bias[1]
            - self.bias[0]
        )


class NgramBags(NamedTuple):
    """Labelled, weighted bags of n-grams in CSR layout.

    ``offsets`` delimits each text's bucket indices (``slots``) and their relative frequencies (``shares``).
    """

    labels: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    slots: np.ndarray
    shares: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> NgramBags:
        """Build the bags from a table with ``toxic``, ``weight``, ``slots`` and ``shares`` columns."""
        columns = (
            table[name].combine_chunks()
            for name in ("toxic", "weight", "slots", "shares")
        )
        labels, weights, slots, shares = columns
        entries = slots.flatten().to_numpy(), shares.flatten().to_numpy()
        return cls(
            labels.to_numpy(),
            weights.to_numpy(),
            lengths_to_offsets(slots.value_lengths().to_numpy()),
            *entries,
        )

    def slopes(self, margins: np.ndarray) -> np.ndarray:
        """Return the cross-entropy gradient with respect to each bucket's class 1 margin, then the bias margin."""
        logits = (
            _GAIN * segment_sums(margins.take(self.slots) * self.shares, self.offsets)
            + margins[-1]
        )
        errors = self.weights * (sigmoid(logits) - self.labels)
        bucket_grads = np.bincount(
            self.slots,
            errors.repeat(np.diff(self.offsets)) * self.shares,
            len(margins) - 1,
        )
        return np.append(_GAIN * bucket_grads, errors.sum())


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 10_000,
    steps: int = 300,
) -> ToxicityModel:
    """Fit the classifier on at most ``rows_per_class`` rows of ``labels`` for each ``toxic`` value, 0 and 1.

    Sampled texts are never truncated. Both classes have equal weight, as do the texts within a class, except that
    exact and near duplicates share the weight of a single text. Labels that are null or match no document are ignored.
    With no labels, every text scores 0.5; with only one class, every text is assigned to that class.
    """
    class_dfs = (
        labels.filter(col("toxic") == label).selectExpr("doc_id", f"{label} AS toxic")
        for label in (0, 1)
    )
    sampled_labels = DataFrame.union(
        *(bounded_sample(df, ["doc_id"], rows_per_class) for df in class_dfs)
    )
    texts = documents.select("doc_id", encode_utf8("text").alias("text"))
    sample = downweight_near_duplicates(
        texts.join(broadcast(sampled_labels), "doc_id").select("toxic", "text")
    )
    weight_by_label = dict(sample.groupBy("toxic").sum("weight").collect())
    class_totals = np.array([weight_by_label.get(0, 0), weight_by_label.get(1, 0)])
    buckets, g_stats = select_significant_buckets(
        _weighted_document_frequencies(sample), class_totals
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text_batch in iter_text_slices(batches, _TRAINING_SLICE_BYTES):
            offsets, bucket_ids, freqs = build_ngram_bags(text_batch, buckets)
            entries = {
                "slots": np.searchsorted(buckets, bucket_ids).astype(np.int32),
                "shares": freqs.astype(np.float32),
            }
            list_columns = {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in entries.items()
            }
            weight = (
                0.5 * rows["weight"].to_numpy() / class_totals[rows["toxic"].to_numpy()]
            )
            yield pa.record_batch(
                {
                    "lot": rows["lot"],
                    "toxic": rows["toxic"],
                    "weight": weight,
                    **list_columns,
                }
            )

    schema = "lot long, toxic int, weight double, slots array<int>, shares array<float>"
    features = materialize(sample.mapInArrow(featurize, schema))
    num_minibatches = math.ceil(
        (features.select(F.sum(F.size("slots"))).first()[0] or 1) / MINIBATCH_ENTRIES
    )
    steps = max(steps, num_minibatches)
    return train(
        buckets, g_stats, _iter_minibatches(features, num_minibatches, steps), steps
    )


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a toxicity score from 0 to 1. Texts without words, such as null or empty ones, score on the bias alone."""
    return apply_text_udf(
        lambda texts: pa.array(model.probabilities(texts)), text, "double"
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` label, which is 1 at or above ``threshold``."""
    scored = documents.select("doc_id", toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns."""
    return documents.filter(toxicity("text", model) < threshold)


def build_ngram_bags(
    texts: TextBatch, selected_buckets: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text offsets, each text's distinct n-gram buckets, and their relative frequencies.

    If ``selected_buckets`` is given, only those are returned; frequencies are still relative to all n-grams.
    """
    ngrams, ngram_offsets, word_ids, word_offsets = _hash_subwords(texts)
    ngram_counts = segment_sums(np.diff(ngram_offsets)[word_ids], word_offsets)
    if selected_buckets is not None:
        is_selected = np.isin(ngrams, selected_buckets, kind="table")
        ngrams = ngrams[is_selected]
        ngram_offsets = lengths_to_offsets(segment_sums(is_selected, ngram_offsets))
    word_ngrams = pa.LargeListArray.from_arrays(ngram_offsets, ngrams).take(word_ids)
    text_ids = offsets_to_segment_ids(word_ngrams.offsets.to_numpy()[word_offsets])
    pairs, counts = np.unique(
        text_ids << BUCKET_BITS | word_ngrams.values.to_numpy(), return_counts=True
    )
    text_ids, bucket_ids = np.divmod(pairs, 1 << BUCKET_BITS)
    return (
        np.searchsorted(text_ids, np.arange(len(texts) + 1)),
        bucket_ids,
        counts / ngram_counts[text_ids],
    )


def select_significant_buckets(
    doc_freqs: np.ndarray, class_totals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets that a G-test finds associated with the label, and their G statistics.

    Each row of ``doc_freqs`` holds a bucket and its weighted document frequencies in the clean and toxic classes.
    ``class_totals`` holds the total weight of each class.
    """

    def deviance(counts: np.ndarray) -> np.ndarray:
        proportions = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
        return -2 * (counts * np.log(np.where(counts > 0, proportions, 1))).sum(axis=-1)

    buckets = doc_freqs[:, 0].astype(int)
    class_freqs = doc_freqs[:, 1:]
    g_stats = (
        deviance(class_totals)
        - deviance(class_freqs)
        - deviance(class_totals - class_freqs)
    )
    selected = np.flatnonzero(g_stats >= MIN_G_STATISTIC)
    selected = selected[np.argsort(buckets[selected])]
    return buckets[selected], g_stats[selected]


def train(
    buckets: np.ndarray,
    g_stats: np.ndarray,
    minibatches: Iterator[NgramBags],
    steps: int,
) -> ToxicityModel:
    """Minimise the cross-entropy with Adam, taking one step per minibatch.

    Buckets with a lower G statistic get a stronger L2 penalty, so their embeddings cannot overfit label noise.
    """
    l2_penalties = L2_PENALTY * (g_stats.max(initial=0) / g_stats[:, None]) ** 2
    output = np.random.default_rng(0).normal(0, EMBEDDING_DIM**-0.5, (EMBEDDING_DIM, 2))
    model = ToxicityModel(
        buckets, np.zeros((len(buckets), EMBEDDING_DIM)), output, np.zeros(2)
    )
    minimize_with_adam(
        model[1:],
        lambda: compute_gradients(model, next(minibatches), l2_penalties),
        steps,
        rate=0.1,
    )
    return model


def compute_gradients(
    model: ToxicityModel, minibatch: NgramBags, l2_penalties: np.ndarray
) -> list[np.ndarray]:
    """Return the gradients of the regularised cross-entropy for the embeddings, output weights and bias.

    The cross-entropy gradients of the two classes are equal and opposite.
    """
    class_signs = np.array([-1.0, 1.0])
    direction = model.output @ class_signs
    bucket_grads, bias_grad = np.split(
        minibatch.slopes(
            np.append(model.vectors @ direction, model.bias @ class_signs)
        ),
        [-1],
    )
    return [
        np.outer(bucket_grads, direction) + l2_penalties * model.vectors,
        np.outer(bucket_grads @ model.vectors, class_signs) + L2_PENALTY * model.output,
        bias_grad * class_signs,
    ]


def downweight_near_duplicates(sample: DataFrame) -> DataFrame:
    """Deduplicate a bounded sample and add a row hash (``lot``) and a ``weight`` of 1 / near-duplicate count.

    Otherwise a large group of near duplicates would make its own vocabulary look significant. The count is estimated
    as the number of texts in the same class that share three quarters of a text's bottom-k shingle hashes, so
    boilerplate such as a common footer is not enough to count.
    """

    def bottom_k_hashes(texts: TextBatch) -> pa.Array:
        hashes = (
            np.unique(hash_shingles(text, _DEDUP_SHINGLE_WORDS).view(np.int64))
            for text in texts
        )
        return pa.array(
            [text_hashes[:_DEDUP_NUM_HASHES] for text_hashes in hashes],
            pa.list_(pa.int64()),
        )

    columns = {
        "lot": xxhash64("toxic", "text"),
        "marks": apply_text_udf(bottom_k_hashes, "text", "array<long>"),
    }
    hashed = materialize(sample.distinct().withColumns(columns))
    shingle_hashes = hashed.selectExpr("toxic", "lot", "explode(marks) AS mark")
    shared_hashes = shingle_hashes.groupBy("toxic", "mark").count().filter("count > 1")
    duplicate_count = expr(
        "sort_array(collect_list(coalesce(count, 1)))[int(count(*) / 4)]"
    )
    # Multiples of a power of two sum exactly, so the model does not depend on task order.
    weight = (ceil(2**20 / duplicate_count) / 2**20).alias("weight")
    weights = materialize(
        shingle_hashes.join(broadcast(shared_hashes), ["toxic", "mark"], "left")
        .groupBy("lot")
        .agg(weight)
    )
    return (
        hashed.drop("marks").join(broadcast(weights), "lot", "left").fillna(1, "weight")
    )


def _weighted_document_frequencies(sample: DataFrame) -> np.ndarray:
    """Return one row per observed bucket: its id and the total weight of the clean and toxic texts containing it."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << BUCKET_BITS)
        for rows, texts in iter_text_slices(batches, _TRAINING_SLICE_BYTES):
            offsets, bucket_ids, _ = build_ngram_bags(texts)
            label, weight = (
                rows[name].to_numpy()[offsets_to_segment_ids(offsets)]
                for name in ("toxic", "weight")
            )
            np.add.at(counts, 2 * bucket_ids + label, weight)
        seen = np.flatnonzero(counts[0::2] + counts[1::2])
        yield pa.record_batch(
            {"bucket": seen, "clean": counts[2 * seen], "toxic": counts[2 * seen + 1]}
        )

    partial_counts = sample.mapInArrow(
        count_partition, "bucket long, clean double, toxic double"
    )
    totals = partial_counts.groupBy("bucket").sum("clean", "toxic")
    return np.column_stack([column.to_numpy() for column in totals.toArrow().columns])


def _iter_minibatches(
    features: DataFrame, count: int, steps: int
) -> Iterator[NgramBags]:
    """Hash-partition the bags into ``count`` minibatches and yield one per training step.

    Each minibatch is collected once, then cycled with the others held in memory at the same time.
    """

    def collect_minibatch(batch_id: int) -> NgramBags:
        batch_df = features.filter(pmod("lot", lit(count)) == batch_id).withColumn(
            "weight", col("weight") * count
        )
        return NgramBags.of(batch_df.toArrow().sort_by("lot"))

    for batch_ids in np.array_split(range(count), math.ceil(count / HELD_MINIBATCHES)):
        group_steps = (
            steps * (batch_ids[-1] + 1) // count - steps * batch_ids[0] // count
        )
        yield from islice(
            cycle(map(collect_minibatch, batch_ids.tolist())), group_steps
        )


def _hash_subwords(
    texts: TextBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram buckets of the distinct words and their offsets, then the texts' word ids and their offsets.

    Words are lowercased, stripped of surrounding punctuation and wrapped in ``<`` and ``>`` boundary markers.
    """
    vocabulary, word_ids, word_offsets = dictionary_encode_lists(texts.runs())
    lowercased = (
        b" ".join(vocabulary.to_numpy(zero_copy_only=False))
        .decode(errors="replace")
        .lower()
        .split(" ")
    )
    wrapped = [
        f"<{word.strip(string.punctuation)}>" for word in lowercased[: len(vocabulary)]
    ]
    lengths = np.fromiter(map(len, wrapped), np.int64)
    code_points = np.frombuffer("".join(wrapped).encode("utf-32-le"), "<u4")
    remaining = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(code_points))
    hashes, state = [], np.zeros_like(code_points)
    for size in range(1, NGRAM_SIZES.stop):
        state = (
            state ^ state >> 15 ^ np.roll(code_points, 1 - size)
        ) * _HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            hashes.append(state >> 32 - BUCKET_BITS)
    ngrams = np.stack(hashes, axis=1)[remaining[:, None] >= NGRAM_SIZES].view(np.int32)
    return (
        ngrams,
        lengths_to_offsets(
            sum(np.maximum(lengths - size + 1, 0) for size in NGRAM_SIZES)
        ),
        word_ids,
        word_offsets,
    )
