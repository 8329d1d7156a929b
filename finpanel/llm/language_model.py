"""Score document likelihood with language models trained on the corpus itself."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from finpanel.llm.corpus_weights import (
    MAX_BROADCAST_KEYS,
    KeyExtractor,
    WeightTable,
    count_keys,
    sum_weights,
)
from finpanel.llm.ppm import make_byte_ngram_extractor, score_ngrams
from finpanel.llm.texts import TextBatch, to_binary_array


def score_documents(
    documents: DataFrame,
    learn_from: Column,
    order: int = 4,
    broadcast_keys: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Train on the rows where ``learn_from`` is true, then score every row.

    ``score`` is the log10 probability of the text's bytes plus an end-of-sequence (EOS) symbol under PPM with
    contexts of up to ``order`` bytes, and ``bits_per_byte`` is the code length per predicted symbol.
    ``base_score`` is the log10 probability under a unigram word model with add-one smoothing, whose tokens are
    the words plus EOS. ``n_tokens`` is the document's token count, ``n_known`` the number of those seen in
    training, and ``train_tokens`` the total number of training tokens. Both models lowercase A-Z.

    A null or empty text is scored as EOS alone. With no training data, every byte has probability 1/256.
    Duplicate rows are counted once per occurrence. ``broadcast_keys`` affects only the query plan.
    """
    word_extractor = KeyExtractor(_split_words_with_eos, "binary")
    ngram_extractor = make_byte_ngram_extractor(order)
    word_counts = count_keys(documents, learn_from, word_extractor)
    train_tokens, vocab_size = word_counts.selectExpr(
        "coalesce(sum(learned), 0)", "count_if(learned > 0)"
    ).first()
    word_weights = word_counts.selectExpr(
        "key",
        "frequency",
        "1D AS n_tokens",
        "double(learned > 0) AS n_known",
        f"log10((learned + 1) / {train_tokens + vocab_size + 1}D) AS base_score",
    )
    ngram_weights = score_ngrams(
        count_keys(documents, learn_from, ngram_extractor), order
    ).withColumn("n_symbols", lit(1.0))
    totals_df = sum_weights(
        documents,
        [
            WeightTable(word_extractor, word_weights),
            WeightTable(ngram_extractor, ngram_weights),
        ],
        broadcast_keys,
    )
    return totals_df.selectExpr(
        "doc_id",
        "bigint(n_tokens) AS n_tokens",
        "bigint(n_known) AS n_known",
        f"{train_tokens}L AS train_tokens",
        "base_score",
        "score",
        "-score / log10(2) / n_symbols AS bits_per_byte",
    )


def _split_words_with_eos(texts: TextBatch) -> pa.LargeListArray:
    """Split each text into lowercased words and append an empty word as the EOS token."""
    word_lists = texts.lowered().runs()
    words = TextBatch.of(word_lists.values)
    list_offsets = word_lists.offsets.to_numpy()
    word_offsets = np.insert(
        words.offsets, list_offsets[1:], words.offsets[list_offsets[1:]]
    )
    return pa.LargeListArray.from_arrays(
        list_offsets + np.arange(len(list_offsets)),
        to_binary_array(words.data, word_offsets),
    )
