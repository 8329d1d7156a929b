"""Test chunked tokenization and byte-pair encoding against the tokenizers library run on full texts."""

from __future__ import annotations

import json
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from finpanel.llm import bpe, tokens
from finpanel.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from finpanel.llm.texts import TextBatch
from finpanel.session import create_small_dataframe
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    load_tokenizer_json,
    documents,
    reference_token_ids,
    make_edge_case_rows,
    prose,
)

FRAGMENTS = [*" \n\t\r.,'aZ9é \u0085 　 ́\x1cΣ日", "'s", "  ", "word", "<|endoftext|>"]
TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_str(load_tokenizer_json(name))


@cache
def codec(name: str) -> bpe.BytePairCodec:
    return bpe.BytePairCodec(load_tokenizer_json(name))


@cache
def closing_encoder():
    return tokens.document_encoder(load_tokenizer_json(BYTE_TOKENIZER), 2)


def encode_to_id_lists(encode, texts: list[str]) -> list[list[int]]:
    ids, offsets = encode(TextBatch.of(pa.array(texts)))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(TEXT_LISTS)
def test_chunked_encoding_matches_full_text_encoding(texts):
    expected = [library(BYTE_TOKENIZER).encode(text).ids + [2] for text in texts]
    assert encode_to_id_lists(closing_encoder(), texts) == expected


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(TEXT_LISTS)
def test_bpe_codec_matches_tokenizers_library(name, texts):
    expected = [library(name).encode(text).ids for text in texts]
    encoded = codec(name).encode(TextBatch.of(pa.array(texts)))
    assert [
        np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()
    ] == expected
    assert codec(name).decode(TextBatch.of(encoded)).to_pylist() == library(
        name
    ).decode_batch(expected, False)


def test_plain_letter_fast_path_matches_reference():
    words = [f" a{chr(code_point)}b" for code_point in range(0x41, 0x500)]
    assert encode_to_id_lists(closing_encoder(), words) == [
        ids + [2] for ids in reference_token_ids(BYTE_TOKENIZER, words)
    ]


def test_encoding_is_correct_after_full_cache_is_reset(monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 3000)
    for text in map(prose, range(12)):
        assert encode_to_id_lists(closing_encoder(), [text]) == [
            library(BYTE_TOKENIZER).encode(text).ids + [2]
        ]


def test_chunking_is_skipped_when_it_would_change_tokenization():
    config = json.loads(load_tokenizer_json(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer = Tokenizer.from_str(json.dumps(config))
    texts = EDGE_CASE_TEXTS[1:]
    encode = tokens.document_encoder(json.dumps(config), 2)
    assert encode_to_id_lists(encode, texts) == [
        tokenizer.encode(text).ids + [2] for text in texts
    ]


def test_merges_apply_by_rank_then_left_to_right_and_skip_stale_pairs():
    merges = {(2, 3): (0, 23), (1, 2): (1, 12), (1, 1): (2, 11), (1, 23): (3, 123)}
    assert bpe.merge([1, 2, 3], merges) == [123]
    assert bpe.merge([1, 1, 1], merges) == [11, 1]
    assert bpe.merge([1, 1, 2, 2, 3], merges) == [1, 12, 23]
    assert bpe.merge([], merges) == []


def test_documents_are_encoded_and_decoded_row_by_row(spark):
    rows = make_edge_case_rows(long_words=450_000)
    token_ids = reference_token_ids(WORD_TOKENIZER, [text for _, text in rows])
    decoded = library(WORD_TOKENIZER).decode_batch(token_ids, False)
    expected = [
        (doc_id, np.array(ids, "<u4").tobytes(), text)
        for (doc_id, _), ids, text in zip(rows, token_ids, decoded)
    ]
    assert_rows_equal(
        bpe.encode(
            documents(spark, rows),
            load_tokenizer_json(WORD_TOKENIZER),
            with_decoded=True,
        ),
        expected,
    )
    assert (
        bpe.encode(documents(spark, []), load_tokenizer_json(WORD_TOKENIZER)).collect()
        == []
    )


def test_byte_level_ids_decode_to_original_text(spark):
    rows = make_edge_case_rows()
    tokenizer_json = load_tokenizer_json(BYTE_TOKENIZER)
    encoded_df = bpe.encode(documents(spark, rows), tokenizer_json).union(
        create_small_dataframe(spark, [(7, None)], "a long, b binary")
    )
    assert_rows_equal(
        bpe.decode(encoded_df, tokenizer_json),
        [(7, ""), *((doc_id, text or "") for doc_id, text in rows)],
    )


def test_rejects_unsupported_tokenizer_options(spark):
    config = json.loads(load_tokenizer_json(WORD_TOKENIZER))
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        bpe.encode(documents(spark, []), json.dumps(config))
