"""Lossless round-trip tests for the rANS coder and token files."""

from __future__ import annotations

import numpy as np
import pytest

from finpanel.llm import rans
from finpanel.llm.queries import BYTE_TOKENIZER
from finpanel.llm.token_files import read_tokens, write_tokens
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    load_tokenizer_json,
    documents,
    reference_token_ids,
    make_edge_case_rows,
)


def encode_with_coder(tokens: np.ndarray):
    coder = rans.RansCoder(rans.normalize_frequencies(np.bincount(tokens, minlength=3)))
    return coder, *coder.encode(tokens)


@pytest.mark.parametrize("size", [0, 1, 511, 513, 1500, 70_001])
@pytest.mark.parametrize("vocabulary", [1, 2, 100_000])
def test_block_round_trip_is_lossless(size, vocabulary):
    tokens = np.random.default_rng(size).zipf(1.2, size) % vocabulary
    coder, checkpoints, stream = encode_with_coder(tokens)
    np.testing.assert_array_equal(
        coder.decode_range(checkpoints, stream, 0, size), tokens
    )


def test_encoded_size_is_near_entropy_and_ranges_decode_independently():
    tokens = np.random.default_rng(0).zipf(1.3, 2_500_000) % 5000
    coder, checkpoints, stream = encode_with_coder(tokens)
    counts = np.unique_counts(tokens).counts
    entropy_bytes = -(counts * np.log2(counts / len(tokens))).sum() / 8
    assert (
        len(stream) + sum(len(checkpoint.states) for checkpoint in checkpoints)
        < 1.04 * entropy_bytes
    )
    assert len(checkpoints) == 3
    zeroed_prefix_stream = (
        bytes(4 * checkpoints[2].first_word) + stream[4 * checkpoints[2].first_word :]
    )
    np.testing.assert_array_equal(
        coder.decode_range(checkpoints, zeroed_prefix_stream, 2_400_000, 2_400_100),
        tokens[2_400_000:2_400_100],
    )


def test_decode_rejects_corrupted_stream():
    coder, (checkpoint,), stream = encode_with_coder(
        np.random.default_rng(1).integers(0, 300, 2048)
    )
    # Deliberately corrupted copies of the stream.
    for corrupted in (
        stream[:400] + bytes([stream[400] ^ 0xFF]) + stream[401:],
        stream[:-40],
    ):
        with pytest.raises(ValueError, match="damaged"):
            coder.decode(checkpoint, corrupted)


def test_token_files_store_all_documents_in_doc_id_order(spark, tmp_path):
    rows = make_edge_case_rows(long_words=200_000)
    path = str(tmp_path / "tokens")
    write_tokens(
        documents(spark, rows),
        load_tokenizer_json(BYTE_TOKENIZER),
        path,
        2,
        documents_per_file=9,
        block_tokens=700,
    )
    stored = sorted(read_tokens(spark, path).collect(), key=lambda row: row.start)

    token_ids = reference_token_ids(BYTE_TOKENIZER, [text for _, text in rows])
    expected = [
        (doc_id, np.array([*ids, 2], "<u4").tobytes())
        for (doc_id, _), ids in zip(rows, token_ids)
    ]
    assert_rows_equal([(row.doc_id, row.ids) for row in stored], expected)
    assert [row.doc_id for row in stored] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
    ]
    assert [row.start for row in stored] == np.cumsum(
        [0, *(len(row.ids) // 4 for row in stored[:-1])]
    ).tolist()
    assert (
        4
        <= len(list(tmp_path.glob("tokens/blocks/*.parquet")))
        < spark.read.parquet(f"{path}/blocks").count()
    )
    assert_rows_equal(
        read_tokens(spark, path, (11, 17)),
        [row for row in stored if row.doc_id in range(11, 18)],
    )


def test_skewed_doc_id_is_split_across_files_and_preserves_order(spark, tmp_path):
    rows = [
        (doc_id, f"text {i}")
        for i, doc_id in enumerate([*range(100), *[50] * 150, *[None] * 150])
    ]
    write_tokens(
        documents(spark, rows),
        load_tokenizer_json(BYTE_TOKENIZER),
        str(tmp_path),
        2,
        documents_per_file=50,
    )
    stored = read_tokens(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in stored] == [
        *range(50),
        *[50] * 150,
        *range(50, 100),
        *[None] * 150,
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/blocks")
        .selectExpr("max(size(doc_ids))")
        .first()[0]
        < 125
    )


def test_incomplete_output_raises_and_empty_corpus_round_trips(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_tokens(spark, str(tmp_path))
    write_tokens(
        documents(spark, []), load_tokenizer_json(BYTE_TOKENIZER), str(tmp_path), 2
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []
