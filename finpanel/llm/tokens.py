"""Encode whole texts as token ids.

Words repeat heavily in a corpus, so texts are split into chunks at boundaries that no token
can span, and each worker encodes a distinct chunk once and caches the result.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from finpanel.llm.texts import (
    WHITESPACE,
    TextBatch,
    build_byte_class_table,
    dictionary_encode_lists,
)
from finpanel.storage import read_bytes

TOKEN_SLICE_BYTES = 4 << 20
MEMO_BYTES = 64 << 20

_VISIBLE, _SPACE, _STOP = 1, 2, 3
_CHUNK_BYTE_CLASSES = build_byte_class_table(
    bytes([*range(0x21, 0x7F), *range(0x80, 0xC0)]), WHITESPACE, b".,"
)
_LETTER_BYTES = build_byte_class_table(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B)]))
# Matches Latin, Greek and Cyrillic letters with an optional leading space.
_match_plain_word = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+").fullmatch

# Byte-level vocabularies map printable bytes to themselves and all others to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


def read_tokenizer(spark: SparkSession, name: str, folder: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``folder``, which defaults to the local directory ``TOKENIZER_DIR``."""
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return read_bytes(spark, f"{folder}/{name}").decode()


def chunks(texts: TextBatch) -> pa.LargeListArray:
    """Split texts at the start of each whitespace run, and between a letter and a following full stop or comma."""
    classes = texts.classes(_CHUNK_BYTE_CLASSES)
    data = texts.data
    prev_classes = np.roll(classes, 1)
    start_mask = (classes == _SPACE) & (
        (prev_classes == _VISIBLE) | (prev_classes == _STOP)
    )
    # In UTF-8, every non-ASCII whitespace character has the lead byte C2, E1, E2 or E3.
    start_mask &= (np.roll(data, 2) != 0xC2) & (np.roll(data, 3) - np.uint8(0xE1) > 2)
    return texts.cut(
        start_mask
        | (classes == _STOP) & (np.roll(texts.classes(_LETTER_BYTES), 1) != 0)
    )


class _ChunkCache:
    """A cache of token ids by chunk, stored in flat arrays and cleared once it exceeds ``MEMO_BYTES``."""

    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode = encode
        self._forget()

    def ids_of(self, unique_chunks: pa.Array) -> pa.ListArray:
        """Return the token ids of each chunk in ``unique_chunks``, encoding and caching any misses."""
        if self._chunks.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        chunk_bytes = unique_chunks.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(hash, chunk_bytes), np.int64)
        # Sorted lookups scan memory sequentially, which is much faster than probing a hash table of this size.
        order = np.argsort(hashes)
        slots = np.searchsorted(self._hashes, hashes[order])
        indices = self._places[slots]
        is_miss = pc.not_equal(
            self._chunks.take(indices), unique_chunks.take(order)
        ).to_numpy(zero_copy_only=False)
        indices[is_miss] = len(self._chunks) + np.arange(is_miss.sum())

        ids, ends = [], [0]
        for chunk in chunk_bytes[order[is_miss]]:
            ids += self._encode(chunk.decode(errors="replace"))
            ends.append(len(ids))
        self._ids = pa.concat_arrays([self._ids, _to_list_array(ends, ids)])
        self._chunks = pa.concat_arrays(
            [self._chunks, unique_chunks.take(order[is_miss])]
        )
        self._hashes = np.insert(self._hashes, slots[is_miss], hashes[order[is_miss]])
        self._places = np.insert(self._places, slots[is_miss], indices[is_miss])
        return self._ids.take(indices[np.argsort(order)])

    def _forget(self) -> None:
        """Reset the cache to a sentinel (the empty chunk with the maximum hash) so every lookup stays in bounds."""
        self._chunks, self._ids = pa.array([b""], pa.large_binary()), _to_list_array(
            [0, 0], []
        )
        self._hashes, self._places = np.array([np.iinfo(np.int64).max]), np.zeros(
            1, np.int32
        )


class ChunkEncoder:
    """Encodes texts using a size-bounded cache of their chunks.

    ``encode`` maps a string to token ids. Chunking is disabled if it changes the encoding of a probe text,
    as it does for tokenizers whose tokens span words.
    """

    def __init__(self, encode: Callable[[str], list[int]], added_tokens: list[str]):
        self._memo = _ChunkCache(encode)
        self._split = chunks
        words = [
            "The",
            "it's",
            "42",
            "é",
            "(a)",
            "b.",
            "c,d",
            "e.com",
            "f...",
            *added_tokens,
        ]
        probe_text = "".join(
            map("".join, product(words, [" ", "  ", "\n", "\n\n", " \n", "\r\n", "\t"]))
        )
        if self(TextBatch.of(pa.array([probe_text])))[0].tolist() != encode(probe_text):
            self._split = lambda texts: texts.cut(np.zeros(len(texts.data), bool))

    def __call__(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        unique_chunks, indices, offsets = dictionary_encode_lists(self._split(texts))
        ids = self._memo.ids_of(unique_chunks).take(indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[offsets].astype(np.int64)


def document_encoder(
    definition: str, end_id: int
) -> Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]:
    """Build a ``tokenizers``-based encoder that adds no special tokens and appends ``end_id`` to each text."""
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    use_fast_path = _preserves_plain_words(json.loads(definition)) and not any(
        map(_match_plain_word, added_tokens)
    )
    tokenize_word = tokenizer.model.tokenize

    def encode_string(text: str) -> list[int]:
        if use_fast_path and _match_plain_word(text):
            return [
                token.id
                for token in tokenize_word(
                    text.encode().decode("latin-1").translate(BYTE_TO_UNICODE)
                )
            ]
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    encoder = ChunkEncoder(encode_string, added_tokens)

    def encode(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = encoder(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    return encode


def _preserves_plain_words(config: dict) -> bool:
    """Check whether plain words reach the model unchanged and unsplit. Calling the model directly is twice as fast."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )


def _to_list_array(ends: list[int], ids: list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.array(ends, np.int32), np.array(ids, np.uint32))
