"""Byte-pair encoding and decoding with the vocabulary and merges of a tokenizer file.

This module implements merging and decoding. Only the normalization and pre-tokenization declared
in the file are delegated to the tokenizers library, because they depend on its Unicode tables.
Encoding and decoding process each row independently, so neither requires a shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from finpanel.llm.texts import (
    TextBatch,
    to_binary_array,
    broadcast_with_worker_cache,
    select_text_bytes,
    iter_text_slices,
)
from finpanel.llm.tokens import BYTE_TO_UNICODE, ChunkEncoder

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
_REMOVED_ID = -1
_UNICODE_TO_BYTE = {char: byte for byte, char in enumerate(BYTE_TO_UNICODE)}

Merges = dict[tuple[int, int], tuple[int, int]]


def merge(symbols: list[int], merges: Merges) -> list[int]:
    """Apply BPE merges, lowest rank first, breaking ties by leftmost position.

    ``merges`` maps a symbol pair to its rank and merged symbol. The symbols form a doubly linked list,
    and a heap holds the candidate pairs. A merge leaves its neighbours' entries in the heap; stale
    entries are skipped when popped. A word of n symbols therefore takes O(n log n) time.
    """
    num_symbols = len(symbols)
    get_rule = merges.get
    heap = [
        (rule, pos)
        for pos, rule in enumerate(map(get_rule, zip(symbols, symbols[1:])))
        if rule
    ]
    heapify(heap)
    # One sentinel terminates both ends of the list: it follows the last symbol and is also at index -1.
    symbols = [*symbols, _REMOVED_ID]
    prev_pos = list(range(-1, num_symbols))
    next_pos = list(range(1, num_symbols + 1))
    while heap:
        rule, pos = heappop(heap)
        second_pos = next_pos[pos]
        if get_rule((symbols[pos], symbols[second_pos])) is not rule:
            continue
        symbol = symbols[pos] = rule[1]
        symbols[second_pos] = _REMOVED_ID
        left, right = prev_pos[pos], next_pos[second_pos]
        next_pos[pos], prev_pos[right] = right, pos
        if rule := get_rule((symbols[left], symbol)):
            heappush(heap, (rule, left))
        if rule := get_rule((symbol, symbols[right])):
            heappush(heap, (rule, pos))
    return [symbol for symbol in symbols if symbol != _REMOVED_ID]


class BytePairCodec:
    """BPE encoder and decoder built from the JSON contents of a tokenizer file."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _validate_bpe_config(config)
        model = config["model"]
        self._vocabulary = vocabulary = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = {
            (vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        self._word_end = model.get("end_of_word_suffix") or ""

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_longest_first = sorted(self._added, key=len, reverse=True)
        self._around_added = re.compile(
            f"({'|'.join(map(re.escape, added_longest_first)) or '(?!)'})"
        ).split

        preprocessor = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._words = preprocessor.pre_tokenizer.pre_tokenize_str
        self._chunks = ChunkEncoder(self.encode_string, added_longest_first)

        # A byte-level decoder restores the original bytes; without a decoder, tokens are joined as is with spaces.
        to_bytes, self._separator = (
            (_token_to_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        id_to_bytes = {
            token_id: to_bytes(token)
            for token, token_id in vocabulary.items()
            if token not in self._added
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._added.items()
        }
        self._strings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
            pa.large_binary(),
        )

    def encode_string(self, text: str) -> list[int]:
        """Encode one string as token ids, skipping out-of-vocabulary characters."""
        ids = []
        for index, part in enumerate(self._around_added(text)):
            if index % 2:
                ids.append(self._added[part])
                continue
            for word, _ in self._words(self._normalize(part)):
                symbols = map(
                    self._vocabulary.get, (*word[:-1], word[-1] + self._word_end)
                )
                ids += merge(
                    [symbol for symbol in symbols if symbol is not None], self._merges
                )
        return ids

    def encode(self, texts: TextBatch) -> pa.Array:
        """Encode each text as token ids, packed as little-endian unsigned 32-bit integers."""
        ids, offsets = self._chunks(texts)
        return to_binary_array(ids.astype("<u4", copy=False), offsets)

    def decode(self, packed_ids: TextBatch) -> pa.Array:
        """Decode each sequence of token ids to a UTF-8 string by concatenating its tokens."""
        tokens = pa.LargeListArray.from_arrays(
            packed_ids.offsets // 4, self._strings.take(packed_ids.data.view("<u4"))
        )
        joined = TextBatch.of(
            pc.binary_join(tokens, pa.scalar(self._separator, pa.large_binary()))
        )
        return pa.array([text.decode(errors="replace") for text in joined], pa.string())


def encode(
    documents: DataFrame, tokenizer_json: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize documents, returning ``doc_id``, ``ids`` and, optionally, the ``decoded`` text.

    ``ids`` holds little-endian unsigned 32-bit integers. A null or empty text has no ids and decodes to
    the empty string. Special tokens that appear in a text map to their own ids, and none are inserted.
    Every row is encoded, regardless of its ``doc_id``.
    """
    _validate_bpe_config(json.loads(tokenizer_json))
    codec = broadcast_with_worker_cache(
        documents.sparkSession, BytePairCodec, tokenizer_json
    )

    def encode_batch(texts: TextBatch) -> dict[str, pa.Array]:
        ids = codec().encode(texts)
        return {"ids": ids.cast(pa.binary())} | (
            {"decoded": codec().decode(TextBatch.of(ids))} if with_decoded else {}
        )

    return _map_documents(
        documents, encode_batch, "ids binary" + ", decoded string" * with_decoded
    )


def decode(encoded_df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Decode stored ``ids``, returning ``doc_id`` and the ``decoded`` text.

    Null ids decode to the empty string, and unknown ids raise an error.
    """
    _validate_bpe_config(json.loads(tokenizer_json))
    codec = broadcast_with_worker_cache(
        encoded_df.sparkSession, BytePairCodec, tokenizer_json
    )
    packed_df = encoded_df.select("doc_id", col("ids").alias("text"))
    return _map_documents(
        packed_df, lambda ids: {"decoded": codec().decode(ids)}, "decoded string"
    )


def _map_documents(
    documents: DataFrame, compute_columns: Callable[[TextBatch], dict], schema: str
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches):
            yield pa.record_batch({"doc_id": rows["doc_id"], **compute_columns(texts)})

    return select_text_bytes(documents).mapInArrow(
        map_partition, f"doc_id long, {schema}"
    )


def _validate_bpe_config(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for token in config["added_tokens"]
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if token[name]
    ]
    if unsupported:
        raise ValueError(
            f"Unsupported tokenizer options: {', '.join(sorted(set(unsupported)))}"
        )
    if (
        model["type"] != "BPE"
        or not config["pre_tokenizer"]
        or decoder
        and decoder["type"] != "ByteLevel"
    ):
        raise ValueError(
            "The tokenizer must be BPE over split words, with a byte-level decoder or none"
        )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")
