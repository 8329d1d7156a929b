"""Tokenisation with word shape features, such as ``Xxxx`` for a name or ``ddd-dddd`` for a phone number.

A token is a run of letters and digits, optionally joined by single connector characters as in an address or a date,
or else a single other symbol or a line break. Tokens with the same shape, vocabulary entry and leading spacing share
a type, so features are computed once per type.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from finpanel.llm.texts import (
    to_binary_array,
    build_byte_class_table,
    lengths_to_offsets,
)

# Shape symbol for each Unicode category. "o" is for scripts without case.
_CATEGORY_TO_SHAPE = {
    "Lu": "X",
    "Lt": "X",
    "Ll": "x",
    "Lm": "x",
    "Mn": "x",
    "Mc": "x",
    "Lo": "o",
    "Nd": "d",
}
_SHAPE_BYTE_CLASSES = build_byte_class_table(b"Xxd", b"o", b".-_@/+%", b" ")
_WORD, _CASELESS, _TIE, _SPACE = range(1, 5)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1++")


class Tokens(NamedTuple):
    """Per-token code point offsets (``starts``, ``ends``), line break flags (``breaks``) and type ids (``types``).

    ``features`` holds the feature names for each type.
    """

    starts: np.ndarray
    ends: np.ndarray
    breaks: np.ndarray
    types: np.ndarray
    features: list[list[str]]


def tokenize(text: str, vocabulary: Sequence[str] = ()) -> Tokens:
    """Tokenise a text that begins and ends with a line break. Tokens in ``vocabulary`` also get a ``word:`` feature."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    alphabet = np.flatnonzero(np.bincount(code_points))
    shape_table = np.zeros(alphabet[-1] + 1, np.uint8)
    lowercase_table = np.zeros(alphabet[-1] + 1, "<u4")
    shape_table[alphabet] = [ord(_symbol(chr(code_point))) for code_point in alphabet]
    lowercase_table[alphabet] = [
        ord(chr(code_point).lower()[0]) for code_point in alphabet
    ]

    char_shapes = shape_table.take(code_points)
    char_classes = np.frombuffer(
        bytearray(char_shapes).translate(_SHAPE_BYTE_CLASSES), np.uint8
    )
    char_classes[1:-1][
        (char_classes[:-2] == _WORD)
        & (char_classes[1:-1] == _TIE)
        & (char_classes[2:] == _WORD)
    ] = _WORD
    in_token = char_classes != _SPACE
    continues_token = ((char_classes == _WORD) | (char_classes == _CASELESS)) & (
        char_classes == np.roll(char_classes, 1)
    )
    starts = np.flatnonzero(in_token & ~continues_token)
    ends = np.flatnonzero(in_token & ~np.roll(continues_token, -1)) + 1

    offsets = lengths_to_offsets(ends - starts)
    shapes = to_binary_array(char_shapes[in_token], offsets).dictionary_encode()
    encoded_vocab = pa.array(
        [word.encode("utf-32-le") for word in ("", *vocabulary)], pa.large_binary()
    )
    word_ids = (
        pc.index_in(
            to_binary_array(lowercase_table.take(code_points[in_token]), offsets),
            encoded_vocab,
        )
        .fill_null(0)
        .to_numpy()
    )
    key_dims = (len(shapes.dictionary), len(encoded_vocab), 2)
    type_keys = np.ravel_multi_index(
        (shapes.indices.to_numpy(), word_ids, char_shapes[starts - 1] > ord(" ")),
        key_dims,
    )
    types = pa.array(type_keys).dictionary_encode()
    distinct_shapes = shapes.dictionary.to_pylist()
    features = [
        [
            "glued" if no_space_before else "spaced",
            *_shape_features(distinct_shapes[shape_id].decode()),
        ]
        + ([f"word:{vocabulary[word_id - 1]}"] if word_id else [])
        for shape_id, word_id, no_space_before in zip(
            *np.unravel_index(types.dictionary.to_numpy(), key_dims)
        )
    ]
    return Tokens(
        starts,
        ends,
        char_shapes[starts] == ord("\n"),
        types.indices.to_numpy(),
        features,
    )


def _symbol(character: str) -> str:
    if character.isspace():
        return "\n" if character == "\n" else " "
    return _CATEGORY_TO_SHAPE.get(
        unicodedata.category(character), character if " " < character < "\x7f" else "~"
    )


def _shape_features(shape: str) -> list[str]:
    short_shape = _REPEATED_CHAR_PATTERN.sub(r"\1", shape)
    num_digits = shape.count("d")
    features = [f"brief:{short_shape}", f"length:{min(len(shape).bit_length(), 6)}"]
    if num_digits or len(shape) <= 2:
        features += [f"shape:{shape}", f"digits:{min(num_digits, 20)}"]
    if len(short_shape) > 2:
        features += [
            f"turns:{min(len(short_shape).bit_length(), 4)}",
            *(f"has:{symbol}" for symbol in sorted(set(short_shape))),
        ]
    return features
