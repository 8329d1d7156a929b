"""Small synthetic corpora that cover common edge cases for the operators."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from finpanel.session import create_small_dataframe

SYLLABLES = (
    "an ble ed en er es ha he in ing ly nd nt on or ou re sh st th ti wh ö é".split()
)
COMMON_WORDS = "the of and to in a is that".split()
# Column names that the operators use internally.
CLASHING_COLUMNS = "score kept row document found ids node key words label html_text length copy toxic learn".split()

# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two Words",
    "  leading and trailing  \n\n",
    "ÉCOLE İstanbul ΣΊΣΥΦΟΣ Straße K",
    "no break  \nand em  \nspace\u0085 \n　 \nend",
    "日本語の文章 😀👍🏽 é \u0000\u001c\u001f control",
    "it's 'quoted', isn't it... 3.14,15 a.b,c",
    "before <|endoftext|> after<|startoftext|>x <|ENDOFTEXT|>",
    "x" * 3000,
    "same line\nsame line\n \n \nsame line\r\n",
]


def prose(seed: int, words: int = 120) -> str:
    """Generate synthetic sentences deterministically from ``seed``."""
    rng = random.Random(seed)

    def generate_word() -> str:
        stem = (
            rng.choice(COMMON_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3)))
        )
        return stem + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]

    return "".join(generate_word() for _ in range(words)).strip().capitalize()


def make_edge_case_rows(long_words: int = 5000) -> list[tuple]:
    """Build rows with the edge-case texts, prose, a long text, a duplicate row, a duplicate id and a null id."""
    texts = [*EDGE_CASE_TEXTS, *map(prose, range(20)), prose(20, long_words)]
    return [
        *enumerate(texts, -3),
        (100, prose(21)),
        (100, prose(21)),
        (100, prose(22)),
        (None, prose(23)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    df = create_small_dataframe(spark, rows, "doc_id long, text string").repartition(
        partitions
    )
    return df.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def load_tokenizer_json(name: str) -> str:
    """Read a public tokenizer's JSON definition from ``TOKENIZER_DIR``."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def reference_token_ids(name: str, texts: Iterable[str | None]) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and return the token ids."""
    encodings = Tokenizer.from_str(load_tokenizer_json(name)).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def reference_component_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component, given edges between row indices."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    ]
