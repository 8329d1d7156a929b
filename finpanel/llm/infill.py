"""Generate fill-in-the-middle (FIM) training examples (Bavarian et al., 2022) with one regex per row.

``regexp_count`` counts the units in a text, and a hash of its id selects two split points a <= b. A per-row
pattern, ``(unit{a}+)(unit{b-a}+)(rest)``, captures the prefix, middle and suffix in a single match, and the
replacement string reorders them. Possessive quantifiers keep no backtracking state, so there is no limit on
the number of units. Everything runs in the JVM without a shuffle.
"""

from __future__ import annotations

import re
from itertools import permutations, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    least,
    lit,
    regexp_count,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    when,
)

from finpanel.scenarios import require_one_of

# Consecutive left-to-right matches of each pattern cover any text without gaps.
UNIT_PATTERNS = {
    "line": r"[^\n]*+\n|[^\n]++",
    "word": r"\S++\s*+|\s++",
    "character": r"(?s:.)",
}


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"


def fill_in_middle(
    documents: DataFrame,
    unit: str = "line",
    seed: int = 0,
    fim_percent: int = 100,
    spm_percent: int = 50,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Move a span of whole units to the end of the text in ``fim_percent`` percent of the documents.

    Returns one row per input row with ``doc_id``, the unit count ``n``, ``form``, ``prefix``, ``middle``, ``suffix``
    and ``output``. ``form`` is ``spm`` (suffix first) for ``spm_percent`` percent of the transformed texts and ``psm``
    for the rest. Texts that are not sampled, are null or empty, or contain a sentinel stay ``plain`` with null parts.

    Sampling is deterministic in ``seed`` and ``doc_id``, so duplicate rows and task retries produce the same output,
    and a new seed produces new splits. A null id is hashed as an empty string. If the two split points are equal,
    the middle is empty.
    """
    require_one_of("unit", unit, UNIT_PATTERNS)
    _validate_sentinels(sentinels)
    hash_key = concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit("")))
    hashed_df = documents.select(
        "doc_id",
        coalesce("text", lit("")).alias("text"),
        sha2(hash_key, 256).alias("digest"),
    )
    text, n = col("text"), col("n")

    def draw_int(index: int, bound: Column | int) -> Column:
        return conv(substring("digest", 8 * index + 1, 8), 16, 10).cast("long") % bound

    is_plain = (text == "") | (draw_int(2, 100) >= fim_percent)
    for sentinel in sentinels:
        is_plain |= text.contains(sentinel)
    splits_df = hashed_df.withColumn(
        "n", regexp_count(text, lit(UNIT_PATTERNS[unit])).cast("long")
    ).withColumns(
        {
            "form": when(is_plain, "plain")
            .when(draw_int(3, 100) < spm_percent, "spm")
            .otherwise("psm"),
            "prefix_units": least(draw_int(0, n + 1), draw_int(1, n + 1)),
            "middle_units": F.abs(draw_int(0, n + 1) - draw_int(1, n + 1)),
        }
    )
    fim_df = splits_df.select(
        "doc_id",
        "n",
        "form",
        _build_fim_text(UNIT_PATTERNS[unit], sentinels).alias("output"),
    )
    parts = _parts(col("output"), col("form"), sentinels)
    return fim_df.select(
        "doc_id",
        "n",
        "form",
        *(part.alias(name) for name, part in parts.items()),
        "output",
    )


def restore_text(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the exact original text from a FIM ``output`` and its ``form``."""
    return coalesce(concat(*_parts(output, form, sentinels).values()), output)


def _build_fim_text(unit: str, sentinels: Sentinels) -> Column:
    def capture_group(count_col: str) -> Column:
        return concat(lit(f"((?:{unit}){{"), col(count_col).cast("string"), lit("}+)"))

    pattern = concat(
        lit(r"\A"),
        capture_group("prefix_units"),
        capture_group("middle_units"),
        lit("((?s).*+)"),
    )
    prefix, suffix, middle = (
        re.sub(r"[\\$]", r"\\\g<0>", sentinel) for sentinel in sentinels
    )
    replacement = when(col("form") == "psm", f"{prefix}$1{suffix}$3{middle}$2")
    replacement = replacement.otherwise(f"{suffix}$3{prefix}$1{middle}$2")
    return when(col("form") == "plain", col("text")).otherwise(
        regexp_replace("text", pattern, replacement)
    )


def _parts(output: Column, form: Column, sentinels: Sentinels) -> dict[str, Column]:
    """Extract the prefix, middle and suffix. Each runs from its sentinel to the next, in both PSM and SPM order."""
    context = substring_index(output, sentinels.middle, 1)
    parts = {
        "prefix": substring_index(
            substring_index(context, sentinels.prefix, -1), sentinels.suffix, 1
        ),
        "middle": substring_index(output, sentinels.middle, -1),
        "suffix": substring_index(
            substring_index(context, sentinels.suffix, -1), sentinels.prefix, 1
        ),
    }
    return {name: when(form != "plain", part) for name, part in parts.items()}


def _validate_sentinels(sentinels: Sentinels) -> None:
    """Reject overlapping sentinels: one could combine with adjacent text to form another, breaking restoration."""
    has_nested = any(inner in outer for inner, outer in permutations(sentinels, 2))
    tails = (
        sentinel[start:] for sentinel in sentinels for start in range(1, len(sentinel))
    )
    if has_nested or any(
        sentinel.startswith(tail) for tail, sentinel in product(tails, sentinels)
    ):
        raise ValueError(
            "No sentinel may contain another, or begin with the end of one"
        )
