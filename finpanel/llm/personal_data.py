"""Detect and redact personal data (PII).

Regular expressions find the base spans: e-mail and IPv4 addresses, card numbers and international phone numbers.
A conditional random field over word shapes tags every token and adds what the patterns cannot detect, such as names,
postal addresses, birth dates, ID numbers, credentials, and other formats of the base kinds.
Each text is processed independently, so no shuffle is needed.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if

from finpanel.llm.fitting import bounded_sample
from finpanel.llm.mentions import Mention, find_mentions
from finpanel.llm.personal_patterns import BASE_KINDS, find_base_spans, is_plausible
from finpanel.llm.tagger import Span, Tagger, concatenate_texts, train_tagger
from finpanel.llm.texts import TextBatch, apply_text_udf

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, base: boolean>>"
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "base": pa.bool_(),
        }
    )
)

DetectedSpan = tuple[str, int, int, bool]


def fit_tagger(labelled_df: DataFrame, sample_rows: int = 20_000) -> Tagger:
    """Train a tagger on at most ``sample_rows`` rows of ``text`` (a sentence or paragraph) and its ``spans``.

    A span has a user-defined ``kind``, a ``start`` and an exclusive ``end`` in code points. Null text or spans are
    treated as empty, spans with a null field are ignored, and where spans overlap the later one takes precedence.
    A tagger trained without any spans predicts none.
    """
    training_df = labelled_df.selectExpr(
        "coalesce(text, '') AS text",
        "transform(coalesce(spans, array()), span -> struct(span.kind, span.start, span.end)) AS spans",
    )
    sample = bounded_sample(training_df, ["text", "spans"], sample_rows).collect()
    return train_tagger(
        [
            (text, [Span(*span) for span in spans if None not in span[:]])
            for text, spans in sample
        ]
    )


def find_personal_data(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, with ``kind``, ``start``, exclusive ``end`` and a ``base`` flag.

    Offsets are in code points. Spans are sorted by start, then by kind: the base kinds in ``BASE_KINDS`` order,
    then the tagger's own. Base spans are always kept, even if they overlap. A tagger span is added unless it is
    contained in a base span or fails validation for its kind, such as a card's check digit. No span crosses a line
    break, and a null or empty text has no spans.
    """
    return documents.select("doc_id", _build_spans_column(tagger).alias("spans"))


def evaluate_spans(labelled_df: DataFrame, tagger: Tagger) -> DataFrame:
    """Compute detection metrics per ``kind`` over all of ``labelled_df``, which has the ``fit_tagger`` input schema.

    Returns counts of ``labelled``, ``found`` and ``matched`` (same kind, start and end) spans, plus ``precision``
    and ``recall``. ``exposed`` counts labelled spans not contained in a detected span of any kind, which ``redact``
    may not fully remove. Spans are deduplicated per row, spans with a null field are ignored, and ratios with a
    zero denominator are null.
    """

    def distinct_spans_sql(column: str) -> str:
        non_null = f"filter({column}, s -> s.kind IS NOT NULL AND s.start IS NOT NULL AND s.end IS NOT NULL)"
        normalized = f"transform({non_null}, s -> struct(s.kind AS kind, bigint(s.start) AS start, bigint(s.end) AS end))"
        return f"coalesce(array_distinct({normalized}), array())"

    tagged_df = labelled_df.select("spans", _build_spans_column(tagger).alias("tagged"))
    comparison_df = tagged_df.selectExpr(
        f"{distinct_spans_sql('spans')} AS wanted",
        f"{distinct_spans_sql('tagged')} AS seen",
    )
    flags_df = comparison_df.selectExpr(
        "*", "explode(array_union(wanted, seen)) AS span"
    ).selectExpr(
        "span.kind",
        "array_contains(wanted, span) AS labelled",
        "array_contains(seen, span) AS found",
        "labelled AND found AS matched",
        "labelled AND NOT exists(seen, s -> s.start <= span.start AND span.end <= s.end) AS exposed",
    )
    counts_df = flags_df.groupBy("kind").agg(
        *(count_if(name).alias(name) for name in flags_df.columns[1:])
    )
    return counts_df.selectExpr(
        "*",
        "try_divide(matched, found) AS precision",
        "try_divide(matched, labelled) AS recall",
    )


def redact(
    documents: DataFrame,
    tagger: Tagger,
    kinds: Sequence[str] | None = None,
    *,
    numbered: bool = False,
) -> DataFrame:
    """Replace spans of the given ``kinds`` in ``text`` with placeholders like ``[EMAIL]``, keeping all other columns.

    All kinds are redacted by default. Other mentions of a span's value in the same text, such as a bare surname, are
    redacted too. With ``numbered``, placeholders like ``[NAME_2]`` index a text's distinct values of each kind, so
    entities stay distinguishable. Overlapping spans share the first span's placeholder, and null text becomes empty.
    """

    def redact_text(text: str, spans: list[DetectedSpan]) -> str:
        selected_spans = (span for span in spans if kinds is None or span[0] in kinds)
        detected = [
            Mention(start, end, kind, text[start:end])
            for kind, start, end, _ in selected_spans
        ]
        mentions = sorted(
            [*find_mentions(text, detected), *detected],
            key=lambda mention: mention.start,
        )
        parts = []
        cursor = 0
        entity_ids = defaultdict(dict)
        for start, end, kind, value in mentions:
            if start >= cursor:
                entity_id = entity_ids[kind].setdefault(
                    value, len(entity_ids[kind]) + 1
                )
                parts += [
                    text[cursor:start],
                    (
                        f"[{kind.upper()}_{entity_id}]"
                        if numbered
                        else f"[{kind.upper()}]"
                    ),
                ]
            cursor = max(cursor, end)
        return "".join(parts) + text[cursor:]

    def redact_batch(texts: TextBatch) -> pa.Array:
        decoded = _decode_texts(texts)
        return pa.array(
            map(redact_text, decoded, find_spans(decoded, tagger)), pa.string()
        )

    return documents.withColumn("text", apply_text_udf(redact_batch, "text", "string"))


def find_spans(texts: Sequence[str], tagger: Tagger) -> list[list[DetectedSpan]]:
    """Return the sorted spans detected in each text of a batch."""
    joined_text, text_offsets = concatenate_texts(texts)
    base_spans = sorted(find_base_spans(joined_text), key=_span_sort_key)
    starts = [span.start for span in base_spans]
    running_max_end = [0, *accumulate((span.end for span in base_spans), max)]
    tagger_spans = [
        (kind, start, end, False)
        for kind, start, end in tagger.spans(joined_text)
        if end > running_max_end[bisect_right(starts, start)]
        and is_plausible(kind, joined_text[start:end])
    ]
    spans_by_text = [[] for _ in texts]
    for kind, start, end, is_base in sorted(
        [*((*span, True) for span in base_spans), *tagger_spans], key=_span_sort_key
    ):
        text_index = np.searchsorted(text_offsets, start, "right") - 1
        offset = int(text_offsets[text_index])
        spans_by_text[text_index].append((kind, start - offset, end - offset, is_base))
    return spans_by_text


def _build_spans_column(tagger: Tagger) -> Column:
    def detect_spans(texts: TextBatch) -> pa.Array:
        return pa.array(find_spans(_decode_texts(texts), tagger), _SPANS_TYPE)

    return apply_text_udf(detect_spans, "text", _SPANS_SCHEMA)


def _span_sort_key(span: Span | DetectedSpan) -> tuple[int, int]:
    kind, start = span[:2]
    return start, BASE_KINDS.index(kind) if kind in BASE_KINDS else len(BASE_KINDS)


def _decode_texts(texts: TextBatch) -> list[str]:
    return [text.decode(errors="replace") for text in texts]
