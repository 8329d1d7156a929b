"""Test the license scan against a reference phrase search and on edited notices."""

from __future__ import annotations

import random
import re

import pytest

from finpanel.llm.license_texts import TEMPLATES, LicenseTemplate
from finpanel.llm.licenses import find_license_spans, scan_licenses
from tests.helpers import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, prose
from tests.test_plans import explain_plan

PHRASES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_scan(text: str | None) -> tuple:
    words = split_words(text)
    matches = [
        (start, label)
        for start in range(len(words))
        for label, phrase in PHRASES.items()
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_matches_equal_reference_scan(spark):
    mentions = [
        "MIT License",
        "the mit-license, MIT_LICENSE and Apache\nLicense",
        "mit license " * 500,
        "GNU General Public License; general public; public license; general license",
        "submit license, mit licenses, MİT license, mit license, mit",
        f"{prose(1, 200_000)} apache license",
        "".join(f"mit{chr(code_point)}license " for code_point in range(200)),
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(mentions, 200),
        (200, mentions[0]),
        (200, mentions[1]),
        (None, mentions[3]),
    ]
    actual = scan_licenses(documents(spark, rows)).collect()
    assert_rows_equal(
        [row[:6] for row in actual],
        [(doc_id, *reference_scan(text)) for doc_id, text in rows],
    )
    assert all(
        (row.labels, row.score) == (row.base_labels, float(row.n_base > 0))
        for row in actual
    )


def test_matches_notices_with_insertions_and_deletions_but_not_fragments(spark):
    notice = split_words(
        max(
            (template.text for template in TEMPLATES if template.label == "mit"),
            key=len,
        )
    )
    edited = [
        *notice[:10],
        "truly",
        "and",
        *notice[10:25],
        *notice[26:40],
        "vend",
        *notice[41:],
    ]
    segments = [notice[:17], notice[17:34], notice[34:]]
    texts = [
        ["x"] * 7 + edited + ["y"] * 99 + notice,
        notice[:20],
        [word for segment in segments[::-1] for word in segment],
    ]
    spans = find_license_spans(documents(spark, enumerate(map(" ".join, texts))))
    second_start = 7 + len(edited) + 99
    assert_rows_equal(
        spans,
        [
            (0, "mit", 7, 6 + len(edited), 1 - 4 / len(edited)),
            (0, "mit", second_start, second_start + len(notice) - 1, 1.0),
        ],
    )


def best_window_similarity(words: list[str], notice: list[str]) -> float:
    """Return the highest similarity of any word window to ``notice``, using one edit-distance table per start."""
    best = 0.0
    for start in range(len(words)):
        row = list(range(len(notice) + 1))
        for length, word in enumerate(words[start:], 1):
            prev_row, row = row, [length]
            for i, notice_word in enumerate(notice):
                row.append(
                    min(
                        prev_row[i] + (word != notice_word),
                        prev_row[i + 1] + 1,
                        row[-1] + 1,
                    )
                )
            best = max(best, 1 - row[-1] / max(length, len(notice)))
    return best


def test_finds_verbatim_notice_regardless_of_surrounding_text(spark):
    rng, texts, expected = random.Random(0), [], set()
    for label, notice in (
        (template.label, split_words(template.text))
        for template in TEMPLATES
        if len(split_words(template.text)) > 8
    ):
        fragments = [
            word
            for start in rng.choices(range(len(notice)), k=40)
            for word in notice[start : start + 4]
        ]
        contexts = [
            ([], notice[-4:] * 30),
            (notice[:4] * 30, []),
            (fragments, fragments),
            (notice, notice[1:]),
        ]
        for prefix, suffix in [*contexts, ([], "copies of the software".split() * 30)]:
            expected.add(
                (len(texts), label, len(prefix), len(prefix) + len(notice) - 1, 1.0)
            )
            texts.append(" ".join([*prefix, *notice, *suffix]))
    assert expected <= set(
        map(tuple, find_license_spans(documents(spark, enumerate(texts))).collect())
    )
    assert len(expected) >= 20


def test_fuzzy_spans_match_sliding_window_edit_distance(spark):
    rng, texts = random.Random(1), []
    notice = split_words(
        max(
            (template.text for template in TEMPLATES if template.label == "mit"),
            key=len,
        )
    )
    for _ in range(40):
        words = list(notice)
        for position in sorted(
            rng.sample(range(4, len(notice) - 6, 6), rng.randint(1, 7)), reverse=True
        ):
            words[position : position + rng.randint(0, 2)] = ["other"] * rng.randint(
                0, 4
            )
        texts.append(
            [
                *notice[:3] * rng.randint(0, 2),
                "x",
                *words,
                "y",
                *notice[-3:] * rng.randint(0, 2),
            ]
        )
    expected = [
        (doc_id, best_window_similarity(words, notice))
        for doc_id, words in enumerate(texts)
    ]
    threshold = min(similarity for _, similarity in expected if similarity > 0.75)
    docs_df = documents(spark, enumerate(map(" ".join, texts)))
    actual = (
        find_license_spans(
            docs_df, [LicenseTemplate("mit", " ".join(notice))], threshold
        )
        .groupBy("doc_id")
        .max("similarity")
    )
    assert_rows_equal(actual, [row for row in expected if row[1] >= threshold])
    assert any(similarity < threshold for _, similarity in expected)


def test_merges_additional_labels_with_base_labels(spark):
    texts = [
        "GNU Lesser General Public License",
        "Licensed under CC BY-NC 4.0. All rights reserved.",
        "all rights are reserved",
    ]
    actual = scan_licenses(documents(spark, enumerate(texts))).select(
        "doc_id", "base_labels", "labels"
    )
    assert_rows_equal(
        actual, [(0, "gpl", "gpl,lgpl"), (1, "", "cc-by-nc,proprietary"), (2, "", "")]
    )


def test_supports_single_word_custom_templates(spark):
    docs_df = documents(spark, [(1, "under the WTFPL")])
    assert_rows_equal(
        find_license_spans(
            docs_df, [LicenseTemplate("wtfpl", "WTFPL"), LicenseTemplate("none", "...")]
        ),
        [(1, "wtfpl", 2, 2, 1.0)],
    )
    with pytest.raises(ValueError, match="templates"):
        find_license_spans(docs_df, [])


def test_scan_avoids_python_udfs_and_handles_empty_input(spark):
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        explain_plan(scan_licenses(documents(spark, [(1, "a")]))),
    )
    assert scan_licenses(documents(spark, [])).collect() == []
