"""Test base spans against reference regexes, the CRF against brute force, and both on hand-written sentences.

All names, addresses, numbers and credentials in this file are synthetic test data.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from finpanel.llm import queries
from finpanel.llm.personal_data import (
    find_personal_data,
    find_spans,
    fit_tagger,
    redact,
    evaluate_spans,
)
from finpanel.llm.personal_examples import (
    LABELLED_SCHEMA,
    generate_synthetic_examples,
    create_synthetic_dataset,
)
from finpanel.llm.tagger import (
    NegativeLogLikelihood,
    Span,
    select_feature_names,
    concatenate_texts,
    train_tagger,
    viterbi,
)
from finpanel.llm.word_shapes import tokenize
from finpanel.session import create_small_dataframe
from tests.helpers import assert_rows_equal
from tests.llm.corpus import documents, make_edge_case_rows, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Written independently of the training sentences; [kind value] marks an expected span.
HAND_WRITTEN = """\
Yesterday the committee heard from Dr. [name Quilla Varnhagen] about the budget.
Hello, my name is [name Tobren Oakeshott] and this is my first post.
If nobody answers, call me at [phone 555-0142] after six.
Our office (tel. [phone 020 7946 0018]) closes early on Fridays.
You can also try [phone (202) 555-0187] during the day.
Parcels should go to [address 418 Larkspur Avenue] until May.
She now lives at [address 7 Wexcombe Road] with two cats.
The form lists SSN [id_number 987-65-4321] twice.
Passport number: [id_number K12345678], issued last spring.
The patient was born on [birth_date 14 March 1962] in a small town.
DOB: [birth_date 03/17/1988]
export api_key=[secret Zk81bQp0LxV7sT44mWd9aa]
The old password is [secret marmalade77] but it will change.
Send your questions to [email tobren [at] example [dot] org] please.
Schreiben Sie an [email jürgen.größe@example.de] oder kommen Sie vorbei.
The attack came from [ip 2001:db8:85a3:4f21:77d0:8a2e:370c:7334] overnight.
Dear [name Ysolde Marchbanks], thank you for your letter.
The report was written by [name Corvin Aldershot] last winter.
The Great Barrier Reef lies off the coast of Queensland.
Version 2.7.18 was released on 20 April 2020.
Order number 88211345 contains 3 items at $19.99 each.
Licensed under the Apache License, Version 2.0.
See commit 9fceb02d0ae598e95dc970b74767f19372d61af8 for details.
A token of thanks is due to the password reset team.
Between 1914-1918 the population fell by 12%.
The meeting on 2021-06-15 was moved to room 204."""


def is_valid_match(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in value if digit.isdigit()]
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_terms = (
            digit * 2 - 9 * (digit > 4) if i % 2 else digit
            for i, digit in enumerate(digits[::-1])
        )
        return 14 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_base_spans(text: str | None) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    spans = [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_tagger(create_synthetic_dataset(spark))


def test_tokenize_preserves_emails_and_uses_code_point_offsets():
    text = "\n😀 Dr. Zoë, a.b@c.de 名前 12-3.\n"
    tokens = tokenize(text, ["dr"])
    words = [text[start:end] for start, end in zip(tokens.starts, tokens.ends)]
    assert words == [
        "\n",
        "😀",
        "Dr",
        ".",
        "Zoë",
        ",",
        "a.b@c.de",
        "名前",
        "12-3",
        ".",
        "\n",
    ]
    features_by_word = {
        word: set(tokens.features[type_id])
        for word, type_id in zip(words, tokens.types)
    }
    assert {"word:dr", "brief:Xx", "spaced"} <= features_by_word["Dr"]
    assert {"shape:dd-d", "digits:3"} <= features_by_word["12-3"]
    assert "glued" in features_by_word[","]


@pytest.mark.parametrize("lane_tokens", [1, 2, 3, 256])
def test_viterbi_finds_best_path_and_breaks_ties_consistently_across_lane_sizes(
    lane_tokens,
):
    rng = np.random.default_rng(0)
    paths = np.array(list(product(range(3), repeat=7)))[:, ::-1]
    padded = np.pad(paths, [(0, 0), (1, 1)])
    for self_transition_bonus in [0, 0, 3, 9] * 10:
        scores = rng.integers(-2, 3, (7, 3)).astype(np.float32)
        transitions = (
            rng.integers(-2, 3, (3, 3)) + self_transition_bonus * np.eye(3)
        ).astype(np.float32)
        totals = scores[np.arange(7), paths].sum(axis=1) + transitions[
            padded[:, :-1], padded[:, 1:]
        ].sum(axis=1)
        assert (
            viterbi(scores, transitions, lane_tokens).tolist()
            == paths[totals.argmax()].tolist()
        )


def test_likelihood_sums_to_one_and_gradients_match_finite_differences():
    rng, text = np.random.default_rng(1), "Ab 12\nc"
    features = select_feature_names([(text, [])])
    weights = rng.normal(size=(7, 3, len(features)))
    transitions = rng.normal(size=(3, 3))
    transitions[0, 2] = -np.inf
    first_line_spans = [[], [(0, 2)], [(3, 5)], [(0, 5)], [(0, 2), (3, 5)]]
    labellings = [
        [Span("kind", *span) for span in [*first, *second]]
        for first in first_line_spans
        for second in ([], [(6, 7)])
    ]
    loss_fns = [
        NegativeLogLikelihood([(text, spans)], ["kind"], features)
        for spans in labellings
    ]
    assert sum(
        np.exp(-loss_fn(weights, transitions)[0]) for loss_fn in loss_fns
    ) == pytest.approx(1)

    _, weight_grad, transition_grad = loss_fns[7](weights, transitions, margin=2)
    deltas = 1e-6 * rng.normal(size=weights.shape), 1e-6 * rng.normal(size=(3, 3))
    loss_plus, loss_minus = (
        loss_fns[7](weights + sign * deltas[0], transitions + sign * deltas[1], 2)[0]
        for sign in (1, -1)
    )
    assert (loss_plus - loss_minus) / 2 == pytest.approx(
        (weight_grad * deltas[0]).sum() + (transition_grad * deltas[1]).sum(), rel=1e-5
    )


def test_base_spans_match_reference_regexes(spark, tagger):
    rng = random.Random(2)
    fragments = [
        *"@@..  -+()%_\néa10",
        "a@b.c",
        "255.",
        "256.",
        "0007",
        "4111111111111111",
        "+1 555",
        "1.2.3",
        "😀",
    ]
    rows = [
        *make_edge_case_rows(),
        *(
            (200 + n, "".join(rng.choices(fragments, k=rng.randrange(40))))
            for n in range(4000)
        ),
    ]
    result = find_personal_data(documents(spark, rows), tagger).collect()
    base_spans = [
        (doc_id, str([tuple(span[:3]) for span in spans if span.base]))
        for doc_id, spans in result
    ]
    assert_rows_equal(
        base_spans, [(doc_id, str(reference_base_spans(text))) for doc_id, text in rows]
    )
    assert {span.kind for _, spans in result for span in spans if span.base} == set(
        PATTERNS
    )


def test_precision_and_recall_on_held_out_examples(tagger):
    examples = generate_synthetic_examples(1500, seed=99)
    text, offsets = concatenate_texts([example_text for example_text, _ in examples])
    expected = {
        (kind, offset + start, offset + end)
        for offset, (_, spans) in zip(offsets, examples)
        for kind, start, end in spans
    }
    predicted = set(tagger.spans(text))
    assert len(predicted & expected) / len(predicted) > 0.95
    assert len(predicted & expected) / len(expected) > 0.9


@pytest.mark.parametrize("batch_chars", [0, 300])
def test_batched_decoding_matches_full_text_decoding(tagger, batch_chars):
    text = (
        "\n".join(
            example_text for example_text, _ in generate_synthetic_examples(80, seed=5)
        )
        + "\nRegards,\nXanthe Brill"
    )
    expected = list(tagger.spans(text))
    assert expected[-1] == ("name", len(text) - 12, len(text))
    assert list(tagger.spans(text, batch_chars)) == expected


def test_precision_and_recall_on_hand_written_sentences(tagger):
    annotation_re = re.compile(r"\[(\w+) ((?:[^][]|\[\w+\])+)\]")
    annotated_lines = HAND_WRITTEN.split("\n")
    texts = [annotation_re.sub(r"\2", line) for line in annotated_lines]
    spans_per_text = find_spans(texts, tagger)
    predicted = {
        (kind, text[start:end])
        for text, spans in zip(texts, spans_per_text)
        for kind, start, end, is_base in spans
        if not is_base
    }
    expected = set(annotation_re.findall(HAND_WRITTEN))
    assert predicted <= expected
    assert len(predicted) >= 0.85 * len(expected)


def test_detects_names_after_titles_in_varied_contexts(tagger):
    # Fictional names.
    names = [
        "Haldorsen",
        "Wu",
        "D'Arrow",
        "MacQuill",
        "Ñúñez",
        "Pell-Anstey",
        "Ines Torvale",
        "Otto K. Fenn",
    ]
    templates = [
        "{} opened the session.",
        "The keys were handed to {} before lunch.",
        "Has anyone seen {}?",
        "(according to {})",
        "Neither the nurse nor {} could attend in June.",
        'She wrote: "{} will call back."',
        "Gestern hat {} den Vertrag unterschrieben.",
        "That was {}'s idea; nobody objected.",
    ]
    cases = list(
        product(templates, ["Mr", "Mr.", "Ms.", "Dr.", "Prof.", "Herr", "Mme"], names)
    )
    texts = [template.format(f"{title} {name}") for template, title, name in cases]
    predicted = [
        [text[start:end] for _, start, end, _ in spans]
        for text, spans in zip(texts, find_spans(texts, tagger))
    ]
    assert (
        np.mean([values == [name] for values, (_, _, name) in zip(predicted, cases)])
        >= 0.9
    )


def test_training_on_ordered_examples_learns_every_kind():
    examples = generate_synthetic_examples(8000, seed=0)
    text, _ = concatenate_texts([example_text for example_text, _ in examples[:2000]])
    predicted_counts = Counter(
        kind for kind, _, _ in train_tagger(examples).spans(text)
    )
    expected_counts = Counter(
        kind for _, spans in examples[:2000] for kind, _, _ in spans
    )
    assert all(
        predicted_counts[kind] >= 0.8 * count for kind, count in expected_counts.items()
    )


def test_single_letter_words_are_not_tagged_as_names(tagger):
    texts = [
        "Llegó tarde. Y nadie lo vio.",
        "It rained.\nA storm came.",
        "Fini. À demain.",
    ]
    assert not any(find_spans([*texts, "So I left.", "Plan B. Go."], tagger))


def test_clean_prose_has_no_false_positives(tagger):
    assert not any(find_spans([prose(seed, 300) for seed in range(300)], tagger))


def test_spans_of_long_and_edge_case_texts_are_independent_of_adjacent_rows(
    spark, tagger
):
    suffix = " ask Mrs. Quilla Varnhagen, q@example.org"
    long_lines = [
        prose(1, 300_000).replace("\n", " "),
        *(unit * 300_000 for unit in ("a", "7", "1.", "a@", "@a.b")),
    ]
    rows = [*make_edge_case_rows(), (200, "my name is"), (201, "Xanthe Brill")]
    rows += enumerate((text + suffix for text in long_lines), 300)
    result = find_personal_data(documents(spark, rows), tagger).collect()
    for doc_id, spans in result:
        if (doc_id or 0) >= 300:
            size = len(dict(rows)[doc_id])
            assert spans[-2:] == [
                ("name", size - 31, size - 15, False),
                ("email", size - 13, size, True),
            ]
    expected = [
        (doc_id, str(find_spans([text or ""], tagger)[0]))
        for doc_id, text in rows
        if (doc_id or 0) < 300
    ]
    assert_rows_equal(
        [
            (doc_id, str(list(map(tuple, spans))))
            for doc_id, spans in result
            if (doc_id or 0) < 300
        ],
        expected,
    )
    assert find_personal_data(documents(spark, []), tagger).collect() == []


def test_redaction_merges_overlapping_spans_and_preserves_other_columns(spark, tagger):
    text = "😀 Ask Dr. Quilla Varnhagen at q@10.0.0.1.example or +44 20 7946 0018."
    df = documents(spark, [(1, text), (2, None)])
    assert_rows_equal(redact(df, tagger).drop("text"), df.drop("text"))
    assert_rows_equal(
        redact(df, tagger).select("text"),
        [("😀 Ask Dr. [NAME] at [EMAIL] or [PHONE].",), ("",)],
    )
    assert (
        "Varnhagen at q@[IP].example or +44"
        in redact(df, tagger, ["ip"]).filter("doc_id = 1").first().text
    )


def test_repeat_mentions_of_detected_entity_share_numbered_placeholder(spark, tagger):
    # Fictional names and email addresses.
    text = "Ask Dr. Quilla Varnhagen at q@example.org or Mr. Brill at b@example.org.\n"
    bare_mentions = "Brill's file on Varnhagen is Brilliant."
    df = documents(
        spark, [(1, f"{text}{bare_mentions} Tell q@example.org"), (2, bare_mentions)]
    )
    redacted = "Ask Dr. [NAME_1] at [EMAIL_1] or Mr. [NAME_2] at [EMAIL_2].\n[NAME_2]'s file on [NAME_1] is Brilliant."
    assert_rows_equal(
        redact(df, tagger, numbered=True).select("text"),
        [(f"{redacted} Tell [EMAIL_1]",), (bare_mentions,)],
    )


def test_learns_custom_kinds_despite_malformed_labels(spark):
    rows = [
        (f"badge B-{number} was seen", [("badge", 6, 11)]) for number in range(100, 120)
    ]
    rows += [
        (None, None),
        ("", [("badge", 0, 99)]),
        ("no badge", [(None, 0, 2), None]),
        ("a\nb", [("other", 0, 3)]),
    ]
    custom_tagger = fit_tagger(create_small_dataframe(spark, rows, LABELLED_SCHEMA))
    assert find_spans(["the badge Q-777 was lost"], custom_tagger) == [
        [("badge", 10, 15, False)]
    ]
    untrained_tagger = fit_tagger(create_small_dataframe(spark, [], LABELLED_SCHEMA))
    assert find_spans(["Mr. Brill, b@example.org"], untrained_tagger) == [
        [("email", 11, 24, True)]
    ]


def test_personal_data_scan_reports_counts_and_digests(spark, odd_dir):
    def build_expected_row(doc_id: int, text: str | None) -> tuple:
        spans = reference_base_spans(text)
        digest = hashlib.sha256(
            ",".join(":".join(map(str, span)) for span in spans).encode()
        ).hexdigest()
        return (
            doc_id,
            *([span[0] for span in spans].count(kind) for kind in PATTERNS),
            digest,
        )

    texts = dict(
        zip(
            *pq.read_table(f"{odd_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
    result = queries.personal_data_scan(spark, odd_dir).collect()
    assert_rows_equal(
        [row[:6] for row in result], [build_expected_row(*row) for row in texts.items()]
    )
    for row in result:
        assert {
            ":".join(map(str, span)) for span in reference_base_spans(texts[row.doc_id])
        } <= set(row.spans.split(","))
    assert any("secret:" in row.spans for row in result)


def test_evaluate_spans_distinguishes_exact_covered_and_exposed_spans(spark):
    text = "Ask Quilla at qv@example.org or 10.0.0.1"
    exact_match_row = (
        text,
        [("name", 4, 10), ("email", 14, 28), ("email", 14, 28), (None, 0, 3), None],
    )
    rows = [
        exact_match_row,
        exact_match_row,
        (text, [("name", 14, 16), ("ip", 29, 40)]),
        (None, None),
        ("", []),
    ]
    untrained_tagger = fit_tagger(create_small_dataframe(spark, [], LABELLED_SCHEMA))
    labelled_df = create_small_dataframe(spark, rows, LABELLED_SCHEMA).selectExpr(
        "*", "1 AS tagged", "1 AS found", "1 AS kind"
    )
    expected = [
        ("email", 2, 3, 2, 0, 2 / 3, 1.0),
        ("ip", 1, 3, 0, 1, 0.0, 0.0),
        ("name", 3, 0, 0, 2, None, 0.0),
    ]
    assert_rows_equal(evaluate_spans(labelled_df, untrained_tagger), expected)
    assert evaluate_spans(labelled_df.limit(0), untrained_tagger).collect() == []
