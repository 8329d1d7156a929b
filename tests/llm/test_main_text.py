"""Test the CRF against brute-force enumeration, and main-text extraction on hand-written pages."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from finpanel.llm.crf import LabelledSequence, ChainModel, fit_crf, compute_marginals
from finpanel.llm.html_blocks import extract_blocks
from finpanel.llm.main_text import (
    extract_main_text,
    fit_extractor,
    label_pages,
    extract_page_text,
)
from finpanel.llm.page_layouts import generate_labelled_pages
from finpanel.session import create_small_dataframe
from tests.helpers import assert_rows_equal
from tests.llm.corpus import prose

FIRST, SECOND, OTHER = (" ".join(prose(seed, 60).split()) + "." for seed in range(3))
LINKS = "<a href='/'>Home</a> <a href='/news'>News</a> <a href='/about'>About us</a>"

# Synthetic pages with layouts not seen in training, each paired with its expected main text.
PAGES = {
    "semantic": (
        f"""<header><h1>The Daily</h1><nav>{LINKS}</nav></header><div id="cookieBar"><p>{OTHER}</p></div>
        <main><article><h1>Fish &amp; chips</h1><p>{FIRST}<aside><p>{OTHER}</p></aside><h2>More</h2><p>No.
        <div class="ad-slot">{OTHER}</div><ul><li>one<li>two</ul><p>{SECOND}</p><footer>Filed under food</footer></article>
        <section id="comments"><h3>2 comments</h3><article><p>{OTHER}</p></article><form><p>Say something</p></form></section>
        </main><footer>&copy; The Daily</footer>""",
        ["Fish & chips", FIRST, "More", "No.", "one", "two", SECOND],
    ),
    "named divs": (
        f"""<body class="single has-sidebar"><div class="page with-sidebar"><div class="top-menu">{LINKS}</div>
        <div class="post-body"><h2>A title</h2><div>{FIRST}</div><div>{SECOND}</div></div>
        <div class="userComments"><div class="comment-content"><p>{OTHER} {OTHER} {OTHER}</p></div></div>
        <div class="right-sidebar"><p>{OTHER}</p></div><div class="site-footer">Imprint</div></div></body>""",
        ["A title", FIRST, SECOND],
    ),
    "nameless divs": (
        f"<div>{LINKS}</div><div><h1>A title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p></div><div>&copy; 2020 Us</div>",
        ["A title", FIRST, "Yes.", SECOND],
    ),
    "layout table": (
        f"<table><tr><td>{LINKS}<td><h1>A title</h1><p>{FIRST}<p>{SECOND}<tr><td>&copy; 1999 Us</table>",
        ["A title", FIRST, SECOND],
    ),
    "wrapped in a form": (
        f"<form><div class='nav'>{LINKS}</div><div id='content'><h1>A title</h1><p>{FIRST}</p></div></form>",
        ["A title", FIRST],
    ),
    "links in the article": (
        f"<nav>{LINKS}</nav><article><p>{FIRST}</p><p><a href='x'>The full report</a></p><p>{SECOND}</p></article>",
        [FIRST, "The full report", SECOND],
    ),
    "bare paragraphs": (f"<p>{FIRST}</p><p>{SECOND}</p>", [FIRST, SECOND]),
    "bare text": (FIRST, [FIRST]),
    "tiny": ("<html><body><p>Hello &lt;world&gt;</p></body></html>", ["Hello <world>"]),
    "no article": (f"<nav>{LINKS}</nav><footer><p>{OTHER}</p></footer>", []),
}

STORY = f"<h1>A title</h1><p>{FIRST}</p><p>{SECOND}</p>"
STORY_LINES = ["A title", FIRST, SECOND]
# Boilerplate that must be removed even though it has far more prose than the article.
BOILERPLATE = f"""<div class="ad">{OTHER}</div><form><p>{OTHER}</p></form><section id="comments"><h2>Comments</h2>
    <article class="comment"><p>{OTHER * 6}</p></article><article><p>{OTHER * 6}</p></article></section>"""
MISLEADING_TEMPLATES = {
    "a state in the class": f'<article class="post comments-open">{STORY}{{}}</article>',
    "a department in the class": f'<article class="story section-legal">{STORY}</article>{{}}',
    "a form around menu and article": f"<form><nav>{LINKS}</nav><article>{STORY}</article>{{}}</form>",
    "a layout in the class": f'<div class="sidebar-left"><div class="ads-enabled">{STORY}</div>{{}}</div>',
    "no top heading": f'<article class="post share-enabled">{STORY.replace("h1", "h2")}</article>{{}}',
    "a topic in a section's id": f"""<article><h1>A title</h1><p>{FIRST}</p>
        <section id="social-policy"><p>{SECOND}</p></section>{{}}</article>""",
    "a topic in a heading's id": f'<article><h2 id="related-work">A title</h2><p>{FIRST}<p>{SECOND}</article>{{}}',
    "a header with only the headline": f"<article><header><h1>A title</h1></header><p>{FIRST}<p>{SECOND}</article>{{}}",
}
for name, layout in MISLEADING_TEMPLATES.items():
    for ending, clutter in {"": "", ", cluttered": BOILERPLATE}.items():
        PAGES[name + ending] = (
            f"<nav>{LINKS}</nav>{layout.format(clutter)}<footer>&copy; Us</footer>",
            STORY_LINES,
        )


def pages(spark, html_pages):
    rows = [
        (i // 2, None if i % 3 else "https://example.org/", html)
        for i, html in enumerate(html_pages)
    ]
    return create_small_dataframe(
        spark, rows, "page_id long, url string, html string"
    ).selectExpr("*", "1 AS text", "2 AS n_chars")


@pytest.fixture(scope="module")
def model(spark):
    html_pages = [
        f"<nav>{LINKS}</nav><article><p>{prose(seed)}</p><p>{prose(-seed, 9)}</p></article>"
        for seed in range(10, 50)
    ]
    return fit_extractor(label_pages(pages(spark, [*html_pages, None, ""])))


def test_marginals_and_viterbi_match_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=6)
    transitions = rng.normal(size=(2, 2, 2))
    edge_types = [0, 1, 1, 0, 1, 0]
    labellings = np.array(list(product((0, 1), repeat=6)))
    weights = np.exp(
        labellings @ scores
        + transitions[edge_types[1:], labellings[:, :-1], labellings[:, 1:]].sum(axis=1)
    )
    node_marginals, edge_marginals = compute_marginals(
        scores[None], transitions[edge_types][None]
    )
    np.testing.assert_allclose(node_marginals[0], weights @ labellings / weights.sum())
    np.testing.assert_allclose(
        edge_marginals[0, :, 1, 1],
        weights @ (labellings[:, :-1] & labellings[:, 1:]) / weights.sum(),
    )
    crf = ChainModel(dict(zip("abcdef", scores)), transitions.tolist())
    assert crf.decode("abcdef", edge_types) == labellings[weights.argmax()].tolist()


def test_crf_learns_that_siblings_share_labels():
    sequences = [
        LabelledSequence([[feature], ["plain"], ["plain"]], [0, 1, 1], [label] * 3)
        for feature, label in [("yes", 1), ("no", 0)]
    ]
    crf = fit_crf(sequences * 20)
    assert crf.decode([["yes"], ["plain"], ["no"], ["plain"]], [0, 1, 0, 1]) == [
        1,
        1,
        0,
        0,
    ]


def test_blocks_contain_only_visible_text():
    html = """<head><title>Title</title><style>p {}</style></head><script>var t = "</p>";</script><!-- note -->
        <p>One <b>bo</b>ld&nbsp;\n word<br>next<span hidden>no <span>not</span> this</span>&#33;<button>Go</button>
        <div>before<p>inner</p>after &amp;amp; &#x1F600;</div></b></section><div style="display: none">gone</div>tail"""
    assert [block.text for block in extract_blocks(html)] == [
        "One bold word next!",
        "before",
        "inner",
        "after &amp; 😀",
        "tail",
    ]


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_hand_written_layouts(model, name):
    html, expected_lines = PAGES[name]
    assert extract_page_text(html, model) == "\n".join(expected_lines)


def test_accuracy_on_held_out_layouts(model):
    correct = total = 0
    for html, text in generate_labelled_pages(f"<p>{prose(777, 3000)}</p>", 200):
        actual = set(extract_page_text(html, model).split("\n"))
        expected = set(text.split("\n"))
        correct = correct + len(actual & expected)
        total = total + len(actual | expected)
    assert correct / total > 0.96


def test_extracts_edge_case_pages_without_truncation(spark, model):
    # Deliberately malformed or extreme markup.
    cases = [
        (None, ""),
        ("", ""),
        ("<![if x]><![odd]></p></div><script>never closed", ""),
        ("<article><p>😀 &#" + "9" * 5000 + ";", "😀 �"),
        ("<article><p>&#" + "0" * 5000 + "65; &#000;", "A �"),
        ("<article><p>1 < 2 &amp" + "<a " * 200_000, "1 < 2 &"),
        ("<article><p>Cut off<!-- in a comment <p>here", "Cut off"),
        ("<article>" + "<div><b>" * 20_000 + FIRST, FIRST),
        ("<article>" + f"<p>{FIRST}" * 10_000, "\n".join([FIRST] * 10_000)),
    ]
    pages_df = pages(spark, [html for html, _ in cases])
    expected = [
        (*row[:2], text, len(text)) for row, (_, text) in zip(pages_df.collect(), cases)
    ]
    assert_rows_equal(extract_main_text(pages_df, model), expected)


def test_training_includes_very_large_pages(spark):
    script = f"<script>{'x = 1; ' * 40_000}</script>"
    html_pages = [
        f"{script}<nav>{LINKS}</nav><article><p>{prose(seed)}</p></article>"
        for seed in range(9)
    ]
    html_pages.append(f"<nav>{FIRST}</nav><article>" + f"<p>{FIRST}" * 20_000)
    labelled_df = label_pages(pages(spark, html_pages), layouts=0)
    assert labelled_df.count() == 10
    assert extract_page_text(html_pages[0], fit_extractor(labelled_df)) == " ".join(
        prose(0).split()
    )


def test_decode_breaks_ties_by_excluding_block():
    crf = ChainModel({"yes": 1.0}, np.zeros((2, 2, 2)).tolist())
    assert crf.decode([[], ["yes"], [], []], [0, 1, 1, 0]) == [0, 1, 0, 0]


def test_empty_input_returns_no_pages(spark):
    empty_df = pages(spark, [])
    assert (
        extract_main_text(empty_df, fit_extractor(label_pages(empty_df))).collect()
        == []
    )
