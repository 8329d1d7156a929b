"""Generate labelled pages for main-text extraction without manual annotation.

Pages with ``article`` markup provide their own labels. A model trained only on those would overfit to
that markup, so each page's words are also rendered into random layouts, ranging from semantic HTML to
unnamed ``div`` elements, whose main text is known by construction. Some layouts use misleading
names, such as an article with class ``comments-open`` or a section with ID ``social-policy``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import escape
from random import Random

from finpanel.llm.html_blocks import (
    BOILERPLATE_REGIONS,
    REGION_KEYWORDS,
    extract_blocks,
)

_SEMANTIC_TAGS = {
    "menu": "nav",
    "sidebar": "aside",
    "header": "header",
    "footer": "footer",
    "content": "article",
}
_PASSAGE_WEIGHTS = {
    "prose": 14,
    "heading": 2,
    "list": 1,
    "table": 1,
    "quote": 1,
    "section": 1,
    "insert": 3,
}
_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor".split()
_MAX_FILLER_WORD_LENGTH = 60


def generate_labelled_pages(
    html: str | None, num_layouts: int
) -> Iterator[tuple[str, str]]:
    """Yield (HTML, main text) pairs: the original page if it has an article, then ``num_layouts`` synthetic pages."""
    blocks = extract_blocks(html)
    article_blocks = [
        block
        for block in blocks
        if "tag:article" in block.features and "furniture" not in block.features
    ]
    if article_blocks:
        without_bylines = (
            block
            for block in article_blocks
            if "part:lead" not in block.features or "own:h1" in block.features
        )
        yield html, "\n".join(block.text for block in without_bylines)
    words = [
        word[:_MAX_FILLER_WORD_LENGTH]
        for block in blocks
        for word in block.text.split()
    ] or _FILLER_WORDS
    rng = Random(html or "")
    for _ in range(num_layouts):
        yield _SyntheticLayout(words, rng).page()


class _SyntheticLayout:
    """Builder for one random page. Article and boilerplate share a vocabulary, so they differ only in structure."""

    def __init__(self, words: list[str], rng: Random):
        self._words = words
        self._random = rng
        self._main_text = []
        self._semantic, self._named = rng.choice(
            [(0.9, 0.5), (0.5, 0.9), (0, 0.95), (0, 0.5), (0, 0)]
        )

    def page(self) -> tuple[str, str]:
        """Render the page and return its HTML and main text."""
        if self._chance(0.03):
            return self._kept("p", self._sentence(1, 12)), self._main_text[0]
        headline = self._phrase(2, 12)
        middle = [
            self._article(headline),
            *self._some(self._comments, self._advert, self._form),
        ]
        if self._chance(0.5):
            middle = [
                self._wrap("main" if self._chance(self._semantic) else "div", *middle)
            ]
        if self._chance(0.08):
            middle = [
                self._wrap(
                    self._random.choice(
                        ["form", f"div class='{self._misleading_name()}'"]
                    ),
                    *middle,
                )
            ]
        top = self._some(
            self._notice, self._header, self._menu, self._advert, self._sidebar
        )
        bottom = self._some(
            self._sidebar, self._advert, self._menu, self._footer, self._notice
        )
        regions = [*top, *middle, *bottom]
        if not self._semantic and self._chance(0.25):
            # Simulate the table-based layouts of older sites.
            cells = (
                self._wrap("td", re.sub(r"\A<div>(.*)</div>\Z", r"\1", region))
                for region in regions
            )
            regions = [self._wrap("table", *(self._wrap("tr", cell) for cell in cells))]
        body = self._wrap(self._random.choice(["body", "div"]), *regions)
        title = escape(headline if self._chance(0.7) else self._phrase(1, 4))
        return f"<html><head><title>{title}</title></head>{body}</html>", "\n".join(
            self._main_text
        )

    def _article(self, headline: str) -> str:
        lead = (
            self._kept(self._random.choice(["h1", "h1", "h1", "h2"]), headline)
            if self._chance(0.85)
            else ""
        )
        with_header = self._chance(0.4 * self._semantic)
        paragraph_tag = "p" if self._chance(0.85) else "div"
        body = "".join(
            self._passage(paragraph_tag)
            for _ in range(self._random.choice([1, 2, 4, 6, 9, 14]))
        )
        if self._chance(0.3):
            body = self._wrap(self._random.choice(["div", "section"]), body)
        if self._chance(0.25):
            body += self._random.choice([self._comments, self._footer, self._sidebar])(
                plain=False
            )
        if with_header:
            lead = self._wrap(
                "header",
                lead,
                self._wrap("p", escape(self._phrase(2, 6))) * self._chance(0.5),
            )
        if self._chance(0.1):
            return self._wrap(
                f"article class='post {self._misleading_name()}'", lead, body
            )
        return (
            self._wrap("article", lead, body)
            if with_header
            else self._part("content", lead, body)
        )

    def _passage(self, paragraph_tag: str) -> str:
        (kind,) = self._random.choices(
            list(_PASSAGE_WEIGHTS), _PASSAGE_WEIGHTS.values()
        )
        if kind == "heading":
            return self._kept(
                self._random.choice(["h2", "h3", "h4", "h5", "h6"]), self._phrase(1, 8)
            )
        if kind == "list":
            outer, inner = self._random.choice(
                [("ul", "li"), ("ol", "li"), ("dl", "dt"), ("dl", "dd")]
            )
            return self._wrap(
                outer,
                *(self._kept(inner, self._phrase(1, 20)) for _ in self._times(2, 5)),
            )
        if kind == "table":
            rows = (
                self._wrap(
                    "tr", *(self._kept(cell_tag, self._phrase(1, 5)) for _ in range(2))
                )
                for cell_tag in ("th", "td")
            )
            return self._wrap("table", *rows)
        if kind == "quote":
            outer, inner = self._random.choice(
                [
                    ("blockquote", "p"),
                    ("div", "blockquote"),
                    ("div", "pre"),
                    ("figure", "figcaption"),
                ]
            )
            return self._wrap(outer, self._kept(inner, self._sentence(4, 40)))
        if kind == "section":
            name = self._misleading_name()
            tags_with_id = [
                (f"section id='{name}'", "h2"),
                ("section", f"h2 id='{name}'"),
                (f"div id='{name}'", "h2"),
            ]
            outer, inner = self._random.choice(
                [*tags_with_id, *[("section", "h2")] * 3]
            )
            heading = self._kept(
                inner, name.replace("-", " ") if "id=" in outer else self._phrase(1, 8)
            )
            return self._wrap(
                outer, heading, self._kept(paragraph_tag, self._sentence(10, 90))
            )
        prose = self._kept(
            paragraph_tag,
            self._sentence(1, 8) if self._chance(0.15) else self._sentence(10, 120),
        )
        if kind == "insert":
            builders = [
                self._advert,
                self._advert,
                self._sidebar,
                self._form,
                self._notice,
                self._menu,
                self._extras,
            ]
            return prose + self._random.choice(builders)(plain=False)
        return prose

    def _kept(self, tag: str, text: str) -> str:
        """Record ``text`` as main text and render it as a block, occasionally with a link."""
        self._main_text.append(text)
        words = escape(text).split(" ")
        num_link_words = self._random.randint(1, 5) if self._chance(0.15) else 0
        return self._wrap(
            tag,
            f"<a href='#'>{' '.join(words[:num_link_words])}</a> ",
            " ".join(words[num_link_words:]),
        )

    def _menu(self, plain: bool = True) -> str:
        return self._part("menu", self._links(2), plain=plain)

    def _extras(self, plain: bool = True) -> str:
        return self._part(
            "extras",
            self._links(1) if self._chance(0.5) else self._line(2, 8),
            plain=plain,
        )

    def _header(self) -> str:
        site_name = self._wrap(
            self._random.choice(["div", "h1", "p"]), escape(self._phrase(1, 3))
        )
        return self._part(
            "header", site_name, *self._some(self._menu, lambda: self._line(3, 14))
        )

    def _sidebar(self, plain: bool = True) -> str:
        heading = self._wrap(
            self._random.choice(["h2", "h3", "h4"]), escape(self._phrase(1, 3))
        )
        has_prose = self._chance(0.5)
        content = (
            [self._line(8, 80) for _ in self._times(1, 3)]
            if has_prose
            else [self._links(9)]
        )
        return self._part(
            "sidebar",
            heading * self._chance(0.7),
            *content,
            plain=plain and not has_prose,
        )

    def _advert(self, plain: bool = True) -> str:
        return self._part(
            "advert",
            self._line(3, 40) if self._chance(0.6) else self._link(14),
            plain=plain,
        )

    def _notice(self, plain: bool = True) -> str:
        return self._part(
            "notice", self._line(6, 50), self._link(2) * self._chance(0.4), plain=plain
        )

    def _form(self, plain: bool = True) -> str:
        form = self._wrap(
            "form",
            self._line(1, 25),
            f"<label>{escape(self._phrase(1, 2))}</label><input name='q'>",
        )
        return self._part("form", form, plain=plain) if self._chance(0.4) else form

    def _footer(self, plain: bool = True) -> str:
        legal_notice = self._wrap(
            self._random.choice(["p", "span"]),
            "&copy; " * self._chance(0.7),
            escape(self._sentence(2, 40)),
        )
        return self._part(
            "footer", self._links(2) * self._chance(0.5), legal_notice, plain=plain
        )

    def _comments(self, plain: bool = True) -> str:
        wrappers = [
            ("div", "div"),
            ("li", "div"),
            ("article", "div"),
            ("div", "div class='content'"),
            ("span", "span"),
        ]
        outer, inner = self._random.choice(wrappers)
        has_author = self._chance(0.7)
        comments = [
            self._wrap(
                outer,
                self._line(1, 3) * has_author,
                self._wrap(inner, self._wrap("p", escape(self._sentence(3, 90)))),
            )
            for _ in self._times(1, 6)
        ]
        heading = self._wrap("h3", escape(self._phrase(1, 2))) * self._chance(0.6)
        return self._part(
            "comments",
            heading,
            *comments,
            plain=plain and has_author and outer == inner == "div",
        )

    def _part(self, region: str, *content: str, plain: bool = True) -> str:
        """Render a page region. If ``plain`` is false, a semantic tag or class name always identifies it."""
        use_semantic_tag = region in _SEMANTIC_TAGS and self._chance(self._semantic)
        tag = (
            _SEMANTIC_TAGS[region]
            if use_semantic_tag
            else self._random.choice(["div", "div", "div", "section"])
        )
        if self._chance(self._named) or not (plain or use_semantic_tag):
            tag += f" class='{self._random.choice(REGION_KEYWORDS[region].split())}'"
        return self._wrap(tag, *content)

    def _misleading_name(self) -> str:
        keyword = self._random.choice(
            REGION_KEYWORDS[self._random.choice(sorted(BOILERPLATE_REGIONS))].split()
        )
        return "-".join(
            self._random.sample([keyword, self._random.choice(_FILLER_WORDS)], 2)
        )

    def _links(self, max_words: int) -> str:
        links = [self._link(max_words) for _ in self._times(2, 7)]
        return (
            self._wrap("ul", *(self._wrap("li", link) for link in links))
            if self._chance(0.7)
            else " | ".join(links)
        )

    def _link(self, max_words: int) -> str:
        return f"<a href='#'>{escape(self._phrase(1, max_words))}</a>"

    def _line(self, min_words: int, max_words: int) -> str:
        return self._wrap(
            self._random.choice(["p", "div", "span"]),
            escape(self._sentence(min_words, max_words)),
        )

    def _sentence(self, min_words: int, max_words: int) -> str:
        return self._phrase(min_words, max_words) + "." * self._chance(0.8)

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(
                self._words, k=self._random.randint(min_words, max_words)
            )
        )

    def _some(self, *builders) -> list[str]:
        return [build() for build in builders if self._chance(0.5)]

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    @staticmethod
    def _wrap(opening_tag: str, *content: str) -> str:
        return f"<{opening_tag}>{''.join(content)}</{opening_tag.split()[0]}>"
