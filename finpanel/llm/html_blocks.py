"""Parse HTML into leaf blocks (text runs between block-level tags) and extract features for each block."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label link mark meta nobr
    picture q rp rt ruby s samp small source span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that contain code, UI controls or media fallback content rather than prose.
SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noframes noscript object script select style svg template textarea
    title video""".split()
)
# Open elements that each start tag implicitly closes, in addition to an open <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
KNOWN_TAGS = HEADING_TAGS | set(
    """address article aside blockquote body caption dd details div dl dt fieldset figcaption figure footer form
    header li main nav ol p pre section summary table td th tr ul""".split()
)
# Keywords in tag names, classes, ids and ARIA roles that identify a page region. Earlier regions take precedence.
REGION_KEYWORDS = {
    "comments": "comment comments commentlist discussion disqus replies reply respond responses",
    "advert": "ad ads adsbygoogle adslot advert adverts advertisement advertising promo promoted sponsor sponsored",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "form": "form login newsletter search signup subscribe",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip toolbar",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget widgets",
    "extras": "byline meta share sharing social tags",
    "footer": "colophon contentinfo copyright foot footer legal",
    "header": "banner header masthead topbar",
    "content": "article content entry main post prose story",
}
BOILERPLATE_REGIONS = frozenset(REGION_KEYWORDS) - {"content"}
# Words that only describe layout. A region keyword combined with any other word ("social-policy") may name a topic.
LAYOUT_KEYWORDS = frozenset(
    """area articles bar block bottom box buttons container inner left links list outer page panel posts reader right
    section site slot stories top user wrap wrapper""".split()
)

_KEYWORD_TO_REGION = {
    word: (rank, region)
    for rank, (region, words) in enumerate(REGION_KEYWORDS.items())
    for word in words.split()
}
_split_identifier = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*").findall
# Classes such as "has-sidebar" or "tag-ads" describe the page rather than the element they are set on.
_QUALIFIER_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S+")
_search_hidden_style = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
).search
_ZERO_PADDED_CHARREF = re.compile(r"&#0+(?=[0-9])")
_OVERSIZED_CHARREF = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A block's text, its feature names, and whether it shares a container with the previous block."""

    text: str
    features: list[str]
    follows_sibling: bool


class _RegionHint(NamedTuple):
    """The page region (``part``) suggested by an element's markup, and the ``source`` of that hint.

    ``topic`` holds the identifier's words if it could name a topic instead of a region. ``declares_content`` is
    true if the markup also marks the element as content.
    """

    part: str | None = None
    source: str = "tag"
    topic: frozenset[str] = frozenset()
    declares_content: bool = False

    @property
    def is_weak(self) -> bool:
        """Whether the hint is non-boilerplate, a possible topic, or a form tag (some sites wrap whole pages in one)."""
        return (
            self.part not in BOILERPLATE_REGIONS
            or bool(self.topic)
            or (self.part, self.source) == ("form", "tag")
        )


@dataclass(eq=False)
class _Element:
    tag: str
    claim: _RegionHint
    parent: _Element | None
    silent: bool = False
    blocks: int = 0
    prose: int = 0
    part: str | None = None
    doubt: str | None = None
    zone: _Element | None = None
    in_content: bool = False
    marks: frozenset[str] = frozenset()
    nearest_part: str = "none"
    in_furniture: bool = False
    in_densest: bool = False


class _TextRun(NamedTuple):
    text: str
    element: _Element
    linked_chars: int


class _BlockParser(HTMLParser):
    """Single-pass parser that builds the tree of block-level elements, tolerating unclosed and unmatched tags."""

    def __init__(self):
        super().__init__()
        self.elements = [_Element("body", _RegionHint(), None)]
        self.runs: list[_TextRun] = []
        self.title = ""
        self._top = self.elements[0]
        self._open = Counter()
        self._pieces = []
        self._linked_chars = 0
        self._in_link = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        attributes = dict(attrs)
        is_hidden = "hidden" in attributes or bool(
            _search_hidden_style(attributes.get("style") or "")
        )
        skip_text = self._top.silent or tag in SKIPPED_TAGS or is_hidden
        if tag in INLINE_TAGS and not skip_text:
            self._in_link |= tag == "a"
            self._pieces.append(" " if tag == "br" else "")
            return
        if tag not in INLINE_TAGS and tag not in SKIPPED_TAGS:
            if not self._top.silent:
                self.end_run()
            while self._top.tag == "p" or self._top.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._pop()
        if tag not in VOID_TAGS:
            self._top = _Element(
                tag, _infer_region_hint(tag, attributes), self._top, skip_text
            )
            self._open[tag] += 1
            self.elements.append(self._top)

    def handle_endtag(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if not self._open[tag]:
            if tag == "p" and not self._top.silent:
                self.end_run()
            return
        while self._pop() != tag:
            pass

    def handle_data(self, data: str) -> None:
        if not self._top.silent:
            self._pieces.append(data)
            self._linked_chars += self._in_link * len(data.strip())
        elif self._top.tag == "title" and not self.title:
            self.title = " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...]>`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_run(self) -> None:
        """Flush the buffered text as a text run."""
        if text := " ".join("".join(self._pieces).split()):
            self.runs.append(
                _TextRun(text, self._top, min(self._linked_chars, len(text)))
            )
        self._pieces, self._linked_chars = [], 0

    def _pop(self) -> str:
        if not self._top.silent:
            self.end_run()
        closed, self._top = self._top, self._top.parent
        self._open[closed.tag] -= 1
        self._in_link &= closed.tag != "li"
        return closed.tag


def extract_blocks(html: str | None) -> list[Block]:
    """Return a page's blocks in document order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Deliberately skip close(), so that an unterminated tag or comment is dropped, as in a browser, instead of
    # being rescanned from each of its characters. The trailing space makes the parser emit any pending text.
    parser.feed(
        _OVERSIZED_CHARREF.sub(
            "\ufffd",
            _ZERO_PADDED_CHARREF.sub("&#", (html or "").removeprefix("\ufeff")),
        )
        + " "
    )
    parser.end_run()
    containers = _annotate_tree(parser.elements, parser.runs)
    has_article = any(
        "tag:article" in run.element.marks and not run.element.in_furniture
        for run in parser.runs
    )
    num_candidates = sum(not run.element.in_furniture for run in parser.runs)

    blocks, after_headline = [], False
    for index, (text, element, linked_chars) in enumerate(parser.runs):
        after_headline |= element.tag == "h1" and not element.in_furniture
        flags = {
            "furniture": element.in_furniture,
            "densest": element.in_densest,
            "outside-article": has_article and "tag:article" not in element.marks,
            "after-headline": after_headline,
            "like-title": element.tag in HEADING_TAGS and parser.title.startswith(text),
            "lead-heading": element.tag in HEADING_TAGS
            and element.nearest_part == "lead",
            "alone": num_candidates == 1
            and not element.in_furniture
            and not linked_chars,
            "sentence": text[-1] in ".!?…。",
            "copyright": "©" in text,
        }
        features = [
            "bias",
            f"own:{element.tag if element.tag in KNOWN_TAGS else 'div'}",
            f"nearest:{element.nearest_part}",
            f"length:{min(max(len(text).bit_length(), 4), 9)}",
            f"links:{-(-3 * linked_chars // len(text))}",
            *element.marks,
            *(name for name, is_set in flags.items() if is_set),
        ]
        blocks.append(
            Block(
                text, features, index > 0 and containers[index] is containers[index - 1]
            )
        )
    return blocks


def _infer_region_hint(tag: str, attributes: dict) -> _RegionHint:
    """Infer a region from the tag, role, classes and id. Unambiguous boilerplate hints rank first and content last."""
    if not attributes and "-" not in tag:
        region = _KEYWORD_TO_REGION.get(tag, (0, None))[1]
        return _RegionHint(region, declares_content=region == "content")
    candidates = []
    for source, names in {
        "tag": tag,
        **{key: attributes.get(key) or "" for key in ("role", "class", "id")},
    }.items():
        for name in _QUALIFIER_PATTERN.sub("", names).split():
            words = frozenset(map(str.lower, _split_identifier(name)))
            if matches := [
                _KEYWORD_TO_REGION[word] for word in words if word in _KEYWORD_TO_REGION
            ]:
                (rank, region), is_topic = min(matches), len(
                    words - LAYOUT_KEYWORDS
                ) > len(matches)
                hint = _RegionHint(region, source, words if is_topic else frozenset())
                candidates.append((region == "content", is_topic, rank, hint))
    if not candidates:
        return _RegionHint()
    return min(candidates)[-1]._replace(
        declares_content=any(is_content for is_content, *_ in candidates)
    )


def _resolve_region_hints(elements: list[_Element], runs: list[_TextRun]) -> None:
    """Set each element's region (``part``). If context overrides a boilerplate hint, record the reason in ``doubt``.

    The reason is ``anchor`` if the element is named after its topic, or ``wrapper`` if it contains the article.
    Wrappers are found by scoring each ``zone`` on its headline, declared content and prose length. A zone is the
    subtree of a boilerplate element, excluding any nested boilerplate subtrees.
    """
    root, headings = elements[0], {}
    for run in reversed(runs):
        if run.element.tag in HEADING_TAGS:
            headings[run.element] = headings[run.element.parent] = run.text
    root.zone, content_zones = root, set()
    for element in elements[1:]:
        (region, source, topic, declares_content), parent = (
            element.claim,
            element.parent,
        )
        if region in BOILERPLATE_REGIONS and topic:
            is_passage = (
                element.tag in HEADING_TAGS
                or element.tag in ("section", "p")
                and parent.in_content
            )
            if (
                source == "id"
                and is_passage
                or topic <= set(_split_identifier(headings.get(element, "").lower()))
            ):
                region, element.doubt = None, "anchor"
        if region == "header" and parent.in_content:
            region = "lead"
        element.part, element.in_content = region, parent.in_content or declares_content
        element.zone = element if region in BOILERPLATE_REGIONS else parent.zone
        if declares_content:
            content_zones.add(element.zone)

    prose_chars = Counter()
    headline_zones = {run.element.zone for run in runs if run.element.tag == "h1"}
    for text, element, linked_chars in runs:
        prose_chars[element.zone] += (
            0 if element.tag in HEADING_TAGS else len(text) - linked_chars
        )
    root_has_article = root in headline_zones and root in content_zones

    def score_zone(zone: _Element) -> float:
        has_headline = zone in headline_zones
        has_content = zone in content_zones
        if zone is root:
            weight = 1
        elif zone.claim.is_weak and has_headline:
            weight = 0.5
        elif (
            zone.claim.is_weak
            and zone.parent.zone.claim.is_weak
            and not root_has_article
        ):
            weight = 0.5 if has_content else 0.2
        else:
            from_class_or_id = zone.claim.source in ("class", "id")
            weight = 0.1 * (
                has_headline
                and from_class_or_id
                or zone.claim.declares_content
                and zone.part != "comments"
            )
        return weight * prose_chars[zone] * 4 ** (has_headline + has_content)

    zone = max([root, *prose_chars], key=score_zone)
    while zone is not root:
        zone.part, zone.doubt = (
            "content" if zone.claim.declares_content else None
        ), "wrapper"
        zone = zone.parent.zone


def _annotate_tree(elements: list[_Element], runs: list[_TextRun]) -> list[_Element]:
    """Propagate features down the tree, flag the subtree with the most prose, and return each run's container."""
    root = elements[0]
    for run in runs:
        run.element.blocks += 1
    for element in reversed(elements[1:]):
        element.parent.blocks += element.blocks
    headline_ancestors = set()
    for element in (run.element for run in runs if run.element.tag == "h1"):
        while element and element not in headline_ancestors:
            headline_ancestors.add(element)
            element = element.parent

    _resolve_region_hints(elements, runs)
    for element in elements[1:]:
        parent, region = element.parent, element.part
        features = [f"tag:{element.tag}"] * (element.tag in KNOWN_TAGS) + [
            f"part:{region}"
        ] * bool(region)
        if region in BOILERPLATE_REGIONS and not element.claim.topic:
            features.append("plain-furniture")
        if element.doubt:
            features += [element.doubt, f"{element.doubt}:{element.claim.part}"]
        element.marks, element.nearest_part = (
            parent.marks.union(features),
            region or parent.nearest_part,
        )
        element.in_furniture = parent.in_furniture or region in BOILERPLATE_REGIONS

    containers = [
        (
            run.element.parent
            if run.element.blocks == 1 and run.element.parent
            else run.element
        )
        for run in runs
    ]
    for run, container in zip(runs, containers):
        container.prose += (
            0 if run.element.in_furniture else len(run.text) - run.linked_chars
        )
    densest = max(
        elements,
        key=lambda element: element.prose * (3 if element in headline_ancestors else 1),
    )
    for element in elements:
        element.in_densest = (
            element is densest or element is not root and element.parent.in_densest
        )
    return containers
