"""Find additional mentions of PII that has already been detected elsewhere in a text.

Detection relies on context cues, such as a title before a name or a keyword before a password. The same values
often appear elsewhere in the text without a cue, and would leak if only the detected mention were redacted.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Shorter values, such as initials, produce too many false positives.
MIN_MENTION_LENGTH = 3

_MENTION_START_PATTERN = re.compile(r"(?<!\w)\S")
_WORD_PATTERN = re.compile(r"\w+")


class Mention(NamedTuple):
    """A text span that fully or partially matches a PII ``value`` of the given ``kind``."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str, detected: Iterable[Mention]) -> Iterator[Mention]:
    """Yield case-sensitive, whole-word matches of each detected value and of each capitalized word in a name.

    The longest match at each position wins. An alias shared by several values resolves to the first. The text is
    scanned once, regardless of the number of values.
    """
    entity_by_alias = {}
    lengths_by_prefix = defaultdict(set)
    for _, _, kind, value in detected:
        name_parts = (
            [word for word in _WORD_PATTERN.findall(value) if word[0].isupper()]
            if kind == "name"
            else []
        )
        for alias in (value, *name_parts):
            if len(alias) >= MIN_MENTION_LENGTH:
                entity_by_alias.setdefault(alias, (kind, value))
                lengths_by_prefix[alias[:MIN_MENTION_LENGTH]].add(len(alias))
    if not entity_by_alias:
        return
    for start in (match.start() for match in _MENTION_START_PATTERN.finditer(text)):
        ends = (
            min(start + length, len(text))
            for length in lengths_by_prefix.get(
                text[start : start + MIN_MENTION_LENGTH], ()
            )
        )
        if end := max(
            (
                end
                for end in ends
                if text[start:end] in entity_by_alias
                and not _WORD_PATTERN.match(text, end)
            ),
            default=0,
        ):
            yield Mention(start, end, *entity_by_alias[text[start:end]])
