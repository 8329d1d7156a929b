"""Test the search for additional mentions against a brute-force search for each value."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from finpanel.llm.mentions import Mention, find_mentions

PHRASES = st.lists(
    st.sampled_from(["Ana", "Anab", "é", "van", "Li", " ", " ", "-", "😀"]), max_size=12
).map("".join)


@settings(max_examples=500, database=None, deadline=None)
@given(st.lists(PHRASES.map(str.strip), max_size=4), PHRASES)
def test_mentions_match_brute_force_search(values, separator):
    text, longest_by_start = separator.join([*values, separator]), {}
    for value in sorted((value for value in values if len(value) >= 3), key=len):
        longest_by_start |= {
            match.start(): value
            for match in re.finditer(rf"(?<!\w)(?={re.escape(value)}(?!\w))", text)
        }
    expected = [
        (start, start + len(value), "secret", value)
        for start, value in sorted(longest_by_start.items())
    ]
    assert (
        list(find_mentions(text, [Mention(0, 0, "secret", value) for value in values]))
        == expected
    )


def test_shared_surname_resolves_to_first_listed_name_and_particles_are_ignored():
    # Fictional names.
    names = [Mention(0, 0, "name", name) for name in ("Li van Orrim", "Tessaly Orrim")]
    mentions = find_mentions("Li, van, orrim, Orrim, Tessaly Orrim", names)
    assert [(start, value) for start, _, _, value in mentions][:2] == [
        (16, "Li van Orrim"),
        (23, "Tessaly Orrim"),
    ]
