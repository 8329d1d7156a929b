"""Regular expressions for fixed-format personal data, with validators that reject false positives.

Every search runs in linear time, even on very long runs of letters or digits.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Iterator

from finpanel.llm.tagger import Span

BASE_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBER_PATTERNS = {
    # A match that fails at the first digit of a run also fails at the later digits, so the lookbehind skips them.
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
# Emails need "@" or "at" and then "." or "dot", names have at most six words, and the other kinds need a digit.
_REQUIRED_PATTERNS = {
    "email": r"(?i)\A(?>.*?(@|\bat\b)).*(\.|\bdot\b)",
    "address": r"\d",
    "birth_date": r"\d",
    "id_number": r"\d",
    "name": r"\A([^\W\d_]\S*+\s*+){1,6}\Z",
}


def find_base_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each base kind. Invalid matches are dropped, not truncated."""
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        cursor = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            cursor = domain.end()
    for kind, pattern in _NUMBER_PATTERNS.items():
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_plausible(kind, match[0])
        )


def is_plausible(kind: str, value: str) -> bool:
    """Return whether ``value`` passes validation for its kind. Kinds without a validation rule always pass."""
    digits = re.sub("[^0-9]+", "", value)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    if kind == "phone":
        return (10 if value.startswith("+") else 7) <= len(digits) <= 15
    if kind == "ip":
        return _is_ip_address(value)
    return bool(re.search(_REQUIRED_PATTERNS.get(kind, ""), value))


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the last digit is a valid check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(
            value
            if ":" in value
            else ".".join(octet.lstrip("0") or "0" for octet in value.split("."))
        )
    except ValueError:
        return False
    return True
