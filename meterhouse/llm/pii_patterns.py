"""Regex-based PII detection and validation for emails, IPv4 addresses, cards and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A range of code points from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_email(found: str) -> bool:
    return "@" in found


def is_ip(found: str) -> bool:
    octets = found.split(".")
    return len(octets) == 4 and all(
        (len(digits := octet.lstrip("0")), digits) <= (3, "255") for octet in octets
    )


def _is_card(found: str) -> bool:
    digits = extract_digits(found)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(found: str) -> bool:
    return 8 <= len(extract_digits(found)) <= 15


# The email and IP patterns also consume incomplete prefixes, which their validators then reject.
# Retrying from each character of such a prefix would take quadratic time and find no new matches.
_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?",
        "@",
        _is_email,
    ),
    "ip": (r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?", ".", is_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", "", _is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "+", _is_phone),
}

PATTERN_KINDS = tuple(_RULES)


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost non-overlapping matches, ordered by kind and start."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, required_substring, is_valid) in _RULES.items()
        if required_substring in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
