"""Candidate segment generation and span-level feature extraction for PII detection."""

import re
from collections.abc import Iterator

import numpy as np
import regex

from meterhouse.llm.pii_patterns import extract_digits, is_ip, passes_luhn

# Maximum entity length, in tokens.
MAX_TOKENS = 8

# Every entity contains a token in which an anchor match ends: a digit, a literal or spelt-out at
# sign, a capital after a title or greeting, or a credential value. Must stay RE2-compatible.
ANCHOR = (
    r"[0-9]+|@|[\[(]at[\])]| dot|AKIA"
    r"|(?:Mrs?|Ms|Dr|Prof|Dear|Name|name is|Patient|[Cc]ontact|[Ss]igned|[Rr]egards)[.,:]?\s\p{Lu}"
    r"|(?:[Pp]assword|passwd|secret|token|key) ?[=:] ?[\"']?[A-Za-z]"
)

_ANCHOR = regex.compile(ANCHOR)
_TOKEN = re.compile(
    r"[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){3,7}\b|\+?\w++(?:[.@%+/-]\w++)*+|\S"
)
_CLASSES = re.compile(r"([0-9]+)|([A-Z]+)|[^\W0-9A-Z_]+")
_PADDING_TOKEN = ("", "", "", "")

Features = tuple[tuple, ...]


def _extract_token_features(token: str) -> tuple[str, str, str, str]:
    """Return a token's lowercase form, shape, coarse shape (no digit counts) and digits."""
    shape = _CLASSES.sub(
        lambda match: str(min(len(match[1]), 20)) if match[1] else "Aa"[not match[2]],
        token,
    )
    coarse_shape = re.sub("[0-9]+", "9", shape)
    if "@" in coarse_shape[1:]:
        shape = coarse_shape = (
            "a@a.a" if "." in coarse_shape.partition("@")[2] else "a@a"
        )
    elif coarse_shape.count(":") > 2:
        shape = coarse_shape = "x:x"
    elif (
        len(token) >= 8 and "9" in coarse_shape and coarse_shape.lower().count("a") > 1
    ):
        shape = f"x{min(len(token) // 8, 8)}"
        coarse_shape = "x"
    return token[:32].lower(), shape[:32], coarse_shape[:32], extract_digits(token)[:40]


def _validation_feature(span: str, digits: str) -> str:
    """Return the applicable checksum or range check and its result, or "" if none applies."""
    if len(span) > 42 or len(digits) < 4:
        return ""
    if re.fullmatch(r"[0-9]+(\.[0-9]+){3}", span):
        return f"ip {is_ip(span)}"
    if 13 <= len(digits) <= 19 and re.fullmatch("[0-9 .-]+", span):
        return f"luhn {passes_luhn(digits)}"
    if re.fullmatch(
        "[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", compact := span.replace(" ", "")
    ):
        number = "".join(str(int(char, 36)) for char in compact[4:] + compact[:4])
        return f"iban {int(number) % 97 == 1}"
    return ""


class CandidateRegion:
    """The tokens within `MAX_TOKENS` of an anchor, so no entity crosses the region's boundaries."""

    def __init__(
        self, text: str, token_offsets: list[tuple[int, int]], anchors: list[int]
    ):
        start = max(anchors[0] - MAX_TOKENS + 1, 0)
        end = min(anchors[-1] + MAX_TOKENS, len(token_offsets))
        self.places = token_offsets[start:end]
        self._text = text
        self._anchors = {anchor - start for anchor in anchors}
        # Include three context tokens before the region and one after it.
        self._tokens = [
            (
                _extract_token_features(text[slice(*token_offsets[i])])
                if 0 <= i < len(token_offsets)
                else _PADDING_TOKEN
            )
            for i in range(start - 3, end + 1)
        ]

    def segments_ending(self, last: int) -> Iterator[tuple[int, Features]]:
        """Yield the length and features of each candidate segment ending at token index `last`.

        A candidate contains an anchor, lies on one line and has no stray punctuation at either end.
        """
        end = self.places[last][1]
        next_token = self._tokens[last + 4]
        if not self._text[end - 1].isalnum():
            return
        last_token = self._tokens[last + 3]
        coarse_shapes = ()
        digits = ""
        contains_anchor = False
        for first in range(last, max(last - MAX_TOKENS, -1), -1):
            first_token = self._tokens[first + 3]
            start = self.places[first][0]
            if (
                first < last
                and "\n"
                in self._text[self.places[first][1] : self.places[first + 1][0]]
            ):
                return
            coarse_shapes = (first_token[2], *coarse_shapes)
            digits = first_token[3] + digits
            contains_anchor = contains_anchor or first in self._anchors
            if not contains_anchor or not (
                self._text[start].isalnum() or self._text[start] in "+("
            ):
                continue
            prev3, prev2, prev1 = self._tokens[first : first + 3]
            cue = next(
                (token[0] for token in (prev1, prev2, prev3) if token[0].isalpha()), ""
            )
            span = self._text[start : min(end, start + 64)]
            features = (
                ("tokens", len(coarse_shapes)),
                ("outline", coarse_shapes),
                ("outline and digits", coarse_shapes, len(digits)),
                ("outline and cue", coarse_shapes, cue),
                ("digits", len(digits)),
                ("characters", len(span) // 4),
                ("check", _validation_feature(span, digits)),
                ("prefix", span[:4]),
                ("first shape", first_token[1]),
                ("last shape", last_token[1]),
                ("last word", last_token[0]),
                ("word before", prev1[0]),
                ("second word before", prev2[0]),
                ("third word before", prev3[0]),
                ("outline before", prev1[2]),
                ("outline after", next_token[2]),
            )
            yield len(coarse_shapes), features


def has_anchor(text: str) -> bool:
    return _ANCHOR.search(text) is not None


def find_candidate_regions(text: str) -> Iterator[CandidateRegion]:
    """Yield the regions containing candidates; no other token can be part of an entity."""
    anchor_ends = [match.end() for match in _ANCHOR.finditer(text)]
    if anchor_ends:
        token_offsets = [match.span() for match in _TOKEN.finditer(text)]
        anchors = np.unique(
            np.searchsorted([start for start, _ in token_offsets], anchor_ends) - 1
        )
        for anchor_group in np.split(
            anchors, np.flatnonzero(np.diff(anchors) >= 2 * MAX_TOKENS) + 1
        ):
            yield CandidateRegion(text, token_offsets, anchor_group.tolist())
