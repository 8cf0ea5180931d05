"""License notice detection using dictionary compression and word-level alignment.

A block of text that contains a template compresses better with that template as its Zstandard
raw dictionary. Ranking templates by bytes saved is a cheap prefilter, so the expensive word
alignment only runs on the best candidates.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from meterhouse.llm.documents import to_working_rows
from meterhouse.llm.license_templates import build_standard_templates

NOTICES_SCHEMA = """array<struct<license: string, start: bigint, end: bigint, saved_bytes: bigint,
    similarity: double, differences: array<string>>>"""

_NOTICE_TYPE = pa.struct(
    {
        "license": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "saved_bytes": pa.int64(),
        "similarity": pa.float64(),
        "differences": pa.list_(pa.string()),
    }
)

# Tokenize letters and numbers separately so that "GPLv3" normalizes like "GPL version 3".
_WORD = re.compile(r"[^\W\d_]+(?=v\d)|[^\W\d_]+|\d+(?:\.\d+)*")
_SPELLINGS = {"licence": "license", "licenced": "licensed", "v": "version"}
_NEGATIONS = frozenset({"not", "never", "longer"})

# Words that distinguish licenses or change their terms. A notice must match these exactly.
SIGNIFICANT_WORDS = _NEGATIONS | frozenset(
    """under no non only without sell mit isc apache bsd mozilla eclipse unlicense gpl lgpl agpl
    general lesser affero cc sa nd nc attribution sharealike noderivatives noderivs noncommercial
    commercial share alike neither""".split()
)

_COMPRESSION_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY2,
    "min_match": 4,
    "search_log": 4,
}

# Prepended to every block. Zstandard skips entropy coding when there are few literals, so without
# padding a match could increase the compressed size of a very short block.
_COMPRESSION_PADDING = bytes(range(256))


@dataclass(frozen=True)
class LicenseScanConfig:
    """License `templates`, as (name, wording) pairs, and the thresholds for matching them.

    Only text near a match of the `cues` regex is scanned, so each template must match it. A
    template is a candidate if it saves at least `min_gain` of the bytes it saves on its own text,
    and is confirmed if its word edit distance is at most `max_difference` of its length.
    """

    templates: Sequence[tuple[str, str]] = tuple(build_standard_templates())
    cues: str = (
        r"licen[cs]|copyright|reserved|redistribut|unencumbered|commons|gpl|\bcc(?:\b|0)"
    )
    min_gain: float = 0.2
    max_difference: float = 0.25


def _normalize_word(word: str) -> str:
    word = word.lower().removesuffix(".0")
    return _SPELLINGS.get(word, word)


class _Compressor:
    """Measures compressed size, optionally using a sequence of words as the dictionary."""

    def __init__(self, dictionary_words: Sequence[str] = ()):
        content = f" {' '.join(dictionary_words)} ".encode().ljust(16, b"\0")
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        params = zstandard.ZstdCompressionParameters(
            hash_log=12, chain_log=12, **_COMPRESSION_PARAMS
        )
        self._zstd = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )

    def size(self, block: bytes) -> int:
        return len(self._zstd.compress(_COMPRESSION_PADDING + block))


class _Template:
    def __init__(self, name: str, wording: str, baseline: _Compressor):
        self.name = name
        self.words = [_normalize_word(word) for word in _WORD.findall(wording)]
        self.abbreviations = {_normalize_word(word) for word in _WORD.findall(name)}
        self.compressor = _Compressor(self.words)
        encoded = f" {' '.join(self.words)} ".encode()
        self.full_saving = baseline.size(encoded) - self.compressor.size(encoded)
        # Upper bound on the length of a matching notice in words, rounded up to a power of two.
        self.reach = max(16, 2 ** (3 * len(self.words) // 2).bit_length())

    def is_changed_by(self, expected: str, found: str) -> bool:
        """Check if an edit changes the meaning. Adding the license's own abbreviation does not."""
        adds_meaning = found in SIGNIFICANT_WORDS and found not in self.abbreviations
        loses_meaning = expected in SIGNIFICANT_WORDS or expected in self.abbreviations
        return expected[:1].isdigit() or loses_meaning or adds_meaning


def align(
    template: Sequence[str], block: Sequence[str]
) -> tuple[int, int, list[tuple[str, str]]]:
    """Return (start, end, edits) for the span of `block` with the fewest edits from `template`.

    Each edit is an (expected, found) word pair, either of which may be empty.
    """
    block_words = np.array(block, object)
    offsets = np.arange(len(block) + 1)
    costs = np.zeros((len(template) + 1, len(block) + 1), np.int32)
    for row, word in enumerate(template, 1):
        costs[row] = costs[row - 1] + 1
        costs[row, 1:] = np.minimum(
            costs[row, 1:], costs[row - 1, :-1] + (block_words != word)
        )
        costs[row] = np.minimum.accumulate(costs[row] - offsets) + offsets
    row, edits = len(template), []
    column = end = int(costs[row].argmin())
    while row:
        if column and template[row - 1] == block[column - 1]:
            row, column = row - 1, column - 1
        elif column and costs[row, column] == costs[row - 1, column - 1] + 1:
            row, column = row - 1, column - 1
            edits.append((template[row], block[column]))
        elif costs[row, column] == costs[row - 1, column] + 1:
            row -= 1
            edits.append((template[row], ""))
        else:
            column -= 1
            edits.append(("", block[column]))
    return column, end, edits[::-1]


class _Scanner:
    """Per-task license scanner, with templates grouped by maximum notice length (`reach`)."""

    def __init__(self, config: LicenseScanConfig):
        self.scan = config
        self.cue = re.compile(config.cues, re.IGNORECASE)
        self.plain = _Compressor()
        self.by_reach: dict[int, list[_Template]] = {}
        for name, wording in config.templates:
            template = _Template(name, wording, self.plain)
            self.by_reach.setdefault(template.reach, []).append(template)

    def _winners(self, block: list[str], max_words: int) -> list[tuple[int, _Template]]:
        encoded = f" {' '.join(block)} ".encode()
        base_size = self.plain.size(encoded)
        savings = [
            (base_size - t.compressor.size(encoded), t)
            for t in self.by_reach[max_words]
        ]
        candidates = [
            (saved, t)
            for saved, t in savings
            if saved >= self.scan.min_gain * t.full_saving
        ]
        return sorted(candidates, key=lambda candidate: -candidate[0])

    def _confirm(
        self, template: _Template, block: list[str]
    ) -> tuple[int, int, list] | None:
        """Return the closest matching span, skipping any that alter or negate the template."""
        block = list(block)
        while True:
            start, end, edits = align(template.words, block)
            if start == end or len(edits) > self.scan.max_difference * len(
                template.words
            ):
                return None
            changes_meaning = any(template.is_changed_by(*edit) for edit in edits)
            if not changes_meaning and _NEGATIONS.isdisjoint(
                block[max(start - 2, 0) : start]
            ):
                return start, end, edits
            block[start:end] = [""] * (end - start)

    def _best_notice(self, block: list[str], max_words: int) -> dict | None:
        for saved_bytes, template in self._winners(block, max_words):
            if alignment := self._confirm(template, block):
                start, end, edits = alignment
                return {
                    "license": template.name,
                    "start": start,
                    "end": end,
                    "saved_bytes": saved_bytes,
                    "similarity": 1 - len(edits) / len(template.words),
                    "differences": [f"{expected}>{found}" for expected, found in edits],
                }
        return None

    def notices(self, text: str) -> list[dict]:
        """Find all notices in `text`, trying longer templates first and masking each match."""
        matches = list(_WORD.finditer(text))
        words = [_normalize_word(match[0]) for match in matches]
        cue_starts = [cue.start() for cue in self.cue.finditer(text)]
        cue_word_indices = np.searchsorted(
            [match.end() for match in matches], cue_starts, "right"
        )
        results = []
        for max_words in sorted(self.by_reach, reverse=True):
            for block_index in np.unique(cue_word_indices // max_words).tolist():
                scan_start = max(block_index - 1, 0) * max_words
                scan_end = (block_index + 2) * max_words
                while notice := self._best_notice(
                    words[scan_start:scan_end], max_words
                ):
                    start = scan_start + notice["start"]
                    end = scan_start + notice["end"]
                    words[start:end] = [""] * (end - start)
                    char_span = {
                        "start": matches[start].start(),
                        "end": matches[end - 1].end(),
                    }
                    results.append(notice | char_span)
        return sorted(results, key=lambda notice: notice["start"])


def scan_licenses(
    docs: DataFrame, config: LicenseScanConfig = LicenseScanConfig()
) -> DataFrame:
    """Detect the license notices in each document, without a shuffle.

    Returns `doc_id`, `license`, `licenses`, `n_notices` and `notices` for every row. Each notice
    holds its license, its span in code points, the bytes saved and its `differences` from the
    template, formatted as "expected>found". Case, punctuation and line breaks are ignored. A
    different version, a different significant word or a preceding negation rejects the match.
    `license` comes from the notice that saves the most bytes (the first one on a tie), and
    `licenses` lists the distinct licenses sorted by name.

    Null and empty texts have no notices and a null `license`. Long texts are scanned in full,
    duplicate rows are preserved, other columns are ignored and empty input returns no rows.
    """
    for name, wording in config.templates:
        if not re.search(config.cues, wording, re.IGNORECASE):
            raise ValueError(f"no cue would lead to the template of {name}")

    @arrow_udf(NOTICES_SCHEMA)
    def find_notices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(config)
        for texts in batches:
            cue_mask = pc.match_substring_regex(
                texts, config.cues, ignore_case=True
            ).to_pylist()
            notices = [
                scanner.notices(text.as_py()) if has_cue else []
                for text, has_cue in zip(texts, cue_mask)
            ]
            yield pa.array(notices, pa.list_(_NOTICE_TYPE))

    scanned = to_working_rows(docs).select(
        "doc_id", find_notices("text").alias("notices")
    )
    best_position = (
        "array_position(notices.saved_bytes, array_max(notices.saved_bytes))"
    )
    return scanned.selectExpr(
        "doc_id",
        f"get(notices.license, CAST({best_position} AS INT) - 1) AS license",
        "array_sort(array_distinct(notices.license)) AS licenses",
        "CAST(size(notices) AS BIGINT) AS n_notices",
        "notices",
    )
