"""Passage extraction, MinHash LSH banding, and exact similarity checks within a task.

A passage is either a *paragraph* (a line of at least `min_words` words) or a sliding *window* of
exactly `min_words` words. Paragraphs match on similarity. Windows match on equality, which catches
duplicates that are embedded in a longer paragraph or cross a line break.

Each window has a single band key: the minimum hash of its excerpts (n-grams half its length). As in
winnowing (Schleimer, Wilkerson and Aiken), adjacent windows usually share that key, so they are
grouped into a single *window run*.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterhouse.llm.components import compute_spanning_edges
from meterhouse.llm.words import (
    Ragged,
    combine_hashes,
    find_equal_runs,
    hash_words,
    minhash_multipliers,
    concat_ranges,
    mix_bits,
)

# Maximum number of cells in each dense matrix used to count shared shingles.
_MATRIX_CELLS = 2**22


@dataclass(frozen=True)
class PassageSearchConfig:
    """Matching criteria and search settings for duplicate passages.

    Paragraphs with a Jaccard similarity of exactly `threshold` share a bucket with probability
    `recall`; the probability is higher for more similar pairs. Each task compares blocks of about
    `block_bytes` of text.
    """

    min_words: int = 50
    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.995
    max_hashes: int = 48
    block_bytes: int = 2 * 2**20

    def __post_init__(self):
        if self.excerpt_words < self.shingle_words:
            raise ValueError("min_words must be at least twice shingle_words")

    @property
    def excerpt_words(self) -> int:
        return self.min_words - self.min_words // 2 + 1

    def tune_bands(self) -> tuple[int, int]:
        """Return the most selective (bands, rows per band) meeting `recall` within `max_hashes`."""
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )


def _rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the rolling minimum over `width` values, doubling the span on each pass."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def _compute_band_keys(
    shingles: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    search: PassageSearchConfig,
) -> np.ndarray:
    bands, rows = search.tune_bands()
    bounds = np.column_stack(
        [offsets, offsets + lengths - search.shingle_words + 1]
    ).ravel()
    keys = [
        combine_hashes(
            *(
                np.minimum.reduceat(shingles * multiplier, bounds)[::2]
                for multiplier in band
            )
        )
        for band in minhash_multipliers(bands * rows).reshape(bands, rows)
    ]
    return np.column_stack(keys)


class Passages:
    """The paragraphs and window runs of a batch of texts, ordered by text index (`owners`).

    `starts` holds each passage's word offset within its text, `lengths` its word count and
    `buckets` its band keys.
    """

    def __init__(self, texts: pa.Array, search: PassageSearchConfig):
        lines = pc.split_pattern(texts, "\n")
        words_by_line = hash_words(lines.flatten())
        lines_by_text = Ragged(words_by_line.counts, lines.value_lengths().to_numpy())
        words_by_text = Ragged(
            words_by_line.values,
            lines_by_text.sums(words_by_line.counts).astype(np.int64),
        )
        self._search = search
        self._lines = lines.flatten()
        self._words = words_by_line.values

        padded = np.append(self._words, np.zeros(search.shingle_words, np.uint64))
        size = len(self._words) + 1
        shingles = combine_hashes(
            *(padded[shift : size + shift] for shift in range(search.shingle_words))
        )
        self._shingle_sums = np.cumsum(np.append(np.uint64(0), shingles))

        long_lines = np.flatnonzero(words_by_line.counts >= search.min_words)
        paragraphs = words_by_line.starts[long_lines], words_by_line.counts[long_lines]
        band_keys = _compute_band_keys(shingles, *paragraphs, search)
        *window_runs, min_hashes = self._stretches(words_by_text)
        keys = Ragged(
            np.append(band_keys, min_hashes).view(np.int64),
            np.repeat([band_keys.shape[1], 1], [len(long_lines), len(min_hashes)]),
        )

        offsets, lengths = (
            np.concatenate(pair) for pair in zip(paragraphs, window_runs)
        )
        order = np.argsort(offsets, kind="stable")
        self._firsts = offsets[order]
        self.lengths = lengths[order]
        self._line_numbers = np.append(long_lines, np.full(len(min_hashes), -1))[order]
        self.owners = np.searchsorted(
            np.cumsum(words_by_text.counts), self._firsts, "right"
        )
        self.starts = self._firsts - words_by_text.starts[self.owners]
        counts = keys.counts[order]
        self.buckets = Ragged(
            keys.values[concat_ranges(keys.starts[order], counts)], counts
        )
        keys_per_text = np.bincount(self.owners, counts, len(texts)).astype(np.int64)
        self.buckets_by_text = Ragged(self.buckets.values, keys_per_text)

    def _rolling_hashes(self, num_words: int) -> np.ndarray:
        """Hash the shingles of the `num_words`-word sequence starting at each word."""
        span = num_words - self._search.shingle_words + 1
        return mix_bits(self._shingle_sums[span:] - self._shingle_sums[:-span])

    def _stretches(
        self, words_by_text: Ragged
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window run's word offset, length and band key. A run's windows all overlap."""
        min_words = self._search.min_words
        num_excerpts = self._search.min_words // 2
        windows = concat_ranges(
            words_by_text.starts, np.maximum(words_by_text.counts - min_words + 1, 0)
        )
        min_hashes = _rolling_min(
            self._rolling_hashes(self._search.excerpt_words), num_excerpts
        )[windows]
        run_starts, _ = find_equal_runs(min_hashes, windows - np.arange(len(windows)))
        # A run only grows long enough to need splitting when the text repeats a short phrase.
        num_splits = -(-np.diff(run_starts, append=len(windows)) // num_excerpts)
        run_starts = np.repeat(run_starts, num_splits) + num_excerpts * concat_ranges(
            np.zeros_like(num_splits), num_splits
        )
        return (
            windows[run_starts],
            np.diff(run_starts, append=len(windows)) + min_words - 1,
            min_hashes[run_starts],
        )

    def digests(self, selection: np.ndarray) -> list[bytes]:
        """Hash each selected passage's words together with its type (paragraph or window run)."""
        locations = np.column_stack(
            [self._firsts, self.lengths, self._line_numbers >= 0]
        )[selection]
        return [
            xxhash.xxh3_128_digest(
                self._words[offset : offset + length], seed=is_paragraph
            )
            for offset, length, is_paragraph in locations.tolist()
        ]

    def paragraph_texts(self, selection: np.ndarray) -> pa.Array:
        """Return the text of each selected paragraph, or null for a window run."""
        line_numbers = self._line_numbers[selection]
        return self._lines.take(pa.array(line_numbers, mask=line_numbers < 0))

    def window_hashes(self, selection: np.ndarray) -> Ragged:
        """Return the window hashes of each selected window run; paragraphs have none."""
        min_words = self._search.min_words
        counts = (self.lengths[selection] - min_words + 1) * (
            self._line_numbers[selection] < 0
        )
        return Ragged(
            self._rolling_hashes(min_words)[
                concat_ranges(self._firsts[selection], counts)
            ],
            counts,
        )


def find_similarity_edges(
    shingle_arrays: Sequence[np.ndarray], threshold: float
) -> list[tuple[int, int]]:
    """Return spanning edges for a block's passages with exact Jaccard similarity >= `threshold`.

    Usually every passage is a near duplicate of the first, so the all-pairs comparison is skipped.
    """
    first, *others = (set(shingles.tolist()) for shingles in shingle_arrays)
    star_edges = [
        (0, index)
        for index, other in enumerate(others, 1)
        if (overlap := len(first & other)) / (len(first) + len(other) - overlap)
        >= threshold
    ]
    if len(others) in (1, len(star_edges)):
        return star_edges
    return list(
        zip(
            *compute_spanning_edges(
                *_find_similar_pairs(list(map(np.unique, shingle_arrays)), threshold)
            )
        )
    )


def _find_similar_pairs(
    shingle_sets: Sequence[np.ndarray], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, codes, frequencies = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies[codes] > 1
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[is_shared]
    columns = (np.cumsum(frequencies > 1) - 1)[codes[is_shared]]
    num_shared = int((frequencies > 1).sum())
    overlap = np.zeros((len(shingle_sets), len(shingle_sets)))
    width = max(min(num_shared, math.ceil(_MATRIX_CELLS / len(shingle_sets))), 1)
    for start in range(0, num_shared, width):
        in_chunk = (columns >= start) & (columns < start + width)
        matrix = np.zeros((len(shingle_sets), width), np.float32)
        matrix[rows[in_chunk], columns[in_chunk] - start] = 1
        overlap += matrix @ matrix.T
    left, right = np.nonzero(overlap / (sizes[:, None] + sizes - overlap) >= threshold)
    return left[left < right], right[left < right]
