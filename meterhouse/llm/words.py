"""Executor-side helpers that hash the words and shingles of text batches to flat 64-bit arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text a task processes at a time, which bounds the size of its temporary arrays.
CHUNK_BYTES = 2 * 2**20

# The odd multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_ASCII_PUNCTUATION = b"".join(
    char
    for char in map(int.to_bytes, range(128))
    if not (char.isalnum() or char.isspace())
)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + count)` into one array."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index of each run of equal consecutive rows, and each row's run index."""
    is_run_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1


@dataclass(frozen=True)
class Ragged:
    """A ragged array, stored as flattened `values` and the length of each sequence (`counts`)."""

    values: np.ndarray
    counts: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.counts) - self.counts

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its sequence."""
        return concat_ranges(np.zeros_like(self.counts), self.counts)

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(
            self.values[mask],
            np.bincount(self.owners[mask], minlength=len(self.counts)),
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights`, which must be aligned with `values`, over each sequence."""
        return np.bincount(self.owners, weights, len(self.counts)).astype(np.float64)

    def split(self) -> list[np.ndarray]:
        return [
            self.values[start : start + n] for start, n in zip(self.starts, self.counts)
        ]


def list_array(values: pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices of `texts` of about `chunk_bytes` bytes each, without splitting any text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split `batches` into chunks with about `chunk_bytes` bytes in the `text` column."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in chunk_slices(batch["text"], chunk_bytes)
        )


def map_chunks(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    chunk_bytes: int = CHUNK_BYTES,
) -> pa.Array:
    return pa.concat_arrays(
        [func(texts[row_slice]) for row_slice in chunk_slices(texts, chunk_bytes)]
    )


def to_utf8_bytes(texts: pa.Array) -> Sequence[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase texts and keep only letters, combining marks, digits and ASCII whitespace."""
    lowered = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\pL\pM\pN\x00-\x7F]+", ""
    )
    return [text.translate(None, _ASCII_PUNCTUATION) for text in to_utf8_bytes(lowered)]


def _is_whitespace(codes: np.ndarray) -> np.ndarray:
    return (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))


def _hash_byte_ranges(
    content: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash ranges of `content` in 8-byte blocks. At least 7 bytes must follow each range."""
    blocks = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))

    def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return mix_bits(
            blocks[positions] << np.maximum(64 - 8 * bytes_left, 0).view(np.uint64)
        )

    sums = hash_blocks(starts, lengths) + lengths.view(np.uint64)
    long_ranges = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_ranges] - 1) // 8
    range_ids = np.repeat(long_ranges, extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
    extra_hashes = hash_blocks(
        starts[range_ids] + offsets, lengths[range_ids] - offsets
    )
    np.add.at(sums, range_ids, combine_hashes(extra_hashes, offsets.view(np.uint64)))
    return mix_bits(sums)


def hash_tokens(texts: Sequence[bytes]) -> Ragged:
    """Hash the whitespace-delimited tokens of each text."""
    content = b" ".join([b"", *texts, b" " * 7])
    is_space = _is_whitespace(np.frombuffer(content, np.uint8))
    prev_spaces, last_bytes = (
        np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2).T
    )
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    starts = prev_spaces + 1
    counts = np.diff(np.searchsorted(starts, text_offsets))
    return Ragged(_hash_byte_ranges(content, starts, last_bytes - prev_spaces), counts)


def hash_words(texts: pa.Array) -> Ragged:
    """Hash the words of each text, ignoring case and punctuation."""
    return hash_tokens(_normalize_texts(texts))


def word_spans(texts: pa.Array) -> Ragged:
    """Return the start and end code point offsets of each `hash_words` word in its original text.

    Normalization preserves ASCII whitespace, so each word stays between the same two delimiters.
    """
    code_points = " ".join(["", *texts.to_pylist(), ""]).encode("utf-32-le")
    normalized = b" ".join([b"", *_normalize_texts(texts), b""])
    space_offsets = np.flatnonzero(
        _is_whitespace(np.frombuffer(code_points, np.uint32))
    )
    word_indices = np.flatnonzero(
        np.diff(np.flatnonzero(_is_whitespace(np.frombuffer(normalized, np.uint8)))) > 1
    )
    text_starts = np.cumsum(np.append(1, pc.utf8_length(texts).to_numpy() + 1))
    spans = np.column_stack(
        [space_offsets[word_indices] + 1, space_offsets[word_indices + 1]]
    )
    counts = np.diff(np.searchsorted(spans[:, 0], text_starts))
    return Ragged(spans - np.repeat(text_starts[:-1], counts)[:, None], counts)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection whose output bits depend on every input bit."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine several hash columns into one hash per row. Column order matters."""
    for other in others:
        first = first * _GOLDEN_RATIO_64 + other
    return mix_bits(first)


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash each `width`-word shingle. Shorter texts yield one shingle, or none without words."""
    padded_starts = words.starts + (width - 1) * np.arange(len(words.counts))
    size = len(words.values) + (width - 1) * len(words.counts)
    padded = np.zeros(size + width, np.uint64)
    padded[concat_ranges(padded_starts, words.counts)] = words.values
    hashes = combine_hashes(*(padded[shift : size + shift] for shift in range(width)))
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    return Ragged(hashes[concat_ranges(padded_starts, counts)], counts)


def minhash_multipliers(count: int) -> np.ndarray:
    """Generate odd multipliers, each defining one MinHash permutation of well-mixed hashes."""
    return mix_bits(np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_RATIO_64) | 1


def find_sorted(sorted_values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in `sorted_values`, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == keys, indices, -1)
