"""One shard of an n-gram model: an Elias-Fano trie of quantised, smoothed probabilities.

The layout follows Pibiri and Venturini, "Handling Massive N-Gram Datasets Efficiently". N-grams
are stored in reverse, predicted word first, so a traversal from the root ends at the longest
match. In an n-gram array, row i holds the hashes of the words i positions before the predicted one.

With counts c, N training tokens and the prior strength A(v), the probability of w after u v is

    max(c(w), 1) / (N + 1)  +  c(v w) / A(v)  +  c(u v w) / (A(v) * decay)  +  ...
    -------------------------------------------------------------------------------
              1             +  c(v) / A(v)    +  c(u v) / (A(v) * decay)    +  ...

This interpolates all orders and sums to one over the vocabulary plus one unknown word. Each node
stores its n-gram's numerator in `shares`, and in `backoffs` the denominator that applies when it
is the next token's context. Both depend only on counts that are local to the shard or replicated
to all shards, so scoring a text takes one traversal per token.
"""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterhouse.llm.elias_fano import EliasFano, PackedInts
from meterhouse.llm.words import combine_hashes, find_equal_runs, find_sorted
from meterhouse.storage import get_task_file_system

# Sentinel for both the end-of-text token and the padding before the first word.
BOUNDARY = np.uint64(0)

# Quantisation step for log10 values. Keeps the error in a probability under 1%.
QUANTUM = 1 / 128


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for the n-gram model.

    The prior strength is `base`, plus `growth * count ** 0.75` after a common word. The second
    term approximates the number of distinct successors, as in Witten-Bell smoothing.
    """

    base: float = 200.0
    growth: float = 4.0
    decay: float = 0.2

    def strength(self, common_counts: np.ndarray) -> np.ndarray:
        return self.base + self.growth * common_counts**0.75


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    keys = ngrams[0]
    for words in ngrams[1:]:
        keys = _extend_keys(keys, words)
    return keys


def _extend_keys(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    return combine_hashes(keys + np.uint64(1), words)


def deduplicate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the deduplicated n-grams and the inverse indices that reconstruct the input.

    The output is grouped by predicted word. The sort key uses truncated hashes, so occasional
    duplicates may remain.
    """
    context_hashes = hash_ngrams(ngrams[1:]) if len(ngrams) > 1 else ngrams[0] << 32
    sort_order = np.argsort(ngrams[0] >> 32 << 32 | context_hashes >> 32)
    sorted_ngrams = ngrams.take(sort_order, axis=1)
    run_starts, run_ids = find_equal_runs(*sorted_ngrams)
    inverse = np.empty_like(run_ids)
    inverse[sort_order] = run_ids
    return sorted_ngrams.take(run_starts, axis=1), inverse


def index_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence in `value_set`, or -1 if absent."""
    return (
        pc.index_in(values, pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


@dataclass(frozen=True)
class CommonNgrams:
    """Lower-order n-grams that are too frequent for a single shard, grouped by length.

    They are replicated to every shard with their global `counts`, and their extensions are
    partitioned across all shards.
    """

    grams: Sequence[np.ndarray]
    counts: Sequence[np.ndarray]

    @property
    def order(self) -> int:
        return len(self.grams) + 1

    @property
    def words(self) -> np.ndarray:
        return self.grams[0][0] if self.grams else np.zeros(0, np.uint64)

    def word_counts(self, words: np.ndarray) -> np.ndarray:
        """Return the count of each word, or 0 if it is not a common word."""
        return np.append(self.counts[:1], 0)[index_in(words, self.words)]

    def route(self, ngrams: np.ndarray, num_shards: int) -> np.ndarray:
        """Assign each n-gram to a shard by hashing its shortest suffix that is not common."""
        keys = ngrams[0]
        for common, words in zip(self.grams, ngrams[1:]):
            keys = np.where(
                index_in(keys, hash_ngrams(common)) >= 0,
                _extend_keys(keys, words),
                keys,
            )
        return (keys % np.uint64(num_shards)).view(np.int64)


def write_arrays(path: str, arrays: Sequence[np.ndarray]) -> None:
    """Write the arrays to an Arrow file atomically, so that task retries are safe."""
    fs, target_path = get_task_file_system(path)
    temp_path = f"{target_path}.{uuid.uuid4().hex}.draft"
    schema = pa.schema({"words": pa.uint64()})
    with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for array in arrays:
            writer.write_batch(pa.record_batch([array.ravel().view(np.uint64)], schema))
    fs.move(temp_path, target_path)


def read_arrays(path: str) -> Iterator[np.ndarray]:
    """Read the arrays in an Arrow file, as memory-mapped views if the file system is mounted."""
    fs, source_path = get_task_file_system(path)
    with fs.open_input_file(source_path) as file:
        return (
            chunk.to_numpy()
            for chunk in pa.ipc.open_file(file).read_all()["words"].chunks
        )


@dataclass(frozen=True)
class _Logarithms:
    """Log10 values in units of `QUANTUM`, bit-packed as offsets from the minimum."""

    smallest: np.ndarray
    steps: PackedInts

    @staticmethod
    def quantise(values: np.ndarray) -> "_Logarithms":
        quantised = np.rint(np.log10(values) / QUANTUM).astype(np.int64)
        minimum = quantised.min(initial=0, keepdims=True)
        return _Logarithms(minimum, PackedInts.pack(quantised - minimum))

    def __getitem__(self, nodes: np.ndarray) -> np.ndarray:
        return self.steps[nodes] + self.smallest


@dataclass(frozen=True)
class _Level:
    """A trie level holding the n-grams of one length.

    The children of parent node p start at `pointers[p]`. Each word id is offset by the last value
    stored for the previous parent, so `ids` is monotonically increasing.
    """

    pointers: EliasFano
    ids: EliasFano
    shares: _Logarithms
    backoffs: _Logarithms

    @staticmethod
    def build(
        parents: np.ndarray,
        parent_count: int,
        word_ids: np.ndarray,
        *probabilities: np.ndarray,
    ) -> "_Level":
        pointers = np.append(0, np.cumsum(np.bincount(parents, minlength=parent_count)))
        gaps = np.where(
            np.diff(parents, prepend=-1) > 0, word_ids + 1, np.diff(word_ids, prepend=0)
        )
        ids = EliasFano.encode(np.append(0, np.cumsum(gaps)))
        return _Level(
            EliasFano.encode(pointers), ids, *map(_Logarithms.quantise, probabilities)
        )

    def arrays(self) -> Iterator[np.ndarray]:
        for sequence in (self.pointers, self.ids):
            yield from (sequence.low.words, sequence.high)
        for logarithms in (self.shares, self.backoffs):
            yield from (logarithms.smallest, logarithms.steps.words)

    @staticmethod
    def read(arrays: Iterator[np.ndarray]) -> "_Level":
        sequences = [
            EliasFano(PackedInts(next(arrays)), next(arrays)) for _ in range(2)
        ]
        logarithms = [
            _Logarithms(next(arrays).view(np.int64), PackedInts(next(arrays)))
            for _ in range(2)
        ]
        return _Level(*sequences, *logarithms)

    def children(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Find the child node for each (parent, word) pair by successor search, or -1 if absent."""
        run_starts, run_ids = find_equal_runs(parents)
        starts = self.pointers[parents[run_starts]]
        ends = self.pointers[parents[run_starts] + 1]
        positions, is_match = self.ids.successor(
            self.ids[starts][run_ids] + word_ids + 1
        )
        return np.where(is_match & (positions <= ends[run_ids]), positions - 1, -1)


@dataclass(frozen=True)
class NgramTrie:
    """A trie shard: a sorted `vocabulary` of hashes, exact unigram `word_counts` and `levels`."""

    vocabulary: np.ndarray
    word_counts: PackedInts
    levels: Sequence[_Level]

    @staticmethod
    def build(
        ngrams: np.ndarray,
        counts: np.ndarray,
        common: CommonNgrams,
        num_tokens: int,
        smoothing: Smoothing,
    ) -> "NgramTrie":
        """Build the trie from the `ngrams` routed to one shard, which may contain duplicates."""
        order, num_local = ngrams.shape
        vocabulary, ids = np.unique(
            np.append(ngrams, common.words), return_inverse=True
        )
        # Put shorter n-grams last so that they can be sliced off at deeper levels.
        paths = [ids[: ngrams.size].reshape(order, num_local)]
        paths += [
            np.searchsorted(vocabulary, shared) for shared in reversed(common.grams)
        ]
        nodes = np.zeros(sum(p.shape[1] for p in paths), np.int64)
        levels = []
        parent_count = 1
        for depth in range(order):
            labels = np.concatenate(
                [path[depth] for path in paths if depth < len(path)]
            )
            edges, nodes = np.unique(
                nodes[: len(labels)] << 32 | labels, return_inverse=True
            )
            parents = edges >> 32
            word_ids = edges & (2**32 - 1)
            totals = np.bincount(nodes[:num_local], counts, len(edges)).astype(
                np.float64
            )
            if depth < order - 1:
                totals[nodes[len(nodes) - len(common.counts[depth]) :]] = common.counts[
                    depth
                ]
            if depth == 0:
                word_counts = PackedInts.pack(totals)
                numerators = np.maximum(totals, 1) / (num_tokens + 1)
                backoffs = np.ones(len(edges))
                strengths = smoothing.strength(common.word_counts(vocabulary))
                predicted_ids = word_ids
            else:
                previous_ids = word_ids if depth == 1 else previous_ids[parents]
                prior = strengths[previous_ids] * smoothing.decay ** (depth - 1)
                numerators = numerators[parents] + totals / prior
                backoffs = backoffs[parents]
                predicted_ids = predicted_ids[parents]
            if depth < order - 1:
                is_context = vocabulary[predicted_ids] != BOUNDARY
                backoffs += (
                    is_context
                    * totals
                    / (strengths[predicted_ids] * smoothing.decay**depth)
                )
            stored_backoffs = backoffs if depth < order - 1 else np.ones(0)
            levels.append(
                _Level.build(
                    parents, parent_count, word_ids, numerators, stored_backoffs
                )
            )
            parent_count = len(edges)
        return NgramTrie(vocabulary, word_counts, levels)

    @property
    def word_types(self) -> int:
        return len(self.levels[0].ids) - 1

    def write(self, path: str) -> None:
        level_arrays = (array for level in self.levels for array in level.arrays())
        write_arrays(path, [self.vocabulary, self.word_counts.words, *level_arrays])

    @staticmethod
    def open(path: str, order: int) -> "NgramTrie":
        arrays = read_arrays(path)
        vocabulary = next(arrays)
        word_counts = PackedInts(next(arrays))
        return NgramTrie(
            vocabulary, word_counts, [_Level.read(arrays) for _ in range(order)]
        )

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted word's count and the score of each n-gram.

        The score is the log numerator minus the log backoff, in units of `QUANTUM`. Both count
        and score are 0 for an out-of-vocabulary word.
        """
        counts, numerators, backoffs, nodes = np.zeros((4, ngrams.shape[1]), np.int64)
        active_indices = np.arange(ngrams.shape[1])
        for depth, level in enumerate(self.levels):
            hashes = ngrams[depth, active_indices]
            run_starts, run_ids = find_equal_runs(nodes, hashes)
            word_ids = find_sorted(self.vocabulary, hashes[run_starts])
            in_vocab = np.flatnonzero(word_ids >= 0)
            child_nodes = np.full(len(run_starts), -1)
            child_nodes[in_vocab] = level.children(
                nodes[run_starts[in_vocab]], word_ids[in_vocab]
            )
            nodes = child_nodes[run_ids]
            active_indices = active_indices[nodes >= 0]
            nodes = nodes[nodes >= 0]
            numerators[active_indices] = level.shares[nodes]
            if depth == 0:
                counts[active_indices] = self.word_counts[nodes]
            if depth < len(self.levels) - 1:
                backoffs[active_indices] = level.backoffs[nodes]
        return counts, numerators - backoffs
