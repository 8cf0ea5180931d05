"""A semi-Markov conditional random field (Sarawagi and Cohen) over a text's candidate regions.

A segmentation assigns every token to one segment: an entity of up to `MAX_TOKENS` tokens, or a
single non-entity token. Its score is the sum of each entity's span-level feature weights for its
kind, plus a transition weight for each pair of adjacent labels. Label 0 is the outside (O) label,
and its segments score zero.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from meterhouse.llm.pii_patterns import Span
from meterhouse.llm.pii_segments import (
    MAX_TOKENS,
    CandidateRegion,
    find_candidate_regions,
)

# Minimum number of training regions a feature must appear in to get weights.
MIN_SUPPORT = 3

_BATCH = 32
_LEARNING_RATE = 0.4
_WEIGHT_DECAY = 1e-3


@dataclass(frozen=True)
class SpanModel:
    """A trained CRF. `weights` is indexed by feature id and label; unknown features map to id 0."""

    kinds: Sequence[str]
    features: Mapping[tuple, int]
    weights: np.ndarray
    transitions: np.ndarray

    def find(self, text: str) -> list[Span]:
        return [
            span
            for region in find_candidate_regions(text)
            for span in self.decode(region)
        ]

    def scores_ending(self, region: CandidateRegion, last: int) -> np.ndarray:
        """Return the scores of segments ending at token `last`, indexed by (length - 1, label)."""
        scores = np.full((min(last + 1, MAX_TOKENS), len(self.kinds) + 1), -np.inf)
        if candidates := dict(region.segments_ending(last)):
            feature_ids = [
                [self.features.get(name, 0) for name in names]
                for names in candidates.values()
            ]
            scores[np.array(list(candidates)) - 1, 1:] = self.weights[feature_ids].sum(
                axis=1
            )
        scores[0, 0] = 0
        return scores

    def decode(self, region: CandidateRegion) -> list[Span]:
        """Find the best segmentation by Viterbi decoding, choosing boundaries and kinds jointly."""
        num_tokens = len(region.places)
        num_labels = len(self.kinds) + 1
        prefix_scores = np.empty((num_tokens + 1, num_labels))
        lengths, backpointers = np.zeros((2, num_tokens + 1, num_labels), np.int8)
        prefix_scores[0] = self.transitions[0]
        for end in range(1, num_tokens + 1):
            scores = self.scores_ending(region, end - 1)
            totals = scores + prefix_scores[end - len(scores) : end][::-1]
            lengths[end] = totals.argmax(axis=0) + 1
            next_scores = totals.max(axis=0)[:, None] + self.transitions
            prefix_scores[end], backpointers[end] = next_scores.max(
                axis=0
            ), next_scores.argmax(axis=0)
        spans = []
        end = num_tokens
        label = backpointers[num_tokens, 0]
        while end:
            start = end - int(lengths[end, label])
            if label:
                offsets = region.places[start][0], region.places[end - 1][1]
                spans.append(Span(self.kinds[label - 1], *offsets))
            end, label = start, backpointers[start, label]
        return spans[::-1]


@dataclass
class _Lattice:
    """A training region. Segments are (last token, length - 1) rows; gold segments add a label."""

    size: int
    candidates: np.ndarray
    features: np.ndarray
    truth: list[tuple[int, int, int]]


def _build_lattices(
    text: str,
    spans: Sequence[Span],
    kinds: Sequence[str],
    feature_ids: dict[tuple, int],
) -> Iterator[_Lattice]:
    """Yield a lattice per region, skipping regions with a gold span that is not a candidate."""
    for region in find_candidate_regions(text):
        candidates, features = {}, []
        for last, (_, end) in enumerate(region.places):
            for length, names in region.segments_ending(last):
                candidates[region.places[last - length + 1][0], end] = last, length - 1
                features.append(
                    [feature_ids.setdefault(name, len(feature_ids)) for name in names]
                )
        gold_spans = [
            s
            for s in spans
            if s.end > region.places[0][0] and s.start < region.places[-1][1]
        ]
        gold_spans.sort(key=lambda span: span.start)
        disjoint = all(
            left.end <= right.start for left, right in zip(gold_spans, gold_spans[1:])
        )
        if (
            candidates
            and disjoint
            and all(span[1:] in candidates for span in gold_spans)
        ):
            gold_segments = [
                (*candidates[span[1:]], kinds.index(span.kind) + 1)
                for span in gold_spans
            ]
            segments = np.array(list(candidates.values()))
            yield _Lattice(
                len(region.places),
                segments,
                np.array(features, np.int32),
                gold_segments,
            )


def compute_expected_counts(
    potentials: np.ndarray, exp_transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute segment marginals and expected transition counts using forward-backward.

    `potentials` is indexed by (region, last token, length - 1, label) and `exp_transitions` by a
    pair of labels; both are exponentiated scores. Each region starts after an outside token.
    """
    batch_size, num_tokens, max_length, num_labels = potentials.shape
    forward, backward, outgoing = np.zeros((3, batch_size, num_tokens + 1, num_labels))
    incoming = np.zeros((batch_size, num_tokens + max_length, num_labels))
    forward[:, 0, 0], backward[:, num_tokens] = 1, 1
    segment_forward = np.empty_like(potentials)
    for last in range(num_tokens):
        incoming[:, last + max_length - 1] = forward[:, last] @ exp_transitions
        segment_forward[:, last] = (
            potentials[:, last] * incoming[:, last : last + max_length][:, ::-1]
        )
        forward[:, last + 1] = segment_forward[:, last].sum(axis=1)
    for first in range(num_tokens - 1, -1, -1):
        length_indices = np.arange(min(max_length, num_tokens - first))
        segment_backward = (
            potentials[:, first + length_indices, length_indices]
            * backward[:, first + length_indices + 1]
        )
        outgoing[:, first] = segment_backward.sum(axis=1)
        backward[:, first] = outgoing[:, first] @ exp_transitions.T
    normaliser = forward[:, num_tokens].sum(axis=1)[:, None, None]
    marginals = segment_forward * (backward[:, 1:] / normaliser)[:, :, None]
    return marginals, exp_transitions * (
        (forward / normaliser).reshape(-1, num_labels).T
        @ outgoing.reshape(-1, num_labels)
    )


def _compute_gradients(
    batch: Sequence[_Lattice], weights: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood gradients. Regions are padded with outside tokens."""
    shape = (
        len(batch),
        max(lattice.size for lattice in batch) + 1,
        MAX_TOKENS,
        len(transitions),
    )
    potentials, gold = np.zeros((2, *shape))
    potentials[:, :, 0, 0] = gold[:, :, 0, 0] = 1
    for i, lattice in enumerate(batch):
        for last, length_index, label in lattice.truth:
            gold[i, last - length_index : last + 1, 0, 0] = 0
            gold[i, last, length_index, label] = 1
    batch_indices = np.repeat(
        np.arange(len(batch)), [len(lattice.candidates) for lattice in batch]
    )
    last_indices, length_indices = np.concatenate(
        [lattice.candidates for lattice in batch]
    ).T
    features = np.concatenate([lattice.features for lattice in batch])
    potentials[batch_indices, last_indices, length_indices, 1:] = np.exp(
        weights[features].sum(axis=1).clip(-40, 12)
    )

    marginals, expected_transitions = compute_expected_counts(
        potentials, np.exp(transitions)
    )
    _, gold_transitions = compute_expected_counts(gold, np.ones_like(transitions))
    errors = np.repeat(
        (marginals - gold)[batch_indices, last_indices, length_indices, 1:],
        features.shape[1],
        axis=0,
    )
    gradients_by_label = [
        np.bincount(features.ravel(), column, len(weights)) for column in errors.T
    ]
    return np.column_stack(gradients_by_label), expected_transitions - gold_transitions


def fit_span_model(
    examples: Iterable[tuple[str, Sequence[Span]]], epochs: int
) -> SpanModel:
    """Fit the model to short, fully labelled texts by maximum likelihood using AdaGrad."""
    examples, feature_ids = list(examples), {}
    kinds = sorted({span.kind for _, spans in examples for span in spans})
    if not kinds:
        raise ValueError("the examples hold no spans to learn from")
    lattices = [
        lattice
        for example in examples
        for lattice in _build_lattices(*example, kinds, feature_ids)
    ]
    support = Counter(
        i for lattice in lattices for i in np.unique(lattice.features).tolist()
    )
    frequent_features = [
        name
        for name, feature_id in feature_ids.items()
        if support[feature_id] >= MIN_SUPPORT
    ]
    features = {
        name: feature_id for feature_id, name in enumerate(frequent_features, 1)
    }
    remapped_ids = np.array([features.get(name, 0) for name in feature_ids], np.int32)
    for lattice in lattices:
        lattice.features = remapped_ids[lattice.features]

    weights = np.zeros((len(features) + 1, len(kinds)))
    transitions = np.zeros([len(kinds) + 1] * 2)
    accumulators = [np.full_like(weights, 1e-2), np.ones_like(transitions)]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        rng.shuffle(lattices)
        for start in range(0, len(lattices), _BATCH):
            gradients = _compute_gradients(
                lattices[start : start + _BATCH], weights, transitions
            )
            for params, gradient, accumulator in zip(
                (weights, transitions), gradients, accumulators
            ):
                gradient += _WEIGHT_DECAY * params
                accumulator += gradient**2
                params -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
            weights[0] = transitions[0, 0] = 0
    return SpanModel(kinds, features, weights, transitions)
