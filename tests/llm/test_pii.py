"""Tests for PII detection and masking. All names, numbers and credentials are synthetic."""

import itertools
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm.pii import (
    find_pii,
    mask_pii,
    extract_pattern_examples,
    train_span_model,
)
from meterhouse.llm.pii_examples import generate_synthetic_examples
from meterhouse.llm.pii_patterns import pattern_spans
from meterhouse.llm.pii_segments import find_candidate_regions
from meterhouse.llm.span_crf import SpanModel, compute_expected_counts
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text


def digits(text):
    return [int(char) for char in text if char.isdigit()]


def luhn(card_digits):
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(card_digits[::-1]))
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(octet) <= 255 for octet in m.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}
TEXT_FRAGMENTS = [
    *"a@.+- ()0\n",
    "1.",
    "256",
    "0007",
    "4111 1111",
    "11111111",
    "+4",
    "x.io",
    "9.9.9",
]


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_reference_rules(text):
    assert pattern_spans(text) == [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def enumerate_segmentations(num_tokens, max_length, num_labels):
    """Yield each segmentation of `num_tokens` tokens as a list of (last index, length - 1, label)."""
    if num_tokens == 0:
        yield []
    for length, label in itertools.product(
        range(1, min(num_tokens, max_length) + 1), range(num_labels)
    ):
        for prefix in enumerate_segmentations(
            num_tokens - length, max_length, num_labels
        ):
            yield [*prefix, (num_tokens - 1, length - 1, label)]


def test_forward_backward_matches_enumeration():
    rng = np.random.default_rng(5)
    potentials = rng.random((1, 4, 3, 2))
    transitions = rng.random((2, 2))
    segment_counts = np.zeros((4, 3, 2))
    transition_counts = np.zeros((2, 2))
    total_weight = 0.0
    for path in enumerate_segmentations(4, 3, 2):
        label_pairs = list(itertools.pairwise([0, *(label for *_, label in path)]))
        weight = np.prod(
            [potentials[0][segment] for segment in path]
            + [transitions[pair] for pair in label_pairs]
        )
        total_weight += weight
        np.add.at(segment_counts, tuple(zip(*path)), weight)
        np.add.at(transition_counts, tuple(zip(*label_pairs)), weight)
    actual_segments, actual_transitions = compute_expected_counts(
        potentials, transitions
    )
    assert np.allclose(actual_segments[0], segment_counts / total_weight)
    assert np.allclose(actual_transitions, transition_counts / total_weight)


@pytest.mark.parametrize("seed", range(5))
def test_decode_returns_highest_scoring_segmentation(seed):
    (region,), rng = find_candidate_regions("ab 12 3 cd 4.5 e"), np.random.default_rng(
        seed
    )
    feature_names = {
        name
        for last in range(6)
        for _, names in region.segments_ending(last)
        for name in names
    }
    feature_index = {name: i for i, name in enumerate(sorted(feature_names, key=repr))}
    model = SpanModel(
        "xy",
        feature_index,
        rng.normal(size=(len(feature_names), 2)),
        rng.normal(size=(3, 3)),
    )
    scores = [model.scores_ending(region, last) for last in range(6)]

    def score_path(path):
        label_pairs = itertools.pairwise([0, *(label for *_, label in path), 0])
        transition_score = sum(model.transitions[pair] for pair in label_pairs)
        return transition_score + sum(
            scores[last][offset, label] for last, offset, label in path
        )

    assert model.decode(region) == [
        ("xy"[label - 1], region.places[last - offset][0], region.places[last][1])
        for last, offset, label in max(enumerate_segmentations(6, 6, 3), key=score_path)
        if label
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, f"{generate_text(n, 20)} user{n}@example.org {generate_text(-n, 20)}")
        for n in range(30)
    ]
    return train_span_model(
        extract_pattern_examples(documents(spark, [*rows, *EDGE_CASE_ROWS]))
    )


def test_exact_match_precision_and_recall_on_held_out_spans(model):
    predicted, expected = set(), set()
    for i, (text, spans) in enumerate(generate_synthetic_examples(400, seed=1)):
        predicted.update((i, span) for span in model.find(text))
        expected.update((i, span) for span in spans)
    assert len(predicted & expected) >= 0.97 * max(len(predicted), len(expected))


def test_masks_pattern_and_model_spans_but_preserves_non_pii_numbers(spark, model):
    cases = {
        "é\U0001f600 kim@example.com or +1 (555) 010-0199": "é\U0001f600 <EMAIL> or <PHONE>",
        "Hi, my name is Jane Doe and I live at 221 Baker Street.": (
            "Hi, my name is <NAME> and I live at <ADDRESS>."
        ),
        "call (415) 555-0142 with password=9f8d3be313175c3ae3 now": (
            "call <PHONE> with password=<SECRET> now"
        ),
        "from 10.0.0.7 pay 4111 1111 1111 1111": "from <IP> pay <CARD>",
        "In 2019, version 3.2.1 cost $45.99.": "In 2019, version 3.2.1 cost $45.99.",
        None: None,
    }
    masked_df = mask_pii(documents(spark, enumerate(cases)), model)
    assert [row.text for row in masked_df.collect()] == list(cases.values())


def test_edge_cases_have_no_spans_and_long_texts_are_fully_scanned(spark, model):
    long_text = f"{'a' * 200_000} {'7' * 200_000} {'1 x ' * 300} kim@example.com"
    *edge_case_results, row = find_pii(
        documents(spark, [*EDGE_CASE_ROWS, (1, long_text)]), model
    ).collect()
    assert list(map(tuple, edge_case_results)) == [
        (doc_id, [], []) for doc_id, *_ in EDGE_CASE_ROWS
    ]
    assert list(map(tuple, row.pattern_spans)) == [
        ("email", len(long_text) - 15, len(long_text))
    ]
    assert row.spans[0] == row.pattern_spans[0]
