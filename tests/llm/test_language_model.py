import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm.elias_fano import EliasFano, PackedInts
from meterhouse.llm.language_model import (
    LanguageModelConfig,
    LanguageModel,
    fit_language_model,
    score_documents,
)
from meterhouse.llm.ngram_trie import QUANTUM, Smoothing
from meterhouse.llm.parcels import pack_rows, unpack_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    row_multiset,
    split_on_whitespace,
    documents,
    generate_text,
)

INTEGER_LISTS = st.lists(st.integers(0, 40) | st.integers(0, 2**45), max_size=200)
END = None


@settings(deadline=None, database=None)
@given(INTEGER_LISTS, INTEGER_LISTS)
def test_encoded_sequences_round_trip_and_find_successors(values, extra_targets):
    values = np.sort(np.array(values, np.int64))
    targets = np.array([*extra_targets, *values], np.int64)
    indices = np.arange(len(values))
    sequence = EliasFano.encode(values)
    assert (
        list(sequence[indices])
        == list(PackedInts.pack(values)[indices])
        == list(values)
    )
    successor_indices, is_exact_match = sequence.successor(targets)
    assert list(successor_indices) == list(np.searchsorted(values, targets))
    assert list(is_exact_match) == list(np.isin(targets, values))


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 2)), min_size=1)
)
def test_packed_groups_round_trip_individually_and_in_bulk(groups):
    rows = np.array([row for group in groups for row in group], np.int64).reshape(-1, 2)
    packed = pack_rows(rows, np.cumsum([0, *map(len, groups[:-1])]))
    assert unpack_rows(packed, 2).tolist() == rows.tolist()
    for i, group in enumerate(groups):
        assert list(map(tuple, unpack_rows(packed[i : i + 1], 2))) == group


class ReferenceModel:
    """Reference implementation of the documented formula using in-memory n-gram counts."""

    def __init__(self, texts, fitting: LanguageModelConfig):
        self.fitting = fitting
        ngrams = [ngram for text in texts for ngram in self.grams(text)]
        self.counts = Counter(
            ngram[i:] for ngram in ngrams for i in range(fitting.order)
        )
        self.contexts = Counter(
            ngram[i:-1] for ngram in ngrams for i in range(fitting.order)
        )
        self.tokens = len(ngrams)
        self.words = {ngram[-1] for ngram in ngrams}

    def grams(self, text):
        order = self.fitting.order
        padded = (
            [END] * (order - 1)
            + [word.encode().lower() for word in split_on_whitespace(text)]
            + [END]
        )
        return list(zip(*(padded[offset:] for offset in range(order))))

    def probability(self, ngram):
        numerator = max(self.counts[ngram[-1:]], 1) / (self.tokens + 1)
        denominator = 1.0
        for length in range(2, len(ngram) + 1):
            prev_word_count = self.counts[ngram[-2:-1]]
            smoothing = self.fitting.smoothing
            is_common = (
                ngram[-2] is END
                or prev_word_count >= self.fitting.common_share * self.tokens
            )
            prior = smoothing.strength(
                prev_word_count * is_common
            ) * smoothing.decay ** (length - 2)
            numerator += self.counts[ngram[-length:]] / prior
            denominator += self.contexts[ngram[-length:-1]] / prior
        return numerator / denominator

    def scores(self, text):
        counts = [self.counts[ngram[-1:]] for ngram in self.grams(text)]
        unigram_score = sum(
            math.log10((c + 1) / (self.tokens + len(self.words) + 1)) for c in counts
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        return len(counts), sum(c > 0 for c in counts), unigram_score, score


TRAINING_ROWS = [
    *(
        (n, f"{generate_text(n, 30)} The Same phrase again {generate_text(n % 7, 9)}")
        for n in range(150)
    ),
    *EDGE_CASE_ROWS,
]
HELD_OUT_ROWS = [
    (200, "the same phrase again"),
    (201, "again phrase same the"),
    (202, "never seen ka THE"),
]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_sharded_model_matches_reference_model(spark, tmp_path, order):
    config = LanguageModelConfig(
        order, Smoothing(base=2.0), shard_tokens=9000, common_share=0.002
    )
    model_dir = str(tmp_path / "a model")
    model = fit_language_model(documents(spark, TRAINING_ROWS), model_dir, config)
    reference = ReferenceModel([row[1] for row in TRAINING_ROWS], config)
    assert (model.tokens, model.word_types, model.shards) == (
        reference.tokens,
        len(reference.words),
        6,
    )
    context = (b"x", b"the", b"same", b"phrase")[5 - order :]
    assert sum(
        reference.probability((*context, w)) for w in [*reference.words, b"?"]
    ) == pytest.approx(1)

    rows = [*TRAINING_ROWS[140:], *HELD_OUT_ROWS]
    scored = score_documents(
        documents(spark, rows), LanguageModel.load(model_dir)
    ).collect()
    expected = [(row[0], *reference.scores(row[1])) for row in rows]
    sorted_results = (
        sorted(r, key=lambda row: (str(row[0]), row[3])) for r in (scored, expected)
    )
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:4] == (
            *expected_row[:3],
            pytest.approx(expected_row[3], rel=1e-9),
        )
        assert actual_row.score == pytest.approx(
            expected_row[4], abs=QUANTUM * actual_row.n_tokens
        )
    scores_by_id = {row.doc_id: row.score for row in scored}
    assert order == 1 or scores_by_id[200] > scores_by_id[201] + 3


def test_duplicate_texts_are_all_counted_and_scored_identically(spark):
    rows = [
        (n, generate_text(1, 150) if n % 3 else generate_text(n, 5)) for n in range(90)
    ]
    config = LanguageModelConfig(shard_tokens=40, common_share=0.5)
    docs_df = documents(spark, rows).repartition(12)
    model = fit_language_model(docs_df, fitting=config)
    score_counts = row_multiset(
        row[1:5] for row in score_documents(docs_df, model).collect()
    )
    (num_tokens, num_known, unigram_score, score), num_copies = (
        score_counts.most_common(1)[0]
    )
    expected = ReferenceModel(dict(rows).values(), config).scores(generate_text(1, 150))
    assert (num_copies, num_tokens, num_known, unigram_score) == (
        60,
        151,
        151,
        pytest.approx(expected[2], rel=1e-9),
    )
    assert score == pytest.approx(expected[3], abs=QUANTUM * num_tokens)


def test_fit_handles_empty_corpus_and_rejects_existing_directory(spark):
    model = fit_language_model(documents(spark, []))
    scored = score_documents(documents(spark, [(1, "two words")]), model).first()
    assert (model.tokens, model.word_types) == (0, 0) and scored[:5] == (
        1,
        3,
        0,
        0.0,
        0.0,
    )
    with pytest.raises(FileExistsError):
        fit_language_model(documents(spark, []), model.folder)
