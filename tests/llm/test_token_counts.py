import os

import pytest
import sentencepiece
from tokenizers.models import Unigram

from meterhouse.llm.token_counts import (
    DEFAULT_MODEL_FILE,
    count_tokens,
    load_piece_scores,
    token_totals,
)
from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, documents, generate_text

TOKEN_SCORES = {
    "▁": -3.0,
    "a": -2.0,
    "b": -2.5,
    "c": -2.25,
    "▁a": -2.125,
    "ab": -9.5,
    "bc": -1.5,
    "▁ab": -8.0,
}


def test_counts_use_most_likely_segmentation_instead_of_greedy(spark):
    # "▁ab" splits into "▁a" and "b", "▁abc" into "▁a" and "bc", and "é" falls back to two byte tokens.
    rows = [
        (1, "ab"),
        (2, "abc"),
        (3, "abc abcab"),
        (4, "aé"),
        (5, " a  "),
        (6, ""),
        (7, None),
    ]
    counts = count_tokens(documents(spark, rows), TOKEN_SCORES).collect()
    assert [row.n_tokens for row in sorted(counts)] == [2, 2, 6, 3, 4, 0, 0]


def test_counts_match_reference_unigram_tokenizer(spark):
    scores = load_piece_scores()
    byte_tokens = [(f"<0x{byte:02X}>", -1.0) for byte in range(256)]
    model = Unigram(
        [("<unk>", -1.0), *byte_tokens, *scores.items()], 0, byte_fallback=True
    )
    rows = [
        *((n, generate_text(n, 60) + ".\nThe <s> end") for n in range(30)),
        *EDGE_CASE_ROWS,
    ]
    expected = (
        (
            doc_id,
            (
                sum(len(model.tokenize("▁" + word)) for word in text.split(" "))
                if text
                else 0
            ),
        )
        for doc_id, text, *_ in rows
    )
    counts = count_tokens(documents(spark, rows), scores).collect()
    assert row_multiset(row[:2] for row in counts) == row_multiset(expected)


def test_totals_approximately_match_sentencepiece(spark):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    text = "Counting the tokens of a large corpus is the first step in planning a training run."
    docs_df = documents(spark, [(1, text, "a"), (2, text, "a"), (3, None, None)])
    reference_count = len(
        sentencepiece.SentencePieceProcessor(model_file=model_path).encode(text)
    )
    totals = {
        row[0]: row[1:]
        for row in token_totals(docs_df, load_piece_scores(model_path)).collect()
    }
    assert totals == {
        "a": (2, pytest.approx(2 * reference_count, rel=0.1)),
        None: (1, 0),
    }
