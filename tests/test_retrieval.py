"""Tests for retrieval and question answering, using synthetic release notes and questions."""

import re
from collections import Counter
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from meterhouse.retrieval import answers, queries, store
from meterhouse.retrieval.embedders import DEFAULT_EMBEDDER, make_model_embedder
from meterhouse.retrieval.expected_sql import CURRENT_NOTES, PROMPTS
from meterhouse.sources.tables import SCHEMAS, read_table
from tests.builders import row_multiset
from tests.expected import assert_matches_sql, run_sql


def notes(spark, *fetches: tuple[str, int, str | None]):
    rows = [(day, url, datetime(2021, 1, day), body) for url, day, body in fetches]
    return spark.createDataFrame(rows, SCHEMAS["release_notes"])


def pairwise_cosine_similarities(matrix: np.ndarray) -> np.ndarray:
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T)[np.triu_indices(len(unit_vectors), 1)]


def test_embeddings_are_normalized_and_correlate_with_bag_of_words(spark, data_dir):
    documents = queries.ingest_document_store(spark, data_dir).toArrow()
    expected_sql = f"SELECT url, note_id, body {CURRENT_NOTES}"
    assert_matches_sql(documents.drop_columns("embedding"), expected_sql, data_dir)
    vectors = np.array(documents["embedding"].to_pylist())
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-6)
    word_counts = [
        Counter(re.findall(r"[^\W_]+", body.lower()))
        for body in documents["body"].to_pylist()
    ]
    word_similarities = pairwise_cosine_similarities(
        pd.DataFrame(word_counts).fillna(0).to_numpy()
    )
    assert (
        np.corrcoef(pairwise_cosine_similarities(vectors), word_similarities)[0, 1]
        > 0.8
    )


def test_embedder_does_not_truncate_long_text(spark):
    long_notes_df = notes(
        spark, ("a", 1, "same " * 30_000 + "one"), ("b", 2, "same " * 30_000 + "two")
    )
    first, second = DEFAULT_EMBEDDER(long_notes_df, "body").collect()
    assert first.embedding != second.embedding


def test_update_embeds_only_new_text_and_rebuild_overwrites_store(spark, tmp_path):
    def make_constant_embedder(vector):
        return make_model_embedder(
            lambda: lambda texts: [vector] * len(texts), request_rows=2
        )

    table = store.open_store(spark, str(tmp_path))
    initial_fetches = [(url, 5, "text") for url in ("same", "edited", "late", "blank")]
    store.update_store(
        table, notes(spark, *initial_fetches), make_constant_embedder([2, 0])
    )
    refetches = [
        ("same", 6, "text"),
        ("edited", 6, "new"),
        ("late", 4, "old"),
        ("blank", 6, " "),
    ]
    store.update_store(
        table,
        notes(spark, *refetches, ("added", 1, "text")),
        make_constant_embedder([0, 2]),
    )
    assert row_multiset(table.read(), "url", "note_id", "embedding[0]") == Counter(
        [
            ("same", 6, 1),
            ("edited", 6, 0),
            ("late", 5, 1),
            ("blank", 5, 1),
            ("added", 1, 0),
        ]
    )
    store.rebuild_store(table, notes(spark, ("only", 1, "text")))
    assert row_multiset(table.read(), "url") == {("only",): 1}


def test_embedding_search_matches_brute_force(spark, data_dir):
    documents = queries.ingest_document_store(spark, data_dir).toPandas()
    questions_df = read_table(spark, data_dir, "chat_questions").dropna(subset="prompt")
    hits = (
        queries.retrieve_from_store(spark, data_dir).toPandas().sort_values("hit_rank")
    )
    assert len(hits)
    for question in DEFAULT_EMBEDDER(questions_df, "prompt").collect():
        scores = pd.Series(
            np.stack(documents.embedding) @ question.embedding, documents.note_id
        )
        actual = hits[hits.question_id == question.question_id]
        assert list(actual.score) == pytest.approx(
            list(scores[scores > 0].nlargest(3)), abs=1e-6
        )
        assert list(actual.score) == pytest.approx(
            list(scores[actual.note_id]), abs=1e-6
        )


@pytest.mark.parametrize(
    "query, sent",
    [
        (queries.answer_with_retrieval, "grounded_prompt"),
        (queries.answer_without_retrieval, "plain_prompt"),
    ],
)
def test_model_receives_each_assembled_prompt(spark, odd_dir, query, sent):
    echo_model = answers.ChatModel(
        "echo", lambda: lambda prompt, passages, question: prompt
    )
    expected = {
        row["question_id"]: row[sent] for row in run_sql(PROMPTS, odd_dir).to_pylist()
    }
    actual = query(spark, odd_dir, echo_model).collect()
    assert sorted(row.question_id for row in actual) == sorted(expected)
    for row in actual:
        assert row.model == "echo"
        assert row.answer == (expected[row.question_id] if row.prompt else None)


def test_default_model_quotes_notes_or_returns_no_answer(spark, tmp_path):
    question_rows = [(1, "Be brief.", "Do uploads retry?"), (2, None, "Any dragons?")]
    questions_df = spark.createDataFrame(question_rows, SCHEMAS["chat_questions"])
    notes_df = notes(
        spark, ("a", 1, "# 2.0\nUploads retry twice.\nFaster."), ("b", 2, "Fonts")
    )
    table = store.open_store(spark, str(tmp_path / "store"))
    answers_df = answers.answer_from_notes(
        questions_df, notes_df, table, str(tmp_path / "answers")
    )
    expected = {1: "Uploads retry twice.", 2: answers.NO_ANSWER}
    assert dict(answers_df.select("question_id", "answer").collect()) == expected
