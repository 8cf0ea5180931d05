import random

import pytest

from meterhouse.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, row_multiset, documents, words

# Synthetic placeholders for real insults.
INSULTS = ["grumbo", "snarfle", "blatwit"]
TRAINING_CONFIG = TrainingConfig(rows_per_learner=1000)


def generate_labelled_rows():
    """Yield rows labelled toxic for an insult or "you <word> goose"; all have "you" and "goose"."""
    rng = random.Random(3)
    for doc_id in range(2400):
        tokens = words(rng, rng.randint(10, 40))
        category = rng.choice("ipcccc")
        phrase = (
            f"you {tokens[0]} goose" if category == "p" else f"goose {tokens[0]} you"
        )
        tokens.insert(rng.randrange(len(tokens)), phrase)
        if category == "i":
            tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS).title() + "!")
        yield doc_id, " ".join(tokens), int(category != "c")


ROWS = list(generate_labelled_rows())


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def train(spark, rows, partitions=3, config=TRAINING_CONFIG):
    label_rows = [
        *((doc_id, toxic) for doc_id, _, toxic in rows if doc_id < 2000),
        (None, 1),
        (5, None),
    ]
    docs_df = documents(
        spark, [*(row[:2] for row in rows), *EDGE_CASE_ROWS], partitions
    )
    return train_toxicity_model(
        docs_df, labels(spark, [*label_rows, (9001, 0), (9005, 0), (9005, 0)]), config
    )


@pytest.fixture(scope="module")
def model(spark):
    return train(spark, ROWS)


def test_sparse_model_detects_toxic_words_and_skip_grams_in_holdout_set(spark, model):
    scored_rows = score_toxicity(
        documents(spark, [row[:2] for row in ROWS[2000:]]), model
    ).collect()
    assert (
        sum(row.predicted == ROWS[row.doc_id][2] for row in scored_rows) >= 0.98 * 400
    )
    assert len(model.weights) < 500


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    retrained = train(spark, ROWS[::-1], partitions=1)
    assert row_multiset(zip(retrained.coordinates, retrained.weights)) == row_multiset(
        zip(model.coordinates, model.weights)
    )


def test_edge_case_rows_are_scored_and_filter_matches_predictions(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "calm " * 3000 + " ".join(INSULTS))]
    docs_df = documents(spark, rows)
    scored_rows = score_toxicity(docs_df, model).collect()
    assert [row.doc_id for row in scored_rows] == [row[0] for row in rows]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert (
        scored_rows[0].score == scored_rows[1].score == scored_rows[2].score
        and scored_rows[-1].predicted
    )
    non_toxic_rows = [
        row
        for row, scored in zip(docs_df.collect(), scored_rows)
        if not scored.predicted
    ]
    assert row_multiset(drop_toxic(docs_df, model).collect()) == row_multiset(
        non_toxic_rows
    )


def test_model_trained_without_labels_scores_zero(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    untrained_model = train_toxicity_model(docs_df, labels(spark, []))
    assert {
        row.score for row in score_toxicity(docs_df, untrained_model).collect()
    } == {0.0}
