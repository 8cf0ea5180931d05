"""Exact TF-IDF and embedding search for the notes most similar to each question.

Results have the columns `question_id`, `hit_rank`, `note_id` and `score` (cosine similarity).
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from meterhouse.functions.text import has_word, words
from meterhouse.operators.broadcasts import broadcast_if_small, is_broadcastable
from meterhouse.operators.columns import with_columns, aggregate_by
from meterhouse.operators.ranking import top_n_per_group
from meterhouse.retrieval.embedders import DEFAULT_EMBEDDER, Embedder
from meterhouse.retrieval.neighbours import find_exact_neighbours
from meterhouse.storage import materialize

HITS_PER_QUESTION = 3

SearchFn = Callable[[DataFrame, DataFrame], DataFrame]


def _count_words(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    occurrences = df.selectExpr(id_column, f"explode({words(text_column)}) AS word")
    return aggregate_by(occurrences, [id_column, "word"], uses="count(*)")


def _salted_join_on_word(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Join salted postings to materialized `terms`, whose `salts` column lists each word's salts."""
    if is_broadcastable(terms):
        return postings.join(broadcast_if_small(terms).drop("salts"), "word")
    return postings.join(
        with_columns(terms, salt="explode(salts)").drop("salts"), ["word", "salt"]
    )


def search_by_words(
    questions: DataFrame, notes: DataFrame, count: int = HITS_PER_QUESTION
) -> DataFrame:
    """Rank notes by TF-IDF, with IDF = ln(1 + N/d) for a word that appears in d of N notes.

    Only question-note pairs that share a word are scored. Scores are compared at nine decimals so
    that identical texts tie regardless of summation order; the lowest `note_id` wins ties.
    """
    postings = materialize(_count_words(notes, "note_id", "body"), "postings")
    # Salt the postings across all tasks to avoid skew on common words.
    num_salts = notes.sparkSession.conf.get("spark.sql.shuffle.partitions")
    postings = with_columns(postings, salt=f"pmod(hash(note_id), {num_salts})")
    idf = aggregate_by(
        postings,
        ["word"],
        rarity=f"ln(1 + {notes.count()} / count(*))",
        salts="collect_set(salt)",
    )
    idf = materialize(idf, "vocabulary")
    note_norms = aggregate_by(
        _salted_join_on_word(postings, idf),
        ["note_id"],
        length="sqrt(sum(pow(uses * rarity, 2)))",
    )

    question_terms = _count_words(questions, "question_id", "prompt").join(idf, "word")
    question_norm = "sqrt(sum(pow(uses * rarity, 2)) OVER (PARTITION BY question_id))"
    question_terms = question_terms.selectExpr(
        "question_id",
        "word",
        "salts",
        f"uses * rarity * rarity / {question_norm} AS gain",
    )
    dot_products = aggregate_by(
        _salted_join_on_word(postings, materialize(question_terms, "asked")),
        ["question_id", "note_id"],
        gain="sum(uses * gain)",
    )
    scored = with_columns(
        dot_products.join(note_norms, "note_id"), score="gain / length"
    )
    order_by = ["round(score, 9) DESC", "note_id"]
    hits = top_n_per_group(scored, ["question_id"], order_by, count, "hit_rank")
    return hits.select("question_id", "hit_rank", "note_id", "score")


def search_by_vectors(
    questions: DataFrame, notes: DataFrame, count: int = HITS_PER_QUESTION
) -> DataFrame:
    """Rank notes with positive cosine similarity. Both inputs need valid vectors and a `vec_id`."""
    hits = find_exact_neighbours(questions, notes, count).where("score > 0")
    return hits.selectExpr(
        "vec_id AS question_id", "hit_rank", "neighbor_id AS note_id", "score"
    )


def search_by_embedding(
    questions: DataFrame,
    store: DataFrame,
    count: int = HITS_PER_QUESTION,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Rank stored notes by embedding similarity; `embedder` must be the one that built the store."""
    embedded_questions = embedder(questions.where(has_word("prompt")), "prompt")
    return search_by_vectors(
        embedded_questions.selectExpr("question_id AS vec_id", "embedding"),
        store.selectExpr("note_id AS vec_id", "embedding"),
        count,
    )


def with_note_column(hits: DataFrame, notes: DataFrame, column: str) -> DataFrame:
    """Join a note column onto `hits`, broadcasting them if small to avoid shuffling the notes."""
    hits = broadcast_if_small(materialize(hits, "hits"))
    return hits.join(notes.select("note_id", column), "note_id")
