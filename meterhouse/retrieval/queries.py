"""Retrieval jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.operators.broadcasts import broadcast_if_small
from meterhouse.operators.joins import null_safe_semi_join
from meterhouse.retrieval import answers, search, store
from meterhouse.retrieval.clusters import build_index
from meterhouse.retrieval.neighbours import find_approximate_neighbours
from meterhouse.retrieval.support import compare_support
from meterhouse.retrieval.vectors import filter_valid_vectors
from meterhouse.sources.tables import read_table
from meterhouse.storage import materialize, scratch_path

SAVED_VECTOR_LENGTH = 128

_HIT_COLUMNS = ("question_id", "hit_rank", "note_id", "url", "score")


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chat_questions")


def _load_current_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        store.get_current_notes(read_table(spark, data_dir, "release_notes")), "notes"
    )


def _build_scratch_store(spark: SparkSession, data_dir: str) -> DataFrame:
    table = store.open_store(spark, scratch_path(spark, "store"))
    store.rebuild_store(table, read_table(spark, data_dir, "release_notes"))
    return table.read()


def ingest_document_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new document store of the current release notes and their embeddings."""
    return _build_scratch_store(spark, data_dir).drop("fetched_at")


def retrieve_top_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three notes for each question by TF-IDF similarity."""
    notes = _load_current_notes(spark, data_dir)
    hits = search.search_by_words(_read_questions(spark, data_dir), notes)
    return search.with_note_column(hits, notes, "url").select(*_HIT_COLUMNS)


def _search_saved_vectors(
    spark: SparkSession, data_dir: str, note_column: str
) -> DataFrame:
    def load_vectors(table_name: str, parent_df: DataFrame, join_key: str) -> DataFrame:
        embeddings = null_safe_semi_join(
            read_table(spark, data_dir, table_name),
            broadcast_if_small(parent_df).select(join_key),
        )
        return filter_valid_vectors(
            embeddings.withColumnRenamed(join_key, "vec_id"), SAVED_VECTOR_LENGTH
        )

    notes = _load_current_notes(spark, data_dir)
    hits = search.search_by_vectors(
        load_vectors(
            "question_embeddings", _read_questions(spark, data_dir), "question_id"
        ),
        load_vectors("note_embeddings", notes, "note_id"),
    )
    return search.with_note_column(hits, notes, note_column)


def retrieve_by_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three current notes for each question using precomputed embeddings."""
    return _search_saved_vectors(spark, data_dir, "url").select(*_HIT_COLUMNS)


def retrieve_from_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a store with the default embedder and return the top three notes for each question."""
    notes = _build_scratch_store(spark, data_dir)
    hits = search.search_by_embedding(_read_questions(spark, data_dir), notes)
    return search.with_note_column(hits, notes, "url").select(*_HIT_COLUMNS)


def compare_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how well retrieved notes support each question's saved grounded and plain answers."""
    responses = read_table(spark, data_dir, "chat_responses")
    hits = _search_saved_vectors(spark, data_dir, "body")
    return compare_support(_read_questions(spark, data_dir), responses, hits)


def assemble_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each question's prompt, with and without its retrieved notes."""
    questions = _read_questions(spark, data_dir)
    notes = _load_current_notes(spark, data_dir)
    prompts = answers.build_grounded_prompts(
        questions, search.search_by_words(questions, notes), notes
    )
    return prompts.select("question_id", "note_ids", "grounded_prompt", "plain_prompt")


def answer_with_retrieval(
    spark: SparkSession,
    data_dir: str,
    model: answers.ChatModel = answers.QUOTING_STUB_MODEL,
) -> DataFrame:
    """Generate and store answers grounded in the retrieved release notes."""
    return answers.answer_from_notes(
        _read_questions(spark, data_dir),
        read_table(spark, data_dir, "release_notes"),
        store.open_store(spark, scratch_path(spark, "store")),
        scratch_path(spark, "answers"),
        model,
    )


def answer_without_retrieval(
    spark: SparkSession,
    data_dir: str,
    model: answers.ChatModel = answers.QUOTING_STUB_MODEL,
) -> DataFrame:
    """Generate and store answers without retrieved context."""
    questions = _read_questions(spark, data_dir)
    return answers.answer_without_context(
        questions, scratch_path(spark, "answers"), model
    )


def approx_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three approximate nearest neighbours for each stored vector."""
    return find_approximate_neighbours(
        filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    )


def cluster_store_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored vectors into 16 clusters."""
    vectors = filter_valid_vectors(read_table(spark, data_dir, "embeddings"))
    return build_index(vectors, scratch_path(spark, "index"))
