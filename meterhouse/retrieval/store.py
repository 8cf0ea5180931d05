"""Document store holding the text and embedding of the latest non-empty note for each URL."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.text import has_word
from meterhouse.operators.joins import look_up
from meterhouse.operators.ranking import keep_first
from meterhouse.retrieval.embedders import DEFAULT_EMBEDDER, Embedder
from meterhouse.sinks.tables import StoredTable, by_hash

NOTE_COLUMNS = ("url", "note_id", "fetched_at", "body")


def open_store(spark: SparkSession, path: str, num_buckets: int = 8) -> StoredTable:
    return StoredTable(spark, path, by_hash("url", num_buckets))


def get_current_notes(notes: DataFrame) -> DataFrame:
    """Return the latest note for each URL, ignoring fetches whose body contains no words."""
    non_empty_notes = notes.where(has_word("body")).select(*NOTE_COLUMNS)
    return keep_first(non_empty_notes, ["url"], ["fetched_at DESC", "note_id DESC"])


def rebuild_store(
    store: StoredTable, notes: DataFrame, embedder: Embedder = DEFAULT_EMBEDDER
) -> None:
    """Overwrite the store with the current notes. Required after changing the embedder."""
    store.overwrite(embedder(get_current_notes(notes), "body"))


def update_store(
    store: StoredTable, notes: DataFrame, embedder: Embedder = DEFAULT_EMBEDDER
) -> None:
    """Upsert newly fetched notes, which may arrive out of order.

    Embedding is expensive, so notes older than the stored version are dropped first, and newer
    notes with unchanged text reuse the stored embedding.
    """
    if not store.partitions():
        rebuild_store(store, notes, embedder)
        return
    incoming = get_current_notes(notes)
    lookup_columns = {
        "old_version": "(fetched_at, note_id)",
        "old_body": "body",
        "embedding": "embedding",
    }
    joined = look_up(
        incoming, "url", store.read(store.partitions_of(notes)), "url", lookup_columns
    )
    upserts = joined.where("old_version IS NULL OR (fetched_at, note_id) > old_version")
    unchanged = upserts.where("body = old_body").select(*NOTE_COLUMNS, "embedding")
    changed = upserts.where("NOT body <=> old_body").select(*NOTE_COLUMNS)
    store.merge(embedder(changed, "body").unionByName(unchanged), ["url"])
