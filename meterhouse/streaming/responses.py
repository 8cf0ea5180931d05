"""Streaming jobs for fetched HTTP responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterhouse.responses.brands import brand_prices, project_listings
from meterhouse.retrieval.embedders import DEFAULT_EMBEDDER, Embedder
from meterhouse.retrieval.store import update_store
from meterhouse.sinks.tables import StoredTable, by_hash
from meterhouse.streaming.sinks import for_each_batch, upsert_totals


def open_brand_table(
    spark: SparkSession, path: str, num_buckets: int = 4
) -> StoredTable:
    return StoredTable(spark, path, by_hash("brand", num_buckets))


def start_brand_prices(
    responses: DataFrame,
    brand_table: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the average price per brand. State holds exact sums to avoid rounding drift."""
    return upsert_totals(
        brand_prices(project_listings(responses)),
        ["brand"],
        brand_table,
        checkpoint,
        interval,
    )


def start_store_updates(
    notes: DataFrame,
    store: StoredTable,
    checkpoint: str,
    interval: str | None = None,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> StreamingQuery:
    """Update the document store as release notes are refetched."""
    return for_each_batch(
        notes,
        lambda batch_df: update_store(store, batch_df, embedder),
        checkpoint,
        interval,
    )
