"""Exactly-once streaming sinks: the file sink and idempotent `foreachBatch` writes."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meterhouse.sinks.tables import StoredTable
from meterhouse.storage import scratch_scope


def _create_writer(
    stream: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def append_to_folder(
    stream: DataFrame, path: str, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Append with Spark's file sink, whose metadata log hides files from uncommitted batches."""
    return _create_writer(stream, checkpoint, interval).format("parquet").start(path)


def for_each_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `batch_fn` on each micro-batch. It must be idempotent, as batches can be replayed."""

    def run_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope():
            batch_fn(batch_df)

    writer = _create_writer(stream, checkpoint, interval).outputMode("update")
    return writer.foreachBatch(run_batch).start()


def upsert_totals(
    totals: DataFrame,
    key_cols: Sequence[str],
    table: StoredTable,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Upsert a running aggregate into a table. Each micro-batch holds full totals, not deltas."""
    return for_each_batch(
        totals, lambda batch_df: table.merge(batch_df, key_cols), checkpoint, interval
    )


def await_all_queries(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate; if one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()
