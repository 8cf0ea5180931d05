"""Streaming ingestion of trip files and raw lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterhouse.loading.dialects import ROWSTORE, Dialect
from meterhouse.loading.ledger import SCHEDULED
from meterhouse.loading.loaders import backfill, load_files
from meterhouse.loading.raw_tables import RawTable, read_dataset_ledger, set_up_tables
from meterhouse.sinks.catalog import Dataset
from meterhouse.sources.deliveries import Months, list_trip_files, stream_arrivals
from meterhouse.streaming.sinks import (
    append_to_folder,
    for_each_batch,
    await_all_queries,
)


def start_monthly_loads(
    dataset: Dataset, landing_dir: str, dialect: Dialect, interval: str | None = None
) -> list[StreamingQuery]:
    """Merge new monthly files from `landing_dir` into the raw tables, one query per service.

    Each checkpoint is stored next to its table in the dataset, and a micro-batch waits for any
    concurrent load of that table. Files already in the ledger are skipped. A rejected file that
    is fixed in place is not picked up again and must be loaded manually.
    """

    def load_batch(table: RawTable, batch_df: DataFrame) -> None:
        new_paths = {row.file_path for row in batch_df.collect()}
        files = list_trip_files(dataset.spark, landing_dir, table.service)
        load_files(
            table, [file for file in files if file.file_path in new_paths], SCHEDULED
        )

    return [
        for_each_batch(
            stream_arrivals(dataset.spark, landing_dir, table.service),
            partial(load_batch, table),
            dataset.path(f"{table.service.table}_progress"),
            interval,
        )
        for table in set_up_tables(dataset, dialect)
    ]


def backfill_and_watch(
    dataset: Dataset,
    landing_dir: str,
    months: Months,
    dialect: Dialect = ROWSTORE,
    interval: str | None = None,
) -> DataFrame:
    """Backfill `months`, stream the remaining files in `landing_dir`, and return the ledger."""
    if any(
        file.month in months
        for file in list_trip_files(dataset.spark, landing_dir, None)
    ):
        backfill(dataset, landing_dir, None, months.first, months.last, dialect)
    await_all_queries(start_monthly_loads(dataset, landing_dir, dialect, interval))
    return read_dataset_ledger(dataset, dialect)


def start_record_validation(
    lines: DataFrame,
    valid_path: str,
    quarantine_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append typed valid records to `valid_path` and quarantine invalid ones with their reasons.

    Each line is validated independently, so a file may span micro-batches.
    """
    valid_df = ROWSTORE.format.good_records(lines)
    invalid_df = ROWSTORE.format.bad_records(lines)
    return [
        append_to_folder(valid_df, valid_path, f"{checkpoint}/good", interval),
        append_to_folder(invalid_df, quarantine_path, f"{checkpoint}/bad", interval),
    ]
