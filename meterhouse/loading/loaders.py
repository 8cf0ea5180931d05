"""Idempotent loads of monthly trip files into the raw tables.

Manual loads, backfills and scheduled loads apply the same validation to every field. A file with an
invalid record is rejected without blocking others; it is logged, returned and added to the ledger.

Each load runs one merge per service regardless of file count, with the same result as loading the
files sequentially. Reloading a file inserts no rows, and unchanged files are skipped unread.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from meterhouse.functions.filenames import file_month
from meterhouse.layouts import Service
from meterhouse.loading.dialects import PARTITIONED, ROWSTORE, Dialect
from meterhouse.loading.landing import copy_to_landing, scan_landed_lines
from meterhouse.loading.ledger import (
    BACKFILL,
    MANUAL,
    LoadMode,
    get_processed_file_stamps,
)
from meterhouse.loading.raw_tables import RawTable, set_up_tables
from meterhouse.operators.columns import with_columns, create_empty_df
from meterhouse.session import run_concurrently
from meterhouse.sinks.catalog import Dataset
from meterhouse.sources.checked_files import read_validated_files
from meterhouse.sources.deliveries import (
    Months,
    TripFile,
    check_unchanged,
    find_trip_files,
    scan_lines,
)
from meterhouse.sources.records import REJECTION_SCHEMA, ParsedFiles

# Validates files, then hashes and stages the accepted records; returns the parse result and batch.
StageFunction = Callable[[RawTable, Sequence[TripFile]], tuple[ParsedFiles, DataFrame]]

_LANDED_CSV = """csv OPTIONS (header true, escape '"', recursiveFileLookup true)"""
_LANDED_LINES = "text OPTIONS (recursiveFileLookup true)"


def _stage_in_one_table(
    table: RawTable, files: Sequence[TripFile]
) -> tuple[ParsedFiles, DataFrame]:
    parsed = read_validated_files(
        partial(scan_lines, table.dataset.spark), files, table.dialect.format
    )
    return parsed, table.stage(parsed.records)


def load_files(
    table: RawTable,
    files: Sequence[TripFile],
    mode: LoadMode,
    stage_fn: StageFunction = _stage_in_one_table,
) -> DataFrame:
    """Load files not yet processed per the ledger, under the table lock; return the rejections."""
    with table.stored.exclusive():
        processed_stamps = get_processed_file_stamps(table.stored, mode)
        pending_files = [
            file for file in files if processed_stamps.get(file.file_path) != file.stamp
        ]
        if not pending_files:
            return create_empty_df(
                table.dataset.spark, StructType.fromDDL(REJECTION_SCHEMA)
            )
        parsed, batch_df = stage_fn(table, pending_files)
        check_unchanged(table.dataset.spark, pending_files)
        table.merge(batch_df, parsed.verdicts, mode)
    return parsed.rejected


def _load_all_services(
    dataset: Dataset,
    dialect: Dialect,
    files: Sequence[TripFile],
    mode: LoadMode,
    stage_fn: StageFunction = _stage_in_one_table,
) -> DataFrame:
    def load_service_files(table: RawTable) -> DataFrame:
        return load_files(
            table,
            [file for file in files if file.service == table.service],
            mode,
            stage_fn,
        )

    rejected_dfs = run_concurrently(
        dataset.spark, load_service_files, set_up_tables(dataset, dialect)
    )
    return reduce(DataFrame.union, rejected_dfs)


def load_rowstore(
    dataset: Dataset,
    deliveries: str,
    service: Service | None = None,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Merge delivered files on the seven-field hash in arrival order; return the rejections.

    If `service`, `year` and `month` are omitted, all files are loaded.
    """
    files = find_trip_files(dataset.spark, deliveries, service, Months.of(year, month))
    return _load_all_services(dataset, ROWSTORE, files, MANUAL)


def backfill(
    dataset: Dataset,
    source_dir: str,
    service: Service | None = None,
    first_month: str = Months.first,
    last_month: str = Months.last,
    dialect: Dialect = ROWSTORE,
) -> DataFrame:
    """Load a range of months (`YYYY-MM`, inclusive), oldest first; return the rejections."""
    files = find_trip_files(
        dataset.spark, source_dir, service, Months(first_month, last_month)
    )
    return _load_all_services(dataset, dialect, files, BACKFILL)


def load_partitioned(
    dataset: Dataset,
    deliveries: str,
    landing: str,
    service: Service | None = None,
    year: int | None = None,
    month: int | None = None,
) -> DataFrame:
    """Copy delivered files to the landing zone, read them there and merge on the five-field hash.

    Each month gets an external table over all its landed lines (e.g. `green_tripdata_2021_01_ext`)
    and a table of the hashed rows accepted by its latest load (`green_tripdata_2021_01`). For
    ad-hoc queries, `green_tripdata_landed` exposes all landed files as unvalidated columns.
    Extra trailing fields are ignored. Files are selected as in `load_rowstore`.
    """
    files = find_trip_files(dataset.spark, deliveries, service, Months.of(year, month))
    return _load_all_services(
        dataset, PARTITIONED, files, MANUAL, partial(_stage_by_month, landing)
    )


def _stage_by_month(
    landing: str, table: RawTable, files: Sequence[TripFile]
) -> tuple[ParsedFiles, DataFrame]:
    dataset, service = table.dataset, table.service
    months = sorted({file.month for file in files})
    service_dir = f"{landing}/{service.table}"
    copy_to_landing(dataset.spark, files, service_dir)
    schema = service.schema(PARTITIONED.format.types)
    dataset.define_table(f"{service.table}_landed", schema, _LANDED_CSV, service_dir)
    # Expose raw lines because no CSV reader mode allows extra fields but rejects missing ones.
    for month in months:
        table_name = f"{service.month_table(month)}_ext"
        location = f"{service_dir}/file_month={month}"
        dataset.define_table(table_name, "value string", _LANDED_LINES, location)
    scan_fn = partial(scan_landed_lines, dataset.spark, service, service_dir)
    parsed = read_validated_files(scan_fn, files, PARTITIONED.format)
    return parsed, _replace_month_tables(table, table.hashed(parsed.records), months)


def _replace_month_tables(
    table: RawTable, hashed_df: DataFrame, months: Sequence[str]
) -> DataFrame:
    """Write all monthly tables to a new directory in a single job and return their rows."""
    dataset, service = table.dataset, table.service
    output_dir = dataset.path(f"{service.table}_months/{uuid.uuid4().hex}")
    with_month_df = with_columns(hashed_df, file_month=file_month("filename"))
    with_month_df.write.partitionBy("file_month").parquet(output_dir)
    schema = hashed_df.schema.toNullable().toDDL()
    locations = {
        service.month_table(month): f"{output_dir}/file_month={month}"
        for month in months
    }
    for table_name, location in locations.items():
        dataset.define_table(table_name, schema, "parquet", location)
    return dataset.spark.read.schema(schema).parquet(*locations.values())
