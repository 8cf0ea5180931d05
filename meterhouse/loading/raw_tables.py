"""Insert-only raw tables, one per service, storing each row with its hash and source filename."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterhouse.functions.filenames import file_month
from meterhouse.functions.text import literal
from meterhouse.functions.times import (
    to_date,
    month_start,
    ntz_to_utc_timestamp,
    utc_timestamp_to_ntz,
)
from meterhouse.layouts import SERVICES, TIMESTAMP_COLUMNS, Service
from meterhouse.loading.dialects import Dialect
from meterhouse.loading.ledger import MANUAL, LoadMode, build_load_entries, read_ledger
from meterhouse.operators.broadcasts import is_broadcastable
from meterhouse.operators.columns import with_columns
from meterhouse.operators.joins import get_rows_to_insert
from meterhouse.operators.sieves import Sieve
from meterhouse.sinks.catalog import Dataset
from meterhouse.sinks.tables import NULL_PARTITION
from meterhouse.sources.records import ParsedFiles
from meterhouse.storage import materialize

COLUMN_DESCRIPTIONS = {
    "unique_row_id": "MD5 of the fields that identify the record; a load skips hashes it has",
    "filename": "Monthly file that the record came in",
    "vendorid": "Provider of the meter: 1, 2 or 4",
    "pickup_datetime": "When the meter was switched on",
    "dropoff_datetime": "When the meter was switched off",
    "store_and_fwd_flag": "Y if the car was offline and sent the record later, otherwise N",
    "ratecodeid": "Tariff at the end of the trip, 1 to 6",
    "pulocationid": "Zone where the trip began",
    "dolocationid": "Zone where the trip ended",
    "passenger_count": "Riders, as keyed in by hand",
    "trip_distance": "Metered distance in miles",
    "fare_amount": "Metered fare in dollars; negative for a refund",
    "extra": "Peak and night surcharges in dollars",
    "mta_tax": "Transit tax in dollars",
    "tip_amount": "Tip in dollars; only card tips are recorded",
    "tolls_amount": "Tolls in dollars",
    "ehail_fee": "Fee in dollars for hailing by app",
    "improvement_surcharge": "Flat surcharge per trip in dollars",
    "total_amount": "Sum of all charges in dollars",
    "payment_type": "Way of paying, 1 to 6",
    "trip_type": "1 if hailed in the street, 2 if dispatched",
    "congestion_surcharge": "Surcharge in dollars for entering the congestion area",
}


def _select_rows_to_insert(
    batch_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Return the rows to insert, avoiding a shuffle for rows with a unique hash."""
    key = "unique_row_id"
    # Check the size of the whole batch because the planner underestimates the hash column.
    if is_broadcastable(batch_df):
        return get_rows_to_insert(batch_df, key, "turn", existing_df)
    hash_dfs = [df.select(key) for df in (batch_df, existing_df) if df is not None]
    bloom_filter = Sieve.of_repeated(*hash_dfs, always=True)
    candidates_df = materialize(bloom_filter.passing(batch_df), "contested")
    existing_candidates_df = (
        None if existing_df is None else bloom_filter.passing(existing_df)
    )
    return bloom_filter.stopped(batch_df).unionByName(
        get_rows_to_insert(candidates_df, key, "turn", existing_candidates_df)
    )


class RawTable:
    """A service's raw table in a dataset, created with table and column comments if missing."""

    def __init__(self, dataset: Dataset, service: Service, dialect: Dialect):
        self.dataset = dataset
        self.service = service
        self.dialect = dialect
        self.stored = dataset.open_table(
            service.table,
            self._schema(),
            dialect.partitioning(service.own_name("pickup_datetime")),
            f"{service.label} taxi trip records as delivered, without those seen in earlier files",
        )

    def _schema(self) -> StructType:
        types = {
            "unique_row_id": "string",
            "filename": "string",
            **self.dialect.format.types,
        }
        if self.dialect.warehouse_style:
            types |= {
                "unique_row_id": "binary",
                **dict.fromkeys(TIMESTAMP_COLUMNS, "timestamp"),
            }
        column_defs = (
            f"{self.service.own_name(name)} {types[name]} "
            f"COMMENT {literal(COLUMN_DESCRIPTIONS[name])}"
            for name in ("unique_row_id", "filename", *self.service.columns)
        )
        return StructType.fromDDL(", ".join(column_defs))

    def hashed(self, records_df: DataFrame) -> DataFrame:
        """Add the row hash and convert records to this table's schema, keeping `file_path`.

        The input must have `file_path`, `filename` and the shared columns.
        """
        types = self.dialect.format.types
        to_service_name = self.service.own_name
        row_id_expr = self.dialect.row_id
        column_exprs = {
            name: f"CAST({name} AS {types[name]})" for name in self.service.columns
        }
        if self.dialect.warehouse_style:
            row_id_expr = f"unhex({row_id_expr})"
            column_exprs |= {
                name: ntz_to_utc_timestamp(name) for name in TIMESTAMP_COLUMNS
            }
        return records_df.selectExpr(
            f"{row_id_expr} AS unique_row_id",
            "filename",
            *(
                f"{expr} AS {to_service_name(name)}"
                for name, expr in column_exprs.items()
            ),
            "file_path",
        )

    def stage(self, records_df: DataFrame) -> DataFrame:
        """Overwrite the staging table with the hashed records."""
        return self.dataset.reload_table(
            f"{self.service.table}_staging", self.hashed(records_df)
        )

    def load(self, records_df: DataFrame) -> None:
        """Stage and merge already-typed records. The table lock serializes concurrent loads."""
        with self.stored.exclusive():
            self.merge(
                self.stage(records_df),
                ParsedFiles.of_records(records_df).verdicts,
                MANUAL,
            )

    def merge(
        self, batch_df: DataFrame, validation_df: DataFrame, mode: LoadMode
    ) -> None:
        """Insert the rows whose hash is not already in this table or in an earlier file.

        The per-file validation results are written to the ledger in the same commit.
        """
        existing_df = (
            self._rows_sharing_a_day(batch_df) if self.stored.partitions() else None
        )
        inserts_df = _select_rows_to_insert(
            with_columns(batch_df, turn=mode.order), existing_df
        )
        entries_df = build_load_entries(self.stored, mode, validation_df, inserts_df)
        bulk_condition = (
            None if is_broadcastable(batch_df) else self._is_in_file_month()
        )
        self.stored.append(
            inserts_df.drop("file_path", "turn"), entries_df, bulk_condition
        )

    def _is_in_file_month(self) -> Column:
        """Return a predicate for rows dated within their source file's month.

        Batches are clustered by file, so these rows span only a few partitions per task.
        """
        first_day = f"try_cast({file_month('filename')} AS date)"
        return F.expr(
            f"{month_start(self.stored.partitioning.expression)} = {first_day}"
        )

    def _rows_sharing_a_day(self, batch_df: DataFrame) -> DataFrame:
        """Return the existing rows whose hash could match a row in the batch.

        The hash includes both timestamps but skips nulls, so a drop-off-only record hashes the same
        as a pickup-only record with that timestamp. Match on the first non-null timestamp's date.
        """
        timestamp_expr = (
            f"coalesce({', '.join(map(self.service.own_name, TIMESTAMP_COLUMNS))})"
        )
        epoch_day = F.expr(f"unix_date({to_date(timestamp_expr)})")
        partition_dir = F.expr(self.dialect.partitioning(timestamp_expr).folder)
        partition_days = batch_df.select(partition_dir, epoch_day).distinct().collect()
        null_partition = f"{self.stored.partitioning.column}={NULL_PARTITION}"
        pruned_df = self.stored.read(
            {null_partition, *(partition for partition, _ in partition_days)}
        )
        return pruned_df.where(
            epoch_day.isNull() | epoch_day.isin([day for _, day in partition_days])
        )

    def records(self) -> DataFrame:
        """Return the stored rows in the shared schema, with wall-clock times and hex hashes."""
        df = self.stored.read().selectExpr(
            f"'{self.service.label}' AS service_type",
            "unique_row_id",
            "filename",
            *self.service.shared_columns(self.dialect.format.types),
        )
        if not self.dialect.warehouse_style:
            return df
        timestamp_exprs = {
            name: utc_timestamp_to_ntz(name) for name in TIMESTAMP_COLUMNS
        }
        df = with_columns(
            df, unique_row_id="lower(hex(unique_row_id))", **timestamp_exprs
        )
        return with_columns(df, pickup_date=to_date("pickup_datetime"))


def set_up_tables(dataset: Dataset, dialect: Dialect) -> list[RawTable]:
    """Create each service's raw table if it does not exist, preserving existing rows."""
    return [RawTable(dataset, service, dialect) for service in SERVICES]


def read_loaded_records(dataset: Dataset, dialect: Dialect) -> DataFrame:
    """Return the union of all raw tables in a dataset."""
    return reduce(
        DataFrame.union, (table.records() for table in set_up_tables(dataset, dialect))
    )


def read_dataset_ledger(dataset: Dataset, dialect: Dialect) -> DataFrame:
    """Return the load status of every file submitted to a dataset's raw tables."""
    ledger_dfs = (
        read_ledger(table.stored) for table in set_up_tables(dataset, dialect)
    )
    return reduce(DataFrame.union, ledger_dfs).drop("stamp", "turn")


def describe_tables(dataset: Dataset) -> DataFrame:
    """Return catalog metadata for the raw tables' non-partition columns, with table row counts."""

    def describe_table(table_name: str) -> DataFrame:
        columns = dataset.spark.catalog.listColumns(dataset.qualified(table_name))
        column_structs = ", ".join(
            f"({literal(column.name)}, {position}, '{column.dataType}', {literal(column.description)})"
            for position, column in enumerate(columns, 1)
            if not column.isPartition
        )
        row_count_df = dataset.read(table_name).selectExpr("count(*) AS table_rows")
        return row_count_df.selectExpr(
            f"'{table_name}' AS table_name",
            f"inline(array({column_structs})) AS (column_name, column_position, data_type, description)",
            "table_rows",
        )

    return reduce(
        DataFrame.union, (describe_table(service.table) for service in SERVICES)
    )
