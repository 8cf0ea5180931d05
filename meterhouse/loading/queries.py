"""Table setup, export and maintenance queries over the trip tables in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from meterhouse.layouts import Service, parse_filename
from meterhouse.loading import export, maintenance
from meterhouse.loading.dialects import PARTITIONED, ROWSTORE
from meterhouse.loading.raw_tables import RawTable, describe_tables, set_up_tables
from meterhouse.operators.joins import look_up
from meterhouse.session import run_concurrently
from meterhouse.sinks.catalog import create_scratch_dataset
from meterhouse.sources.tables import list_filenames, read_raw_trips
from meterhouse.storage import materialize, scratch_path


def _to_source_records(trips_df: DataFrame, service: Service) -> DataFrame:
    return trips_df.selectExpr(
        "filename AS file_path", "filename", *service.shared_columns()
    )


def setup_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the day-partitioned raw tables, rerun setup, and describe them."""
    dataset = create_scratch_dataset(spark, "warehouse")
    trips_by_service = read_raw_trips(spark, data_dir)

    def populate_table(table: RawTable) -> None:
        records_df = _to_source_records(trips_by_service[table.service], table.service)
        table.stored.append(table.hashed(records_df).drop("file_path"))

    run_concurrently(spark, populate_table, set_up_tables(dataset, PARTITIONED))
    set_up_tables(dataset, PARTITIONED)
    return describe_tables(dataset)


def export_month_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all months, re-export each service's latest month, and return the control totals."""
    trips_by_service = read_raw_trips(spark, data_dir)
    export_root = scratch_path(spark, "export")
    filenames = list_filenames(trips_by_service)
    month_dirs = export.export_files(trips_by_service, export_root, filenames)
    latest_files = {parse_filename(filename)[0]: filename for filename in filenames}
    export.export_files(trips_by_service, export_root, list(latest_files.values()))
    return export.export_totals(spark, month_dirs)


def withdraw_loaded_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw each service's oldest file and report per-file row counts before and after."""
    dataset = create_scratch_dataset(spark, "raw")
    trips_by_service = read_raw_trips(spark, data_dir)
    oldest_files = {
        parse_filename(name)[0]: name
        for name in reversed(list_filenames(trips_by_service))
    }

    def withdraw_oldest_file(table: RawTable) -> DataFrame:
        records_df = _to_source_records(trips_by_service[table.service], table.service)
        table.load(records_df)
        before_df = materialize(
            maintenance.compute_file_totals(table.stored.read()), "before"
        )
        if table.service in oldest_files:
            maintenance.withdraw_file(table, oldest_files[table.service], records_df)
        after_df = maintenance.compute_file_totals(table.stored.read())
        files_df = records_df.select("filename").distinct()
        files_df = look_up(
            files_df, "filename", before_df, "filename", {"rows_before": "row_count"}
        )
        return files_df.join(after_df, "filename", "left").selectExpr(
            "filename",
            "coalesce(rows_before, 0) AS rows_before",
            "coalesce(row_count, 0) AS rows_after",
            "coalesce(total_amount, 0) AS amount_after",
        )

    report_dfs = run_concurrently(
        spark, withdraw_oldest_file, set_up_tables(dataset, ROWSTORE)
    )
    return reduce(DataFrame.union, report_dfs)
