"""Export monthly files to Parquet."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.filenames import file_month, parent_name
from meterhouse.functions.numbers import to_decimal
from meterhouse.layouts import parse_filename
from meterhouse.operators.columns import with_columns, aggregate_by
from meterhouse.session import run_concurrently
from meterhouse.sources.tables import RawTrips, filter_by_file_month, list_filenames
from meterhouse.storage import Storage


def export_files(raw: RawTrips, root: str, filenames: Sequence[str]) -> list[str]:
    """Write each monthly file's rows to a separate folder, adding a numeric `month` column.

    Folders are named like `green_tripdata_2021_01`. Re-exporting a file overwrites only its own
    folder. Returns the folders written.
    """
    spark = next(iter(raw.values())).sparkSession
    folders = {service: {} for service in raw}
    for filename in filenames:
        service, month = parse_filename(filename)
        folders[service][filename] = f"{root}/{service.month_table(month)}"
    run_concurrently(
        spark,
        lambda service: _write_export_folders(raw[service], root, folders[service]),
        raw,
    )
    return [
        folder
        for service_folders in folders.values()
        for folder in service_folders.values()
    ]


def _write_export_folders(
    trips: DataFrame, root: str, folders: Mapping[str, str]
) -> None:
    """Overwrite existing folders one at a time, and write all new ones in a single pass."""
    storage = Storage(trips.sparkSession, root)
    df = with_columns(trips, month=f"CAST(right({file_month('filename')}, 2) AS int)")
    new_files = [
        filename for filename, folder in folders.items() if not storage.exists(folder)
    ]
    for filename in folders.keys() - new_files:
        df.where(df["filename"] == filename).write.parquet(
            folders[filename], mode="overwrite"
        )
    if new_files:
        staging_dir = storage.new_draft(root)
        new_rows = with_columns(
            df.where(df["filename"].isin(new_files)), file="filename"
        )
        new_rows.write.partitionBy("file").parquet(staging_dir)
        for partition in storage.names(staging_dir, "file=*"):
            storage.move(
                f"{staging_dir}/{partition}", folders[partition.removeprefix("file=")]
            )
        storage.discard(staging_dir)


def export_months(raw: RawTrips, root: str, month: str | None = None) -> list[str]:
    """Export one file month (`YYYY-MM`) for every service, or all months by default."""
    filtered = filter_by_file_month(raw, month, month) if month else raw
    return export_files(raw, root, list_filenames(filtered))


def export_totals(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Compute control totals by reading back the exported folders."""
    df = spark.read.schema("month int, total_amount double").parquet(*folders)
    return aggregate_by(
        with_columns(df, folder_name=parent_name("_metadata.file_path")),
        ["folder_name", "month"],
        row_count="count(*)",
        total_amount=f"sum({to_decimal('total_amount')})",
    )
