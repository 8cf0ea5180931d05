"""Tests for file ingestion. All malformed lines are synthetic test data."""

from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from meterhouse.layouts import GREEN, YELLOW
from meterhouse.loading import export, loaders, maintenance, queries
from meterhouse.loading.dialects import PARTITIONED, ROWSTORE
from meterhouse.loading.raw_tables import (
    RawTable,
    read_dataset_ledger,
    read_loaded_records,
)
from meterhouse.quality.files import quarantine_records
from meterhouse.sinks.catalog import create_scratch_dataset
from meterhouse.sinks.tables import StoredTable, by_day
from meterhouse.sources.records import extract_records
from meterhouse.sources.tables import read_table
from meterhouse.storage import Storage
from tests.builders import (
    row_multiset,
    column,
    data_files,
    write_monthly_file,
    line,
    build_raw_trip_tables,
    stopped_at,
    trip,
    write_lines,
)
from tests.odd_tables import header

A, B, C = (trip(f"2021-01-0{day} 23:30:00") for day in (1, 2, 3))
REFUND_OF_A = A | {"fare_amount": -7.0}
DAY_AND_FILE_EXPRS = ("day(pickup_datetime)", "substring(filename, -6, 2)")

both_dialects = pytest.mark.parametrize(
    "dialect", [ROWSTORE, PARTITIONED], ids=lambda d: d.name
)


def load(dataset, dialect, source_dir: Path, *filters):
    if dialect is ROWSTORE:
        return loaders.load_rowstore(dataset, str(source_dir), *filters)
    return loaders.load_partitioned(
        dataset, str(source_dir), dataset.path("landing"), *filters
    )


def test_dialects_handle_extra_fields_and_refunds_differently(spark, tmp_path):
    write_monthly_file(tmp_path / "d1", "2021-02", [A, A])
    write_monthly_file(tmp_path / "d2", "2021-01", [A, REFUND_OF_A], suffix="")
    write_monthly_file(tmp_path / "d3", "2021-01", [line(B) + ","])
    write_monthly_file(
        tmp_path / "d4", "2021-03", [C, line(C | {"fare_amount": "seven"})]
    )
    rowstore = create_scratch_dataset(spark, "a")
    partitioned = create_scratch_dataset(spark, "b")

    rejected_df = load(rowstore, ROWSTORE, tmp_path)
    assert row_multiset(
        rejected_df, "left(file_path, 2)", "line_no", "reason", "column_name"
    ) == Counter(
        [("d3", 2, "too_many_fields", None), ("d4", 3, "invalid_value", "fare_amount")]
    )
    assert row_multiset(
        read_loaded_records(rowstore, ROWSTORE), *DAY_AND_FILE_EXPRS
    ) == {(1, "02"): 2, (1, "01"): 1}

    assert column(load(partitioned, PARTITIONED, tmp_path), "left(file_path, 2)") == [
        "d4"
    ]
    loaded_df = read_loaded_records(partitioned, PARTITIONED)
    assert row_multiset(loaded_df, *DAY_AND_FILE_EXPRS) == {(1, "02"): 2, (2, "01"): 1}


@both_dialects
def test_interrupted_load_recovers_and_rerun_is_idempotent(dataset, dialect, tmp_path):
    records = [A, A, trip(None), trip("2009-01-01 00:00:00")]
    write_monthly_file(tmp_path, "2021-01", records)
    with stopped_at(Storage, "move_all"):
        load(dataset, dialect, tmp_path)
    write_monthly_file(tmp_path, "2021-01", records)
    load(dataset, dialect, tmp_path)
    assert dataset.read(YELLOW.table).count() == 4
    assert row_multiset(
        read_dataset_ledger(dataset, dialect), "status", "inserted_rows"
    ) == {("loaded", 4): 1}


def test_ledger_records_every_rejected_file(dataset, tmp_path, caplog):
    for index in range(60):
        write_monthly_file(tmp_path / f"d{index}", "2021-01", ["cut sho"])
    assert (
        load(dataset, ROWSTORE, tmp_path).count() == caplog.text.count("left out") == 60
    )
    assert row_multiset(
        read_dataset_ledger(dataset, ROWSTORE), "status", "first_bad_line"
    ) == {("rejected", 2): 60}


def test_corrected_file_replaces_landed_copy_and_old_deliveries_are_skipped(
    dataset, tmp_path
):
    filename = YELLOW.filename("2021-01")
    delivery_dir = tmp_path / "day=1 é"
    for part in ("part-0.csv.gz", "part-1.csv.gz"):
        write_lines(
            delivery_dir / f"{filename}.gz" / part, [header(YELLOW), line(A), "cut sho"]
        )
    assert column(load(dataset, PARTITIONED, tmp_path), "file_path") == [
        f"day=1 é/{filename}"
    ]
    corrected_bytes = f"{header(YELLOW)}\r\n{line(A)}\r\n{line(B)}".encode()
    (delivery_dir / filename).write_bytes(corrected_bytes)
    assert load(dataset, PARTITIONED, tmp_path).isEmpty()
    (landed_file,) = data_files(dataset.read("yellow_tripdata_2021_01_ext"))
    assert landed_file.read_bytes() == corrected_bytes

    write_monthly_file(tmp_path / "later", "2021-01", [B, C, C])
    load(dataset, PARTITIONED, tmp_path)
    assert (
        column(dataset.read("yellow_tripdata_2021_01"), "left(file_path, 5)")
        == ["later"] * 3
    )
    counts_by_day = row_multiset(
        read_loaded_records(dataset, PARTITIONED), "day(pickup_datetime)"
    )
    assert counts_by_day == {(1,): 1, (2,): 1, (3,): 2}


@both_dialects
def test_keeps_duplicates_across_parts_of_same_file(dataset, dialect, tmp_path):
    for part in ("part-0.csv.gz", "part-1.csv.gz"):
        write_lines(
            tmp_path / f"{YELLOW.filename('2021-01')}.gz" / part,
            [header(YELLOW), line(A)],
        )
    assert load(dataset, dialect, tmp_path).isEmpty()
    assert row_multiset(read_loaded_records(dataset, dialect), *DAY_AND_FILE_EXPRS) == {
        (1, "01"): 2
    }


def test_staging_table_contains_only_current_batch(dataset, tmp_path):
    write_monthly_file(tmp_path, "2021-01", [A, B])
    write_monthly_file(tmp_path, "2021-02", [C])
    for month in (1, 2):
        load(dataset, ROWSTORE, tmp_path, YELLOW, 2021, month)
    assert dataset.read("yellow_tripdata_staging").count() == 1
    assert dataset.read("yellow_tripdata").count() == 3


def test_partitioned_load_creates_landed_files_and_monthly_tables(dataset, tmp_path):
    records = [line(A | {"store_and_fwd_flag": ' "N",'}, GREEN), "", line(B, GREEN)]
    write_monthly_file(tmp_path, "2021-01", records, GREEN)
    load(dataset, PARTITIONED, tmp_path)
    (landed_file,) = Path(dataset.path("landing").removeprefix("file:")).rglob("part-*")
    assert landed_file.read_text().splitlines() == [header(GREEN), *records]
    assert dataset.read("green_tripdata_2021_01_ext").count() == 4
    assert column(dataset.read("green_tripdata_2021_01"), "length(unique_row_id)") == [
        16,
        16,
    ]
    assert column(dataset.read(GREEN.table), "pickup_date") == [
        date(2021, 1, 1),
        date(2021, 1, 2),
    ]


def test_partition_dates_use_utc_regardless_of_session_timezone(dataset, tmp_path):
    write_monthly_file(
        tmp_path, "2021-01", [trip("2021-01-02 00:30:00"), trip("2021-01-02 23:30:00")]
    )
    loaders.backfill(dataset, str(tmp_path), dialect=PARTITIONED)
    assert column(dataset.read(YELLOW.table), "pickup_date") == [date(2021, 1, 2)] * 2


@both_dialects
def test_backfill_matches_incremental_monthly_loads(spark, dialect, tmp_path):
    # Pickup-only and drop-off-only trips with the same timestamp share a hash but not a partition.
    early = "2019-05-05 05:00:00"
    late = "2019-08-08 08:00:00"
    write_monthly_file(
        tmp_path, "2021-01", [A, A, B, trip(early, None), trip(None, late)]
    )
    write_monthly_file(
        tmp_path, "2021-02", [B, C, C, trip(None, early), trip(late, None)]
    )
    bulk_dataset = create_scratch_dataset(spark, "a")
    incremental_dataset = create_scratch_dataset(spark, "b")
    loaders.backfill(bulk_dataset, str(tmp_path), dialect=dialect)
    for month in ("2021-01", "2021-02"):
        loaders.backfill(
            incremental_dataset, str(tmp_path), YELLOW, month, month, dialect
        )
    loaded_df = read_loaded_records(bulk_dataset, dialect)
    assert row_multiset(loaded_df) == row_multiset(
        read_loaded_records(incremental_dataset, dialect)
    )
    expected = {(1, "01"): 2, (2, "01"): 1, (5, "01"): 1, (None, "01"): 1, (3, "02"): 2}
    assert row_multiset(loaded_df, *DAY_AND_FILE_EXPRS) == expected


def test_withdrawing_file_restores_rows_deduplicated_against_it(dataset, tmp_path):
    write_monthly_file(tmp_path, "2021-01", [A, B, trip("2009-01-01 00:00:00")])
    write_monthly_file(tmp_path, "2021-02", [A, A, C])
    write_monthly_file(tmp_path, "2021-03", [A, B])
    loaders.backfill(dataset, str(tmp_path))

    def withdraw(month: str) -> Counter:
        table = RawTable(dataset, YELLOW, ROWSTORE)
        maintenance.withdraw_delivered_file(
            table, YELLOW.filename(month), str(tmp_path)
        )
        return row_multiset(table.records(), *DAY_AND_FILE_EXPRS)

    with stopped_at(StoredTable, "register"):
        withdraw("2021-01")
    assert withdraw("2021-01") == {(1, "02"): 2, (2, "03"): 1, (3, "02"): 1}
    assert withdraw("2021-02") == {(1, "03"): 1, (2, "03"): 1}
    assert dataset.read(YELLOW.table).count() == 2
    ledger = row_multiset(
        read_dataset_ledger(dataset, ROWSTORE),
        "status",
        "inserted_rows",
        "inserted_amount",
    )
    assert ledger == {("withdrawn", 0, 0): 2, ("loaded", 2, 16): 1}


def test_compaction_merges_small_files_and_skips_other_partitions(spark, tmp_path):
    def open_table() -> StoredTable:
        return StoredTable(spark, str(tmp_path), by_day("time"))

    df = spark.range(0, 3_000, 1, 1).selectExpr(
        "md5(string(id)) AS text",
        "if(id < 2900, TIMESTAMP_NTZ '2021-01-01', NULL) AS time",
    )
    open_table().append(
        df.limit(1).selectExpr("text", "TIMESTAMP_NTZ '2021-01-02' AS time")
    )
    untouched_files = data_files(open_table().read())
    for _ in range(5):
        open_table().append(df.selectExpr("md5(concat(text, uuid())) AS text", "time"))
    rows_before = row_multiset(open_table().read())
    total_bytes = sum(file.stat().st_size for file in data_files(open_table().read()))

    with stopped_at(Storage, "create"):
        maintenance.compact(open_table(), target_bytes=total_bytes * 2 // 3)
    assert (
        len(maintenance.compact(open_table(), target_bytes=total_bytes * 2 // 3)) == 2
    )
    assert maintenance.compact(open_table(), target_bytes=total_bytes * 2 // 3) == set()
    assert column(maintenance.get_partition_file_stats(open_table()), "data_files") == [
        1,
        1,
        2,
    ]
    assert maintenance.compact(open_table()) == {"pickup_date=2021-01-01"}
    assert len(data_files(open_table().read())) == 3 and untouched_files < data_files(
        open_table().read()
    )
    assert row_multiset(open_table().read()) == rows_before


def test_export_overwrites_only_selected_month_directory(spark, tmp_path):
    original_tables = build_raw_trip_tables(spark, {"2020-12": [A], "2021-01": [B]})
    corrected_tables = build_raw_trip_tables(
        spark, {"2020-12": [A, B, C], "2021-01": [A, A]}
    )
    export_dirs = export.export_months(original_tables, str(tmp_path))
    export.export_months(corrected_tables, str(tmp_path), "2021-01")
    totals = row_multiset(
        export.export_totals(spark, export_dirs), "folder_name", "month", "row_count"
    )
    assert totals == {
        ("yellow_tripdata_2020_12", 12, 1): 1,
        ("yellow_tripdata_2021_01", 1, 2): 1,
    }
    for export_dir in export_dirs:
        assert spark.read.parquet(export_dir).columns == [
            *original_tables[YELLOW].columns,
            "month",
        ]


def test_setup_describes_every_column_and_preserves_rows(spark, odd_dir):
    column_metadata = (
        queries.setup_warehouse_tables(spark, odd_dir)
        .orderBy("column_position")
        .collect()
    )
    for service in (YELLOW, GREEN):
        source_df = read_table(spark, odd_dir, f"{service.name}_trips")
        columns = [row for row in column_metadata if row.table_name == service.table]
        assert [row.column_name for row in columns] == [
            "unique_row_id",
            *source_df.columns,
        ]
        assert [row.data_type for row in columns[:4]] == [
            "binary",
            "string",
            "string",
            "timestamp",
        ]
        assert {row.table_rows for row in columns} == {source_df.count()}
        assert all(row.description for row in columns)


def test_quarantine_routes_each_record_exactly_once(spark, odd_dir, tmp_path):
    lines_df = read_table(spark, odd_dir, "trip_file_lines")
    key_columns = ("file_path", "line_no")
    for _ in range(2):
        quarantined_df = quarantine_records(
            lines_df, str(tmp_path / "good"), str(tmp_path / "bad")
        )
    valid_df = spark.read.parquet(str(tmp_path / "good"))
    assert row_multiset(valid_df, *key_columns) + row_multiset(
        quarantined_df, *key_columns
    ) == row_multiset(extract_records(lines_df), *key_columns)
