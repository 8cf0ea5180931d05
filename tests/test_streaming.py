"""Tests for streaming queries with out-of-order micro-batches, restarts and a replayed batch."""

from pathlib import Path

import pytest

from meterhouse.layouts import GREEN
from meterhouse.loading import loaders
from meterhouse.loading.dialects import PARTITIONED, ROWSTORE
from meterhouse.loading.raw_tables import read_dataset_ledger, read_loaded_records
from meterhouse.plans.expected_sql import FULL_FACT
from meterhouse.retrieval.queries import ingest_document_store
from meterhouse.storage import Storage
from meterhouse.streaming import expected_sql, queries
from meterhouse.streaming.loads import start_monthly_loads
from meterhouse.streaming.sinks import await_all_queries
from tests.builders import (
    row_multiset,
    column,
    data_files,
    write_monthly_file,
    stopped_at,
    trip,
)
from tests.expected import assert_matches_sql
from tests.odd_tables import generate_edge_case_tables, write_table

STREAMED_TABLES = {
    "yellow_trips",
    "green_trips",
    "trip_file_lines",
    "product_responses",
    "release_notes",
}
EXPECTED_SQL = {
    queries.stream_validated_records: expected_sql.VALIDATED_RECORD_TOTALS,
    queries.stream_fct_trips: FULL_FACT,
    queries.stream_hourly_zone_demand: expected_sql.HOURLY_DEMAND,
    queries.stream_fare_alerts: expected_sql.FARE_ALERTS,
    queries.stream_tip_scoring: expected_sql.SCORED_FEATURES,
    queries.stream_brand_prices: expected_sql.RUNNING_BRAND_PRICES,
}


def run_incrementally(spark, query, base_dir: Path):
    tables = generate_edge_case_tables()
    data_dir = base_dir / "data"
    work_dir = base_dir / "work"
    for batch_id in range(3):
        for name, rows in tables.items():
            if name in STREAMED_TABLES:
                write_table(data_dir, name, rows[batch_id::3], part=f"part-{batch_id}")
            else:
                write_table(data_dir, name, rows)
        result_df = query(spark, str(data_dir), str(work_dir))
        if batch_id == 1:
            # Simulate a crash after writing this batch but before committing it to the checkpoint.
            commit_files = [
                *work_dir.rglob("commits/1"),
                *work_dir.rglob("commits/.1.crc"),
            ]
            assert commit_files
            for commit_file in commit_files:
                commit_file.unlink()
    return result_df, data_dir


@pytest.mark.parametrize("query", EXPECTED_SQL, ids=lambda query: query.__name__)
def test_batching_restarts_and_replays_do_not_change_result(spark, tmp_path, query):
    result_df, data_dir = run_incrementally(spark, query, tmp_path)
    assert_matches_sql(result_df.toArrow(), EXPECTED_SQL[query], data_dir)


def test_streamed_document_store_matches_batch_ingestion(spark, tmp_path):
    streamed_df, data_dir = run_incrementally(
        spark, queries.stream_document_store, tmp_path
    )
    columns = ("url", "note_id", "to_json(embedding)")
    assert row_multiset(streamed_df, *columns) == row_multiset(
        ingest_document_store(spark, str(data_dir)), *columns
    )


@pytest.mark.parametrize(
    "dialect", [ROWSTORE, PARTITIONED], ids=lambda dialect: dialect.name
)
def test_scheduled_loads_ingest_only_new_files(dataset, dialect, tmp_path):
    def run_loads():
        await_all_queries(start_monthly_loads(dataset, str(tmp_path), dialect))

    old_trip = trip("2020-11-01 09:00:00")
    duplicate_trip = trip()
    late_trip = trip("2009-01-01 09:00:00")
    write_monthly_file(tmp_path, "2021-02", [duplicate_trip], GREEN)
    write_monthly_file(
        tmp_path,
        "2021-01",
        [old_trip, duplicate_trip, duplicate_trip],
        GREEN,
        suffix="",
    )
    run_loads()
    initial_files = data_files(dataset.read(GREEN.table))

    write_monthly_file(
        tmp_path / "later",
        "2021-03",
        [duplicate_trip, late_trip, late_trip, trip(None)],
        GREEN,
    )
    with stopped_at(Storage, "move_all"):
        run_loads()
    run_loads()
    assert dataset.read("green_tripdata_staging").count() == 4
    assert initial_files < data_files(dataset.read(GREEN.table))
    records_df = read_loaded_records(dataset, dialect)
    actual = row_multiset(
        records_df, "year(pickup_datetime)", "substr(filename, -6, 2)"
    )
    assert actual == {
        (2020, "01"): 1,
        (2021, "01"): 2,
        (2009, "03"): 2,
        (None, "03"): 1,
    }


LOADERS = {
    "manual": loaders.load_rowstore,
    "backfill": loaders.backfill,
    "scheduled": lambda dataset, input_dir: await_all_queries(
        start_monthly_loads(dataset, input_dir, ROWSTORE)
    ),
}


@pytest.mark.parametrize("kind", LOADERS)
def test_all_loaders_produce_same_validation_results(dataset, tmp_path, kind):
    # Synthetic malformed values.
    invalid_values = [
        {"fare_amount": "NaN"},
        {"fare_amount": "1e3"},
        {"pickup_datetime": "2021"},
    ]
    for month, overrides in enumerate(
        [*invalid_values, {"trip_distance": "1.234"}, {}], 1
    ):
        write_monthly_file(tmp_path, f"2021-0{month}", [trip(), "", trip() | overrides])
    LOADERS[kind](dataset, str(tmp_path))
    ledger = (
        read_dataset_ledger(dataset, ROWSTORE)
        .orderBy("file_path")
        .drop("file_path")
        .collect()
    )
    invalid_columns = [
        "fare_amount",
        "fare_amount",
        "tpep_pickup_datetime",
        "trip_distance",
    ]
    assert list(map(tuple, ledger)) == [
        *(
            (kind, "rejected", 2, 1, 4, "invalid_value", name, 0, 0)
            for name in invalid_columns
        ),
        (kind, "loaded", 2, 0, None, None, None, 2, 16),
    ]
    assert column(
        read_loaded_records(dataset, ROWSTORE), "substr(filename, -6, 2)"
    ) == ["05", "05"]
