"""Tests for shuffle write volume, using synthetic trips padded with a long store_and_fwd_flag."""

from contextlib import contextmanager, suppress
from pathlib import Path

import pytest

from meterhouse.layouts import YELLOW
from meterhouse.loading import loaders
from meterhouse.loading.dialects import DIALECTS
from meterhouse.loading.maintenance import withdraw_file
from meterhouse.loading.raw_tables import RawTable, read_dataset_ledger
from meterhouse.operators import broadcasts, sieves
from meterhouse.operators.columns import with_columns
from meterhouse.operators.sieves import Sieve
from meterhouse.plans import refresh
from meterhouse.plans.marts import Lookups, read_lookups, build_trip_fact
from meterhouse.quality.audits import find_duplicate_groups
from meterhouse.quality.freshness import (
    compare_with_rebuild,
    filter_by_high_water_marks,
)
from meterhouse.sinks import tables
from meterhouse.sinks.files import write_csv
from meterhouse.sources.tables import SCHEMAS, union_raw_trips
from meterhouse.storage import materialize
from meterhouse.streaming.loads import start_monthly_loads
from meterhouse.streaming.sinks import await_all_queries
from meterhouse.streaming.trips import start_fact_updates
from tests.builders import row_multiset, build_raw_trip_tables, trip

TRIPS, RESENT = 3_000, 60
JANUARY, FEBRUARY = map(YELLOW.filename, ("2021-01", "2021-02"))
WIDE_FLAG_EXPR = (
    f"concat({', '.join(f'sha2(concat({salt}, id), 512)' for salt in range(8))})"
)
RECORD_BYTES = (2 * TRIPS + RESENT) * 1024


@pytest.fixture(autouse=True)
def only_lookups_are_small(settings, monkeypatch):
    settings(autoBroadcastJoinThreshold=100)
    monkeypatch.setattr(broadcasts, "BROADCAST_BYTES", 20_000)


@pytest.fixture(scope="module")
def raw(spark):
    """Build two months of trips; the February file resends some January trips with a tip added."""

    def build_file_records(filename: str, month: str, count: int):
        return with_columns(
            spark.range(0, count, 1, 2).crossJoin(
                template_tables[YELLOW].hint("broadcast")
            ),
            filename=f"'{filename}'",
            tpep_pickup_datetime=f"TIMESTAMP_NTZ '{month}-01' + id * INTERVAL 1 MINUTE",
            pulocationid="nullif(id % 30, 0)",
            store_and_fwd_flag=WIDE_FLAG_EXPR,
        ).drop("id")

    template_tables = build_raw_trip_tables(spark, {"2021-01": [trip()]})
    yellow_df = build_file_records(JANUARY, "2021-01", TRIPS).union(
        build_file_records(FEBRUARY, "2021-02", TRIPS)
    )
    resent_df = with_columns(
        build_file_records(FEBRUARY, "2021-01", RESENT), tip_amount="1D"
    )
    raw_tables = template_tables | {YELLOW: yellow_df.union(resent_df)}
    return {service: materialize(df, "trips") for service, df in raw_tables.items()}


@contextmanager
def shuffling_under(spark, max_ratio: float):
    """Assert that the block writes less than `max_ratio * RECORD_BYTES` of shuffle data."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    bytes_written = 0
    yield
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            bytes_written += file.stat().st_size
    assert bytes_written < max_ratio * RECORD_BYTES


@pytest.mark.parametrize("words", [1, 2**20])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieves, "SIEVE_WORDS", words)
    df = spark.range(9_000).selectExpr("int(nullif(id, 0)) AS key")
    bloom_filter = Sieve.of(
        spark.range(3_000).selectExpr("nullif(id, 0) AS key"), ["key"]
    )
    candidates = row_multiset(bloom_filter.passing(df))
    assert candidates.keys() >= {(key or None,) for key in range(3_000)}
    assert candidates + row_multiset(bloom_filter.stopped(df)) == row_multiset(df)
    assert words == 1 or len(candidates) < 3_010


def test_duplicate_grouping_shuffles_only_duplicate_trips(spark, raw):
    with shuffling_under(spark, 0.3):
        groups_df = find_duplicate_groups(union_raw_trips(raw))
        assert row_multiset(groups_df, "row_count", "file_count", "kind") == {
            (2, 2, "values_differ"): RESENT
        }


def test_load_and_withdrawal_shuffle_only_conflicting_and_late_rows(
    spark, raw, dataset
):
    table = RawTable(dataset, YELLOW, DIALECTS["rowstore"])
    records_df = with_columns(union_raw_trips(raw), file_path="filename")
    with shuffling_under(spark, 0.3):
        table.load(records_df)
        assert row_multiset(table.records(), "filename") == {
            (JANUARY,): TRIPS,
            (FEBRUARY,): TRIPS,
        }
        withdraw_file(table, JANUARY, records_df)
    assert row_multiset(table.records(), "filename") == {(FEBRUARY,): TRIPS + RESENT}
    inserted_counts = row_multiset(
        read_dataset_ledger(dataset, table.dialect), "inserted_rows"
    )
    assert inserted_counts == {(0,): 1, (TRIPS + RESENT,): 1}


def test_rebuild_comparison_does_not_reshuffle_fact_tables(spark, raw, sample_dir):
    lookups = read_lookups(spark, sample_dir)
    with shuffling_under(spark, 2.3):
        stored_df = build_trip_fact(filter_by_high_water_marks(raw), lookups).where(
            "month(pickup_datetime) = 1"
        )
        diff_df = compare_with_rebuild(build_trip_fact(raw, lookups), stored_df)
        assert row_multiset(diff_df, "finding") == {
            ("missing",): TRIPS,
            ("stale",): RESENT,
        }


def write_file(raw, filename: str, output_dir: Path) -> None:
    records_df = raw[YELLOW].where(f"filename = '{filename}'").drop("filename")
    write_csv(records_df, str(output_dir / filename))


@pytest.mark.parametrize("dialect", DIALECTS.values(), ids=DIALECTS)
def test_scheduled_loads_do_not_shuffle_rows_within_file_month(
    spark, raw, dataset, dialect, tmp_path
):
    with shuffling_under(spark, 0.3):
        for filename in (FEBRUARY, JANUARY):
            write_file(raw, filename, tmp_path)
            await_all_queries(start_monthly_loads(dataset, str(tmp_path), dialect))
    counts_by_file = row_multiset(dataset.read(YELLOW.table), "filename")
    assert counts_by_file == {(JANUARY,): TRIPS - RESENT, (FEBRUARY,): TRIPS + RESENT}


def test_backfill_does_not_shuffle_rows_within_file_month(
    spark, raw, dataset, tmp_path
):
    for filename in (JANUARY, FEBRUARY):
        write_file(raw, filename, tmp_path)
    with shuffling_under(spark, 0.3):
        loaders.backfill(dataset, str(tmp_path))
    assert row_multiset(dataset.read(YELLOW.table), "filename") == {
        (JANUARY,): TRIPS,
        (FEBRUARY,): TRIPS,
    }


@pytest.fixture
def fact(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BULK_ROWS", 100)
    return refresh.open_trip_table(spark, str(tmp_path / "fact"))


def assert_resent_records_upserted(fact) -> None:
    actual = row_multiset(fact.read(), "tip_amount", "length(store_and_fwd_flag)")
    assert actual == {(None, 1024): 2 * TRIPS - RESENT, (1, 1024): RESENT}


def test_refresh_shuffles_new_trips_once(spark, raw, fact, sample_dir):
    with shuffling_under(spark, 1.3):
        refresh.refresh_fact(fact, raw, read_lookups(spark, sample_dir))
    assert_resent_records_upserted(fact)


def test_reading_upserted_table_avoids_full_shuffle(spark, raw, fact, sample_dir):
    with shuffling_under(spark, 1.3):
        refresh.upsert_trips(fact, raw, read_lookups(spark, sample_dir).payment_types)
    with shuffling_under(spark, 0.3):
        assert_resent_records_upserted(fact)


def test_stream_shuffles_new_trips_once(spark, raw, fact, sample_dir, tmp_path):
    input_dir = str(tmp_path / "inbox")
    lookups = read_lookups(spark, sample_dir)
    with shuffling_under(spark, 1.3):
        for filename in (JANUARY, FEBRUARY):
            raw[YELLOW].where(f"filename = '{filename}'").write.parquet(
                input_dir, mode="append"
            )
            streams = {
                YELLOW: spark.readStream.schema(raw[YELLOW].schema).parquet(input_dir)
            }
            await_all_queries(
                [start_fact_updates(streams, lookups, fact, str(tmp_path / "progress"))]
            )
    assert_resent_records_upserted(fact)


def test_scheduled_load_compresses_hex_text_to_about_half_size(raw, dataset, tmp_path):
    for filename in (JANUARY, FEBRUARY):
        write_file(raw, filename, tmp_path)
    await_all_queries(start_monthly_loads(dataset, str(tmp_path), DIALECTS["rowstore"]))
    expected_counts = {
        YELLOW.table: 2 * TRIPS,
        f"{YELLOW.table}_staging": 2 * TRIPS + RESENT,
    }
    for table_name, row_count in expected_counts.items():
        assert row_multiset(dataset.read(table_name), "length(store_and_fwd_flag)") == {
            (1024,): row_count
        }
        files = Path(dataset.path(table_name).removeprefix("file:")).rglob("*.parquet")
        assert 0 < sum(file.stat().st_size for file in files) < 0.7 * RECORD_BYTES


def test_medium_sized_load_does_not_shuffle_full_hashes(spark, dataset, monkeypatch):
    monkeypatch.setattr(broadcasts, "BROADCAST_BYTES", 200_000)
    template_df = union_raw_trips(build_raw_trip_tables(spark, {"2021-01": [trip()]}))
    numbered_df = spark.range(0, 20_000, 1, 2).crossJoin(template_df.hint("broadcast"))
    records_df = with_columns(
        numbered_df, fare_amount="double(id)", file_path="filename"
    ).drop("id")
    table = RawTable(dataset, YELLOW, DIALECTS["rowstore"])
    with shuffling_under(spark, 0.1):
        table.load(records_df)
    assert row_multiset(table.records(), "fare_amount") == {
        (fare,): 1 for fare in range(20_000)
    }


def test_merging_late_rows_does_not_shuffle_keys_of_earlier_months(
    spark, fact, monkeypatch
):
    def build_trips(start_id: int, count: int, month: str, state: str):
        return spark.range(start_id, start_id + count, 1, 2).selectExpr(
            "md5(string(nullif(id, 0))) AS trip_id",
            f"TIMESTAMP_NTZ '{month}-01' AS pickup_datetime",
            f"'{state}' AS state",
        )

    def of_repeated_spy(*key_dfs):
        key_counts.extend(df.count() for df in key_dfs)
        return original_of_repeated(*key_dfs)

    key_counts = []
    original_of_repeated = Sieve.of_repeated
    monkeypatch.setattr(Sieve, "of_repeated", of_repeated_spy)
    fact.merge(build_trips(0, 200_000, "2021-01", "old"), ["trip_id"])
    batch_df = build_trips(200_000, TRIPS, "2021-02", "new").union(
        build_trips(-10, RESENT, "2021-01", "late")
    )
    with shuffling_under(spark, 0.1):
        fact.merge(batch_df, ["trip_id"])
    assert TRIPS < sum(key_counts) < 2 * TRIPS
    unchanged_count = 200_000 - (RESENT - 10)
    assert row_multiset(fact.read(), "state") == {
        ("old",): unchanged_count,
        ("late",): RESENT,
        ("new",): TRIPS,
    }


def test_stream_shuffles_only_duplicate_trips(spark, raw, fact, tmp_path):
    def build_lookup(table_name: str, row: tuple):
        return materialize(
            spark.createDataFrame([row], SCHEMAS[table_name]).coalesce(1), table_name
        )

    zones_df = build_lookup("taxi_zone_lookup", (1, "North", "Quay", None))
    lookups = Lookups(zones_df, build_lookup("payment_type_lookup", (1, "Card")))
    january_df = raw[YELLOW].where(f"filename = '{JANUARY}'")
    first_hour_df = january_df.where(
        "tpep_pickup_datetime < TIMESTAMP_NTZ '2021-01-01 01:00:00'"
    )
    duplicates_df = first_hour_df.union(with_columns(first_hour_df, tip_amount="2D"))
    input_dir = str(tmp_path / "inbox")
    with shuffling_under(spark, 0.3):
        for batch_df in (
            january_df.union(duplicates_df),
            raw[YELLOW].where(f"filename = '{FEBRUARY}'"),
        ):
            batch_df.write.parquet(input_dir, mode="append")
            streams = {
                YELLOW: spark.readStream.schema(raw[YELLOW].schema).parquet(input_dir)
            }
            await_all_queries(
                [start_fact_updates(streams, lookups, fact, str(tmp_path / "progress"))]
            )
    assert_resent_records_upserted(fact)
    assert row_multiset(fact.read()) == row_multiset(
        build_trip_fact({YELLOW: spark.read.parquet(input_dir)}, lookups)
    )
