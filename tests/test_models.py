from collections import Counter

import pytest

from meterhouse.layouts import GREEN
from meterhouse.loading import loaders
from meterhouse.loading.dialects import PARTITIONED, ROWSTORE
from meterhouse.plans import build, refresh
from meterhouse.plans.marts import read_lookups, build_trip_fact
from meterhouse.quality.freshness import filter_by_high_water_marks
from meterhouse.sources.tables import filter_by_file_month, read_raw_trips
from meterhouse.storage import Storage
from tests.builders import (
    at,
    row_multiset,
    column,
    write_monthly_file,
    build_raw_trip_tables,
    stopped_at,
    trip,
)


@pytest.fixture
def lookups(spark, odd_dir):
    return read_lookups(spark, odd_dir)


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda daily=False: refresh.open_trip_table(
        spark, str(tmp_path / "fact"), daily
    )


def on(day: str | None, fare: float) -> dict:
    return trip(day and f"{day} 00:00:00", fare_amount=fare)


def test_deduplication_prefers_earliest_dropoff_then_highest_fare(spark, lookups):
    records = [
        trip(dropoff=None, fare_amount=99.0),
        trip(dropoff="2021-01-05 10:09:00", fare_amount=50.0),
        trip(dropoff="2021-01-05 10:05:00", fare_amount=-7.0),
        trip(dropoff="2021-01-05 10:05:00", payment_type=1),
        trip(dropoff="2021-01-05 10:05:00", payment_type=None),
    ]
    (fact_row,) = build_trip_fact(
        build_raw_trip_tables(spark, {"2021-01": records}), lookups
    ).collect()
    assert (fact_row.trip_duration_minutes, fact_row.fare_amount) == (5, 7)
    assert (fact_row.payment_type, fact_row.payment_type_description) == (
        0,
        "Not given",
    )


@pytest.mark.parametrize(
    "months, fares",
    [
        pytest.param(
            [
                [on("2021-01-20", 1.0), on(None, 2.0)],
                [on("2021-01-19", 3.0), on("2021-01-20", 4.0), on("2021-02-01", 5.0)],
            ],
            [1, 2, 5],
            id="late and tied pickups are skipped",
        ),
        pytest.param(
            [[on("2041-01-01", 1.0)], [on("2021-02-01", 2.0)]],
            [1],
            id="a future trip blocks",
        ),
        pytest.param(
            [[on(None, 1.0)], [on("2021-02-01", 2.0)], [on("2021-03-01", 3.0)]],
            [1],
            id="no stored pickup, no mark",
        ),
        pytest.param(
            [[trip(vendorid=None)], [on("2021-02-01", 2.0)]], [], id="empty first build"
        ),
    ],
)
def test_incremental_build_filters_by_high_water_mark(
    spark, lookups, reopen, months, fares
):
    raw = build_raw_trip_tables(
        spark, {f"2021-0{n}": trips for n, trips in enumerate(months, 1)}
    )
    refresh.backfill_fact_monthly(reopen(), raw, lookups)
    refresh.build_fact_incremental(reopen(), raw, lookups)
    assert column(reopen().read(), "fare_amount") == fares
    assert (
        column(build_trip_fact(filter_by_high_water_marks(raw), lookups), "fare_amount")
        == fares
    )


def test_interrupted_build_does_not_advance_high_water_mark(spark, lookups, reopen):
    trips = [on(f"2021-0{month}-01", float(month)) for month in range(1, 6)]
    refresh.build_fact_incremental(
        reopen(), build_raw_trip_tables(spark, {"2021-01": trips[:1]}), lookups
    )
    with stopped_at(Storage, "create"):
        refresh.build_fact_incremental(
            reopen(), build_raw_trip_tables(spark, {"2021-01": trips}), lookups
        )
    refresh.build_fact_incremental(
        reopen(), build_raw_trip_tables(spark, {"2021-01": trips}), lookups
    )
    assert column(reopen().read(), "fare_amount") == [1, 2, 3, 4, 5]

    raw_subset = build_raw_trip_tables(spark, {"2021-01": trips[1:2]})
    refresh.build_fact_incremental(reopen(), raw_subset, lookups, full_refresh=True)
    assert column(reopen().read(), "fare_amount") == [2]


def test_out_of_order_refresh_matches_full_rebuild(spark, odd_dir, lookups, reopen):
    raw = read_raw_trips(spark, odd_dir)
    refresh.refresh_fact(
        reopen(daily=True), filter_by_file_month(raw, "2021-01", "2021-01"), lookups
    )
    with stopped_at(Storage, "create", 4):
        refresh.refresh_fact(reopen(daily=True), raw, lookups)
    assert len(refresh.refresh_fact(reopen(daily=True), raw, lookups)) == 2
    assert refresh.refresh_fact(reopen(daily=True), raw, lookups) == []
    assert row_multiset(
        reopen(daily=True).read().drop("last_file_month")
    ) == row_multiset(build_trip_fact(raw, lookups))


def test_refresh_reprocesses_file_with_new_rows(spark, lookups, reopen):
    for trips in ([trip()], [trip(), on("2021-01-06", 1.0)]):
        refresh.refresh_fact(
            reopen(), build_raw_trip_tables(spark, {"2021-01": trips}), lookups
        )
    assert column(reopen().read(), "fare_amount") == [1, 7]


def test_refresh_applies_corrections_when_row_count_is_unchanged(
    spark, lookups, reopen
):
    duplicate_trip_file = {"2021-02": [trip(fare_amount=6.0)]}
    backdated_trip = on("2020-06-01", 5.0)
    for record, fares in [
        (trip(), [7]),
        (trip(fare_amount=9.0), [9]),
        (backdated_trip, [5, 6]),
    ]:
        refresh.refresh_fact(
            reopen(),
            build_raw_trip_tables(spark, {"2021-01": [record]} | duplicate_trip_file),
            lookups,
        )
        assert column(reopen().read(), "fare_amount") == fares
    with pytest.raises(ValueError, match="needs the records of"):
        refresh.refresh_fact(
            reopen(), build_raw_trip_tables(spark, {"2021-01": [trip()]}), lookups
        )


def test_upsert_replaces_charge_with_later_refund(spark, lookups, reopen):
    trips_by_month = {
        "2021-01": [trip(tip_amount=2.0), on("2021-01-06", 1.0)],
        "2021-02": [trip(fare_amount=-7.0)],
    }
    for _ in range(2):
        refresh.upsert_trips(
            reopen(),
            build_raw_trip_tables(spark, trips_by_month),
            lookups.payment_types,
        )
    assert row_multiset(reopen().read(), "fare_amount", "tip_amount") == Counter(
        [(-7, None), (1, None)]
    )


def test_pipeline_quarantines_unparseable_ids_and_keeps_invalid_fares(
    dataset, lookups, tmp_path
):
    write_monthly_file(
        tmp_path, "2021-01", [trip(vendorid="1.0"), on("2021-01-06", 0.0)]
    )
    write_monthly_file(tmp_path, "2021-01", [trip()], GREEN)
    for _ in range(2):
        result, rejected_df = build.load_and_build(dataset, str(tmp_path), lookups)
    assert rejected_df.isEmpty() and column(
        dataset.read("dim_vendors"), "vendorid"
    ) == [1]
    assert column(dataset.read("fct_trips"), "fare_amount") == [0, 7]
    assert column(dataset.read("yellow_tripdata_set_aside"), "vendorid") == ["1.0"]
    assert (result.fare_test.status, result.fare_test.failures) == ("fail", 1)


def test_build_reads_lookup_files_and_warehouse_tables(
    spark, dataset, lookup_dir, tmp_path
):
    write_monthly_file(tmp_path, "2021-01", [trip(), trip()])
    loaders.backfill(dataset, str(tmp_path), dialect=PARTITIONED)
    result = build.build_all(
        dataset, {"raw": build.get_dataset_source(dataset)}, lookup_dir
    )
    outcomes = {row.node_name: tuple(row[1:]) for row in result.outcomes().collect()}
    assert len(outcomes) == 10
    assert outcomes["int_trips_union"] == ("view", 2, "ok")
    assert outcomes["check_positive_fare"] == ("test", 0, "pass")
    (fact_row,) = result.fact.collect()
    assert (fact_row.pickup_datetime, fact_row.pickup_zone) == (
        at("2021-01-05 10:00"),
        "Quay",
    )
    assert (
        spark.sql("SELECT payment_type_description FROM int_trips").first()[0] == "Card"
    )


@pytest.mark.parametrize(
    "dialect", [ROWSTORE, PARTITIONED], ids=lambda dialect: dialect.name
)
def test_incremental_build_adds_same_day_trips_after_high_water_mark(
    dataset, lookups, dialect, tmp_path
):
    later_trip = trip("2021-01-05 10:00:01", fare_amount=2.0)
    for month, trips in [
        ("2021-01", [trip()]),
        ("2021-02", [on("2021-01-05", 1.0), later_trip]),
    ]:
        write_monthly_file(tmp_path, month, trips)
        loaders.backfill(dataset, str(tmp_path), dialect=dialect)
        result = build.build_models(
            dataset, {"raw": build.get_dataset_source(dataset)}, lookups
        )
    assert column(result.fact, "fare_amount") == [2, 7]
