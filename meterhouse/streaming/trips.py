"""Streaming jobs for trip records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions.numbers import to_decimal
from meterhouse.functions.times import hour_start
from meterhouse.operators.columns import aggregate_by
from meterhouse.plans.marts import (
    Lookups,
    build_fact_from_staged,
    with_zone,
    build_zone_dimension,
)
from meterhouse.plans.refresh import prefer_record
from meterhouse.plans.staging import stage_all
from meterhouse.plans.trips import trip_id
from meterhouse.sinks.tables import StoredTable, by_month
from meterhouse.sources.tables import RawTrips, union_raw_trips
from meterhouse.streaming.sinks import append_to_folder, for_each_batch, upsert_totals
from meterhouse.tips.scoring import FEATURES, Scorer


def start_fact_updates(
    raw: RawTrips,
    lookups: Lookups,
    fact_table: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert trips into the fact table so that it matches a full rebuild of all records so far.

    The table is the only state, so memory usage does not grow with the number of trips.
    """

    def upsert_batch(staged_df: DataFrame) -> None:
        fact_table.merge(
            build_fact_from_staged(staged_df, lookups, in_place=True),
            ["trip_id"],
            prefer_record,
        )

    return for_each_batch(stage_all(raw), upsert_batch, checkpoint, interval)


def open_demand_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(spark, path, by_month("hour_start"))


def start_hourly_demand(
    raw: RawTrips,
    demand_table: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain record counts and revenue, with one state row per service, pickup zone and hour."""
    records = union_raw_trips(raw).where(
        "vendorid IS NOT NULL AND pickup_datetime IS NOT NULL"
    )
    totals = aggregate_by(
        records,
        [
            "service_type",
            "pulocationid",
            f"{hour_start('pickup_datetime')} AS hour_start",
        ],
        record_count="count(*)",
        total_amount=f"sum({to_decimal('total_amount')})",
    )
    key_cols = ["service_type", "pulocationid", "hour_start"]
    return upsert_totals(totals, key_cols, demand_table, checkpoint, interval)


def start_fare_alerts(
    raw: RawTrips,
    zone_lookup: DataFrame,
    alerts_table: StoredTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per trip and non-positive fare, dropping duplicates however late they are.

    Each micro-batch is deduplicated against the stored alerts in its pickup month partitions,
    which avoids streaming state that could never be evicted.
    """
    flagged_trips = stage_all(raw).where("fare_amount <= 0")
    alerts = with_zone(
        flagged_trips, build_zone_dimension(zone_lookup), "pickup", "zone"
    ).selectExpr(
        f"{trip_id()} AS trip_id",
        "fare_amount",
        "service_type",
        "pickup_datetime",
        "pickup_zone",
    )

    def append_new_alerts(batch_df: DataFrame) -> None:
        new_alerts = batch_df.distinct()
        if alerts_table.partitions():
            existing_alerts = alerts_table.read(alerts_table.partitions_of(batch_df))
            new_alerts = new_alerts.join(
                existing_alerts, ["trip_id", "fare_amount"], "left_anti"
            )
        alerts_table.append(new_alerts)

    return for_each_batch(alerts, append_new_alerts, checkpoint, interval)


def start_tip_scoring(
    raw: RawTrips,
    scorer: Scorer,
    path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each record's features and predicted tip to `path`."""
    features = union_raw_trips(raw).select("filename", "pickup_datetime", *FEATURES)
    return append_to_folder(scorer(features), path, checkpoint, interval)
