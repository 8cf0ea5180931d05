"""The trip fact table and its zone and vendor dimensions."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.text import decode
from meterhouse.functions.times import minute_diff
from meterhouse.operators.joins import look_up
from meterhouse.plans.staging import stage_all
from meterhouse.plans.trips import deduplicate_trips
from meterhouse.sources.tables import RawTrips, read_table

# The registered names of the meter providers.
VENDOR_NAMES = {1: "Creative Mobile Technologies, LLC", 2: "VeriFone Inc."}

ROUTE = ("pickup_locationid", "dropoff_locationid")
TRIP_DURATION = minute_diff("pickup_datetime", "dropoff_datetime")


@dataclass(frozen=True)
class Lookups:
    zones: DataFrame
    payment_types: DataFrame


def read_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    return Lookups(
        read_table(spark, data_dir, "taxi_zone_lookup"),
        read_table(spark, data_dir, "payment_type_lookup"),
    )


def build_zone_dimension(zone_lookup_df: DataFrame) -> DataFrame:
    return zone_lookup_df.selectExpr(
        "locationid AS location_id", "borough", "zone", "service_zone"
    )


def build_vendor_dimension(green_trips_df: DataFrame) -> DataFrame:
    """Return the distinct vendors in green trips; yellow-only vendors are not included."""
    vendors_df = (
        green_trips_df.select("vendorid").where("vendorid IS NOT NULL").distinct()
    )
    return vendors_df.selectExpr(
        "vendorid", f"{decode('vendorid', VENDOR_NAMES)} AS vendor_name"
    )


def with_zone(
    df: DataFrame, zones_df: DataFrame, role: str, *attributes: str
) -> DataFrame:
    """Add zone attributes for the `pickup` or `dropoff` location; null if no zone matches."""
    columns = {f"{role}_{name}": name for name in attributes}
    return look_up(df, f"{role}_locationid", zones_df, "location_id", columns)


def build_trip_fact(raw: RawTrips, lookups: Lookups) -> DataFrame:
    """Build one row per trip with zone names and duration, in one shuffle and three lookup joins."""
    return build_fact_from_staged(stage_all(raw), lookups)


def build_fact_from_staged(
    staged_df: DataFrame, lookups: Lookups, in_place: bool = False
) -> DataFrame:
    trips_df = deduplicate_trips(staged_df, lookups.payment_types, in_place=in_place)
    zones_df = build_zone_dimension(lookups.zones)
    enriched_df = with_zone(trips_df, zones_df, "pickup", "borough", "zone")
    enriched_df = with_zone(enriched_df, zones_df, "dropoff", "borough", "zone")
    insert_after = {
        "pickup_locationid": ["pickup_borough", "pickup_zone"],
        "dropoff_locationid": ["dropoff_borough", "dropoff_zone"],
        "trip_type": [f"{TRIP_DURATION} AS trip_duration_minutes"],
    }
    return enriched_df.selectExpr(
        *(
            column
            for name in trips_df.columns
            for column in (name, *insert_after.get(name, ()))
        )
    )
