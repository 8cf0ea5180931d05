"""Star schema models, computed from the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.layouts import GREEN, YELLOW
from meterhouse.plans import marts, refresh
from meterhouse.plans.staging import stage_all, stage_trips
from meterhouse.plans.trips import deduplicate_trips
from meterhouse.sources.tables import read_raw_trips, read_table
from meterhouse.storage import scratch_path


def stg_green_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return green records with a non-null vendor, in the shared 20-column staging schema."""
    return stage_trips(read_table(spark, data_dir, "green_trips"), GREEN)


def stg_yellow_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow records with a non-null vendor, in the shared 20-column staging schema."""
    return stage_trips(read_table(spark, data_dir, "yellow_trips"), YELLOW)


def int_trips_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the staged records of both services, tagged with `service_type`."""
    return stage_all(read_raw_trips(spark, data_dir))


def int_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated trips with a surrogate key and a payment type description."""
    payment_types_df = read_table(spark, data_dir, "payment_type_lookup")
    return deduplicate_trips(int_trips_union(spark, data_dir), payment_types_df)


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone dimension."""
    return marts.build_zone_dimension(read_table(spark, data_dir, "taxi_zone_lookup"))


def dim_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vendor dimension."""
    return marts.build_vendor_dimension(read_table(spark, data_dir, "green_trips"))


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the trip fact table with a full refresh."""
    fact = refresh.open_trip_table(spark, scratch_path(spark, "fct_trips"))
    raw = read_raw_trips(spark, data_dir)
    lookups = marts.read_lookups(spark, data_dir)
    refresh.build_fact_incremental(fact, raw, lookups, full_refresh=True)
    return fact.read()


def fct_trips_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the trip fact table incrementally, with one high-water mark load per file month."""
    fact = refresh.open_trip_table(spark, scratch_path(spark, "fct_trips"))
    raw = read_raw_trips(spark, data_dir)
    lookups = marts.read_lookups(spark, data_dir)
    refresh.backfill_fact_monthly(fact, raw, lookups)
    return fact.read()


def fct_trips_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the trip fact table month by month, including late and corrected records."""
    fact = refresh.open_trip_table(spark, scratch_path(spark, "fct_trips"))
    raw = read_raw_trips(spark, data_dir)
    lookups = marts.read_lookups(spark, data_dir)
    refresh.refresh_fact(fact, raw, lookups)
    return fact.read()


def upsert_trips_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert trips by `trip_id`, keeping the record from the latest file containing each trip."""
    table = refresh.open_trip_table(spark, scratch_path(spark, "trips"))
    payment_types_df = read_table(spark, data_dir, "payment_type_lookup")
    refresh.upsert_trips(table, read_raw_trips(spark, data_dir), payment_types_df)
    return table.read()
