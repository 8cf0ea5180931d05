"""Report queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.plans.queries import dim_vendors, dim_zones, int_trips_union
from meterhouse.plans.trips import deduplicate_trips_pruned
from meterhouse.reports import demand, revenue, routes
from meterhouse.sinks.files import store_result
from meterhouse.sources.tables import read_table
from meterhouse.storage import scratch_path


def _trips(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return deduplicate_trips_pruned(int_trips_union(spark, data_dir), *columns)


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of revenue and trip counts by month, service and pickup zone."""
    trips = _trips(
        spark, data_dir, "passenger_count", "trip_distance", *revenue.REVENUE_AMOUNTS
    )
    report = revenue.compute_zone_revenue(trips, dim_zones(spark, data_dir))
    return store_result(report, scratch_path(spark, "monthly_zone_revenue"))


def daily_vendor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts and revenue per vendor, with rolling seven-day totals."""
    trips = _trips(spark, data_dir, "store_and_fwd_flag", "total_amount")
    return revenue.compute_vendor_daily_totals(trips, dim_vendors(spark, data_dir))


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment type's trip share and tip rate by month and service."""
    trips = _trips(spark, data_dir, "payment_type", "fare_amount", "tip_amount")
    return revenue.compute_payment_mix(
        trips, read_table(spark, data_dir, "payment_type_lookup")
    )


def borough_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and revenue between boroughs, with subtotals."""
    trips = _trips(
        spark, data_dir, "dropoff_locationid", "trip_distance", "total_amount"
    )
    return revenue.compute_borough_rollup(trips, dim_zones(spark, data_dir))


def top_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes for each month and service."""
    trips = _trips(spark, data_dir, "dropoff_locationid", "total_amount")
    return routes.find_busiest_routes(trips, dim_zones(spark, data_dir))


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median, p90 and p99 trip duration for each route."""
    return routes.compute_duration_percentiles(
        _trips(spark, data_dir, "dropoff_datetime", "dropoff_locationid")
    )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank on the pickup-to-dropoff graph."""
    trips = _trips(spark, data_dir, "dropoff_locationid")
    return routes.compute_zone_pagerank(trips, dim_zones(spark, data_dir))


def weekly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow and green taxi demand by borough, day of week and hour."""
    trips = _trips(spark, data_dir, "dropoff_datetime")
    return demand.compute_weekly_profile(trips, dim_zones(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per service and day."""
    return demand.compute_daily_peaks(_trips(spark, data_dir, "dropoff_datetime"))
