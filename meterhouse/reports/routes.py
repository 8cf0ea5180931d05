"""Route volume, duration and zone PageRank reports. A route is a (pickup, dropoff) zone pair."""

from pyspark.sql import DataFrame

from meterhouse.functions.times import month_start
from meterhouse.operators.columns import with_columns, aggregate_by
from meterhouse.operators.joins import look_up
from meterhouse.operators.pagerank import compute_pagerank
from meterhouse.operators.quantiles import compute_percentiles
from meterhouse.operators.ranking import top_n_per_group
from meterhouse.plans.marts import ROUTE, TRIP_DURATION, with_zone


def find_busiest_routes(
    trips: DataFrame, zones: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top `limit` routes by trip count for each pickup month and service."""
    route_totals = aggregate_by(
        trips.dropna(subset=["pickup_datetime", *ROUTE]),
        [f"{month_start('pickup_datetime')} AS pickup_month", "service_type", *ROUTE],
        trip_count="count(*)",
        total_amount="sum(total_amount)",
    )
    group_keys = ["pickup_month", "service_type"]
    top_routes = top_n_per_group(
        route_totals, group_keys, ["trip_count DESC", *ROUTE], limit, "route_rank"
    )
    enriched = with_zone(
        with_zone(top_routes, zones, "pickup", "zone"), zones, "dropoff", "zone"
    )
    return enriched.selectExpr(
        *group_keys,
        "route_rank",
        *ROUTE,
        "pickup_zone",
        "dropoff_zone",
        "trip_count",
        "total_amount",
    )


def compute_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median, p90 and p99 trip duration in minutes per service and route."""
    durations = with_columns(trips.dropna(subset=ROUTE), minutes=TRIP_DURATION).where(
        "minutes >= 0"
    )
    percentiles = {"median_minutes": 50, "p90_minutes": 90, "p99_minutes": 99}
    route_stats = compute_percentiles(
        durations, ["service_type", *ROUTE], "minutes", percentiles
    )
    return route_stats.withColumnRenamed("n", "trip_count")


def compute_zone_pagerank(
    trips: DataFrame, zones: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each zone's PageRank: its long-run share of taxis following observed trip flows."""
    edges = trips.selectExpr(
        "pickup_locationid AS source", "dropoff_locationid AS target", "1 AS weight"
    )
    scores = compute_pagerank(zones.selectExpr("location_id AS node"), edges, damping)
    enriched = look_up(scores, "node", zones, "location_id", {"zone": "zone"})
    return enriched.selectExpr("node AS location_id", "zone", "score")
