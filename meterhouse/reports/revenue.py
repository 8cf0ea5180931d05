"""Revenue reports by zone, borough, vendor and payment type."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterhouse.functions.times import to_date, month_start
from meterhouse.operators.columns import aggregate_by
from meterhouse.operators.joins import look_up
from meterhouse.plans.marts import with_zone
from meterhouse.plans.trips import with_payment_label

REVENUE_AMOUNTS = ("fare_amount", "tip_amount", "tolls_amount", "total_amount")


def compute_zone_revenue(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute trip counts, exact revenue and averages by pickup month, service and pickup zone."""
    measures = {
        "trip_count": "count(*)",
        **{name: f"sum({name})" for name in REVENUE_AMOUNTS},
        "avg_passenger_count": "avg(passenger_count)",
        "avg_trip_distance": "try_divide(CAST(sum(trip_distance) AS double), count(trip_distance))",
    }
    month_expr = f"{month_start('pickup_datetime')} AS revenue_month"
    totals = aggregate_by(
        trips, [month_expr, "service_type", "pickup_locationid"], **measures
    )
    return with_zone(totals, zones, "pickup", "zone").selectExpr(
        "revenue_month", "service_type", "pickup_locationid", "pickup_zone", *measures
    )


def compute_borough_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up totals by service and borough pair; `depth` is a row's number of grouping columns."""
    route_totals = aggregate_by(
        trips,
        ["service_type", "pickup_locationid", "dropoff_locationid"],
        trips="count(*)",
        amount="sum(total_amount)",
        distance="sum(trip_distance)",
    )
    enriched = with_zone(
        with_zone(route_totals, zones, "pickup", "borough"), zones, "dropoff", "borough"
    )
    rollup_keys = ["service_type", "pickup_borough", "dropoff_borough"]
    totals = enriched.rollup(*rollup_keys).agg(
        expr("3 - bit_count(grouping_id()) AS depth"),
        expr("sum(trips) AS trip_count"),
        expr("CAST(sum(amount) AS decimal(28,6)) AS total_amount"),
        expr("CAST(sum(distance) AS decimal(28,6)) AS trip_distance"),
    )
    return totals.selectExpr(
        "depth", *rollup_keys, "trip_count", "total_amount", "trip_distance"
    )


def compute_vendor_daily_totals(trips: DataFrame, vendors: DataFrame) -> DataFrame:
    """Compute trip counts and revenue by pickup date and vendor, with rolling seven-day totals."""
    daily_totals = aggregate_by(
        trips.where("pickup_datetime IS NOT NULL"),
        [f"{to_date('pickup_datetime')} AS pickup_date", "vendorid"],
        trip_count="count(*)",
        forwarded_trips="count_if(store_and_fwd_flag = 'Y')",
        total_amount="sum(total_amount)",
    )
    rolling_window = (
        "OVER (PARTITION BY vendorid ORDER BY unix_date(pickup_date) RANGE 6 PRECEDING)"
    )
    enriched = look_up(
        daily_totals, "vendorid", vendors, "vendorid", {"vendor_name": "vendor_name"}
    )
    return enriched.selectExpr(
        "pickup_date",
        "vendorid",
        "vendor_name",
        "trip_count",
        "forwarded_trips",
        "total_amount",
        f"sum(trip_count) {rolling_window} AS week_trip_count",
        f"CAST(sum(total_amount) {rolling_window} AS decimal(28,6)) AS week_total_amount",
    )


def compute_payment_mix(trips: DataFrame, payment_types: DataFrame) -> DataFrame:
    """Compute each payment type's trip share and tip rate by pickup month and service."""
    tip_filter = "FILTER (WHERE fare_amount > 0 AND tip_amount IS NOT NULL)"
    payment_totals = aggregate_by(
        trips,
        [
            f"{month_start('pickup_datetime')} AS pickup_month",
            "service_type",
            "payment_type",
        ],
        trip_count="count(*)",
        tips=f"CAST(sum(tip_amount) {tip_filter} AS double)",
        fares=f"CAST(sum(fare_amount) {tip_filter} AS double)",
    )
    return with_payment_label(payment_totals, payment_types).selectExpr(
        "pickup_month",
        "service_type",
        "payment_type",
        "payment_type_description",
        "trip_count",
        "trip_count / sum(trip_count) OVER (PARTITION BY pickup_month, service_type) AS trip_share",
        "tips / fares AS tip_rate",
    )
