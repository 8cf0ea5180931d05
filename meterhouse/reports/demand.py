"""Taxi demand reports: weekly profiles and daily peak concurrency."""

from pyspark.sql import DataFrame

from meterhouse.functions.times import to_date
from meterhouse.layouts import SERVICES
from meterhouse.operators.columns import with_columns, aggregate_by
from meterhouse.plans.marts import TRIP_DURATION, with_zone

HOURS_PER_WEEK = 7 * 24


def compute_weekly_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count each service's trips by pickup borough and hour of week, including zero-trip hours."""
    hour_of_week = f"weekday({to_date('pickup_datetime')}) * 24 + hour(pickup_datetime)"
    pickups = with_columns(
        trips.where("pickup_datetime IS NOT NULL"),
        slot=hour_of_week,
        minutes=TRIP_DURATION,
    )
    count_exprs = {
        f"{s.name}_count": f"count_if(service_type = '{s.label}')" for s in SERVICES
    }
    by_zone = aggregate_by(
        pickups,
        ["pickup_locationid", "slot"],
        total_minutes="sum(minutes) FILTER (WHERE minutes >= 0)",
        timed_trips="count_if(minutes >= 0)",
        **count_exprs,
    )
    totals_sql = ", ".join(f"sum({name}) AS {name}" for name in count_exprs)
    hourly_demand = aggregate_by(
        with_zone(by_zone, zones, "pickup", "borough"),
        ["pickup_borough", "slot"],
        demand=f"struct({totals_sql}, try_divide(sum(total_minutes), sum(timed_trips)) AS minutes)",
    )
    weekly_demand = aggregate_by(
        hourly_demand,
        ["pickup_borough"],
        week="map_from_entries(collect_list(struct(slot, demand)))",
    )
    hourly_grid = weekly_demand.selectExpr(
        "*", f"explode(sequence(0, {HOURS_PER_WEEK - 1})) AS slot"
    )
    return hourly_grid.selectExpr(
        "pickup_borough",
        "CAST(slot DIV 24 + 1 AS int) AS day_of_week",
        "slot % 24 AS hour_of_day",
        *(f"coalesce(week[slot].{name}, 0) AS {name}" for name in count_exprs),
        "week[slot].minutes AS avg_duration_minutes",
    )


def compute_daily_peaks(trips: DataFrame) -> DataFrame:
    """Return peak concurrent trips per service and day, and the time the peak is first reached.

    Concurrency is measured at pickup times. Pickups and dropoffs are netted per second and
    cumulatively summed within each day, so a task sorts at most 86,400 rows per day. Trips carried
    over from earlier days are added after aggregating to one row per day.
    """
    events = trips.where("dropoff_datetime > pickup_datetime").selectExpr(
        "service_type",
        "stack(2, pickup_datetime, 1, dropoff_datetime, -1) AS (time, step)",
    )
    deltas = aggregate_by(
        events, ["service_type", "time"], net="sum(step)", starts="max(step) = 1"
    )
    running_totals = with_columns(
        with_columns(deltas, pickup_date=to_date("time")),
        level="sum(net) OVER (PARTITION BY service_type, pickup_date ORDER BY time)",
    )
    daily_peaks = aggregate_by(
        running_totals,
        ["service_type", "pickup_date"],
        net="sum(net)",
        peak="min(struct(-level AS below, time)) FILTER (WHERE starts)",
    )
    carryover_expr = (
        "sum(net) OVER (PARTITION BY service_type ORDER BY pickup_date) - net"
    )
    return daily_peaks.selectExpr(
        "service_type",
        "pickup_date",
        f"{carryover_expr} - peak.below AS peak_trips",
        "peak.time AS peak_time",
    ).where("peak_time IS NOT NULL")
