"""Checks for late-arriving records and trips missed by incremental high-water mark builds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterhouse.functions.filenames import file_month
from meterhouse.functions.times import month_start
from meterhouse.operators.columns import with_columns, aggregate_by
from meterhouse.operators.joins import look_up
from meterhouse.plans.trips import TRIP_KEY
from meterhouse.sources.tables import RawTrips, union_raw_trips
from meterhouse.storage import materialize

_LATEST_STAGED_PICKUP = "max(pickup_datetime) FILTER (WHERE vendorid IS NOT NULL)"


def build_period_report(records: DataFrame) -> DataFrame:
    """Count pickups before, in and after each file's month, with the resulting high-water mark."""
    period_start = f"to_date({file_month('filename')})"
    with_offsets = with_columns(
        records, days_off=f"datediff({month_start('pickup_datetime')}, {period_start})"
    )
    file_stats = aggregate_by(
        with_offsets,
        ["filename"],
        row_count="count(*)",
        null_pickups="count_if(days_off IS NULL)",
        before_month="count_if(days_off < 0)",
        in_month="count_if(days_off = 0)",
        after_month="count_if(days_off > 0)",
        first_pickup="min(pickup_datetime)",
        last_pickup="max(pickup_datetime)",
        high_water=_LATEST_STAGED_PICKUP,
    )
    return with_columns(
        file_stats,
        high_water=f"max(high_water) OVER (ORDER BY {file_month('filename')})",
    )


def filter_by_high_water_marks(raw: RawTrips) -> RawTrips:
    """Return the records that monthly incremental builds would ingest, without running them.

    The latest pickup so far is always stored, so the high-water mark before a month is the latest
    pickup of all earlier months. A trip above the mark has no earlier record, and its later records
    are at or below the next mark. A fact table built from the returned records therefore equals
    one built month by month.
    """
    latest_by_month = aggregate_by(
        union_raw_trips(raw),
        [f"{file_month('filename')} AS month"],
        latest=_LATEST_STAGED_PICKUP,
    )
    high_water_marks = latest_by_month.selectExpr(
        "month",
        "row_number() OVER (ORDER BY month) = 1 AS is_first",
        # If the first build stores no pickup time, the high-water mark stays null in every month.
        """if(
            first(latest) OVER (ORDER BY month) IS NOT NULL,
            max(latest) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
            NULL
        ) AS mark""",
    )
    high_water_marks = materialize(high_water_marks, "marks")
    lookup_columns = {"_is_first": "is_first", "_mark": "mark"}
    return {
        service: look_up(
            records, file_month("filename"), high_water_marks, "month", lookup_columns
        )
        .where(f"_is_first OR {service.own_name('pickup_datetime')} > _mark")
        .drop(*lookup_columns)
        for service, records in raw.items()
    }


def compare_with_rebuild(rebuilt: DataFrame, stored: DataFrame) -> DataFrame:
    """Return trips from a full rebuild that are `missing` or `stale` in the stored fact table.

    A freshly built fact table is partitioned and sorted by the columns that make up `trip_id`, so
    joining on them avoids a shuffle. Only trips with a null key column are joined on `trip_id`.
    """
    row_struct = (
        f"struct({', '.join(name for name in rebuilt.columns if name != 'trip_id')})"
    )

    def join_facts(condition: str, join_keys: Sequence[str]) -> DataFrame:
        left = rebuilt.where(condition).selectExpr(
            "trip_id", *TRIP_KEY, f"{row_struct} AS rebuilt"
        )
        right = stored.where(condition).selectExpr(
            *join_keys, f"{row_struct} AS stored"
        )
        return left.join(right, list(join_keys), "left").select(
            "trip_id", "rebuilt", "stored"
        )

    keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in TRIP_KEY)
    joined = join_facts(keys_not_null, TRIP_KEY).union(
        join_facts(f"NOT ({keys_not_null})", ["trip_id"])
    )
    return joined.where("NOT rebuilt <=> stored").selectExpr(
        "trip_id",
        "if(stored IS NULL, 'missing', 'stale') AS finding",
        "rebuilt.service_type",
        "rebuilt.pickup_datetime",
        "rebuilt.total_amount AS full_total_amount",
        "stored.total_amount AS stored_total_amount",
    )
