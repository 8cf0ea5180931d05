"""Trip keys and deduplication rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterhouse.functions.hashes import surrogate_key
from meterhouse.operators.columns import with_columns
from meterhouse.operators.joins import look_up
from meterhouse.operators.ranking import keep_first, keep_first_in_place
from meterhouse.plans.staging import STAGED_COLUMNS

# Pickup time comes first because it has the highest cardinality, which makes sorting by key cheap.
TRIP_KEY = ("pickup_datetime", "pickup_locationid", "vendorid", "service_type")

_PRIMARY_SORT_COLUMNS = ("dropoff_datetime", "fare_amount")
_DEDUP_SORT_COLUMNS = (
    *_PRIMARY_SORT_COLUMNS,
    *(name for name in STAGED_COLUMNS if name not in TRIP_KEY + _PRIMARY_SORT_COLUMNS),
)

# Order by earliest drop-off, then highest fare, so that a charge ranks above its refund. The
# remaining columns break ties, making the result independent of input row order.
DEDUP_ORDER = tuple(
    f"{name} {'DESC' if name == 'fare_amount' else 'ASC'} NULLS LAST"
    for name in _DEDUP_SORT_COLUMNS
)


def trip_id(pickup_location_column: str = "pickup_locationid") -> str:
    return surrogate_key(
        ["vendorid", "pickup_datetime", pickup_location_column, "service_type"]
    )


def _fill_null_payment_type(staged_df: DataFrame) -> DataFrame:
    return with_columns(staged_df, payment_type="coalesce(payment_type, 0)")


def with_payment_label(df: DataFrame, payment_types_df: DataFrame) -> DataFrame:
    """Add `payment_type_description` from the lookup table, defaulting to `Unknown`."""
    joined_df = look_up(
        df, "payment_type", payment_types_df, "payment_type", {"label": "description"}
    )
    return with_columns(
        joined_df, payment_type_description="coalesce(label, 'Unknown')"
    ).drop("label")


def deduplicate_trips(
    staged_df: DataFrame,
    payment_types_df: DataFrame,
    extra_columns: Sequence[str] = (),
    in_place: bool = False,
) -> DataFrame:
    """Return the top-ranked record per trip, with its `trip_id` and payment type description.

    With `in_place`, records with a unique key are not shuffled, which suits evenly distributed data.
    """
    columns = ["vendorid", "service_type", *STAGED_COLUMNS[1:]]
    records_df = _fill_null_payment_type(staged_df).selectExpr(*columns, *extra_columns)
    trips_df = (keep_first_in_place if in_place else keep_first)(
        records_df, TRIP_KEY, DEDUP_ORDER
    )
    return with_payment_label(trips_df, payment_types_df).selectExpr(
        f"{trip_id()} AS trip_id", *columns, "payment_type_description", *extra_columns
    )


def deduplicate_trips_pruned(staged_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate like `deduplicate_trips`, returning only `trip_id`, the trip key and `columns`.

    This is cheaper: a sort column cannot affect the values chosen for earlier ones, so those
    after the last requested column are neither read nor shuffled.
    """
    prefix_length = max(map(_DEDUP_SORT_COLUMNS.index, columns)) + 1
    records_df = _fill_null_payment_type(staged_df).selectExpr(
        *TRIP_KEY, *_DEDUP_SORT_COLUMNS[:prefix_length]
    )
    trips_df = keep_first(records_df, TRIP_KEY, DEDUP_ORDER[:prefix_length])
    return trips_df.selectExpr(f"{trip_id()} AS trip_id", *TRIP_KEY, *columns)
