"""Staging: normalize both services' raw records to a shared schema with decimal amounts."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from meterhouse.functions.numbers import to_decimal
from meterhouse.functions.text import decode
from meterhouse.layouts import MEASURE_COLUMNS, PLAIN_TYPES, Service
from meterhouse.sources.tables import RawTrips

# The documented meanings of the payment codes.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

STAGED_COLUMNS = (
    "vendorid",
    "ratecodeid",
    "pickup_locationid",
    "dropoff_locationid",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "passenger_count",
    "trip_distance",
    "trip_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
    "payment_type",
)
_RAW_COLUMN_NAMES = {
    "pickup_locationid": "pulocationid",
    "dropoff_locationid": "dolocationid",
}

# Yellow cabs are street-hail only, so their files omit these two columns.
_MISSING_COLUMN_DEFAULTS = {"trip_type": "1", "ehail_fee": "0"}


def _staged_column_expr(service: Service, column: str) -> str:
    raw_name = _RAW_COLUMN_NAMES.get(column, column)
    expr = (
        service.own_name(raw_name)
        if raw_name in service.columns
        else _MISSING_COLUMN_DEFAULTS[raw_name]
    )
    return (
        to_decimal(expr)
        if raw_name in MEASURE_COLUMNS
        else f"CAST({expr} AS {PLAIN_TYPES[raw_name]})"
    )


def stage_trips(
    raw_df: DataFrame, service: Service, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Stage a service's records with a non-null vendor, retaining duplicates and raw `extra_columns`."""
    return raw_df.where("vendorid IS NOT NULL").selectExpr(
        *(
            f"{_staged_column_expr(service, column)} AS {column}"
            for column in STAGED_COLUMNS
        ),
        f"{decode('payment_type', PAYMENT_LABELS, 'EMPTY')} AS payment_type_description",
        *extra_columns,
    )


def stage_all(raw: RawTrips, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Stage and union the records of all services, tagged with their `service_type`."""
    staged_dfs = (
        stage_trips(df, service, extra_columns).selectExpr(
            "*", f"'{service.label}' AS service_type"
        )
        for service, df in raw.items()
    )
    return reduce(DataFrame.union, staged_dfs)
