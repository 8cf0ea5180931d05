"""The two raw table dialects, which differ in their column types and deduplication keys."""

from dataclasses import dataclass

from meterhouse.functions.hashes import row_hash
from meterhouse.functions.numbers import format_plain_number
from meterhouse.functions.times import utc_timestamp_to_ntz
from meterhouse.layouts import (
    MEASURE_COLUMNS,
    PARTITIONED_TYPES,
    ROWSTORE_TYPES,
    TIMESTAMP_COLUMNS,
)
from meterhouse.sinks.tables import Partitioning, by_day, by_month
from meterhouse.sources.records import PositionalFormat

# Columns in the row hash, in order; the row-store dialect adds fare and distance.
_TRIP_KEY_COLUMNS = (
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
)


@dataclass(frozen=True)
class Dialect:
    """A raw table dialect.

    `warehouse_style` tables store UTC timestamps and a binary hash, and are partitioned by day.
    """

    name: str
    format: PositionalFormat
    hashed_columns: tuple[str, ...]
    warehouse_style: bool

    @property
    def row_id(self) -> str:
        """SQL expression for the hex-encoded row hash over the shared columns."""
        return row_hash(map(self._as_hashed, self.hashed_columns))

    def partitioning(self, timestamp: str) -> Partitioning:
        return (
            by_day(utc_timestamp_to_ntz(timestamp))
            if self.warehouse_style
            else by_month(timestamp)
        )

    def _as_hashed(self, column: str) -> str:
        if column in MEASURE_COLUMNS:
            return format_plain_number(column)
        if column in TIMESTAMP_COLUMNS and self.warehouse_style:
            return f"concat(CAST({column} AS string), '+00')"
        return column


ROWSTORE = Dialect(
    name="rowstore",
    format=PositionalFormat(ROWSTORE_TYPES),
    hashed_columns=(*_TRIP_KEY_COLUMNS, "fare_amount", "trip_distance"),
    warehouse_style=False,
)
PARTITIONED = Dialect(
    name="partitioned",
    format=PositionalFormat(PARTITIONED_TYPES, allows_surplus_fields=True),
    hashed_columns=_TRIP_KEY_COLUMNS,
    warehouse_style=True,
)
DIALECTS = {dialect.name: dialect for dialect in (ROWSTORE, PARTITIONED)}
