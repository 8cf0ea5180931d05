"""Monthly file schemas and naming conventions for the two taxi services.

Files and raw tables give the two timestamp columns a service-specific prefix. Everything
downstream uses the canonical names in `TRIP_COLUMNS`.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

ColumnTypes = Mapping[str, str]

# The columns of each service's files, in file order.
_YELLOW_COLUMNS = """
    vendorid pickup_datetime dropoff_datetime passenger_count trip_distance ratecodeid
    store_and_fwd_flag pulocationid dolocationid payment_type fare_amount extra mta_tax tip_amount
    tolls_amount improvement_surcharge total_amount congestion_surcharge
"""
_GREEN_COLUMNS = """
    vendorid pickup_datetime dropoff_datetime store_and_fwd_flag ratecodeid pulocationid
    dolocationid passenger_count trip_distance fare_amount extra mta_tax tip_amount tolls_amount
    ehail_fee improvement_surcharge total_amount payment_type trip_type congestion_surcharge
"""

TRIP_COLUMNS = tuple(_GREEN_COLUMNS.split())
TIMESTAMP_COLUMNS = ("pickup_datetime", "dropoff_datetime")
ID_COLUMNS = ("vendorid", "ratecodeid", "pulocationid", "dolocationid")
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
)
MEASURE_COLUMNS = ("trip_distance", *CHARGE_COLUMNS, "total_amount")


def _build_column_types(
    text: Iterable[str] = (), measure: str = "double"
) -> ColumnTypes:
    return {
        **dict.fromkeys(TRIP_COLUMNS, "bigint"),
        **dict.fromkeys(TIMESTAMP_COLUMNS, "timestamp_ntz"),
        **dict.fromkeys(MEASURE_COLUMNS, measure),
        **dict.fromkeys(("store_and_fwd_flag", *text), "string"),
    }


PLAIN_TYPES = _build_column_types()
ROWSTORE_TYPES = _build_column_types(text=ID_COLUMNS)
PARTITIONED_TYPES = _build_column_types(
    text=(*ID_COLUMNS, "trip_type"), measure="decimal(38,9)"
)
SCORING_TYPES = _build_column_types(
    text=(
        "pulocationid",
        "dolocationid",
        "payment_type",
        "ehail_fee",
        "congestion_surcharge",
    )
)


@dataclass(frozen=True)
class Service:
    """A taxi service and the naming conventions for its files, tables and columns."""

    name: str
    time_prefix: str
    columns: tuple[str, ...]

    @property
    def label(self) -> str:
        """The value of `service_type` in results."""
        return self.name.capitalize()

    @property
    def table(self) -> str:
        return f"{self.name}_tripdata"

    def filename(self, month: str) -> str:
        return f"{self.table}_{month}.csv"

    def month_table(self, month: str) -> str:
        return f"{self.table}_{month.replace('-', '_')}"

    def own_name(self, column: str) -> str:
        """Map a canonical column name to its name in this service's files."""
        return f"{self.time_prefix}_{column}" if column in TIMESTAMP_COLUMNS else column

    def schema(self, types: ColumnTypes = PLAIN_TYPES) -> str:
        """Return the file schema as a DDL string."""
        return ", ".join(
            f"{self.own_name(column)} {types[column]}" for column in self.columns
        )

    def shared_columns(self, types: ColumnTypes = PLAIN_TYPES) -> list[str]:
        """Build a select list mapping this schema to `TRIP_COLUMNS`; missing columns are null."""
        return [
            (
                f"{self.own_name(column)} AS {column}"
                if column in self.columns
                else f"CAST(NULL AS {types[column]}) AS {column}"
            )
            for column in TRIP_COLUMNS
        ]


YELLOW = Service("yellow", "tpep", tuple(_YELLOW_COLUMNS.split()))
GREEN = Service("green", "lpep", TRIP_COLUMNS)
SERVICES = (YELLOW, GREEN)

FILENAME_PATTERN = r"(yellow|green)_tripdata_(\d{4}-\d\d)\.csv"


def service_named(name: str) -> Service:
    for service in SERVICES:
        if service.name == name.lower():
            return service
    raise ValueError(f"unknown service {name!r}: expected yellow or green")


def parse_filename(filename: str) -> tuple[Service, str]:
    """Parse the service and month (`YYYY-MM`) from a monthly file name."""
    match = re.fullmatch(FILENAME_PATTERN, filename)
    if not match:
        raise ValueError(f"{filename!r} is not named like yellow_tripdata_2021-01.csv")
    return service_named(match[1]), match[2]


def parse_month(text: str) -> str:
    """Normalize a month such as `2021-1` or `2021-01` to `YYYY-MM`."""
    year, _, month = text.partition("-")
    return format_month(int(year), int(month))


def format_month(year: int, month: int) -> str:
    if not 1 <= month <= 12:
        raise ValueError(f"month must be from 1 to 12, not {month}")
    return f"{year:04d}-{month:02d}"
