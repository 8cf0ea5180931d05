"""Test data builders and fault injection helpers for tests with hard-coded expected values."""

import gzip
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import pytest

from meterhouse.layouts import SERVICES, TRIP_COLUMNS, YELLOW, Service
from meterhouse.sources.tables import SCHEMAS
from tests.odd_tables import format_csv_line, header


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopped_at(target, method: str, fail_on_call: int = 1):
    """Patch a method to crash from the given call onward, and assert that the block raises."""
    original, calls = getattr(target, method), []

    def inject_failure(*args, **kwargs):
        calls.append(None)
        if len(calls) >= fail_on_call:
            raise SimulatedCrash("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(target, method, inject_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def trip(
    pickup="2021-01-05 10:00:00", dropoff="2021-01-05 10:20:00", **overrides
) -> dict:
    defaults = {"vendorid": 1, "pulocationid": 1, "dolocationid": 3, "payment_type": 1}
    amounts = {"fare_amount": 7.0, "trip_distance": 1.5, "total_amount": 8.0}
    timestamps = {"pickup_datetime": at(pickup), "dropoff_datetime": at(dropoff)}
    return dict.fromkeys(TRIP_COLUMNS) | defaults | amounts | timestamps | overrides


def line(record: dict, service: Service = YELLOW) -> str:
    return format_csv_line(record[name] for name in service.columns)


def write_lines(path: Path, lines: list[str], line_ending: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(text + line_ending for text in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def write_monthly_file(
    directory: Path, month: str, records: list, service: Service = YELLOW, suffix=".gz"
):
    """Write a monthly CSV file from trip dicts or preformatted lines."""
    lines = [
        record if isinstance(record, str) else line(record, service)
        for record in records
    ]
    write_lines(
        directory / (service.filename(month) + suffix), [header(service), *lines]
    )


def build_raw_trip_tables(spark, yellow_by_month: dict[str, list[dict]]) -> dict:
    """Build raw tables containing the given yellow trips and no green trips."""
    rows = [
        (YELLOW.filename(month), *(record[name] for name in YELLOW.columns))
        for month, trips in yellow_by_month.items()
        for record in trips
    ]
    return {
        s: spark.createDataFrame(
            rows if s is YELLOW else [], SCHEMAS[f"{s.name}_trips"]
        )
        for s in SERVICES
    }


def row_multiset(df, *columns: str) -> Counter:
    """Collect the given columns (default: all) as a row multiset for unordered comparison."""
    return Counter(map(tuple, df.selectExpr(*columns or "*").collect()))


def column(df, name: str) -> list:
    return sorted(row[0] for row in df.selectExpr(name).collect())


def data_files(df) -> set[Path]:
    """Return the local paths of the Parquet files that `df` reads."""
    return {Path(unquote(urlparse(file).path)) for file in df.inputFiles()}
