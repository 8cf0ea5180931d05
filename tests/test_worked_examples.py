"""Tests for report and audit queries on a small dataset with hand-calculated expected results."""

import hashlib
import itertools
import json
from collections import Counter
from datetime import date

import pytest

from meterhouse.layouts import YELLOW
from meterhouse.loading.dialects import PARTITIONED
from meterhouse.quality import queries as quality
from meterhouse.quality.files import classify_delivery_changes
from meterhouse.reports import queries as reports
from meterhouse.responses import queries as responses
from meterhouse.retrieval import queries as retrieval
from meterhouse.sources.tables import read_table
from meterhouse.tips import queries as tips
from tests.builders import at, row_multiset, line, trip
from tests.odd_tables import header, write_empty_tables, write_table

JAN = YELLOW.filename("2021-01")
FEB = YELLOW.filename("2021-02")
MONTH, MONDAY, SUNDAY, NEXT_MONDAY = (date(2021, 1, day) for day in (1, 4, 10, 11))
DAYS = [at(f"2021-01-0{day} 00:00:00") for day in (1, 2, 3)]


def make_trip(
    day: date, start: str, end: str, fare: float, tip: float | None = None, **overrides
) -> dict:
    amounts = {
        "fare_amount": fare,
        "tip_amount": tip,
        "total_amount": fare + (tip or 0),
    }
    payment = {"payment_type": 2 if tip is None else 1}
    return trip(
        f"{day} {start}:00", f"{day} {end}:00", **amounts, **payment, **overrides
    )


FIRST_TRIP = make_trip(
    MONDAY, "10:00", "10:10", 10.0, 2.0, passenger_count=1, store_and_fwd_flag="Y"
)
FIRST_TRIP_REFUND = FIRST_TRIP | {
    "fare_amount": -10.0,
    "tip_amount": -2.0,
    "total_amount": -12.0,
}
SECOND_TRIP = make_trip(MONDAY, "10:05", "10:25", 10.0, 1.0, passenger_count=3)
THIRD_TRIP = make_trip(MONDAY, "10:10", "10:40", 10.0)
FOURTH_TRIP = make_trip(SUNDAY, "09:00", "09:40", 10.0)
HIGH_FARE_TRIP = make_trip(NEXT_MONDAY, "10:00", "11:40", 90.0)
TRIPS_BY_FILE = {
    JAN: [FIRST_TRIP, FIRST_TRIP, SECOND_TRIP, THIRD_TRIP],
    FEB: [FIRST_TRIP_REFUND, THIRD_TRIP, FOURTH_TRIP, HIGH_FARE_TRIP],
}

# The malformed lines and model responses are synthetic test data.
LINES_BY_FILE = {
    "a": [line(FIRST_TRIP), line(SECOND_TRIP), "cut sho"],
    "b": [line(FIRST_TRIP), line(SECOND_TRIP).replace("10.0,", "10,")],
    "c": [line(FIRST_TRIP_REFUND), line(SECOND_TRIP)],
    "d": [line(FIRST_TRIP), line(THIRD_TRIP)],
    "e": [line(FOURTH_TRIP) + ","],
    "f": [""],
}
ANSWERS = [
    (True, "Cache the cache"),
    (True, "cache, retry"),
    (False, "no idea of caches"),
]


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def trip_id(record: dict) -> str:
    return md5(f"1-{record['pickup_datetime']}-1-Yellow")


def page(**product_fields) -> str:
    return json.dumps({"products": [{"id": 7, **product_fields}]})


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        "yellow_trips": [
            (filename, *(record[column] for column in YELLOW.columns))
            for filename, trips in TRIPS_BY_FILE.items()
            for record in trips
        ],
        "trip_file_lines": [
            (f"{delivery}/{JAN}", *numbered_line)
            for delivery, lines in LINES_BY_FILE.items()
            for numbered_line in enumerate([header(YELLOW), *lines], 1)
        ],
        "taxi_zone_lookup": [(1, "North", "Quay", None), (3, "South", "Mill", None)],
        "payment_type_lookup": [(1, "Card"), (2, "Cash")],
        "product_responses": [
            (1, DAYS[0], 200, page(price=5, brand="Ash")),
            (2, DAYS[2], 200, page(price=6, title="Lamp")),
            (3, DAYS[1], 200, page(price=5.0)),
            (4, DAYS[1], 500, None),
            (5, DAYS[1], 200, "<html>"),
            (6, DAYS[1], 200, "{}"),
        ],
        "release_notes": [
            (1, "a.md", DAYS[0], "the"),
            (2, "a.md", DAYS[1], "Cache and retry"),
        ],
        "note_embeddings": [(1, [1.0] * 128), (2, [1.0, 0.0] * 64)],
        "chat_questions": [(1, None, "How?"), (2, None, None)],
        "question_embeddings": [(1, [1.0] * 128)],
        "chat_responses": [
            (response_id, 1, with_context, DAYS[0], 200, json.dumps({"text": text}))
            for response_id, (with_context, text) in enumerate(ANSWERS, 1)
        ],
    }
    path = write_empty_tables(tmp_path_factory.mktemp("worked"))
    for table_name, rows in tables.items():
        write_table(path, table_name, rows)
    return path


BUSY_HOURS = {(1, 10): (4, 0, 40), (7, 9): (1, 0, 40)}
EXPECTED_RESULTS = {
    reports.monthly_zone_revenue: [
        (MONTH, "Yellow", 1, "Quay", 5, 130, 3, None, 133, 2, 1.5)
    ],
    reports.daily_vendor_summary: [
        (MONDAY, 1, None, 3, 1, 33, 3, 33),
        (SUNDAY, 1, None, 1, 0, 10, 4, 43),
        (NEXT_MONDAY, 1, None, 1, 0, 90, 2, 100),
    ],
    reports.payment_mix_by_month: [
        (MONTH, "Yellow", 1, "Card", 2, 0.4, 0.15),
        (MONTH, "Yellow", 2, "Cash", 3, 0.6, None),
    ],
    reports.borough_revenue_rollup: [
        (0, None, None, None, 5, 133, 7.5),
        (1, "Yellow", None, None, 5, 133, 7.5),
        (2, "Yellow", "North", None, 5, 133, 7.5),
        (3, "Yellow", "North", "South", 5, 133, 7.5),
    ],
    reports.top_routes_per_month: [(MONTH, "Yellow", 1, 1, 3, "Quay", "Mill", 5, 133)],
    reports.weekly_demand_profile: [
        ("North", *day_hour, *BUSY_HOURS.get(day_hour, (0, 0, None)))
        for day_hour in itertools.product(range(1, 8), range(24))
    ],
    reports.route_duration_percentiles: [("Yellow", 1, 3, 5, 30, 76, 97.6)],
    reports.peak_concurrent_trips: [
        ("Yellow", MONDAY, 2, SECOND_TRIP["pickup_datetime"]),
        ("Yellow", SUNDAY, 1, FOURTH_TRIP["pickup_datetime"]),
        ("Yellow", NEXT_MONDAY, 1, HIGH_FARE_TRIP["pickup_datetime"]),
    ],
    quality.load_audit_by_file: [(JAN, 4, 4, 4, 1, 0, 0), (FEB, 4, 3, 2, 0, 1, -12)],
    quality.row_hash_collisions: [
        (
            "partitioned",
            "Yellow",
            md5(f"1{MONDAY} 10:00:00+00{MONDAY} 10:10:00+0013"),
            3,
            2,
            False,
        )
    ],
    quality.duplicate_trip_groups: [
        (trip_id(FIRST_TRIP), "Yellow", 3, 2, 2, "values_differ"),
        (trip_id(THIRD_TRIP), "Yellow", 2, 2, 1, "copies"),
    ],
    quality.refund_matches: [
        (
            "Yellow",
            1,
            at(f"{MONDAY} 10:00"),
            at(f"{MONDAY} 10:10"),
            1,
            3,
            10,
            2,
            1,
            0,
            JAN,
            FEB,
        )
    ],
    quality.fact_reconciliation: [("Yellow", MONTH, 8, 0, 3, 5, 143, 0, 10, 133)],
    quality.fare_outliers_by_route: [(trip_id(HIGH_FARE_TRIP), 1, 3, 90, 10, 10)],
    quality.delivery_overlap: [
        (f"a/{JAN}", 3, 2, 0, 0, 1, "instalment"),
        (f"b/{JAN}", 2, 0, 2, 0, 0, "repeat"),
        (f"c/{JAN}", 2, 0, 1, 1, 0, "correction"),
        (f"d/{JAN}", 2, 1, 1, 0, 0, "mixed"),
        (f"e/{JAN}", 1, 0, 0, 0, 1, "unreadable"),
        (f"f/{JAN}", 0, 0, 0, 0, 0, "empty"),
    ],
    responses.product_price_history: [
        (7, 1, 5, DAYS[0], DAYS[2], 2),
        (7, 2, 6, DAYS[2], None, 1),
    ],
    responses.product_catalog_upsert: [(7, "Lamp", None, 6, 2, DAYS[0], DAYS[2])],
    responses.response_health: [
        ("product_responses", DAYS[0].date(), 0, 0, 0, 1),
        ("product_responses", DAYS[1].date(), 1, 1, 1, 1),
        ("product_responses", DAYS[2].date(), 0, 0, 0, 1),
    ],
    retrieval.compare_answers: [(1, 2, 1, 0.75, 0, 1), (2, 0, 0, None, None, None)],
    tips.tip_feature_drift: [
        (FEB, "passenger_count", JAN, 0.5, 0.75),
        (FEB, "pulocationid", JAN, 0, 0),
        (FEB, "dolocationid", JAN, 0, 0),
        (FEB, "payment_type", JAN, 0.5, 0),
        (FEB, "fare_amount", JAN, 0.5, 0),
        (FEB, "tolls_amount", JAN, 0, 1),
        (FEB, "trip_distance", JAN, 0, 0),
    ],
}


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, folder, query):
    rows = query(spark, folder).collect()
    rounded_rows = [
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    ]
    assert Counter(rounded_rows) == Counter(EXPECTED_RESULTS[query])


def test_dialect_determines_which_delivered_records_are_parseable(spark, folder):
    changes_df = classify_delivery_changes(
        read_table(spark, folder, "trip_file_lines"), PARTITIONED
    )
    assert (f"e/{JAN}", 1, 1, 0, 0, 0, "instalment") in row_multiset(changes_df)
