"""Edge-case input tables. All rows, including malformed text, are synthetic test data.

Values have low cardinality so that duplicate keys, ties and hash collisions are frequent.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from meterhouse.layouts import GREEN, MEASURE_COLUMNS, SERVICES, YELLOW, Service
from meterhouse.sources.tables import SCHEMAS

MONTHS = ["2020-11", "2020-12", "2021-01"]

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}

# Includes times in New York's DST overlap and DST gap, and one before the Unix epoch.
_EDGE_CASE_TIMESTAMPS = [
    datetime(2020, 11, 1, 1, 30, 59),
    datetime(2020, 3, 8, 2, 30),
    datetime(2020, 10, 31, 23, 59, 59),
    datetime(1969, 12, 31, 23, 59, 30),
    None,
]


def write_table(
    data_dir: Path, table_name: str, rows: list[tuple], part: str | None = None
) -> None:
    """Write a table as one Parquet file or, if `part` is set, add a part file to its directory."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    path = Path(
        data_dir, f"{table_name}.parquet", *([f"{part}.parquet"] if part else [])
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def _generate_trip(rng: random.Random, month: str) -> dict:
    month_start = datetime.fromisoformat(f"{month}-01")
    default_pickup = month_start + timedelta(
        days=rng.choice([-3, 0, 1, 6, 7]), seconds=rng.choice([0, 59, 60])
    )
    pickup = rng.choice(_EDGE_CASE_TIMESTAMPS) if rng.random() < 0.2 else default_pickup
    duration = timedelta(seconds=rng.choice([-61, 0, 1, 59, 60, 3600, 3 * 86400]))
    amounts = [
        0.0,
        -0.0,
        0.05,
        0.5,
        7.0,
        7.55,
        7.55,
        10.0,
        -7.55,
        999999999.99,
        10000000.0,
        None,
    ]
    return {
        "vendorid": rng.choice([1, 1, 1, 2, 4, 5, None]),
        "pickup_datetime": pickup,
        "dropoff_datetime": (
            None if rng.random() < 0.1 else (pickup or default_pickup) + duration
        ),
        "store_and_fwd_flag": rng.choice(
            ["N", "Y", "n", " N", "é ", 'a,"b"', "\\", None]
        ),
        "ratecodeid": rng.choice([1, 6, 99, None]),
        "pulocationid": rng.choice([1, 1, 1, 12, 3, 999, None]),
        "dolocationid": rng.choice([23, 23, 3, 1, -4, None]),
        "passenger_count": rng.choice([0, 1, 2, None]),
        "payment_type": rng.choice([0, 1, 1, 2, 5, 7, None]),
        "trip_type": rng.choice([1, 2, 3, None]),
        **{name: rng.choice(amounts) for name in MEASURE_COLUMNS},
    }


def _generate_monthly_trips(
    rng: random.Random, num_trips: int
) -> dict[str, list[dict]]:
    """Generate new trips per month, plus duplicates of earlier ones with at most one field changed."""
    trips_by_month, previous_trips = {}, []
    for month in MONTHS:
        trips = [_generate_trip(rng, month) for _ in range(num_trips)]
        for original in rng.choices(previous_trips + trips, k=num_trips):
            overrides = rng.sample(
                sorted(_generate_trip(rng, month).items()), rng.choice([0, 1, 1])
            )
            trips.append(original | dict(overrides))
        trips_by_month[month] = trips
        previous_trips += trips
    # Add pairs of trips whose hashes collide even though their fields differ.
    base_trip = _generate_trip(rng, MONTHS[0]) | {"vendorid": 1}
    timestamp = datetime(2019, 5, 5, 5)
    for month, zones, timestamps in [
        (0, (1, 23), (timestamp, None)),
        (2, (12, 3), (None, timestamp)),
    ]:
        trips_by_month[MONTHS[month]] += [
            base_trip | dict(zip(["pulocationid", "dolocationid"], zones)),
            base_trip | dict(zip(["pickup_datetime", "dropoff_datetime"], timestamps)),
        ]
    return trips_by_month


def format_csv_line(values) -> str:
    def format_field(value) -> str:
        text = (
            ""
            if value is None
            else f"{value:.2f}" if isinstance(value, float) else str(value)
        )
        return '"' + text.replace('"', '""') + '"' if set(text) & set('",') else text

    return ",".join(map(format_field, values))


def header(service: Service) -> str:
    return ",".join(map(service.own_name, service.columns))


def _generate_csv_files(
    rng: random.Random, service: Service, trips: list[dict]
) -> list[list[str]]:
    def make_line(columns=service.columns, **overrides) -> str:
        trip = rng.choice(trips) | overrides
        return format_csv_line(trip[name] for name in columns)

    def make_valid_lines(count: int = 3) -> list[str]:
        return [make_line() for _ in range(count)]

    header_line = header(service)
    reversed_columns = service.columns[::-1]
    unquoted_line = make_line(store_and_fwd_flag="N")
    edge_case_values = {
        "passenger_count": ["1.0", "1.00", "+1", " 1", "1234567890", "-0", "١"],
        "fare_amount": [".5", "-.5", "7.", "1e3", "007.5", "1.234", "NaN", "-", "7 "],
        "pickup_datetime": [
            "2020-02-29 23:59:59",
            "2021-02-29 00:00:00",
            "2020-04-31 00:00:00",
            "2020-12-01 24:00:00",
            "2020-12-01T10:00:00",
            "2020-12-1 10:00:00",
        ],
        "vendorid": ["1.0", "01", "x", "#1"],
        "trip_type": ["1.0"],
    }
    edge_case_files = [
        [header_line, *make_valid_lines(), make_line(**{name: value})]
        for name, values in edge_case_values.items()
        for value in values
    ]
    return [
        [header_line, *make_valid_lines(40)],
        [header_line],
        [header_line.upper(), "", *make_valid_lines(), "", "", *make_valid_lines()],
        [
            f'"{header_line.replace(",", '","')}"',
            f'"{unquoted_line.replace(",", '","')}"',
            *make_valid_lines(),
        ],
        [header_line + ",", *(text + "," for text in make_valid_lines())],
        [
            header_line + ",Extra,ÄNDERUNG",
            *(text + ",x,y" for text in make_valid_lines()),
        ],
        [
            ",".join(map(service.own_name, reversed_columns)),
            make_line(reversed_columns),
            make_line(reversed_columns),
        ],
        [header_line.rpartition(",")[0], make_line(service.columns[:-1])],
        ["", *make_valid_lines()],
        make_valid_lines(),
        [header_line, *make_valid_lines(), header_line],
        [header_line, *make_valid_lines(), unquoted_line[:30]],
        [header_line, " ", *make_valid_lines()],
        [
            header_line,
            unquoted_line.replace(",N,", ',N"x,'),
            unquoted_line.replace(",N,", ',"N" ,'),
            '"' + '""x,' * 9000,
        ],
        ['bad"header', 'bad"record'],
        *rng.sample(edge_case_files, 8),
    ]


def _generate_file_lines(rng: random.Random) -> list[tuple]:
    files = [
        (service.filename(month), lines)
        for service in SERVICES
        for month, trips in _generate_monthly_trips(rng, 15).items()
        for lines in _generate_csv_files(rng, service, trips)
    ]
    rng.shuffle(files)
    return [
        (f"drop {file_index}/{filename}", line_no, text)
        for file_index, (filename, lines) in enumerate(files)
        for line_no, text in enumerate(lines, 1)
    ]


def _sample_fields(rng: random.Random, **choices: list) -> dict:
    return {
        key: rng.choice(values)
        for key, values in choices.items()
        if rng.random() < 0.85
    }


def _generate_responses(rng: random.Random, payloads: list) -> list[tuple]:
    """Return `(fetched_at, http_status, body)` rows for the payloads, then for edge-case bodies."""
    bodies = [json.dumps(payload, indent=rng.choice([None, 1])) for payload in payloads]
    valid_body = max(bodies, key=len)
    bodies += [
        None,
        "",
        "null",
        "7",
        "{}",
        "<html>",
        valid_body[:-1],
        valid_body + " x",
        valid_body + valid_body,
    ]
    bodies += [
        valid_body + "]",
        f"{valid_body},1",
        f"[{valid_body}]",
        json.dumps(valid_body),
        f" \n{valid_body}\t",
    ]
    return [
        (
            datetime(2020, 3, 7, 2, 30) + timedelta(hours=6 * rng.randrange(16)),
            rng.choice([200, 200, 200, 399, 400, None]),
            body,
        )
        for body in bodies
    ]


def _generate_product(rng: random.Random):
    if rng.random() < 0.1:
        return rng.choice([None, 3, "x", [{"id": 1}]])
    return _sample_fields(
        rng,
        id=[1, 1, 1, 2, 3, 2**40, -1, 2.0, "1", None],
        title=["Lamp", 'Zoë "Z"\n', "", 5, True, ["x"]],
        category=["a", None, {"brand": "nested"}, 1.5e-7, 1e21],
        brand=["Ash", "ash", "Ash ", "", "N/A", "Élan", "😀", "～", None, 7],
        Brand=["ignored"],
        price=[7, 7.0, 7, 9.99, 0.01, -0.02, 100, "9.99", None, False],
        stock=[0, 4, 1.5, "4"],
        tags=[[], ["a", "a", 1, None], "a", None],
        dimensions=[{"width": 1, "height": 2.5}, {"width": "1"}, [1], None],
        description=["Fine", None],
    )


def _generate_response_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def make_list(factory) -> list:
        return [factory() for _ in range(rng.randrange(6))]

    def make_person():
        return rng.choice(
            [
                _sample_fields(rng, name=["Ada", "", None, 1], craft=["Ark", None]),
                None,
                "Ada",
            ]
        )

    def make_instance():
        numbers = [1, 2.5, "3", None]
        codes = ["12", 12, None]
        features = _sample_fields(
            rng, passenger_count=numbers, fare_amount=numbers, trip_distance=numbers
        )
        return features | _sample_fields(
            rng, PULocationID=codes, dolocationid=codes, payment_type=codes
        )

    product_pages = [
        {"products": make_list(lambda: _generate_product(rng))} for _ in range(60)
    ]
    product_pages += [
        {"products": {"id": 1}},
        {"Products": [{"id": 1}]},
        {"products": None},
    ]
    pull_counts = [0, 5, 2**40, -3, 1.5, 7.0, "12", None, [1]]
    image_payloads = [
        _sample_fields(rng, pull_count=pull_counts, latest_tag=[{"pull_count": 1}])
        for _ in range(60)
    ]
    crew_payloads = [
        _sample_fields(
            rng,
            number=[2, 0, 2**40, 2.0, "2"],
            people=[make_list(make_person), make_list(make_person), {}],
        )
        for _ in range(40)
    ]
    batches = [
        make_list(make_instance) + rng.choice([[], [], [None]]) for _ in range(40)
    ]
    predictions = [1.5, 2, [0.5, 9], [], [[1]], ["1"], "1", None]
    scoring_payloads = [
        {"predictions": rng.choices(predictions, k=len(batch) + (rng.random() < 0.2))}
        for batch in batches
    ]
    requests = [
        json.dumps({"instances": batch}) for batch in batches + batches[:10]
    ] + ["", "{}", "[1]", "{"]
    tables = {
        "product_responses": _generate_responses(rng, product_pages),
        "image_responses": [
            (rng.choice(["db", "DB", ""]), *r)
            for r in _generate_responses(rng, image_payloads)
        ],
        "crew_responses": _generate_responses(rng, crew_payloads),
        "scoring_calls": [
            (request, *r)
            for request, r in zip(requests, _generate_responses(rng, scoring_payloads))
        ],
    }
    return {
        name: [(n, *row) for n, row in enumerate(rows, 1)]
        for name, rows in tables.items()
    }


def _generate_retrieval_tables(rng: random.Random) -> dict[str, list[tuple]]:
    vocabulary = [
        "cache",
        "Cache",
        "retry",
        "v2",
        "über",
        "ÜBER",
        "журнал",
        "snake_case",
        "3.14",
    ]

    def make_text() -> str:
        return rng.choice([" ", "\n- "]).join(
            rng.choices(vocabulary, k=rng.randrange(1, 12))
        )

    notes = [
        (
            note_id,
            rng.choice(["a.md", "A.md", *(f"{n}.md" for n in range(12))]),
            datetime(2020, 1, rng.randrange(1, 4)),
            rng.choice(
                [
                    make_text(),
                    make_text(),
                    make_text(),
                    "cache retry",
                    None,
                    "",
                    "*** --",
                ]
            ),
        )
        for note_id in range(40)
    ]
    prompts = [
        None,
        "",
        "?!",
        "unheard",
        " CACHE retry ",
        *(make_text() for _ in range(6)),
    ]
    vectors = [[rng.gauss(0, 1) for _ in range(4)] for _ in range(60)]
    vectors += [vectors[0]] * 30 + [
        [2 * x for x in vectors[1]],
        None,
        [],
        [1.0],
        [0.0] * 4,
    ]
    vectors += [
        [1.0, 1.0, 1.0, invalid] for invalid in (None, float("nan"), float("-inf"))
    ]
    embeddings = [vector and vector * 32 for vector in vectors[50:]]
    response_texts = [
        *(make_text() for _ in range(30)),
        "unheard CACHE",
        "",
        "?!",
        None,
        ["cache"],
    ]
    responses = _generate_responses(
        rng, [{"text": text} for text in response_texts * 2]
    )
    return {
        "note_embeddings": list(
            enumerate([*embeddings[:20], *embeddings[-8:], *embeddings[:8]])
        ),
        "question_embeddings": list(
            enumerate([*embeddings[:6], *embeddings[-4:], *embeddings[6:9]])
        ),
        "chat_responses": [
            (n, rng.randrange(13), rng.choice([True, True, False, None]), *response)
            for n, response in enumerate(responses)
        ],
        "release_notes": notes,
        "chat_questions": [
            (n, rng.choice([None, "", "Be brief."]), prompt)
            for n, prompt in enumerate(prompts)
        ],
        "embeddings": list(enumerate(vectors)),
    }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    tables = {
        f"{service.name}_trips": [
            (service.filename(month), *(trip[name] for name in service.columns))
            for month, trips in _generate_monthly_trips(rng, num_trips).items()
            for trip in trips
            if service is YELLOW or trip["vendorid"] != 2
        ]
        for service, num_trips in [(YELLOW, 90), (GREEN, 40)]
    }
    for index, flag in enumerate(["two\nlines", "N\r\n", "\r"]):
        multiline_trip = _generate_trip(rng, MONTHS[1]) | {
            "store_and_fwd_flag": flag,
            "pulocationid": 500 + index,
        }
        values = (multiline_trip[name] for name in YELLOW.columns)
        tables["yellow_trips"].append((YELLOW.filename(MONTHS[1]), *values))
    tables["trip_file_lines"] = _generate_file_lines(rng)
    tables["taxi_zone_lookup"] = [
        (1, "North", 'Quay, "Old"', "N/A"),
        (3, "north ", 'Quay, "Old"', None),
        (12, None, None, ""),
        (23, "Süd", " two\nlines\\", "007"),
        (40, "Unused", "null", "7"),
    ]
    tables["payment_type_lookup"] = [
        (0, "Not given"),
        (1, "Card"),
        (2, "Card"),
        (5, None),
    ]
    tables["tip_model_weights"] = [
        ("intercept", -0.25),
        ("fare_amount", 1e-7),
        ("passenger_count", -0.5),
        ("pulocationid=1", 0.5),
        ("pulocationid=012", 9.0),
        ("dolocationid=-4", 2.0),
        ("payment_type=", 9.0),
        ("payment_type=1", 1.5),
    ]
    tables |= _generate_response_tables(rng) | _generate_retrieval_tables(rng)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write_edge_case_tables(data_dir: Path, seed: int = 0) -> str:
    for table_name, rows in generate_edge_case_tables(seed).items():
        write_table(data_dir, table_name, rows)
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    for table_name in SCHEMAS:
        write_table(data_dir, table_name, [])
    return str(data_dir)
