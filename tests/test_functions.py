import hashlib
import itertools
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.functions import fields, json, times
from meterhouse.functions.hashes import fingerprint, surrogate_key
from meterhouse.functions.numbers import to_decimal, mean_to_cent, format_plain_number
from meterhouse.functions.text import decode, literal, words
from meterhouse.layouts import parse_filename, parse_month
from meterhouse.loading.dialects import PARTITIONED, ROWSTORE
from meterhouse.sources.json import parse_json
from meterhouse.sources.tables import union_raw_trips
from tests.builders import at, build_raw_trip_tables, trip


def evaluate_expression(spark, expression: str, schema: str, rows: list) -> list:
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).selectExpr(expression).collect()
    ]


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def reference_split(line: str) -> list[str]:
    raw_fields, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            raw_fields.append("")
        else:
            raw_fields[-1] += character
    values = []
    for field in raw_fields:
        is_quoted = len(field) > 1 and field[0] == field[-1] == '"'
        if '"' in (field[1:-1].replace('""', "") if is_quoted else field):
            return []
        values.append(field[1:-1].replace('""', '"') if is_quoted else field)
    return values


def test_split_fields_matches_reference_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(8)
        for chars in itertools.product('$",', repeat=length)
    ]
    actual = evaluate_expression(
        spark, fields.split_fields("line"), "line string", lines
    )
    assert actual == [reference_split(line) for line in lines]


def test_split_fields_handles_very_long_lines(spark):
    lines = ['"' + '""' * 100_000 + '"', '"a",' * 50_000]
    count_expr = f"size({fields.split_fields('line')})"
    assert evaluate_expression(spark, count_expr, "line string", lines) == [1, 50_001]


def test_timestamp_pattern_matches_only_valid_dates():
    years = [0, 1, 4, 1900, 2000, 2019, 2020, 2100, 9996]
    for year, month, day in itertools.product(years, range(14), range(33)):
        text = f"{year:04d}-{month:02d}-{day:02d} 23:59:59"
        try:
            is_valid = bool(datetime.fromisoformat(text))
        except ValueError:
            is_valid = False
        assert bool(re.fullmatch(fields.TIMESTAMP_PATTERN, text)) == is_valid, text


def test_first_invalid_column(spark):
    patterns = {
        "code": fields.INTEGER_PATTERN,
        "note": None,
        "fare": fields.NUMBER_PATTERN,
    }
    rows = [
        ["1", "x", ".5"],
        ["", "", None],
        ["1.0", "", "7."],
        ["-1", "", "7.123", "x"],
    ]
    actual = evaluate_expression(
        spark, fields.first_invalid("v", patterns), "v array<string>", rows
    )
    assert actual == [None, None, "code", "fare"]


def test_row_hashes_use_exact_field_formatting(spark):
    record = trip(
        "2019-01-01 00:46:40",
        "2019-01-01 00:53:20",
        pulocationid=151,
        dolocationid=None,
    )
    records_df = union_raw_trips(build_raw_trip_tables(spark, {"2019-01": [record]}))
    assert tuple(
        records_df.selectExpr(ROWSTORE.row_id, PARTITIONED.row_id).first()
    ) == (
        md5("12019-01-01 00:46:402019-01-01 00:53:2015171.5"),
        md5("12019-01-01 00:46:40+002019-01-01 00:53:20+00151"),
    )


def test_hash_keys_preserve_null_position(spark):
    rows = [(1, None), (None, 1)]
    keys = evaluate_expression(
        spark, surrogate_key(["a", "b"]), "a bigint, b bigint", rows
    )
    assert keys[0] == md5("1-_dbt_utils_surrogate_key_null_")
    assert (
        len(
            set(
                evaluate_expression(
                    spark, fingerprint(["a", "b"]), "a bigint, b bigint", rows
                )
            )
        )
        == 2
    )


def test_formats_numbers_in_plain_notation(spark):
    texts = [
        "7",
        "0.5",
        "0",
        "-2.25",
        "10000000",
        "123456789.12",
        "0.0005",
        "1" + "0" * 21,
    ]
    numbers = [*map(float, texts), -0.0, None]
    assert evaluate_expression(
        spark, format_plain_number("x"), "x double", numbers
    ) == [*texts, "0", None]


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(1 - 10**11, 10**11 - 1), st.integers(1, 8)), min_size=100
    )
)
def test_amounts_and_means_are_exact(spark, cases):
    rows = [(cents / 100, count) for cents, count in cases]
    expression = f"struct({to_decimal('x')} AS total, {mean_to_cent(to_decimal('x'), 'n')} AS mean)"
    results = evaluate_expression(spark, expression, "x double, n bigint", rows)
    for (cents, count), actual in zip(cases, results):
        assert actual.total == Decimal(cents) / 100
        assert actual.mean == (actual.total / count).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )


def test_minute_diff_counts_wall_clock_minute_boundaries(spark):
    cases = [
        ("10:00:59", "10:01:00"),
        ("10:00:00", "10:00:59"),
        ("10:01:00", "10:00:59"),
    ]
    cases += [("01:50:00", "02:30:00")]
    rows = [
        (at(f"2019-03-10 {start}"), at(f"2019-03-10 {end}")) for start, end in cases
    ]
    schema = "a timestamp_ntz, b timestamp_ntz"
    assert evaluate_expression(spark, times.minute_diff("a", "b"), schema, rows) == [
        1,
        0,
        -1,
        40,
    ]


def test_timestamp_functions_handle_session_timezone_dst_gap(spark):
    dst_gap_time = at("2019-03-10 02:30:15.5")
    utc_expr = times.ntz_to_utc_timestamp("t")
    exprs = [
        times.hour_start("t"),
        f"unix_millis({utc_expr})",
        times.utc_timestamp_to_ntz(utc_expr),
    ]
    (actual,) = evaluate_expression(
        spark, f"struct({', '.join(exprs)})", "t timestamp_ntz", [dst_gap_time]
    )
    assert tuple(actual) == (at("2019-03-10 02:00:00"), 1552185015500, dst_gap_time)


def test_tokenization_label_decoding_and_sql_literals(spark):
    (tokens,) = evaluate_expression(spark, words("t"), "t string", ["Über_v2.0 ЖУК"])
    assert tokens == ["über", "v2", "0", "жук"]
    label_expr = decode("c", {1: "it's \\"}, "other")
    assert evaluate_expression(spark, label_expr, "c int", [1, 2, None]) == [
        "it's \\",
        "other",
        "other",
    ]
    assert evaluate_expression(
        spark, f"coalesce({decode('c', {})}, {literal('x')})", "c int", [1]
    ) == ["x"]


def test_parse_json_rejects_trailing_content_and_empty_input(spark):
    bodies = [
        '{"a b": 1}',
        ' {"a b": "1"}\n',
        '{"a b": 1} x',
        '{"a b": 1}]',
        '{"a b": 1},2',
        "",
    ]
    parsed_df = parse_json(
        spark.createDataFrame([(b,) for b in bodies], "body string"), "body", "v"
    )
    field_expr = json.get_field("v", "a b")
    actual_df = parsed_df.selectExpr(
        json.is_object("v"), json.as_integer(field_expr), json.as_string(field_expr)
    )
    malformed_rows = [(False, None, None)] * 4
    assert list(map(tuple, actual_df.collect())) == [
        (True, 1, None),
        (True, None, "1"),
        *malformed_rows,
    ]


def test_rejects_malformed_filenames_and_months():
    assert parse_month("2021-1") == "2021-01"
    with pytest.raises(ValueError, match="from 1 to 12"):
        parse_month("2021-13")
    with pytest.raises(ValueError, match="is not named like"):
        parse_filename("blue_tripdata_2021-01.csv")
