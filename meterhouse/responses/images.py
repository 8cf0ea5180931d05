"""Container image download counts polled from a registry."""

from pyspark.sql import DataFrame

from meterhouse.functions.json import as_integer, as_string, is_object, get_field
from meterhouse.functions.times import to_date
from meterhouse.operators.columns import (
    with_columns,
    with_columns_no_pushdown,
    aggregate_by,
)
from meterhouse.operators.ranking import over
from meterhouse.sources.json import parse_json

MISSING_COUNT_LABEL = "Not available"

_PULL_COUNT = get_field("answer", "pull_count")


def extract_download_counts(responses: DataFrame) -> DataFrame:
    """Extract `pull_count` as a string, or `Not available` if the JSON object lacks the key."""
    downloads_expr = f"""CASE
        WHEN {is_object("answer")} AND {_PULL_COUNT} IS NULL THEN '{MISSING_COUNT_LABEL}'
        ELSE coalesce(CAST({as_integer(_PULL_COUNT)} AS string), {as_string(_PULL_COUNT)})
    END"""
    return parse_json(responses, "body", "answer").selectExpr(
        "response_id",
        "image_name",
        "fetched_at",
        f"{is_object('answer')} AS readable",
        f"{downloads_expr} AS downloads",
    )


def compute_download_growth(responses: DataFrame) -> DataFrame:
    """Return the latest count per image and day, and its change from the previous day with data."""
    parsed_df = parse_json(responses, "body", "answer")
    counts_df = with_columns_no_pushdown(
        parsed_df, reading=as_integer(_PULL_COUNT)
    ).where("reading IS NOT NULL")
    daily_df = aggregate_by(
        counts_df,
        ["image_name", f"{to_date('fetched_at')} AS fetch_date"],
        pull_count="max_by(reading, struct(fetched_at, response_id))",
    )
    daily_window = over(["image_name"], ["fetch_date"])
    return with_columns(
        daily_df,
        new_downloads=f"try_subtract(pull_count, lag(pull_count) {daily_window})",
        days_since_previous=f"datediff(fetch_date, lag(fetch_date) {daily_window})",
    )
