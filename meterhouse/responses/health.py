"""API health metrics that surface the bad responses other jobs silently skip."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from meterhouse.functions.json import is_object, get_field
from meterhouse.functions.text import literal
from meterhouse.functions.times import to_date
from meterhouse.operators.columns import aggregate_by
from meterhouse.sources.json import parse_json

# The top-level key that the jobs read from each table's responses.
PAYLOAD_KEYS = {
    "product_responses": "products",
    "image_responses": "pull_count",
    "crew_responses": "people",
    "scoring_calls": "predictions",
}
OUTCOMES = ("failed", "unreadable", "incomplete", "good")


def count_daily_outcomes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count calls per table and fetch date, classified by the first failed check, if any."""

    def classify_responses(table: str) -> DataFrame:
        outcome_expr = f"""CASE
            WHEN coalesce(http_status >= 400, true) THEN 'failed'
            WHEN NOT {is_object("answer")} THEN 'unreadable'
            WHEN {get_field("answer", PAYLOAD_KEYS[table])} IS NULL THEN 'incomplete'
            ELSE 'good'
        END"""
        return parse_json(tables[table], "body", "answer").selectExpr(
            f"{literal(table)} AS table_name",
            f"{to_date('fetched_at')} AS fetch_date",
            f"{outcome_expr} AS outcome",
        )

    calls_df = reduce(DataFrame.union, map(classify_responses, tables))
    count_exprs = {
        f"{name}_calls": f"count_if(outcome = '{name}')" for name in OUTCOMES
    }
    return aggregate_by(calls_df, ["table_name", "fetch_date"], **count_exprs)
