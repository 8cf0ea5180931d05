"""Build greetings for the people currently in space from crew API responses."""

from pyspark.sql import DataFrame

from meterhouse.functions.json import as_integer, as_string, as_array, get_field
from meterhouse.functions.text import literal
from meterhouse.operators.columns import with_columns, with_columns_no_pushdown
from meterhouse.sources.json import parse_json

# Placeholder (name, craft) pairs used when a response is invalid.
FALLBACK_CREW = [
    (f"Crew {n}", "Station A" if n <= 9 else "Station B") for n in range(1, 13)
]


def build_crew_greetings(
    responses: DataFrame, greeting: str = "Hello! :)"
) -> DataFrame:
    """Build one message per person in each response.

    A valid response has an HTTP status below 400, a head count and a list of people. Otherwise,
    both the count and the list come from `FALLBACK_CREW`.
    """
    person_fields = ", ".join(
        f"{as_string(get_field('one', key))} AS {key}" for key in ("name", "craft")
    )
    parsed_df = with_columns_no_pushdown(
        parse_json(responses, "body", "answer"),
        number=as_integer(get_field("answer", "number")),
        people=f"transform({as_array(get_field('answer', 'people'))}, one -> struct({person_fields}))",
    )
    is_valid = "coalesce(http_status < 400, false) AND number IS NOT NULL AND people IS NOT NULL"
    fallback_structs = ", ".join(
        f"struct({literal(name)} AS name, {literal(craft)} AS craft)"
        for name, craft in FALLBACK_CREW
    )
    people_df = with_columns(parsed_df, used_fallback=f"NOT ({is_valid})").selectExpr(
        "response_id",
        "used_fallback",
        "number",
        f"posexplode(if(used_fallback, array({fallback_structs}), people)) AS (position, person)",
    )
    message_parts = (
        "person.name, ' is currently in space flying on the ', person.craft, '! '"
    )
    return people_df.selectExpr(
        "response_id",
        "position + 1 AS position",
        "used_fallback",
        f"if(used_fallback, {len(FALLBACK_CREW)}, number) AS people_count",
        "person.*",
        f"concat({message_parts}, {literal(greeting)}) AS message",
    )
