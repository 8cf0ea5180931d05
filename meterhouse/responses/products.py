"""Parse catalog pages into rows. A listing is an object in a page's top-level `products` array."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from meterhouse.functions.json import (
    as_integer,
    as_number,
    as_string,
    as_text,
    as_array,
    is_object,
    get_field,
)
from meterhouse.functions.text import identifier
from meterhouse.operators.columns import with_columns
from meterhouse.sinks.files import write_json
from meterhouse.sources.json import parse_json, read_json_records

MISSING_KEY_LABEL = "N/A"
PRICE_TYPE = "decimal(18,2)"


def explode_listings(responses: DataFrame) -> DataFrame:
    """Return one row per `listing`, with its response metadata and 1-based array `position`."""
    products_expr = as_array(get_field("page", "products"))
    exploded_df = parse_json(responses, "body", "page").selectExpr(
        "response_id",
        "fetched_at",
        f"posexplode({products_expr}) AS (position, listing)",
    )
    return with_columns(
        exploded_df.where(is_object("listing")), position="position + 1"
    )


def listing_value_expr(key: str) -> str:
    """Build SQL for a listing's value at `key`. Missing keys become `N/A`; JSON nulls are kept."""
    return (
        f"coalesce({get_field('listing', key)}, CAST('{MISSING_KEY_LABEL}' AS variant))"
    )


def export_fields(responses: DataFrame, keys: Sequence[str], path: str) -> DataFrame:
    """Write `keys` from each listing as JSON string fields and read the result back."""
    field_exprs = (
        f"{as_text(listing_value_expr(key))} AS {identifier(key)}" for key in keys
    )
    projected_df = explode_listings(responses).selectExpr(
        "response_id", "position", *field_exprs
    )
    write_json(projected_df, path)
    return read_json_records(responses.sparkSession, path, projected_df.schema.toDDL())


def flatten(responses: DataFrame) -> DataFrame:
    """Flatten listings into typed columns. A JSON type mismatch nulls only the affected value."""

    def field_expr(key: str) -> str:
        return get_field("listing", key)

    return explode_listings(responses).selectExpr(
        "response_id",
        "position",
        "fetched_at",
        f"{as_integer(field_expr('id'))} AS product_id",
        *(
            f"{as_string(field_expr(key))} AS {key}"
            for key in ("title", "category", "brand")
        ),
        f"{as_number(field_expr('price'))} AS price",
        f"{as_integer(field_expr('stock'))} AS stock",
        f"transform({as_array(field_expr('tags'))}, tag -> {as_string('tag')}) AS tags",
        *(
            f"{as_number(get_field(field_expr('dimensions'), key))} AS {key}"
            for key in ("width", "height")
        ),
        f"{as_string(field_expr('description'))} AS description",
    )
