"""Average price by brand."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from meterhouse.functions.json import as_number, as_string
from meterhouse.functions.numbers import mean_to_cent
from meterhouse.functions.text import identifier
from meterhouse.operators.columns import aggregate_by
from meterhouse.operators.ranking import add_global_row_number
from meterhouse.responses.products import (
    PRICE_TYPE,
    explode_listings,
    listing_value_expr,
)
from meterhouse.sinks.files import store_result, write_json
from meterhouse.sources.json import read_json_records

REPORT_KEYS = ("brand", "price")


def project_listings(
    responses: DataFrame, keys: Sequence[str] = REPORT_KEYS
) -> DataFrame:
    """Select `keys` from each listing, preserving the JSON type of each value."""
    field_exprs = (f"{listing_value_expr(key)} AS {identifier(key)}" for key in keys)
    return explode_listings(responses).selectExpr(*field_exprs)


def brand_prices(products: DataFrame) -> DataFrame:
    """Aggregate projected products by brand: listing count, numeric price count and mean price."""
    typed_df = products.selectExpr(
        f"{as_string('brand')} AS brand", f"{as_number('price', PRICE_TYPE)} AS price"
    )
    return aggregate_by(
        typed_df,
        ["brand"],
        listing_count="count(*)",
        priced_count="count(price)",
        avg_price=mean_to_cent("sum(price)", "count(price)"),
    )


def report_brand_prices(
    responses: DataFrame, output_dir: str, keys: Sequence[str] = REPORT_KEYS
) -> DataFrame:
    """Write projected products and brands ranked by descending average price to `output_dir`."""
    if not set(REPORT_KEYS) <= set(keys):
        raise ValueError(f"the keys to keep must include {' and '.join(REPORT_KEYS)}")
    write_json(project_listings(responses, keys), f"{output_dir}/products")
    products_df = read_json_records(
        responses.sparkSession, f"{output_dir}/products", "brand variant, price variant"
    )
    order_by = [desc_nulls_last("avg_price"), asc_nulls_last("brand")]
    ranked_df = add_global_row_number(
        brand_prices(products_df).select("brand", "avg_price"), order_by, "price_rank"
    )
    return store_result(
        ranked_df.orderBy("price_rank"), f"{output_dir}/report"
    ).orderBy("price_rank")
