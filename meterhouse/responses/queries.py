"""Entry points that run the API response jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.responses import brands, crew, health, history, images, products
from meterhouse.sinks.files import store_result
from meterhouse.sources.tables import read_table
from meterhouse.storage import scratch_path


def _read_product_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_responses")


def brand_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the report of average price by brand, highest first."""
    return brands.report_brand_prices(
        _read_product_responses(spark, data_dir), scratch_path(spark, "brands")
    )


def project_product_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export five fields of each listing as strings, distinguishing missing keys from nulls."""
    keys = ["id", "title", "category", "brand", "price"]
    return products.export_fields(
        _read_product_responses(spark, data_dir), keys, scratch_path(spark, "fields")
    )


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all listings and write them as a typed table."""
    return store_result(
        products.flatten(_read_product_responses(spark, data_dir)),
        scratch_path(spark, "products"),
    )


def product_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products in batches and return the current version of each."""
    catalog = history.open_catalog(spark, scratch_path(spark, "catalog"))
    history.upsert_products_in_batches(
        catalog, _read_product_responses(spark, data_dir), batches=2
    )
    return catalog.read()


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 price history of each product."""
    return history.build_price_history(_read_product_responses(spark, data_dir))


def image_download_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the download count from each registry response and write it for downstream steps."""
    counts_df = images.extract_download_counts(
        read_table(spark, data_dir, "image_responses")
    )
    return store_result(counts_df, scratch_path(spark, "downloads"))


def daily_download_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new downloads per image and day."""
    return images.compute_download_growth(
        read_table(spark, data_dir, "image_responses")
    )


def crew_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a greeting for each person in each crew response."""
    return crew.build_crew_greetings(read_table(spark, data_dir, "crew_responses"))


def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, unreadable, incomplete and good calls per web service and day."""
    tables = {
        table: read_table(spark, data_dir, table) for table in health.PAYLOAD_KEYS
    }
    return health.count_daily_outcomes(tables)
