"""Maintain the current product catalog and build SCD Type 2 price history."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.times import to_date
from meterhouse.operators.columns import with_columns, aggregate_by
from meterhouse.operators.ranking import keep_first, over
from meterhouse.responses.products import PRICE_TYPE, flatten
from meterhouse.sinks.tables import StoredTable, by_hash
from meterhouse.storage import materialize


def open_catalog(spark: SparkSession, path: str, num_buckets: int = 8) -> StoredTable:
    return StoredTable(spark, path, by_hash("product_id", num_buckets))


def _extract_products_with_id(responses: DataFrame) -> DataFrame:
    products_df = flatten(responses).where("product_id IS NOT NULL")
    return with_columns(products_df, price=f"CAST(price AS {PRICE_TYPE})")


def _get_latest_products(versions: DataFrame, *tie_breakers: str) -> DataFrame:
    order_by = ", ".join(["last_seen", "response_id", *tie_breakers])
    latest_df = aggregate_by(
        versions,
        ["product_id"],
        newest=f"max_by(struct(title, brand, price, response_id), struct({order_by}))",
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
    )
    return latest_df.select("product_id", "newest.*", "first_seen", "last_seen")


def upsert_products(catalog: StoredTable, responses: DataFrame) -> None:
    """Upsert a batch of responses into the catalog, keeping the latest record per product.

    Records are ordered by fetch time, not arrival order, so late and replayed batches are safe.
    """
    versions_df = with_columns(
        _extract_products_with_id(responses),
        first_seen="fetched_at",
        last_seen="fetched_at",
    )
    updates_df = _get_latest_products(versions_df, "position")
    catalog.merge(
        updates_df,
        ["product_id"],
        lambda existing, incoming: _get_latest_products(existing.unionByName(incoming)),
    )


def upsert_products_in_batches(
    catalog: StoredTable, responses: DataFrame, batches: int
) -> None:
    """Upsert a backlog in `response_id` ranges, so an interruption loses at most one batch."""
    min_id, max_id = responses.selectExpr(
        "min(response_id)", "max(response_id)"
    ).first()
    min_id, max_id = min_id or 0, max_id or 0
    range_size = (max_id - min_id) // batches + 1
    for start in range(min_id, max_id + 1, range_size):
        end = min(start + range_size - 1, max_id)
        upsert_products(
            catalog, responses.where(f"response_id BETWEEN {start} AND {end}")
        )


def _compute_daily_price_runs(observations: DataFrame) -> DataFrame:
    """Group consecutive equal prices into runs per product and day, with a 1-based `run_no`."""
    intraday_window = over(["product_id", "day"], ["fetched_at"])
    flagged_df = with_columns(
        with_columns(observations, day=to_date("fetched_at")),
        changed=f"NOT price <=> lag(price) {intraday_window}",
    )
    return aggregate_by(
        with_columns(flagged_df, run_no=f"count_if(changed) {intraday_window}"),
        ["product_id", "day", "run_no", "price"],
        since="min(fetched_at)",
        observations="count(*)",
    )


def build_price_history(responses: DataFrame) -> DataFrame:
    """Return one row per product and price period; reverting to an old price adds a new version.

    To avoid sorting a product's full history in one task, price runs are computed per day. A
    daily summary then determines whether each day's first run continues the previous day's last
    run, and which version it belongs to.
    """
    priced_df = _extract_products_with_id(responses).where("price IS NOT NULL")
    observations_df = keep_first(
        priced_df.select(
            "product_id", "fetched_at", "response_id", "position", "price"
        ),
        ["product_id", "fetched_at"],
        ["response_id DESC", "position DESC"],
    )
    runs_df = materialize(_compute_daily_price_runs(observations_df), "runs")

    daily_df = aggregate_by(
        runs_df,
        ["product_id", "day"],
        runs="max(run_no)",
        opening="min_by(price, run_no)",
        closing="max_by(price, run_no)",
    )
    daily_window = over(["product_id"], ["day"])
    daily_df = with_columns(
        daily_df,
        new_runs=f"runs - CAST(opening <=> lag(closing) {daily_window} AS int)",
    )
    offsets_df = daily_df.selectExpr(
        "product_id", "day", f"sum(new_runs) {daily_window} - runs AS shift"
    )

    # Emit each run twice: once for its own version and once to set the previous one's `valid_to`.
    stacked_df = runs_df.join(offsets_df, ["product_id", "day"]).selectExpr(
        "*",
        "stack(2, shift + run_no, true, shift + run_no - 1, false) AS (version, is_own)",
    )
    return aggregate_by(
        stacked_df.where("version > 0"),
        ["product_id", "CAST(version AS int) AS version"],
        price="max(price) FILTER (WHERE is_own)",
        valid_from="min(since) FILTER (WHERE is_own)",
        valid_to="min(since) FILTER (WHERE NOT is_own)",
        observation_count="sum(observations) FILTER (WHERE is_own)",
    )
