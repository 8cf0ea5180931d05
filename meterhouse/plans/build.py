"""Build the star schema: lookups, views, the fact table and its data test."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from meterhouse.functions.fields import INTEGER_PATTERN, is_valid
from meterhouse.functions.times import utc_timestamp_to_ntz
from meterhouse.layouts import (
    GREEN,
    ID_COLUMNS,
    SERVICES,
    TIMESTAMP_COLUMNS,
    YELLOW,
    Service,
)
from meterhouse.loading.loaders import load_rowstore
from meterhouse.operators.columns import with_columns
from meterhouse.plans.marts import (
    Lookups,
    build_trip_fact,
    build_vendor_dimension,
    build_zone_dimension,
)
from meterhouse.plans.refresh import build_fact_incremental
from meterhouse.plans.staging import stage_all, stage_trips
from meterhouse.plans.trips import deduplicate_trips
from meterhouse.quality.checks import DataTestResult, check_positive_fares
from meterhouse.sinks.catalog import Dataset
from meterhouse.sinks.tables import by_month
from meterhouse.sources.csv import read_csv
from meterhouse.sources.database import Source, read_source_trips
from meterhouse.sources.tables import RawTrips

log = logging.getLogger(__name__)

LOOKUP_KEYS = {"taxi_zone_lookup": "locationid", "payment_type_lookup": "payment_type"}


@dataclass(frozen=True)
class StarSchema:
    """The outputs of a build. Models are not rolled back if the data test fails."""

    lookups: Lookups
    views: Mapping[str, DataFrame]
    fact: DataFrame
    fare_test: DataTestResult

    def outcomes(self) -> DataFrame:
        """Return one row per lookup, model and test, with its row count and status."""
        nodes = [
            ("taxi_zone_lookup", "lookup", self.lookups.zones, "ok"),
            ("payment_type_lookup", "lookup", self.lookups.payment_types, "ok"),
            *((name, "view", df, "ok") for name, df in self.views.items()),
            ("fct_trips", "table", self.fact, "ok"),
            (
                self.fare_test.name,
                "test",
                self.fare_test.failing_rows,
                self.fare_test.status,
            ),
        ]
        summary_dfs = (
            df.selectExpr(
                f"'{name}' AS node_name",
                f"'{kind}' AS kind",
                "count(*) AS row_count",
                f"'{status}' AS status",
            )
            for name, kind, df, status in nodes
        )
        return reduce(DataFrame.union, summary_dfs)


def get_dataset_source(dataset: Dataset) -> Source:
    """Return a source for the raw tables that the loaders write to `dataset`."""
    return Source(
        {service.table: dataset.qualified(service.table) for service in SERVICES}
    )


def load_lookups(dataset: Dataset, lookup_dir: str) -> Lookups:
    """Overwrite both lookup tables from `<lookup_dir>/<table>.csv`."""

    def load_lookup(table: str, key: str) -> DataFrame:
        df = read_csv(
            dataset.spark, f"{lookup_dir}/{table}.csv", {key: "bigint"}, multi_line=True
        )
        return dataset.reload_table(table, df.toDF(*map(str.lower, df.columns)))

    return Lookups(*(load_lookup(table, key) for table, key in LOOKUP_KEYS.items()))


def register_views(raw: RawTrips, lookups: Lookups) -> dict[str, DataFrame]:
    """Register the six non-materialized models as session-scoped temporary views."""
    green_df = stage_trips(raw[GREEN], GREEN)
    staged_df = stage_all(raw)
    views = {
        "stg_green_tripdata": green_df,
        "stg_yellow_tripdata": stage_trips(raw[YELLOW], YELLOW),
        "int_trips_union": staged_df,
        "int_trips": deduplicate_trips(staged_df, lookups.payment_types),
        "dim_zones": build_zone_dimension(lookups.zones),
        "dim_vendors": build_vendor_dimension(green_df),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def _clean_raw_table(dataset: Dataset, service: Service, df: DataFrame) -> DataFrame:
    """Convert timestamps to TIMESTAMP_NTZ and quarantine non-integer IDs before staging.

    The loaders store IDs as unvalidated strings. A non-integer ID would fail the whole build, so
    those rows are written to `<raw table>_set_aside` instead.
    """
    dtypes = dict(df.dtypes)
    ltz_columns = [
        name
        for name in map(service.own_name, TIMESTAMP_COLUMNS)
        if dtypes[name] == "timestamp"
    ]
    df = with_columns(df, **{name: utc_timestamp_to_ntz(name) for name in ltz_columns})
    string_id_columns = [name for name in ID_COLUMNS if dtypes[name] == "string"]
    if dtypes.get("trip_type") == "string":
        string_id_columns.append("trip_type")
    if not string_id_columns:
        return df
    valid_condition = " AND ".join(
        is_valid(name, INTEGER_PATTERN) for name in string_id_columns
    )
    quarantine_table = f"{service.table}_set_aside"
    invalid_df = df.where(f"NOT ({valid_condition})")
    invalid_count = invalid_df.count()
    dataset.reload_table(quarantine_table, invalid_df if invalid_count else df.limit(0))
    if invalid_count:
        log.warning(
            "%d row(s) with an id that is no integer are set aside in %s",
            invalid_count,
            quarantine_table,
        )
    return df.where(valid_condition)


def build_models(
    dataset: Dataset,
    sources: Mapping[str, Source],
    lookups: Lookups,
    full_refresh: bool = False,
) -> StarSchema:
    """Register views over the `raw` source, build or append to the fact table, and test it."""
    raw = {
        service: _clean_raw_table(dataset, service, df)
        for service, df in read_source_trips(dataset.spark, sources).items()
    }
    views = register_views(raw, lookups)
    fact = dataset.open_table(
        "fct_trips",
        build_trip_fact(raw, lookups).schema,
        by_month("pickup_datetime"),
        "One row per trip, with zone names and duration",
    )
    build_fact_incremental(fact, raw, lookups, full_refresh)
    fact_df = fact.read()
    fact_df.createOrReplaceTempView("fct_trips")
    return StarSchema(lookups, views, fact_df, check_positive_fares(fact_df))


def build_all(
    dataset: Dataset,
    sources: Mapping[str, Source],
    lookup_dir: str,
    full_refresh: bool = False,
) -> StarSchema:
    """Load the lookups from CSV, then build and test all models."""
    return build_models(
        dataset, sources, load_lookups(dataset, lookup_dir), full_refresh
    )


def load_and_build(
    dataset: Dataset, input_path: str, lookups: Lookups
) -> tuple[StarSchema, DataFrame]:
    """Run the full pipeline: load the input files, write the fact and dimensions, and test.

    Returns the star schema and the rejected files. Every step is idempotent, so an interrupted
    pipeline can simply be rerun.
    """
    rejected_df = load_rowstore(dataset, input_path)
    star_schema = build_models(
        dataset, {"raw": get_dataset_source(dataset)}, lookups, full_refresh=True
    )
    for dimension in ("dim_zones", "dim_vendors"):
        dataset.reload_table(dimension, star_schema.views[dimension])
    return star_schema, rejected_df
