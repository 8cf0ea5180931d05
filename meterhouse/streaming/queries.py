"""Entry points that run the streaming jobs on the files currently available in a data directory.

`work_dir` holds a job's output and checkpoint. Rerunning with the same directory processes only
new files; if it is omitted, the job starts fresh in scratch storage.
"""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.numbers import to_decimal
from meterhouse.operators.columns import aggregate_by
from meterhouse.plans.marts import read_lookups
from meterhouse.plans.refresh import open_trip_table
from meterhouse.retrieval.store import open_store
from meterhouse.sources.tables import (
    read_table,
    stream_raw_trips,
    stream_table,
    table_path,
)
from meterhouse.storage import scratch_path
from meterhouse.streaming import loads, responses, trips
from meterhouse.streaming.sinks import await_all_queries
from meterhouse.tips.scoring import load_scorer


def _get_output_and_checkpoint_paths(
    spark: SparkSession, work_dir: str | None
) -> tuple[str, str]:
    work_dir = work_dir or scratch_path(spark, "stream")
    return f"{work_dir}/output", f"{work_dir}/checkpoint"


def stream_validated_records(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return valid and quarantined record counts and the valid total amount per source file."""
    output, checkpoint = _get_output_and_checkpoint_paths(spark, work_dir)
    valid_path = f"{output}/good"
    quarantine_path = f"{output}/quarantine"
    lines = stream_table(spark, data_dir, "trip_file_lines")
    await_all_queries(
        loads.start_record_validation(lines, valid_path, quarantine_path, checkpoint)
    )
    valid_df = spark.read.schema("file_path string, total_amount double").parquet(
        valid_path
    )
    invalid_df = spark.read.schema("file_path string, reason string").parquet(
        quarantine_path
    )
    return aggregate_by(
        valid_df.unionByName(invalid_df, allowMissingColumns=True),
        ["file_path"],
        good_records="count_if(reason IS NULL)",
        bad_records="count(reason)",
        total_amount=f"sum({to_decimal('total_amount')})",
    )


def stream_fct_trips(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally update the trip fact table and return its rows."""
    output, checkpoint = _get_output_and_checkpoint_paths(spark, work_dir)
    raw = stream_raw_trips(spark, data_dir)
    fact_table = open_trip_table(spark, output)
    await_all_queries(
        [
            trips.start_fact_updates(
                raw, read_lookups(spark, data_dir), fact_table, checkpoint
            )
        ]
    )
    return fact_table.read()


def stream_hourly_zone_demand(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return running record counts and revenue per service, pickup zone and hour."""
    output, checkpoint = _get_output_and_checkpoint_paths(spark, work_dir)
    raw = stream_raw_trips(spark, data_dir)
    demand_table = trips.open_demand_table(spark, output)
    await_all_queries([trips.start_hourly_demand(raw, demand_table, checkpoint)])
    return demand_table.read()


def stream_fare_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return alerts for non-positive fares, deduplicated by trip and fare."""
    output, checkpoint = _get_output_and_checkpoint_paths(spark, work_dir)
    raw = stream_raw_trips(spark, data_dir)
    alerts_table = open_trip_table(spark, output)
    zones = read_table(spark, data_dir, "taxi_zone_lookup")
    await_all_queries([trips.start_fare_alerts(raw, zones, alerts_table, checkpoint)])
    return alerts_table.read()


def stream_tip_scoring(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score every trip record with the saved tip model."""
    output, checkpoint = _get_output_and_checkpoint_paths(spark, work_dir)
    raw = stream_raw_trips(spark, data_dir)
    scorer = load_scorer(spark, table_path(data_dir, "tip_model_weights"))
    await_all_queries([trips.start_tip_scoring(raw, scorer, output, checkpoint)])
    return spark.read.parquet(output)


def stream_brand_prices(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the running average price per brand."""
    output, checkpoint = _get_output_and_checkpoint_paths(spark, work_dir)
    pages = stream_table(spark, data_dir, "product_responses")
    brand_table = responses.open_brand_table(spark, output)
    await_all_queries([responses.start_brand_prices(pages, brand_table, checkpoint)])
    return brand_table.read()


def stream_document_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert incoming release notes into the document store and return its rows without `body`."""
    output, checkpoint = _get_output_and_checkpoint_paths(spark, work_dir)
    notes = stream_table(spark, data_dir, "release_notes")
    store = open_store(spark, output)
    await_all_queries([responses.start_store_updates(notes, store, checkpoint)])
    return store.read().drop("body")
