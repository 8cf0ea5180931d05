"""Data quality checks, audits and profiles for the tables in a data directory."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from meterhouse.layouts import GREEN
from meterhouse.operators.sampling import sample_per_group
from meterhouse.plans import marts
from meterhouse.plans.staging import stage_all
from meterhouse.plans.trips import deduplicate_trips_pruned
from meterhouse.quality import audits, checks, files, freshness
from meterhouse.sinks.files import store_result
from meterhouse.sources.records import parse_files_by_name
from meterhouse.sources.tables import (
    read_raw_trips,
    read_table,
    read_trip_records,
    union_raw_trips,
)
from meterhouse.storage import scratch_path

log = logging.getLogger(__name__)

_SAMPLED_COLUMNS = """
    filename pickup_datetime dropoff_datetime vendorid passenger_count pulocationid dolocationid
    payment_type fare_amount tolls_amount trip_distance tip_amount total_amount
""".split()


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_file_lines")


def read_csv_by_name(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return typed records from readable files and write a rejected-files table to `work_dir`."""
    parsed = parse_files_by_name(_lines(spark, data_dir))
    rejected_path = f"{work_dir or scratch_path(spark, 'by-name')}/left_out"
    store_result(parsed.rejected, rejected_path)
    log.info("the files left out are listed in %s", rejected_path)
    return parsed.records


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred and final column types of each delivered file."""
    return files.infer_column_types(_lines(spark, data_dir))


def chunk_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and bounds for each month's chunks of 100,000 and 100 records."""
    return files.plan_chunks(_lines(spark, data_dir), [100_000, 100])


def preview_first_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 records of each delivered file."""
    return files.preview_records(_lines(spark, data_dir))


def validate_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which loaders would accept each delivered file."""
    return files.validate_files(_lines(spark, data_dir))


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return invalid records with rejection reasons; also write the valid ones."""
    output_dir = scratch_path(spark, "records")
    return files.quarantine_records(
        _lines(spark, data_dir), f"{output_dir}/good", f"{output_dir}/quarantine"
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between file headers and their expected layouts."""
    return files.find_header_differences(_lines(spark, data_dir))


def delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivered file by whether it adds to, repeats or corrects earlier files."""
    return files.classify_delivery_changes(_lines(spark, data_dir))


def check_positive_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data test: return fact table trips with a zero or negative fare."""
    trips = deduplicate_trips_pruned(
        stage_all(read_raw_trips(spark, data_dir)), "fare_amount"
    )
    return checks.check_positive_fares(trips).failing_rows


def unmatched_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data test: return zone, payment type and vendor keys missing from the lookup tables."""
    raw = read_raw_trips(spark, data_dir)
    lookups = marts.read_lookups(spark, data_dir)
    return checks.find_unmatched_keys(
        deduplicate_trips_pruned(stage_all(raw), "dropoff_locationid", "payment_type"),
        marts.build_zone_dimension(lookups.zones),
        lookups.payment_types,
        marts.build_vendor_dimension(raw[GREEN]),
    )


def trip_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the outcomes of accepted-value and consistency rules for each monthly file."""
    return checks.count_rule_outcomes(read_trip_records(spark, data_dir))


def fare_outliers_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose fare is an outlier for their route."""
    staged = stage_all(read_raw_trips(spark, data_dir))
    return checks.find_fare_outliers(
        deduplicate_trips_pruned(staged, "dropoff_locationid", "fare_amount")
    )


def load_audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each monthly file with the rows that the two loaders insert."""
    return audits.reconcile_loaders(read_trip_records(spark, data_dir))


def row_hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row hashes shared by distinct records, which a merge would treat as one record."""
    return audits.find_hash_collisions(read_trip_records(spark, data_dir))


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that have multiple raw records before deduplication."""
    return audits.find_duplicate_groups(read_trip_records(spark, data_dir))


def refund_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to the charges they reverse."""
    return audits.match_refunds(read_trip_records(spark, data_dir))


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue between the raw tables and the fact table."""
    raw = read_raw_trips(spark, data_dir)
    return audits.reconcile_with_raw(
        union_raw_trips(raw), deduplicate_trips_pruned(stage_all(raw), "total_amount")
    )


def file_period_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pickups that fall before, in and after each file's month."""
    return freshness.build_period_report(read_trip_records(spark, data_dir))


def trips_missed_by_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that monthly high-water mark builds skip or leave stale."""
    raw = read_raw_trips(spark, data_dir)
    lookups = marts.read_lookups(spark, data_dir)
    incremental = marts.build_trip_fact(
        freshness.filter_by_high_water_marks(raw), lookups
    )
    return freshness.compare_with_rebuild(
        marts.build_trip_fact(raw, lookups), incremental
    )


def sample_trips_per_file(
    spark: SparkSession, data_dir: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of each monthly file."""
    records = read_trip_records(spark, data_dir).selectExpr(*_SAMPLED_COLUMNS)
    return sample_per_group(records, ["filename"], size, seed)
