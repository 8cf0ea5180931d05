"""Read input tables from a data directory, each a Parquet file or directory `<table>.parquet`."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from meterhouse.layouts import GREEN, SERVICES, YELLOW, Service, parse_filename

RawTrips = Mapping[Service, DataFrame]

BATCH_BYTES = 256 * 2**30

# By default, a file stream skips files more than a week older than the latest one it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_RESPONSE_SCHEMA = "fetched_at timestamp_ntz, http_status int, body string"

SCHEMAS = {
    "yellow_trips": f"filename string, {YELLOW.schema()}",
    "green_trips": f"filename string, {GREEN.schema()}",
    "trip_file_lines": "file_path string, line_no bigint, line_text string",
    "taxi_zone_lookup": "locationid bigint, borough string, zone string, service_zone string",
    "payment_type_lookup": "payment_type bigint, description string",
    "tip_model_weights": "term string, weight double",
    "product_responses": f"response_id bigint, {_RESPONSE_SCHEMA}",
    "image_responses": f"response_id bigint, image_name string, {_RESPONSE_SCHEMA}",
    "crew_responses": f"response_id bigint, {_RESPONSE_SCHEMA}",
    "scoring_calls": f"call_id bigint, request_body string, {_RESPONSE_SCHEMA}",
    "release_notes": "note_id bigint, url string, fetched_at timestamp_ntz, body string",
    "chat_questions": "question_id bigint, system_message string, prompt string",
    "embeddings": "vec_id bigint, embedding array<float>",
    "note_embeddings": "note_id bigint, embedding array<float>",
    "question_embeddings": "question_id bigint, embedding array<float>",
    "chat_responses": f"response_id bigint, question_id bigint, with_context boolean, {_RESPONSE_SCHEMA}",
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a table's files, processing any backlog in micro-batches of about `batch_bytes`."""
    # A streaming source only accepts a single file if its path is a glob pattern.
    glob_pattern = table_path(data_dir, "{" + table + "}")
    reader = spark.readStream.schema(SCHEMAS[table])
    return reader.options(
        maxBytesPerTrigger=batch_bytes, **UNLIMITED_FILE_AGE_OPTIONS
    ).parquet(glob_pattern)


def read_raw_trips(spark: SparkSession, data_dir: str) -> RawTrips:
    """Read each service's trip records, with `filename` followed by its layout columns."""
    return {
        service: read_table(spark, data_dir, f"{service.name}_trips")
        for service in SERVICES
    }


def stream_raw_trips(spark: SparkSession, data_dir: str) -> RawTrips:
    return {
        service: stream_table(spark, data_dir, f"{service.name}_trips")
        for service in SERVICES
    }


def union_raw_trips(raw_trips: RawTrips) -> DataFrame:
    """Union all services' records, selecting `service_type`, `filename` and the shared columns."""
    service_dfs = (
        df.selectExpr(
            f"'{service.label}' AS service_type", "filename", *service.shared_columns()
        )
        for service, df in raw_trips.items()
    )
    return reduce(DataFrame.union, service_dfs)


def read_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_raw_trips(read_raw_trips(spark, data_dir))


def list_filenames(raw_trips: RawTrips) -> list[str]:
    """Return the distinct filenames, one per service and month, oldest month first."""
    filenames_df = reduce(
        DataFrame.union, (df.select("filename") for df in raw_trips.values())
    )
    filenames = (row.filename for row in filenames_df.distinct().collect())
    return sorted(filenames, key=lambda name: (parse_filename(name)[1], name))


def filter_by_file_month(
    raw_trips: RawTrips, first_month: str, last_month: str
) -> RawTrips:
    """Keep the records whose source file falls in the given month range, inclusive."""
    return {
        service: df.where(
            df["filename"].between(
                service.filename(first_month), service.filename(last_month)
            )
        )
        for service, df in raw_trips.items()
    }
