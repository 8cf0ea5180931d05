"""Read stored JSON from response body columns and from files."""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.functions.times import utc_timestamp_to_ntz
from meterhouse.operators.columns import with_columns_no_pushdown


def parse_json(df: DataFrame, json_expr: str, output_col: str) -> DataFrame:
    """Parse `json_expr` into the variant `output_col`; null unless it is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the
    text is wrapped in an array with its own hash appended as a sentinel. The sentinel is the
    second element only if nothing followed the value.
    """
    sentinel = f"CAST(xxhash64({json_expr}) AS string)"
    wrapped_df = with_columns_no_pushdown(
        df, _sealed=f"try_parse_json(concat('[', {json_expr}, ',', {sentinel}, ']'))"
    )
    is_single_value = f"try_variant_get(_sealed, '$[1]', 'string') = {sentinel}"
    value_expr = f"if({is_single_value}, try_variant_get(_sealed, '$[0]'), NULL)"
    return with_columns_no_pushdown(wrapped_df, **{output_col: value_expr}).drop(
        "_sealed"
    )


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one response per file into the response table schema.

    `response_id` is a hash of the file path and `fetched_at` is its modification time, in UTC.
    """
    return spark.read.text(path, wholetext=True).selectExpr(
        "xxhash64(_metadata.file_path) AS response_id",
        f"{utc_timestamp_to_ntz('_metadata.file_modification_time')} AS fetched_at",
        "200 AS http_status",
        "value AS body",
    )


def read_json_records(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read JSON Lines. If no schema is given, it is inferred from all records."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")
