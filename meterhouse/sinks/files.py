"""Parquet, CSV and JSON file writers. Each write overwrites the target directory."""

from pyspark.sql import DataFrame

from meterhouse.session import with_settings

MAX_OPEN_FILES = 100

# Hex hashes dominate a trip table's size. Zstandard compresses them by half; Snappy does not.
TABLE_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def with_concurrent_writers(df: DataFrame) -> DataFrame:
    """Keep one file open per partition in partitioned writes to avoid sorting and spilling.

    A task that writes more than `MAX_OPEN_FILES` partitions falls back to sorting its other rows.
    """
    return with_settings(
        df, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
    )


def store_result(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to Parquet for downstream steps and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(
    df: DataFrame, path: str, partition_by: str | None = None, **options: str
) -> None:
    """Write CSV with a header, doubled quotes and preserved whitespace; pass `options` to Spark."""
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.options(timestampNTZFormat="yyyy-MM-dd HH:mm:ss", **options).csv(
        path,
        mode="overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write JSON Lines with explicit nulls; unlike a JSON array, it can be read in parallel."""
    df.write.json(path, mode="overwrite", ignoreNullFields=False)
