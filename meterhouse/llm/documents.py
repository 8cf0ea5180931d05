"""Read corpus tables and apply filtering decisions to their original rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from meterhouse.llm.groups import disable_broadcast, store
from meterhouse.sources.tables import table_path

# Distinguishes documents even when ids are duplicated or null, and sorts by id with nulls last.
DOC_KEY_SCHEMA = "doc_key struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the `documents`, `labels` or `benchmark` table from `data_dir`, with all its columns."""
    return spark.read.parquet(table_path(data_dir, table))


def _passthrough_names(docs: DataFrame) -> list[str]:
    return [f"held_{position}" for position in range(len(docs.columns))]


def get_passthrough_column(docs: DataFrame, name: str) -> Column:
    """Return the passthrough column in `to_working_rows(docs)` for the input column `name`."""
    names = (
        docs.columns
        if name in docs.columns
        else [column.lower() for column in docs.columns]
    )
    return col(_passthrough_names(docs)[names.index(name)])


def to_working_rows(docs: DataFrame) -> DataFrame:
    """Give input columns passthrough names and add `doc_id`, non-null UTF-8 `text` and `doc_key`."""
    text = coalesce(get_passthrough_column(docs, "text").cast("string"), lit(""))
    rows = docs.toDF(*_passthrough_names(docs)).withColumns(
        {
            "doc_id": get_passthrough_column(docs, "doc_id").cast("long"),
            "text": make_valid_utf8(text),
        }
    )
    is_null_id = isnull("doc_id").alias("unnamed")
    text_hash = xxhash64("text").alias("text_hash")
    return rows.withColumn("doc_key", struct(is_null_id, "doc_id", text_hash))


def restore_original_columns(
    rows: DataFrame, docs: DataFrame, *extra_columns: str
) -> DataFrame:
    """Project working rows back to the columns of `docs`; `extra_columns` replace same-named ones."""
    original_columns = [
        col(passthrough_name).alias(name)
        for passthrough_name, name in zip(_passthrough_names(docs), docs.columns)
        if name.lower() not in extra_columns
    ]
    return rows.select(*original_columns, *extra_columns)


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter `docs` by `keep_flags`, which has `doc_key` and `kept` for each input row.

    Only keys with at least one dropped row are joined to the texts. If such a key also has a kept
    row, one of its duplicates is retained: the one that sorts first when serialized as JSON.
    """
    flags_by_key = keep_flags.groupBy("doc_key").agg(
        F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay")
    )
    affected_keys = store(
        flags_by_key.where("NOT all_stay").drop("all_stay"), "losing-keys"
    )
    rows = to_working_rows(docs)
    unaffected_docs = restore_original_columns(
        rows.join(disable_broadcast(affected_keys), "doc_key", "left_anti"), docs
    )
    dedup_keys = affected_keys.where("one_stays")
    if dedup_keys.isEmpty():
        return unaffected_docs
    row_struct = struct(*_passthrough_names(docs))
    duplicates = rows.join(dedup_keys, "doc_key", "left_semi")
    deduplicated = duplicates.groupBy("doc_key").agg(
        min_by(row_struct, to_json(row_struct)).alias("row")
    )
    return unaffected_docs.union(
        restore_original_columns(deduplicated.select("row.*"), docs)
    )
