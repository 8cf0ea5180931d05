"""Lookup joins, null-safe semi and anti joins, and the insert-only merge."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterhouse.operators.broadcasts import broadcast_if_small
from meterhouse.storage import materialize

SALTED_ROWS = 16_384


def look_up(
    rows: DataFrame,
    left_key: str,
    lookup_df: DataFrame,
    key: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Left join `lookup_df` on `left_key = key` to add `columns` (output name to lookup column).

    Unmatched rows get nulls. The lookup table must have one row per key.
    """
    projected_df = broadcast_if_small(lookup_df).selectExpr(
        f"{key} AS _lookup_key",
        *(f"{source} AS {name}" for name, source in columns.items()),
    )
    return rows.join(projected_df, expr(f"{left_key} = _lookup_key"), "left").drop(
        "_lookup_key"
    )


def _filter_by_key(rows: DataFrame, keys: DataFrame, join_type: str) -> DataFrame:
    aliased_keys_df = keys.selectExpr(
        *(f"{name} AS _listed_{name}" for name in keys.columns)
    )
    join_condition = " AND ".join(f"{name} <=> _listed_{name}" for name in keys.columns)
    return rows.join(aliased_keys_df, expr(join_condition), join_type)


def null_safe_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows that match `keys` on all of its columns, using null-safe equality."""
    return _filter_by_key(rows, keys, "left_semi")


def null_safe_anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows with no match in `keys`; the complement of `null_safe_semi_join`."""
    return _filter_by_key(rows, keys, "left_anti")


def find_cross_source_duplicates(
    df: DataFrame, key: Sequence[str], source: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return distinct (`key`, `source`, `keep`) rows whose key also occurs in an earlier source."""
    distinct_df = df.select(*key, source, *keep).distinct()
    first_source_expr = f"min({source}) OVER (PARTITION BY {', '.join(key)}) AS _first"
    return (
        distinct_df.selectExpr("*", first_source_expr)
        .where(f"{source} > _first")
        .drop("_first")
    )


def get_rows_to_insert(
    batch_df: DataFrame, key: str, source: str, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return the rows that sequential insert-only merges of the batch's sources would add.

    A row is excluded if its key is in `existing_df` or an earlier source; duplicates within one
    source are kept. The `source` column must hold non-empty strings that sort in arrival order.
    Only existing keys that also occur in the batch are ranked.

    `batch_df` must be a Parquet scan. The join is salted by file name and row index, so even a key
    with billions of duplicates is spread over many tasks, with no overhead for other keys.
    """
    salt_expr = (
        f"hash(_metadata.file_name, _metadata.row_index DIV {SALTED_ROWS}) AS _salt"
    )
    salted_df = batch_df.selectExpr("*", salt_expr)
    source_keys_df = salted_df.select(key, source, "_salt")
    if existing_df is not None:
        matched_df = existing_df.join(batch_df.select(key).distinct(), key, "left_semi")
        source_keys_df = source_keys_df.union(matched_df.selectExpr(key, "''", "0"))
    duplicates_df = materialize(
        find_cross_source_duplicates(source_keys_df, [key], source, keep=["_salt"]),
        "kept-out",
    )
    return salted_df.join(
        duplicates_df, source_keys_df.columns, "left_anti"
    ).selectExpr(*batch_df.columns)
