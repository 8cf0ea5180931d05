"""Top-N per group, deduplication, and row numbering for groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from meterhouse.operators.broadcasts import broadcast_if_small
from meterhouse.operators.columns import with_columns, aggregate_by
from meterhouse.operators.sieves import Sieve
from meterhouse.storage import materialize


def over(keys: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition_clause} ORDER BY {', '.join(order)})"


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so even a skewed group shuffles only `n`
    rows per task (for `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`).
    """
    ranked_df = rows.selectExpr("*", f"row_number() {over(keys, order)} AS {rank_col}")
    return ranked_df.where(f"{rank_col} <= {n}")


def keep_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order` and treating nulls as equal."""
    return top_n_per_group(rows, keys, order, 1, "_rank").drop("_rank")


def keep_first_in_place(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like `keep_first`, but skip the sort and shuffle for most rows with unique keys.

    `rows` is read three times and must not change between reads. Any partition skew in `rows`
    carries over to the result.
    """
    bloom_filter = Sieve.of_repeated(rows.select(*keys))
    return bloom_filter.stopped(rows).unionByName(
        keep_first(bloom_filter.passing(rows), keys, order)
    )


def add_group_row_index(
    rows: DataFrame,
    group_cols: Sequence[str],
    block_cols: Sequence[str],
    order: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a 0-based row index within each group, ordered by `block_cols` and then `order`.

    Rows are sorted only within their block and offset by the sizes of the preceding blocks, so no
    task has to sort a whole group. Group and block columns must not be null.
    """
    keys = [*group_cols, *block_cols]
    block_sizes_df = aggregate_by(rows, keys, n="count(*)")
    offsets_df = block_sizes_df.selectExpr(
        *keys, f"sum(n) {over(group_cols, block_cols)} - n AS _before"
    )
    offsets_df = broadcast_if_small(materialize(offsets_df, "offsets"))
    index_expr = f"_before + row_number() {over(keys, order)} - 1 AS {output_col}"
    return rows.join(offsets_df, keys).selectExpr("*", index_expr).drop("_before")


def add_global_row_number(
    rows: DataFrame, order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add a 1-based global row number by `order`, using the sort's range partitions as blocks."""
    sorted_df = rows.orderBy(*order).selectExpr(
        "*", "spark_partition_id() AS _range", "monotonically_increasing_id() AS _place"
    )
    indexed_df = add_group_row_index(
        materialize(sorted_df, "sorted"), [], ["_range"], ["_place"], output_col
    )
    return with_columns(indexed_df, **{output_col: f"{output_col} + 1"}).drop(
        "_range", "_place"
    )
