"""Helpers for adding and aggregating columns using SQL expressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, lit
from pyspark.sql.types import StructType


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return rows.withColumns({name: expr(sql) for name, sql in expressions.items()})


def with_columns_no_pushdown(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Predicate pushdown normally duplicates a derived column's expression for every reference in
    the filter. The single-row generator used here acts as a pushdown barrier.
    """
    fields = ", ".join(f"'{name}', {sql}" for name, sql in expressions.items())
    return rows.selectExpr("*", f"inline(array(named_struct({fields})))")


def aggregate_by(
    rows: DataFrame, keys: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Group by `keys` (columns or aliased expressions) and compute the named aggregates."""
    grouped = rows.groupBy(*map(expr, keys))
    return grouped.agg(*(expr(f"{sql} AS {name}") for name, sql in aggregates.items()))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can eliminate joins against it."""
    return spark.range(1).select(inline(array(lit(None).cast(schema)))).limit(0)
