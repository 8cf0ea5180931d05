"""Exact order statistics without sorting a group's rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from meterhouse.operators.columns import with_columns, aggregate_by


def compute_order_statistics(
    df: DataFrame, keys: Sequence[str], value_col: str, positions: Mapping[str, str]
) -> DataFrame:
    """Return each group's size `n` and its values at the named positions in ascending order.

    Positions are 1-based SQL expressions in terms of `n`. Rows are pre-aggregated into value counts
    before the shuffle, so the cost of a group scales with its number of distinct values.
    """
    counts_df = aggregate_by(df, [*keys, value_col], copies="count(*)")
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    cumulative_df = with_columns(
        counts_df,
        reached=f"sum(copies) OVER ({partition_clause} ORDER BY {value_col})",
        n=f"sum(copies) OVER ({partition_clause})",
    )
    aggregates = {
        name: f"min(if(reached >= {position}, {value_col}, NULL))"
        for name, position in positions.items()
    }
    return aggregate_by(cumulative_df, [*keys, "n"], **aggregates)


def compute_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's size `n` and the named exact percentiles, using linear interpolation."""
    positions, percentile_exprs = {}, []
    for name, percentile in percentiles.items():
        scaled_index = f"(n - 1) * {percentile}"
        positions[f"{name}_below"] = f"{scaled_index} DIV 100 + 1"
        positions[f"{name}_above"] = f"({scaled_index} + 99) DIV 100 + 1"
        offset_expr = f"({name}_above - {name}_below) * ({scaled_index} % 100) / 1e2"
        percentile_exprs.append(f"{name}_below + {offset_expr} AS {name}")
    return compute_order_statistics(df, keys, value_col, positions).selectExpr(
        *keys, "n", *percentile_exprs
    )
