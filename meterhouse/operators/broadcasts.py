"""Table size estimates and the single entry point for broadcasting tables of unbounded size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

BROADCAST_BYTES = 8 * 2**20


def estimated_bytes(rows: DataFrame) -> int:
    """Return the planner's size estimate: total file size for a scan, a huge value if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(table: DataFrame) -> bool:
    return estimated_bytes(table) <= BROADCAST_BYTES


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its files total at most `BROADCAST_BYTES`.

    Larger tables and those of unknown size use a shuffle join, where adaptive query execution
    splits skewed partitions.
    """
    return broadcast(table) if is_broadcastable(table) else table
