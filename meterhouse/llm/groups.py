"""Aggregate groups of any size and join the results back to their rows, salting to avoid skew."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, collect_set, explode, lit, pmod, xxhash64

from meterhouse.operators.broadcasts import BROADCAST_BYTES, estimated_bytes
from meterhouse.sinks.files import store_result
from meterhouse.storage import materialize, scratch_path, scratch_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write inside the context.

    Those files are never read again, so a multi-step job only needs disk for its largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` to shared scratch storage so that they survive executor loss."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows, label)


def materialize_with_cleanup(
    spark: SparkSession, build_result: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the output of `build_result`, then delete its intermediate scratch data."""
    path = scratch_path(spark, label)
    with scratch_scope(), freeing_shuffles(spark):
        return store_result(build_result(), path)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_salt(rows: DataFrame, *columns: str) -> DataFrame:
    """Add `salt` to spread each group across all partitions; `columns` must vary within a group."""
    return rows.withColumn(
        "salt", pmod(xxhash64(*columns), lit(get_shuffle_partitions(rows)))
    )


def aggregate_salted_groups(
    rows: DataFrame, keys: Sequence[str], having: str = "true", **totals: Column
) -> DataFrame:
    """Aggregate salted `rows` by `keys` and materialize the groups that satisfy `having`.

    `totals` are pre-aggregated in each task. The `salts` column lists each group's distinct salts.
    """
    agg_exprs = [expr.alias(name) for name, expr in totals.items()]
    groups = rows.groupBy(*keys).agg(*agg_exprs, collect_set("salt").alias("salts"))
    return store(groups.where(having), "totals")


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a table that grows with the corpus gets the same plan at any size."""
    return table.hint("merge")


def salted_join(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join salted `rows` to their aggregates in `totals`, spreading each group across tasks.

    A group's aggregates are replicated once for each of its salts.
    """
    replicated = totals.withColumn("salt", explode("salts")).drop("salts")
    return rows.join(disable_broadcast(replicated), [*keys, "salt"], how)


def join_aggregates(
    rows: DataFrame, totals: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like `salted_join`, but broadcast `totals` if it fits the library and session thresholds."""
    session_limit = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    if estimated_bytes(totals) <= min(BROADCAST_BYTES, session_limit):
        return rows.join(broadcast(totals.drop("salts")), list(keys), how)
    return salted_join(rows, totals, keys, how)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **totals: Column
) -> DataFrame:
    """Add the group aggregates `totals` to salted, materialized `rows`, like a window function."""
    return join_aggregates(rows, aggregate_salted_groups(rows, keys, **totals), keys)
