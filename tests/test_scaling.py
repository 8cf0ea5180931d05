"""Tests for physical plans and skew handling when one key holds a third of the rows."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from meterhouse.operators import broadcasts, joins
from meterhouse.operators.joins import look_up, get_rows_to_insert
from meterhouse.plans.marts import read_lookups, build_trip_fact
from meterhouse.quality import queries as quality
from meterhouse.reports import queries as reports
from meterhouse.responses import queries as responses
from meterhouse.sinks.tables import StoredTable, by_day, by_month
from meterhouse.sources.tables import filter_by_file_month, read_raw_trips
from meterhouse.storage import materialize
from tests.builders import data_files

ROW_COUNT = 60_000


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_rows_per_task(df) -> int:
    partition_ids = df.select("*", spark_partition_id().alias("task")).toArrow()["task"]
    return max(Counter(partition_ids.to_pylist()).values())


@pytest.fixture
def nothing_is_small(settings, monkeypatch):
    settings(autoBroadcastJoinThreshold=100)
    monkeypatch.setattr(broadcasts, "BROADCAST_BYTES", 100)


@pytest.fixture
def skewed(spark, settings, nothing_is_small):
    """Return a DataFrame with a hot key and lower the AQE thresholds to trigger skew handling."""
    settings(
        shuffle_partitions=32,
        adaptive_advisoryPartitionSizeInBytes="64k",
        adaptive_coalescePartitions_minPartitionSize="1k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="64k",
    )
    return spark.range(0, ROW_COUNT, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )


def test_fact_build_shuffles_once_with_map_side_deduplication(spark, sample_dir):
    plan = get_executed_plan(
        build_trip_fact(
            read_raw_trips(spark, sample_dir), read_lookups(spark, sample_dir)
        )
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("BroadcastHashJoin") == 3
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_lookups_above_size_threshold_are_not_broadcast(
    spark, sample_dir, nothing_is_small
):
    fact_df = build_trip_fact(
        read_raw_trips(spark, sample_dir), read_lookups(spark, sample_dir)
    )
    assert "Broadcast" not in get_executed_plan(fact_df)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir, settings):
    settings(maxMetadataStringLength=2_000)
    month_trips = filter_by_file_month(
        read_raw_trips(spark, sample_dir), "2020-09", "2020-09"
    )
    plan = get_executed_plan(
        build_trip_fact(month_trips, read_lookups(spark, sample_dir))
    )
    assert "GreaterThanOrEqual(filename,green_tripdata_2020-09.csv)" in plan
    read_schemas = re.findall(
        r"ReadSchema: (.*)",
        get_executed_plan(reports.peak_concurrent_trips(spark, sample_dir)),
    )
    assert [schema.count(":") for schema in read_schemas] == [4, 4]


@pytest.mark.parametrize(
    "query", [responses.crew_messages, responses.daily_download_growth]
)
def test_response_body_is_parsed_once(spark, sample_dir, query):
    assert get_executed_plan(query(spark, sample_dir)).count("parseJson") == 1


@pytest.mark.parametrize(
    "query",
    [
        quality.read_csv_by_name,
        quality.load_audit_by_file,
        quality.sample_trips_per_file,
        reports.weekly_demand_profile,
        reports.peak_concurrent_trips,
        responses.product_price_history,
    ],
)
def test_plans_stay_parallel_and_in_the_jvm(spark, sample_dir, query):
    plan = get_executed_plan(query(spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Arrow", plan)


def test_shuffle_lookup_join_splits_hot_key(spark, skewed):
    lookup_df = spark.range(ROW_COUNT).selectExpr("id", "string(id) AS name")
    assert (
        max_rows_per_task(look_up(skewed, "key", lookup_df, "id", {"name": "name"}))
        < ROW_COUNT / 10
    )


def test_merge_salts_hot_key(skewed, settings, monkeypatch):
    settings(adaptive_enabled=False)
    monkeypatch.setattr(joins, "SALTED_ROWS", 500)
    batch_df = materialize(
        skewed.selectExpr("*", "if(payload < '01', 'b', 'a') AS source"), "batch"
    )
    inserts_df = get_rows_to_insert(batch_df, "key", "source")
    assert max_rows_per_task(inserts_df) < ROW_COUNT / 10
    assert (
        inserts_df.count()
        == ROW_COUNT - batch_df.where("key = 0 AND source = 'b'").count()
    )


@pytest.mark.parametrize("partitioning", [by_day, by_month])
def test_skewed_partition_is_written_by_multiple_tasks(
    spark, skewed, partitioning, tmp_path
):
    dated_df = skewed.withColumn("day", expr("DATE '2021-01-01' + int(key % 59)"))
    table = StoredTable(spark, str(tmp_path), partitioning("day"))
    table.append(dated_df)
    row_counts = [pq.read_metadata(file).num_rows for file in data_files(table.read())]
    assert sum(row_counts) == ROW_COUNT and max(row_counts) < ROW_COUNT / 10
