import time
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from meterhouse.loading.maintenance import compact
from meterhouse.session import run_concurrently
from meterhouse.sinks import leases, tables
from meterhouse.sinks.catalog import Dataset
from meterhouse.sinks.tables import ConcurrentWriteError, StoredTable, by_day, by_month
from meterhouse.storage import Storage, materialize, scratch_path, scratch_scope
from tests.builders import row_multiset, column, data_files, stopped_at, write_lines

DAYS = {
    1: "'2021-01-01'",
    2: "'2021-01-01'",
    3: "'2021-01-02'",
    4: "NULL",
    5: "'2021-01-03'",
}


def rows(spark, value: str, *keys: int):
    values_sql = ", ".join(
        f"({key}, CAST({DAYS[key]} AS timestamp_ntz), '{value}')" for key in keys
    )
    return spark.sql(f"VALUES {values_sql} AS t(key, time, value)")


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: StoredTable(spark, str(tmp_path / "table"), by_day("time"))


def list_paths_recursively(directory: str) -> set[Path]:
    return set(Path(directory.removeprefix("file:")).rglob("*"))


@pytest.mark.parametrize("size", [1_000, 30_000])
def test_merge_writes_only_batch_rows_regardless_of_table_size(spark, reopen, size):
    def build_rows(start: int, end: int, value: str):
        time_expr = "TIMESTAMP_NTZ '2021-01-01' + make_dt_interval(int(id % 3)) AS time"
        return spark.range(start, end).selectExpr(
            "id AS key", time_expr, f"'{value}' AS value"
        )

    table = reopen()
    table.append(build_rows(0, size, "old"))
    paths_before = list_paths_recursively(table.path)
    table.merge(build_rows(size - 10, size + 5, "new"), ["key"])
    table.merge(build_rows(size - 2, size + 1, "newer"), ["key"])
    new_files = [
        file
        for file in list_paths_recursively(table.path) - paths_before
        if file.suffix == ".parquet"
    ]
    assert paths_before < list_paths_recursively(table.path)
    assert sum(pq.read_metadata(file).num_rows for file in new_files) == 18
    assert row_multiset(reopen().read(), "value") == {
        ("old",): size - 10,
        ("new",): 12,
        ("newer",): 3,
    }


def test_upserts_are_compacted_on_demand_or_above_folder_limit(
    spark, reopen, monkeypatch
):
    monkeypatch.setattr(tables, "FOLDERS_PER_PARTITION", 2)
    for value, keys in [("a", (1, 2, 3)), ("b", (1, 3)), ("c", (1,))]:
        reopen().merge(rows(spark, value, *keys), ["key"])
    assert len(reopen().folders()) == 3
    assert compact(reopen()) == {"pickup_date=2021-01-02"}
    actual = row_multiset(spark.read.parquet(*reopen().folders()), "key", "value")
    assert actual == Counter([(1, "c"), (2, "a"), (3, "b")])


def test_interrupted_merge_preserves_existing_rows_and_succeeds_on_retry(spark, reopen):
    reopen().append(rows(spark, "old", 1, 2, 3, 4))
    with stopped_at(Storage, "create"):
        reopen().merge(rows(spark, "new", 2, 4, 5), ["key"])
    assert column(reopen().read(), "value") == ["old"] * 4
    reopen().merge(rows(spark, "new", 2, 4, 5), ["key"])
    actual = row_multiset(reopen().read(), "key", "value")
    assert actual == Counter(
        [(1, "old"), (2, "new"), (3, "old"), (4, "new"), (5, "new")]
    )


@pytest.mark.parametrize(
    "step",
    [(Storage, "move"), (StoredTable, "register"), (StoredTable, "_location", 4)],
    ids=str,
)
def test_interrupted_publish_keeps_rows_visible_and_is_recovered_only_by_writer(
    spark, dataset, step
):
    def open_table() -> StoredTable:
        return dataset.open_table(
            "t", rows(spark, "", 1).schema, by_day("time"), "A test table"
        )

    open_table().append(rows(spark, "old", 1, 3, 4))
    with stopped_at(*step):
        replaced_partitions = {
            "pickup_date=2021-01-02",
            f"pickup_date={tables.NULL_PARTITION}",
        }
        open_table().replace(rows(spark, "new", 2, 2, 4, 5), replaced_partitions)
    paths_before = list_paths_recursively(dataset.path("t"))
    expected = Counter([(1, "old"), (2, "new"), (2, "new"), (4, "new"), (5, "new")])
    assert row_multiset(open_table().read(), "key", "value") == expected
    assert list_paths_recursively(dataset.path("t")) == paths_before
    assert [key for key in column(dataset.read("t"), "key") if key in (1, 4)] == [1, 4]
    with open_table().exclusive():
        assert row_multiset(dataset.read("t"), "key", "value") == expected
    assert row_multiset(open_table().read(), "key", "value") == expected


def test_uncommitted_write_has_no_effect(spark, reopen, tmp_path):
    reopen().append(rows(spark, "old", 1))
    with stopped_at(Storage, "create"):
        reopen().overwrite(rows(spark, "new", 3))
    (tmp_path / "table/_versions/0000000002.json").write_text('{"schema": {"ty')
    assert column(reopen().read(), "key") == [1]
    reopen().append(rows(spark, "new", 5))
    assert column(reopen().read(), "key") == [1, 5]


def test_second_concurrent_writer_fails(spark, reopen):
    first_writer, second_writer = reopen(), reopen()
    first_writer.append(rows(spark, "first", 1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(rows(spark, "second", 1))
    assert column(reopen().read(), "value") == ["first"]


def test_exclusive_writers_run_serially_after_stale_lease_expires(
    spark, reopen, tmp_path, monkeypatch
):
    monkeypatch.setattr(leases, "LEASE_SECONDS", 2)
    write_lines(tmp_path / "table/_journal/lease/of-a-killed-job", [])
    events = []

    def write(table: StoredTable) -> None:
        with table.exclusive():
            events.append("in")
            time.sleep(3)
            table.append(rows(spark, "new", 1))
            events.append("out")

    run_concurrently(spark, write, [reopen(), reopen()])
    assert events == ["in", "out", "in", "out"]
    assert column(reopen().read(), "key") == [1, 1]


def test_empty_overwrite_preserves_table_and_schema(spark, reopen):
    assert not reopen().exists()
    reopen().append(rows(spark, "old", 1, 4))
    reopen().overwrite(rows(spark, "new", 3).limit(0))
    assert reopen().exists()
    assert reopen().read().columns == ["key", "time", "value"]
    assert reopen().read().isEmpty()


def test_mismatched_partitioning_is_rejected(spark, reopen):
    reopen().append(rows(spark, "old", 1))
    with pytest.raises(ValueError, match="not partitioned by pickup_month"):
        StoredTable(spark, reopen().path, by_month("time")).append(
            rows(spark, "new", 1)
        )


def test_catalog_stays_in_sync_with_table(spark, dataset):
    table = dataset.open_table(
        "t", rows(spark, "", 1).schema, by_day("time"), "A test table"
    )
    table.append(rows(spark, "old", 1, 4))
    assert column(dataset.read("t"), "key") == [1, 4]
    table.overwrite(rows(spark, "new", 2, 3))
    assert column(dataset.read("t"), "key") == [2, 3]

    spark.sql(f"DROP TABLE {dataset.qualified('t')}")
    reopened_dataset = Dataset(spark, dataset.name, dataset.location)
    reopened_dataset.open_table("t", table.schema, by_day("time"), "A test table")
    assert column(reopened_dataset.read("t"), "key") == [2, 3]
    with pytest.raises(ValueError, match="already exists at"):
        Dataset(spark, dataset.name, f"{dataset.location}-elsewhere")


def test_discard_rejects_paths_not_staged_by_storage(spark, tmp_path):
    with pytest.raises(KeyError):
        Storage(spark, str(tmp_path)).discard(str(tmp_path))
    assert tmp_path.exists()


def test_scratch_path_is_under_checkpoint_dir(spark):
    path = scratch_path(spark, "x")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir)


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_files = data_files(materialize(spark.range(3), "lasting"))
    with scratch_scope():
        scoped_files = data_files(materialize(spark.range(3), "passing"))
        assert all(map(Path.exists, scoped_files))
    assert all(map(Path.exists, unscoped_files)) and not any(
        map(Path.exists, scoped_files)
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark, "x")
