"""Partitioned Parquet tables with atomic commits.

Plain Parquet has no transactions: a job that fails while committing leaves a partial append, or a
partition deleted and not yet replaced. So every change is written in full to its own directory,
and is committed by one small, numbered version file that lists the directories now making up each
partition. Readers see either the old or the new snapshot, and opening a table has no side effects.

Committed files are never deleted; replaced directories are retained as history.
"""

import json
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DataType, DateType, IntegerType, StructType

from meterhouse.functions.text import literal
from meterhouse.functions.times import to_date, month_start
from meterhouse.operators.broadcasts import broadcast_if_small, is_broadcastable
from meterhouse.operators.columns import with_columns, create_empty_df, aggregate_by
from meterhouse.operators.joins import null_safe_semi_join, null_safe_anti_join
from meterhouse.operators.ranking import keep_first
from meterhouse.operators.sieves import Sieve
from meterhouse.session import run_concurrently
from meterhouse.sinks.files import TABLE_COMPRESSION, with_concurrent_writers
from meterhouse.sinks.leases import lease
from meterhouse.storage import Storage, cached, materialize

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# A merge compacts a partition once it spans more directories than this, to keep reads cheap.
FOLDERS_PER_PARTITION = 32

# A merge skips the shuffle for a partition's inserts if it averages this many batch rows per task.
BULK_ROWS = 10_000

# A partition that gets less than this fraction of a batch is sparsely updated, e.g. by late data.
MERGE_ON_READ_THRESHOLD = 0.1

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table after this job opened it."""


@dataclass(frozen=True)
class Partitioning:
    """A partition column and the expression that derives it from a row.

    Writes are rebalanced by the partition column, unless `spread` provides a finer-grained key.
    """

    column: str
    data_type: DataType
    expression: str
    spread: str | None = None

    @property
    def folder(self) -> str:
        """SQL expression for the name of a row's partition directory."""
        value = f"coalesce(CAST({self.expression} AS string), '{NULL_PARTITION}')"
        return f"concat('{self.column}=', {value})"


def by_day(time: str, column: str = "pickup_date") -> Partitioning:
    return Partitioning(column, DateType(), to_date(time))


def by_month(time: str, column: str = "pickup_month") -> Partitioning:
    """Partition by month. Writes are rebalanced by day, salted up to eight ways to reduce skew."""
    rebalance_key = f"struct({to_date(time)}, spark_partition_id() % 8)"
    return Partitioning(column, DateType(), month_start(time), rebalance_key)


def by_hash(key: str, buckets: int) -> Partitioning:
    """Hash-partition a table with no time column. The column name pins the bucket count."""
    return Partitioning(
        f"bucket_of_{buckets}", IntegerType(), f"pmod(hash({key}), {buckets})"
    )


@dataclass
class _TableVersion:
    """The contents of a version file. Directories are relative to the table root, oldest first.

    A row in `corrections` supersedes any older row with the same `key`. `unpublished` maps each
    changed partition that may not be synced to the catalog yet to whether it was replaced.
    """

    schema: dict | None = None
    rows: dict[str, list[str]] = field(default_factory=dict)
    corrections: dict[str, list[str]] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    reports: list[str] = field(default_factory=list)
    unpublished: dict[str, bool] = field(default_factory=dict)

    def mark_published(self) -> None:
        """Record a catalog sync, which moved each partition's files into its first directory."""
        for partition in self.unpublished.keys() & self.rows.keys():
            del self.rows[partition][1:]
        self.unpublished = {}


class StoredTable:
    """The latest version of a table. Only one writer at a time is supported.

    Partition names have the form `pickup_date=2021-01-31`. If two jobs open the same version, the
    second to commit fails with `ConcurrentWriteError` and changes nothing. `catalog_name` is a
    catalog table to keep in sync; tables that have one do not support merges.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioning: Partitioning,
        schema: StructType | None = None,
        catalog_name: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partitioning = partitioning
        self.catalog_name = catalog_name
        self._schema = schema
        self._storage = Storage(spark, path)
        self._number, self._version = self._newest_version()

    @property
    def schema(self) -> StructType:
        if self._version.schema:
            return StructType.fromJson(self._version.schema)
        return (
            self._schema
            or self.spark.read.parquet(*self.folders() or [self.path]).schema
        )

    @property
    def version_number(self) -> int:
        return self._number

    @contextmanager
    def exclusive(self) -> Iterator[None]:
        """Block until the table lease is acquired, then refresh to the latest version."""
        with lease(self._storage, f"{self.path}/_versions/lease"):
            self._number, self._version = self._newest_version()
            self._publish()
            yield

    def exists(self) -> bool:
        """Return whether the table has ever been written, even with zero rows."""
        return bool(self._version.schema or self._version.rows)

    def partitions(self) -> set[str]:
        if any(
            not name.startswith(f"{self.partitioning.column}=")
            for name in self._version.rows
        ):
            raise ValueError(
                f"{self.path} is not partitioned by {self.partitioning.column}"
            )
        return set(self._version.rows)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the partitions that `rows` belong to."""
        return {
            row[0]
            for row in rows.selectExpr(self.partitioning.folder).distinct().collect()
        }

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the active data directories, optionally limited to `partitions`."""
        manifests = self._version.rows, self._version.corrections
        return [
            path for manifest in manifests for path in self._paths(manifest, partitions)
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, or only `partitions`. Files in pruned partitions are never listed."""
        base_df, corrections = self._scan_partitions(partitions)
        if corrections is None:
            return base_df
        key_filter = Sieve.of(corrections, self._version.key)
        return key_filter.stopped(base_df).unionByName(
            self._corrected(key_filter.passing(base_df), corrections)
        )

    def read_reports(self, schema: StructType) -> DataFrame:
        """Read all reports stored with the table's commits."""
        return self._scan(
            [f"{self.path}/{report}" for report in self._version.reports], schema
        )

    def append(
        self,
        rows: DataFrame,
        report: DataFrame | None = None,
        bulk: Column | None = None,
    ) -> None:
        """Atomically append `rows` and an optional `report`.

        Rows matching the `bulk` predicate are written without a shuffle. This works best when
        each task holds many rows for each of a few partitions.
        """
        self._commit(with_columns(rows, holds="'rows'"), (), report=report, bulk=bulk)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace all rows. The old data stays readable until the new data is committed."""
        self.replace(rows, self.partitions())

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str],
        arranged: bool = False,
        report: DataFrame | None = None,
    ) -> None:
        """Atomically drop `partitions` and add `rows` and an optional `report`.

        `rows` may be derived from the dropped partitions. Set `arranged` to skip the shuffle when
        the rows are already distributed for writing.
        """
        self._commit(with_columns(rows, holds="'rows'"), partitions, arranged, report)

    def merge(
        self, batch: DataFrame, key: Sequence[str], merge_fn: MergeFn | None = None
    ) -> None:
        """Upsert a batch that has one row per key. The key must determine the partition.

        The upsert writes only as many rows as the batch has: inserts are appended and updates are
        stored as corrections. Batch rows replace existing rows, unless
        `merge_fn(existing_rows, matching_batch_rows)` is given to resolve conflicts.
        """
        if self.catalog_name:
            raise ValueError(
                f"the catalogue could not apply corrections to {self.catalog_name}"
            )
        self._version.key = list(key)
        with cached(batch):
            row_counts, rows_per_task = self._count_rows(batch)
            bulk_partitions = sorted(
                partition
                for partition, avg_rows in rows_per_task.items()
                if avg_rows >= BULK_ROWS
            )
            bulk = (
                expr(self.partitioning.folder).isin(bulk_partitions)
                if bulk_partitions
                else None
            )
            if not self.partitions():
                self.append(batch, bulk=bulk)
                return
            inserts, updates = self._match(batch, row_counts, merge_fn)
            changes = with_columns(inserts, holds="'rows'").unionByName(
                with_columns(updates, holds="'corrections'")
            )
            self._commit(
                changes,
                (),
                bulk=bulk & expr("holds = 'rows'") if bulk_partitions else None,
            )
        self.rewrite(
            {
                p
                for p in self.partitions()
                if len(self.folders([p])) > FOLDERS_PER_PARTITION
            }
        )

    def rewrite(self, partitions: Collection[str]) -> None:
        """Compact each given partition into one directory, applying its corrections."""
        if partitions:
            self.replace(self.read(partitions), partitions)

    def apply_corrections(self) -> set[str]:
        """Compact the partitions that have corrections and return their names."""
        self.rewrite(corrected_partitions := set(self._version.corrections))
        return corrected_partitions

    def register(self, partitions: Collection[str]) -> None:
        """Add the given partitions to the catalog if they are missing."""
        if partition_specs := [
            f"{self._clause(name)} {self._location(name)}" for name in partitions
        ]:
            self.spark.sql(
                f"ALTER TABLE {self.catalog_name} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )

    def _scan_partitions(
        self, partitions: Collection[str] | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the base rows and their corrections (None if there are no corrections)."""
        base_df = self._scan(self._paths(self._version.rows, partitions), self.schema)
        correction_paths = self._paths(self._version.corrections, partitions)
        return base_df, (
            self._scan(correction_paths, self.schema) if correction_paths else None
        )

    def _corrected(self, rows: DataFrame, corrections: DataFrame | None) -> DataFrame:
        """Return the latest correction for each key, plus the `rows` that have no correction."""
        if corrections is None:
            return rows
        key = self._version.key
        latest_df = keep_first(
            with_columns(corrections, _file="_metadata.file_path"), key, ["_file DESC"]
        )
        unchanged_df = null_safe_anti_join(
            rows, broadcast_if_small(corrections).select(*key)
        )
        return unchanged_df.unionByName(latest_df.drop("_file"))

    def _count_rows(self, rows: DataFrame) -> tuple[dict[str, int], dict[str, float]]:
        """Return each partition's total row count and its average per task that has rows for it."""
        tagged_df = rows.selectExpr(f"{self.partitioning.folder} AS name")
        tagged_df = with_columns(tagged_df, task="spark_partition_id()")
        task_counts = aggregate_by(tagged_df, ["name", "task"], n="count(*)")
        stats = aggregate_by(
            task_counts, ["name"], total="sum(n)", share="avg(n)"
        ).collect()
        return {row.name: row.total for row in stats}, {
            row.name: row.share for row in stats
        }

    def _keys_in_reach(
        self, batch: DataFrame, row_counts: Mapping[str, int]
    ) -> DataFrame:
        """Return a superset of the existing keys that also occur in the batch.

        Keys in sparsely updated partitions are prefiltered before the shuffle. Otherwise a few
        late-arriving rows per batch would reshuffle the keys of the table's entire history.
        """
        key = self._version.key
        sparse_threshold = MERGE_ON_READ_THRESHOLD * sum(row_counts.values())

        def read_base_rows(partitions: Collection[str]) -> DataFrame:
            return self._scan(self._paths(self._version.rows, partitions), self.schema)

        sparse_partitions = sorted(
            name
            for name in self.partitions() & row_counts.keys()
            if row_counts[name] < sparse_threshold
        )
        history_df = read_base_rows(sparse_partitions)
        if sparse_partitions and not is_broadcastable(history_df):
            late_df = batch.where(
                expr(self.partitioning.folder).isin(sparse_partitions)
            )
            history_df = Sieve.of(late_df, key, always=True).passing(history_df)
        return (
            read_base_rows(row_counts.keys() - sparse_partitions)
            .unionByName(history_df)
            .select(*key)
        )

    def _match(
        self, batch: DataFrame, row_counts: Mapping[str, int], merge_fn: MergeFn | None
    ) -> tuple[DataFrame, DataFrame]:
        """Split the batch into inserts for new keys and resolved updates for existing keys."""
        key = self._version.key
        # Corrections never add keys, so the base rows already contain every existing key.
        base_df, corrections = self._scan_partitions(row_counts.keys())
        key_filter = Sieve.of_repeated(
            batch.select(*key), self._keys_in_reach(batch, row_counts)
        )
        source_candidates = key_filter.passing(batch)
        target_candidates = self._corrected(key_filter.passing(base_df), corrections)
        matched_keys = materialize(
            null_safe_semi_join(
                source_candidates.select(*key), target_candidates.select(*key)
            ),
            "known-keys",
        )
        matched_keys = broadcast_if_small(matched_keys)
        matched_df = null_safe_semi_join(source_candidates, matched_keys)
        updates = (
            merge_fn(null_safe_semi_join(target_candidates, matched_keys), matched_df)
            if merge_fn
            else matched_df
        )
        return (
            key_filter.stopped(batch).unionByName(
                null_safe_anti_join(source_candidates, matched_keys)
            ),
            updates,
        )

    def _paths(
        self, manifest: Mapping[str, Sequence[str]], partitions: Collection[str] | None
    ) -> list[str]:
        selected = sorted(self.partitions() if partitions is None else partitions)
        return [
            f"{self.path}/{folder}"
            for name in selected
            for folder in manifest.get(name, ())
        ]

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _version_file(self, number: int, kind: str) -> str:
        return f"{self.path}/_versions/{number:010d}.{kind}"

    def _newest_version(self) -> tuple[int, _TableVersion]:
        """Load the latest committed version, falling back to Hive-style partition discovery."""
        version_numbers = [
            int(name[:10])
            for name in self._storage.names(f"{self.path}/_versions", "*.json")
        ]
        for number in reversed(version_numbers):
            try:
                metadata = json.loads(
                    self._storage.read_text(self._version_file(number, "json"))
                )
            except json.JSONDecodeError:
                # The version file is incomplete, so its commit has not taken effect.
                continue
            version = _TableVersion(**metadata)
            if version.unpublished and self._storage.exists(
                self._version_file(number, "published")
            ):
                version.mark_published()
            return version_numbers[-1], version
        discovered_partitions = {
            name: [name] for name in self._storage.names(self.path, "*=*")
        }
        return max(version_numbers, default=0), _TableVersion(
            rows=discovered_partitions
        )

    def _arrange(self, rows: DataFrame, bulk: Column | None = None) -> DataFrame:
        """Rebalance rows across write tasks. Rows matching `bulk` skip the shuffle."""
        if bulk is not None:
            skip_shuffle = bulk.eqNullSafe(True)
            return with_concurrent_writers(
                rows.where(skip_shuffle).union(self._arrange(rows.where(~skip_shuffle)))
            )
        # Rebalancing controls output file sizes and splits skewed partitions.
        keyed_df = with_columns(
            rows, _spread=self.partitioning.spread or self.partitioning.column
        )
        return keyed_df.hint("rebalance", "_spread").drop("_spread")

    def _commit(
        self,
        rows: DataFrame,
        replaced_partitions: Collection[str],
        arranged: bool = False,
        report: DataFrame | None = None,
        bulk: Column | None = None,
    ) -> None:
        """Write `rows` as base rows or corrections, per `holds`, and commit the next version."""
        column = self.partitioning.column
        number = self._number + 1
        version = _TableVersion(**asdict(self._version))
        version.schema = rows.drop("holds").schema.toNullable().jsonValue()
        changed_partitions = version.unpublished
        for partition in self.partitions() & set(replaced_partitions):
            changed_partitions[partition] = True
            del version.rows[partition]
            version.corrections.pop(partition, None)

        staging_dir = self._storage.new_draft(self.path, f"{number:010d}")
        output_df = with_columns(rows, **{column: self.partitioning.expression})
        if not arranged:
            output_df = self._arrange(output_df, bulk)
        writers = {
            "data": output_df.write.options(**TABLE_COMPRESSION).partitionBy(
                "holds", column
            )
        }
        if report is not None:
            writers["report"] = report.write
            version.reports.append(f"{staging_dir.rpartition('/')[2]}/report")
        run_concurrently(
            self.spark,
            lambda name: writers[name].parquet(f"{staging_dir}/{name}"),
            writers,
        )
        for path in self._storage.glob(f"{staging_dir}/data/holds=*/*=*"):
            *_, holds_dir, partition = path_parts = path.split("/")[-4:]
            manifest = (
                version.rows if holds_dir == "holds=rows" else version.corrections
            )
            manifest.setdefault(partition, []).append("/".join(path_parts))
            changed_partitions.setdefault(partition, False)
        version.unpublished = changed_partitions if self.catalog_name else {}

        try:
            self._storage.create(
                self._version_file(number, "json"), json.dumps(asdict(version))
            )
        except FileExistsError:
            self._storage.discard(staging_dir)
            raise ConcurrentWriteError(f"another job has changed {self.path}") from None
        self._number, self._version = number, version
        self._publish()

    def _clause(self, partition: str) -> str:
        value = partition.partition("=")[2]
        value = None if value == NULL_PARTITION else value
        return f"PARTITION ({self.partitioning.column} = {literal(value)})"

    def _location(self, partition: str) -> str:
        return f"LOCATION {literal(self.folders([partition])[0])}"

    def _publish(self) -> None:
        """Sync the catalog using idempotent steps that never hide rows from readers.

        The catalog stores one location per partition, so appended files are moved into the
        partition's first directory, while a replaced partition is pointed at its new directory.
        """
        pending = self._version.unpublished
        table = self.catalog_name
        if not pending or not table:
            return
        active_partitions = sorted(pending.keys() & self.partitions())
        self._storage.move_all(
            (f"{source_dir}/{name}", f"{target_dir}/{name}")
            for target_dir, *source_dirs in (
                self.folders([partition]) for partition in active_partitions
            )
            for source_dir in source_dirs
            for name in self._storage.names(source_dir, "part-*")
        )
        self.register(active_partitions)
        for partition, was_replaced in pending.items():
            clause = self._clause(partition)
            if partition not in self._version.rows:
                self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {clause}")
            elif was_replaced:
                self.spark.sql(
                    f"ALTER TABLE {table} {clause} SET {self._location(partition)}"
                )
        self._storage.touch(self._version_file(self._number, "published"))
        self._version.mark_published()
