"""Incremental load strategies for updating a trip table as monthly files arrive.

| Job | Ingests | Existing trips |
| --- | --- | --- |
| `build_fact_incremental` | pickups after the high-water mark | never updated |
| `refresh_fact` | every record in the new files | replaced by a higher-ranked record |
| `upsert_trips` | every record in the batch | always replaced |

The tables are partitioned by pickup month or day. `trip_id` is derived from the pickup time, so a
trip never changes partition and a merge only scans the partitions present in the batch.
"""

import json
from collections.abc import Collection, Mapping
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from meterhouse.functions.text import literal
from meterhouse.layouts import Service, parse_filename
from meterhouse.operators.columns import with_columns, aggregate_by
from meterhouse.operators.ranking import keep_first
from meterhouse.plans.marts import Lookups, build_trip_fact
from meterhouse.plans.staging import stage_all
from meterhouse.plans.trips import DEDUP_ORDER, deduplicate_trips
from meterhouse.sinks.tables import NULL_PARTITION, StoredTable, by_day, by_month
from meterhouse.sources.tables import (
    RawTrips,
    filter_by_file_month,
    list_filenames,
    union_raw_trips,
)
from meterhouse.storage import Storage


def open_trip_table(spark: SparkSession, path: str, daily: bool = False) -> StoredTable:
    """Open a trip table. `daily` partitions reduce merge scans, useful once a day spans many files."""
    return StoredTable(spark, path, (by_day if daily else by_month)("pickup_datetime"))


def get_file_months(filenames: Collection[str]) -> list[str]:
    return sorted({parse_filename(name)[1] for name in filenames})


def _split_by_file_month(raw: RawTrips) -> list[RawTrips]:
    """Return one batch per file month, oldest first, or a single empty batch for empty input."""
    return [
        filter_by_file_month(raw, month, month)
        for month in get_file_months(list_filenames(raw))
    ] or [raw]


def get_high_water_mark(fact: StoredTable) -> str | None:
    """Return the latest pickup time as a string, reading only the newest non-empty partition."""
    non_null_partitions = (
        name for name in fact.partitions() if not name.endswith(NULL_PARTITION)
    )
    for partition in sorted(
        non_null_partitions, key=lambda name: (len(name), name), reverse=True
    ):
        high_water_mark = (
            fact.read([partition])
            .selectExpr("CAST(max(pickup_datetime) AS string)")
            .first()[0]
        )
        if high_water_mark is not None:
            return high_water_mark
    return None


def build_fact_incremental(
    fact: StoredTable, raw: RawTrips, lookups: Lookups, full_refresh: bool = False
) -> None:
    """Append trips after the high-water mark, or build in full on a first run or `full_refresh`.

    This is the cheapest refresh, but it permanently skips late-arriving, tied and null pickups,
    and one future-dated trip blocks all earlier ones. A trip after the high-water mark cannot
    match an existing ID, so the upsert reduces to an append.
    """
    if full_refresh or not fact.exists():
        fact.overwrite(build_trip_fact(raw, lookups))
        return
    high_water_mark = get_high_water_mark(fact)
    if high_water_mark is None:
        return
    new_trips = {
        service: _filter_after_high_water_mark(df, service, high_water_mark)
        for service, df in raw.items()
    }
    fact.append(build_trip_fact(new_trips, lookups))


def _filter_after_high_water_mark(
    raw_df: DataFrame, service: Service, high_water_mark: str
) -> DataFrame:
    """Filter to pickups after `high_water_mark`, pruning earlier partitions of the raw table."""
    cutoff_expr = f"TIMESTAMP_NTZ '{high_water_mark}'"
    for partitioning in (by_month(cutoff_expr), by_day(cutoff_expr)):
        if partitioning.column in raw_df.columns:
            raw_df = raw_df.where(f"{partitioning.column} >= {partitioning.expression}")
    return raw_df.where(f"{service.own_name('pickup_datetime')} > {cutoff_expr}")


def backfill_fact_monthly(fact: StoredTable, raw: RawTrips, lookups: Lookups) -> None:
    """Backfill the fact table with one incremental build per file month.

    After a build, no record seen so far is later than the high-water mark, so each build needs
    only its own month's files.
    """
    for batch in _split_by_file_month(raw):
        build_fact_incremental(fact, batch, lookups)


def prefer_record(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Deduplicate existing and incoming rows by `trip_id`, keeping the row a full rebuild would."""
    return keep_first(stored.unionByName(batch), ["trip_id"], DEDUP_ORDER)


def _merge_fact_rows(*rivals: DataFrame) -> DataFrame:
    combined_df = with_columns(
        reduce(DataFrame.unionByName, rivals),
        last_file_month="max(last_file_month) OVER (PARTITION BY trip_id)",
    )
    return keep_first(combined_df, ["trip_id"], DEDUP_ORDER)


def _compute_file_metadata(fact: StoredTable, raw: RawTrips) -> dict[str, dict]:
    """Return each file's `fingerprint` (independent of row order) and its target `partitions`."""
    metadata_df = aggregate_by(
        with_columns(
            union_raw_trips(raw),
            _hash="CAST(xxhash64(to_json(struct(*))) AS decimal(20,0))",
        ),
        ["filename"],
        fingerprint="concat(count(*), ':', sum(_hash))",
        partitions=f"array_sort(collect_set({fact.partitioning.folder}))",
    )
    return {row.filename: row.asDict() for row in metadata_df.collect()}


class _FileManifest:
    """The latest metadata of each file ingested into a fact table, stored as numbered JSON entries."""

    def __init__(self, fact: StoredTable):
        self._storage = Storage(fact.spark, fact.path)
        self._folder = f"{fact.path}/_taken_in"
        entry_paths = self._storage.glob(f"{self._folder}/*.json")
        self._count, self.files = len(entry_paths), {}
        for entry_path in entry_paths:
            # Skip incomplete entries left by interrupted runs; their files will be reprocessed.
            with suppress(json.JSONDecodeError):
                self.files |= json.loads(self._storage.read_text(entry_path))

    def record(self, files: Mapping[str, dict]) -> None:
        self._count += 1
        self._storage.create(
            f"{self._folder}/{self._count:010d}.json", json.dumps(files)
        )


def _build_fact_for_month(raw: RawTrips, month: str, lookups: Lookups) -> DataFrame:
    trips_df = build_trip_fact(filter_by_file_month(raw, month, month), lookups)
    return with_columns(trips_df, last_file_month=literal(month))


def _rebuild_partitions(
    fact: StoredTable,
    partitions: set[str],
    raw: RawTrips,
    filenames: Collection[str],
    lookups: Lookups,
) -> None:
    partition_filter = expr(fact.partitioning.folder).isin(sorted(partitions))
    monthly_dfs = (
        _build_fact_for_month(raw, month, lookups).where(partition_filter)
        for month in get_file_months(filenames)
    )
    fact.replace(_merge_fact_rows(*monthly_dfs), partitions)


def refresh_fact(fact: StoredTable, raw: RawTrips, lookups: Lookups) -> list[str]:
    """Ingest new and changed files so the fact table matches a full rebuild; return their names.

    Each trip also gets `last_file_month`, the latest file month it appears in. New files are
    merged. Records in a changed file may have been deleted or may now rank lower, so the
    partitions covered by its old or new version are rebuilt, and `raw` must then contain every
    file contributing to them. The manifest is updated after each idempotent write, so an
    interruption between the two is safe.
    """
    manifest = _FileManifest(fact)
    current_files = _compute_file_metadata(fact, raw)
    pending = {
        name: meta
        for name, meta in current_files.items()
        if manifest.files.get(name) != meta
    }
    if changed := {
        name: meta for name, meta in pending.items() if name in manifest.files
    }:
        stale_partitions = {
            p
            for name in changed
            for files in (manifest.files, pending)
            for p in files[name]["partitions"]
        }
        required_files = [
            name
            for name, meta in (manifest.files | current_files).items()
            if stale_partitions & {*meta["partitions"]}
        ]
        if missing := sorted(set(required_files) - current_files.keys()):
            raise ValueError(
                f"correcting {sorted(changed)} needs the records of {missing} too"
            )
        _rebuild_partitions(fact, stale_partitions, raw, required_files, lookups)
        manifest.record(changed)
    for month in get_file_months(pending.keys() - changed.keys()):
        fact.merge(
            _build_fact_for_month(raw, month, lookups), ["trip_id"], _merge_fact_rows
        )
        manifest.record(
            {
                name: meta
                for name, meta in pending.items()
                if parse_filename(name)[1] == month
            }
        )
    if not fact.exists():
        fact.append(
            with_columns(
                build_trip_fact(raw, lookups), last_file_month="CAST(NULL AS string)"
            )
        )
    return sorted(pending)


def upsert_trips(
    table: StoredTable, raw: RawTrips, payment_types_df: DataFrame
) -> None:
    """Upsert the trips in `raw`, oldest file month first; incoming trips replace existing ones.

    Trip IDs never overlap between services, so each month's files are merged as one batch.
    """
    for batch in _split_by_file_month(raw):
        trips_df = deduplicate_trips(
            stage_all(batch, ["filename"]), payment_types_df, ["filename"]
        )
        table.merge(trips_df, ["trip_id"])
