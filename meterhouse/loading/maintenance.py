"""Table maintenance: withdrawing (rolling back) a bad file and compacting small files."""

from collections.abc import Mapping
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterhouse.functions.filenames import base_name, parent_name
from meterhouse.functions.numbers import to_decimal
from meterhouse.layouts import parse_filename
from meterhouse.loading.ledger import read_ledger, build_withdrawal_entries
from meterhouse.loading.raw_tables import RawTable
from meterhouse.operators.broadcasts import broadcast_if_small
from meterhouse.operators.columns import with_columns, aggregate_by
from meterhouse.operators.joins import look_up, get_rows_to_insert
from meterhouse.operators.sieves import Sieve
from meterhouse.sinks.tables import StoredTable
from meterhouse.sources.checked_files import read_validated_files
from meterhouse.sources.deliveries import find_trip_files, scan_lines
from meterhouse.storage import materialize

TARGET_FILE_BYTES = 128 * 1024 * 1024


class UnreadableSourceError(RuntimeError):
    """A source file cannot be re-read as originally loaded, so a withdrawal could lose its rows."""


def _validate_sources(loaded_files_df: DataFrame, source_df: DataFrame) -> None:
    counts_df = aggregate_by(source_df, ["file_path"], found="count(*)")
    mismatched_df = loaded_files_df.join(counts_df, "file_path", "left").where(
        "record_count != coalesce(found, 0)"
    )
    if paths := sorted(row.file_path for row in mismatched_df.collect()):
        raise UnreadableSourceError(
            f"missing, damaged or changed since loading: {', '.join(paths)}"
        )


def withdraw_file(table: RawTable, filename: str, source_df: DataFrame) -> None:
    """Roll back every delivery of `filename`, as if it had never been loaded.

    The file's rows are deleted, and each deleted hash is restored from the earliest-loaded
    remaining file that contains it. `source_df` must contain the records of all files marked as
    loaded in the ledger; otherwise nothing is changed. The rows and ledger are updated atomically,
    so an interruption cannot lose the hashes that need restoring.
    """
    if parse_filename(filename)[0] != table.service:
        raise ValueError(f"{filename} is not a file of {table.service.table}")
    stored_table = table.stored
    matches_filename = f"{base_name('file_path')} = '{filename}'"
    with stored_table.exclusive():
        ledger_df = read_ledger(stored_table).where(
            "status = 'loaded' OR inserted_rows > 0"
        )
        ledger_df = materialize(ledger_df, "ledger")
        withdrawn_files_df = ledger_df.where(matches_filename)
        remaining_files_df = ledger_df.where(f"NOT {matches_filename}")
        deleted_df = stored_table.read().where(f"filename = '{filename}'")
        partitions = stored_table.partitions_of(deleted_df)
        if not partitions and withdrawn_files_df.isEmpty():
            return
        _validate_sources(remaining_files_df, source_df)
        with_load_order_df = look_up(
            table.hashed(source_df),
            "file_path",
            remaining_files_df,
            "file_path",
            {"turn": "turn"},
        )
        deleted_keys_df = materialize(
            deleted_df.select("unique_row_id").distinct(), "freed"
        )
        candidates_df = Sieve.of(deleted_keys_df, ["unique_row_id"]).passing(
            with_load_order_df.where("turn IS NOT NULL")
        )
        matched_df = candidates_df.join(
            broadcast_if_small(deleted_keys_df), "unique_row_id", "left_semi"
        )
        restored_df = get_rows_to_insert(
            materialize(matched_df, "heirs"), "unique_row_id", "turn"
        )
        retained_df = stored_table.read(partitions).where(f"filename != '{filename}'")
        entries_df = build_withdrawal_entries(
            stored_table, withdrawn_files_df, restored_df
        )
        stored_table.replace(
            retained_df.unionByName(restored_df.select(retained_df.columns)),
            partitions,
            report=entries_df,
        )


def withdraw_delivered_file(table: RawTable, filename: str, deliveries: str) -> None:
    """Run `withdraw_file`, reading the sources from the delivery directories as the loaders do."""
    spark = table.dataset.spark
    files = find_trip_files(spark, deliveries, table.service)
    parsed = read_validated_files(
        partial(scan_lines, spark), files, table.dialect.format
    )
    withdraw_file(table, filename, parsed.records)


def compute_file_totals(df: DataFrame) -> DataFrame:
    """Return the `row_count` and exact `total_amount` for each `filename`."""
    amount_expr = f"sum({to_decimal('total_amount')})"
    return aggregate_by(
        df, ["filename"], row_count="count(*)", total_amount=amount_expr
    )


def compute_partition_totals(table: StoredTable) -> DataFrame:
    """Return control totals per raw table partition; compaction may only change `data_files`."""
    return aggregate_by(
        with_columns(table.read(), data_file="_metadata.file_path"),
        [f"{table.partitioning.expression} AS {table.partitioning.column}"],
        row_count="count(*)",
        source_files="count(DISTINCT filename)",
        total_amount=f"sum({to_decimal('total_amount')})",
        data_files="count(DISTINCT data_file)",
    )


def get_partition_file_stats(table: StoredTable) -> DataFrame:
    """Return the `data_files` count and `bytes` per partition `folder`, using only metadata."""
    files_df = table.spark.read.format("binaryFile").load(table.folders())
    file_sizes_df = files_df.selectExpr(f"{parent_name('path')} AS folder", "length")
    return aggregate_by(
        file_sizes_df, ["folder"], data_files="count(*)", bytes="sum(length)"
    )


def compact(table: StoredTable, target_bytes: int = TARGET_FILE_BYTES) -> set[str]:
    """Rewrite partitions that have corrections or too many files, and return their names.

    Compacted files are smaller than their combined inputs, so a large partition may need a
    second pass.
    """
    if target_bytes < 1:
        raise ValueError("the target file size must be positive")
    with table.exclusive():
        compacted = table.apply_corrections()
        while table.partitions():
            stats_df = with_columns(
                get_partition_file_stats(table), wanted=f"ceil(bytes / {target_bytes})"
            )
            target_file_counts = dict(
                stats_df.where("data_files > wanted")
                .select("folder", "wanted")
                .collect()
            )
            if target_file_counts:
                table.replace(
                    _repartition_for_compaction(table, target_file_counts),
                    target_file_counts,
                    arranged=True,
                )
                compacted.update(target_file_counts)
            if max(target_file_counts.values(), default=1) == 1:
                break
    return compacted


def _repartition_for_compaction(
    table: StoredTable, target_file_counts: Mapping[str, int]
) -> DataFrame:
    """Spread each partition's rows, including duplicates, evenly over one task per output file."""
    file_counts = list(target_file_counts.values())
    plan_df = table.spark.createDataFrame(
        pa.table(
            {
                "folder": list(target_file_counts),
                "files": file_counts,
                "end": list(accumulate(file_counts)),
            }
        )
    )
    df = table.read(target_file_counts).selectExpr(
        "*",
        f"{parent_name('_metadata.file_path')} AS _folder",
        "hash(_metadata.file_name, _metadata.row_index) AS _lot",
    )
    with_plan_df = look_up(
        df, "_folder", plan_df, "folder", {"_files": "files", "_end": "end"}
    )
    partition_id = expr("CAST(_end - 1 - pmod(_lot, _files) AS int)")
    return with_plan_df.repartitionById(sum(file_counts), partition_id).select(
        table.schema.names
    )
