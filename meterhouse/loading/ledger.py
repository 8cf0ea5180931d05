"""The load ledger of a raw table, which records the outcome of every submitted file.

Entries are committed atomically with the rows they describe, so an interrupted job cannot leave
the two out of sync.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from meterhouse.functions.filenames import base_name
from meterhouse.functions.numbers import to_decimal
from meterhouse.operators.columns import with_columns, aggregate_by
from meterhouse.sinks.tables import StoredTable

# Columns taken from a file's latest load result.
_LOAD_RESULT_SCHEMA = """status string, stamp string, record_count bigint, bad_records bigint,
    first_bad_line bigint, reason string, column_name string"""
_ENTRY_SCHEMA = f"""file_path string, turn string, run_kind string, {_LOAD_RESULT_SCHEMA}, inserted_rows bigint,
    inserted_amount decimal(28,6)"""


@dataclass(frozen=True)
class LoadMode:
    """A load mode: its file sort expression (`order`) and the statuses it skips (`passes_over`)."""

    kind: str
    order: str = "file_path"
    passes_over: tuple[str, ...] = ("loaded",)


MANUAL = LoadMode("manual")
BACKFILL = LoadMode("backfill", order=f"concat({base_name('file_path')}, file_path)")
SCHEDULED = LoadMode("scheduled", passes_over=("loaded", "rejected", "withdrawn"))


def _sequence_key(table: StoredTable, order_expr: str) -> str:
    """Return a SQL expression for a key that sorts files by commit version, then `order_expr`."""
    return f"concat('{table.version_number + 1:010d}/', {order_expr})"


def _aggregate_insert_totals(df: DataFrame) -> DataFrame:
    amount_expr = f"sum({to_decimal('total_amount')})"
    return aggregate_by(
        df, ["file_path"], inserted_rows="count(*)", inserted_amount=amount_expr
    )


def build_load_entries(
    table: StoredTable,
    mode: LoadMode,
    validation_results: DataFrame,
    new_rows: DataFrame,
) -> DataFrame:
    """Build the ledger entries for the next commit to `table`, a load that inserts `new_rows`."""
    entries = with_columns(
        validation_results,
        turn=_sequence_key(table, mode.order),
        run_kind=f"'{mode.kind}'",
        status="if(bad_records > 0, 'rejected', 'loaded')",
    ).withColumnRenamed("line_no", "first_bad_line")
    return entries.unionByName(
        _aggregate_insert_totals(new_rows), allowMissingColumns=True
    )


def build_withdrawal_entries(
    table: StoredTable, withdrawn: DataFrame, restored: DataFrame
) -> DataFrame:
    """Build entries that reverse the `withdrawn` ledger rows and add totals for `restored` rows."""
    reversals = with_columns(
        withdrawn,
        turn=_sequence_key(table, "file_path"),
        status="'withdrawn'",
        inserted_rows="-inserted_rows",
        inserted_amount="-inserted_amount",
    )
    return reversals.unionByName(
        _aggregate_insert_totals(restored), allowMissingColumns=True
    )


def read_ledger(table: StoredTable) -> DataFrame:
    """Return one row per file with its first run kind, latest load result and net insert totals."""
    latest_exprs = {
        name: f"max_by({name}, turn)"
        for name in StructType.fromDDL(_LOAD_RESULT_SCHEMA).names
    }
    return aggregate_by(
        table.read_reports(StructType.fromDDL(_ENTRY_SCHEMA)),
        ["file_path"],
        run_kind="min_by(run_kind, turn)",
        **latest_exprs,
        inserted_rows="coalesce(sum(inserted_rows), 0)",
        inserted_amount="CAST(coalesce(sum(inserted_amount), 0) AS decimal(28,6))",
        turn="max(turn)",
    )


def get_processed_file_stamps(table: StoredTable, mode: LoadMode) -> dict[str, str]:
    """Return the stamps, keyed by path, of files that `mode` can skip if they are unchanged."""
    if not table.exists():
        return {}
    ledger = read_ledger(table)
    processed = ledger.where(ledger["status"].isin(*mode.passes_over))
    return dict(processed.select("file_path", "stamp").collect())
