"""Read trip files by column position, rejecting any file that contains a bad record.

One scan validates all files and a second parses the accepted ones. Lines are never persisted or
shuffled.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from meterhouse.functions.filenames import base_name
from meterhouse.functions.text import literal
from meterhouse.operators.columns import (
    with_columns,
    with_columns_no_pushdown,
    aggregate_by,
)
from meterhouse.sources.deliveries import TripFile, number_lines
from meterhouse.sources.records import ParsedFiles, PositionalFormat, log_rejections

# Returns the lines of the given files in the same format as `deliveries.locate_lines`.
ScanFn = Callable[[Sequence[TripFile]], DataFrame]

# Errors are collected in fixed-size blocks of lines, so the lists stay bounded for any file size.
_BLOCK_EXPR = "scan_order DIV 16384 AS block"

_EMPTY_FILE_RESULT = {
    "record_count": 0,
    "bad_records": 0,
    "header_passes": False,
    "bad_headers": [],
}


def _validate_blocks(scanned_df: DataFrame, file_format: PositionalFormat) -> DataFrame:
    """Return each block's counts and first two errors, since the first may just be a header."""
    suspect_expr = (
        f"if(line_text = '' OR {file_format.is_plainly_good()}, '', line_text)"
    )
    lines = with_columns_no_pushdown(
        scanned_df, filled="line_text != ''", suspect=suspect_expr
    )
    error_struct = "struct(scan_order, reason, column_name)"
    validated_df = with_columns(
        file_format.diagnose(with_columns(lines, line_text="suspect")),
        problem=f"if(suspect != '' AND reason IS NOT NULL, {error_struct}, NULL)",
    )
    return aggregate_by(
        validated_df,
        ["file_path", "part", "split_start", _BLOCK_EXPR],
        first="min(scan_order)",
        last="max(scan_order)",
        first_filled="min(if(filled, scan_order, NULL))",
        filled="count_if(filled)",
        failing="count(problem)",
        first_suspect="min_by(CAST(suspect AS binary), scan_order)",
        problems="slice(sort_array(collect_list(problem)), 1, 2)",
    )


def _aggregate_file_results(block_stats: DataFrame) -> DataFrame:
    """Aggregate block statistics into one validation result per file.

    Also report whether any header parses as a valid record, and collect the headers that do not.
    """
    file_window = "OVER (PARTITION BY file_path ORDER BY part, split_start, block)"
    flagged_blocks = with_columns(
        block_stats,
        has_header=f"NOT lag(part) {file_window} <=> part",
        repeats_header=f"coalesce(lag(part) {file_window} != part, false)",
    )
    blocks_with_offsets = with_columns(
        flagged_blocks,
        shift=f"sum(last - first + 1 - int(repeats_header)) {file_window} - last",
        header_filled="has_header AND first_filled <=> first",
        header_fails="has_header AND get(problems, 0).scan_order <=> first",
    )
    error_struct = "struct(problem.scan_order + shift AS line_no, problem.reason, problem.column_name)"
    results_df = aggregate_by(
        with_columns(blocks_with_offsets, problem="get(problems, int(header_fails))"),
        ["file_path"],
        record_count="sum(filled - int(header_filled))",
        bad_records="sum(failing - int(header_fails))",
        header_passes="any(header_filled AND NOT header_fails)",
        bad_headers="collect_set(first_suspect) FILTER (WHERE header_fails)",
        problem=f"min({error_struct}) FILTER (WHERE problem IS NOT NULL)",
    )
    return results_df.select("*", "problem.*").drop("problem")


def read_validated_files(
    scan_fn: ScanFn, files: Sequence[TripFile], file_format: PositionalFormat
) -> ParsedFiles:
    """Validate one service's files against `file_format` and parse those that pass.

    Return the typed records, along with each file's validation result and `stamp`.
    """
    (service,) = {literal(file.service.name) for file in files}
    scanned_df = with_columns(scan_fn(files), service=service)
    arrow_results = _aggregate_file_results(
        _validate_blocks(scanned_df, file_format)
    ).toArrow()
    results_by_path = {
        result["file_path"]: result for result in arrow_results.to_pylist()
    }
    file_results = {
        file: results_by_path.pop(file.file_path, _EMPTY_FILE_RESULT)
        | {"file_path": file.file_path, "stamp": file.stamp}
        for file in files
    }
    if results_by_path:
        raise ValueError(
            f"the scan found files that were not listed: {sorted(results_by_path)}"
        )
    log_rejections(file_results.values())

    # A header that fails validation cannot equal a valid record, so it can be filtered by text.
    # Line numbers are only needed for files whose header parses as a valid record.
    accepted_files = [file for file in files if not file_results[file]["bad_records"]]
    lines = scanned_df.select("file_path", "line_text").limit(0)
    if unambiguous_files := [
        file for file in accepted_files if not file_results[file]["header_passes"]
    ]:
        headers = sorted(
            {
                text
                for file in unambiguous_files
                for text in file_results[file]["bad_headers"]
            }
        )
        lines = scan_fn(unambiguous_files).select(lines.columns)
        lines = lines.where(~lines["line_text"].cast("binary").isin(headers))
    if ambiguous_files := [
        file for file in accepted_files if file_results[file]["header_passes"]
    ]:
        numbered_lines = number_lines(scan_fn(ambiguous_files))
        lines = lines.union(numbered_lines.where("line_no > 1").select(lines.columns))

    arrow_results = arrow_results.drop_columns(["header_passes", "bad_headers"])
    results_schema = arrow_results.schema.append(pa.field("stamp", pa.string()))
    results_table = pa.Table.from_pylist([*file_results.values()], results_schema)
    lines = with_columns(
        lines.where("line_text != ''"), filename=base_name("file_path"), service=service
    )
    records = file_format.type_checked(lines)
    return ParsedFiles(
        records, scanned_df.sparkSession.createDataFrame(results_table).coalesce(1)
    )
