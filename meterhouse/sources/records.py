"""Parse the numbered lines of trip files into validated, typed records.

Line 1 of a file is its header, and every subsequent non-empty line is a record. Fields are mapped
to the service's layout either by position, ignoring the header, or by header name.
"""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from meterhouse.functions import fields
from meterhouse.functions.filenames import base_name, file_service
from meterhouse.layouts import (
    GREEN,
    PLAIN_TYPES,
    TRIP_COLUMNS,
    YELLOW,
    ColumnTypes,
    Service,
)
from meterhouse.operators.broadcasts import broadcast_if_small
from meterhouse.operators.columns import (
    with_columns,
    with_columns_no_pushdown,
    aggregate_by,
)
from meterhouse.operators.ranking import over
from meterhouse.storage import materialize

log = logging.getLogger(__name__)

# Records are numbered in blocks of this many lines, so that no task needs a whole file.
LINE_BLOCK = "line_no DIV 16384"

REJECTION_SCHEMA = "file_path string, bad_records long, line_no long, reason string, column_name string"

_IS_RECORD = "line_no > 1 AND line_text != ''"
_ERROR_STRUCT = "struct(line_no, reason, column_name)"


@dataclass(frozen=True)
class ParsedFiles:
    """Typed `records` from the accepted files, and one validation result per file in `verdicts`.

    Each result has the file's `record_count` and the `REJECTION_SCHEMA` columns, which describe
    its first error, if any.
    """

    records: DataFrame
    verdicts: DataFrame

    @classmethod
    def of_records(cls, records: DataFrame) -> "ParsedFiles":
        """Wrap records that are already typed, marking every file as accepted."""
        counts = aggregate_by(records, ["file_path"], record_count="count(*)")
        null_string = "CAST(NULL AS string)"
        error_columns = {
            "line_no": "CAST(NULL AS bigint)",
            "reason": null_string,
            "column_name": null_string,
        }
        return cls(records, with_columns(counts, bad_records="0L", **error_columns))

    @property
    def rejected(self) -> DataFrame:
        return self.verdicts.where("bad_records > 0").select(
            StructType.fromDDL(REJECTION_SCHEMA).names
        )


def service_case_expr(expr_fn: Callable[[Service], str | int]) -> str:
    """Build a SQL expression that selects `expr_fn(service)` based on the row's `service`."""
    return f"if(service = '{YELLOW.name}', {expr_fn(YELLOW)}, {expr_fn(GREEN)})"


LAYOUT_WIDTH = service_case_expr(lambda service: len(service.columns))


def _with_service(lines: DataFrame) -> DataFrame:
    filename = base_name("file_path")
    return with_columns(lines, filename=filename, service=file_service(filename))


def extract_records(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines, and add `filename` and `service`."""
    return _with_service(lines.where(_IS_RECORD))


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its `file_path`, `service` and `header` fields."""
    header_lines = _with_service(lines.where("line_no = 1"))
    split_df = with_columns_no_pushdown(
        header_lines, header=fields.split_fields("line_text")
    )
    return split_df.select("file_path", "service", "header")


def with_fields(records: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(records, fields=fields.split_fields("line_text"))


def _validate_records(
    records: DataFrame,
    field_count: str,
    invalid_column_expr: str,
    allow_extra_fields: bool,
) -> DataFrame:
    """Add `fields`, the `reason` for each bad record and the `column_name` of any invalid value."""
    has_valid_count = (
        f"size(fields) {'>=' if allow_extra_fields else '='} {field_count}"
    )
    reason = f"""CASE
        WHEN size(fields) < {field_count} THEN 'too_few_fields'
        WHEN NOT {has_valid_count} THEN 'too_many_fields'
        WHEN column_name IS NOT NULL THEN 'invalid_value'
    END"""
    validated_df = with_columns_no_pushdown(
        with_fields(records),
        column_name=f"if({has_valid_count}, {invalid_column_expr}, NULL)",
    )
    return with_columns(validated_df, reason=reason)


@dataclass(frozen=True)
class PositionalFormat:
    """Rules for parsing records by column position. String columns are never validated."""

    types: ColumnTypes
    allows_surplus_fields: bool = False

    def _forms(self, service: Service) -> dict[str, str | None]:
        return {
            service.own_name(c): fields.TYPE_PATTERNS.get(self.types[c])
            for c in service.columns
        }

    def is_plainly_good(self) -> str:
        """Build a fast-path predicate that accepts valid, unquoted lines without splitting them."""
        return service_case_expr(
            lambda s: fields.is_valid_unquoted_line(
                "line_text", self._forms(s).values()
            )
        )

    def invalid_column(self) -> str:
        """Build an expression naming the first column with an invalid value in `fields`, if any."""
        return service_case_expr(
            lambda service: fields.first_invalid("fields", self._forms(service))
        )

    def diagnose(self, records: DataFrame) -> DataFrame:
        """Add `fields` and, for a bad record, the `reason` and any invalid `column_name`."""
        invalid_column_expr = (
            f"if({self.is_plainly_good()}, NULL, {self.invalid_column()})"
        )
        return _validate_records(
            records, LAYOUT_WIDTH, invalid_column_expr, self.allows_surplus_fields
        )

    def type_valid(self, records: DataFrame) -> DataFrame:
        """Drop invalid records and replace `line_text` with the typed shared columns."""
        return self._typed(self.diagnose(records).where("reason IS NULL"), records)

    def type_checked(self, records: DataFrame) -> DataFrame:
        """Parse records known to be valid, like `type_valid` but without validation."""
        return self._typed(with_fields(records), records)

    def _typed(self, split_df: DataFrame, records: DataFrame) -> DataFrame:
        """Cast `fields` to the shared columns, keeping all `records` columns except `line_text`."""

        def cast_expr(name: str) -> str:
            position = service_case_expr(
                lambda s: s.columns.index(name) if name in s.columns else -1
            )
            return f"{fields.cast_field(f'get(fields, {position})', self.types[name])} AS {name}"

        return split_df.selectExpr(
            *records.drop("line_text").columns, *map(cast_expr, TRIP_COLUMNS)
        )

    def bad_records(self, lines: DataFrame) -> DataFrame:
        """Return the bad records with their `reason` and, for invalid values, the `column_name`."""
        candidates_df = extract_records(lines).where(f"NOT {self.is_plainly_good()}")
        invalid_df = self.diagnose(candidates_df).where("reason IS NOT NULL")
        return invalid_df.select(
            "file_path", "line_no", "reason", "column_name", "line_text"
        )

    def good_records(self, lines: DataFrame) -> DataFrame:
        """Return the valid records, parsed into typed columns."""
        return self.type_valid(
            extract_records(lines.select("file_path", "line_no", "line_text"))
        )


def log_rejections(file_results: Iterable[Mapping]) -> None:
    for result in file_results:
        if result["bad_records"]:
            log.warning(
                "left out %s: %d bad record(s), the first on line %d (%s)",
                result["file_path"],
                result["bad_records"],
                result["line_no"],
                " in ".join(filter(None, [result["reason"], result["column_name"]])),
            )


def _get_header_positions(lines: DataFrame) -> DataFrame:
    """Return each file's header `width` and the position of each shared column (-1 if missing)."""

    def positions_expr(service: Service) -> str:
        index_exprs = (
            (
                f"CAST(array_position(names, '{service.own_name(name)}') AS int) - 1"
                if name in service.columns
                else "-1"
            )
            for name in TRIP_COLUMNS
        )
        return f"array({', '.join(index_exprs)})"

    headers = with_columns_no_pushdown(
        extract_headers(lines), names="transform(header, name -> lower(name))"
    )
    return headers.selectExpr(
        "file_path",
        "size(names) AS width",
        f"{service_case_expr(positions_expr)} AS positions",
    )


def parse_files_by_name(
    lines: DataFrame, index_partition_col: str = "file_path"
) -> ParsedFiles:
    """Parse the records of all files by case-insensitive header name and index them from 0.

    Unknown columns are dropped, missing ones are null, and integers may end in `.0`. The entire
    file is rejected if a record's field count differs from the header's or a value is invalid.
    `index_partition_col` sets the scope of `row_index`: within each `file_path`, or across all
    deliveries of each `filename`.
    """
    patterns = {**fields.TYPE_PATTERNS, "bigint": fields.INTEGER_WITH_POINT_PATTERN}
    field_exprs = {
        name: f"get(fields, positions[{index}])"
        for index, name in enumerate(TRIP_COLUMNS)
    }
    invalid_column_expr = fields.first_invalid(
        f"array({', '.join(field_exprs.values())})",
        {c: patterns.get(PLAIN_TYPES[c]) for c in field_exprs},
    )
    headers = broadcast_if_small(materialize(_get_header_positions(lines), "headers"))
    validated_df = _validate_records(
        _with_service(lines).join(headers, "file_path"),
        "width",
        invalid_column_expr,
        False,
    )
    parsed_df = validated_df.selectExpr(
        "file_path",
        "filename",
        "line_no",
        f"{LINE_BLOCK} AS block",
        f"{_IS_RECORD} AS is_record",
        f"if({_IS_RECORD} AND reason IS NOT NULL, {_ERROR_STRUCT}, NULL) AS problem",
        service_case_expr(lambda service: f"'{service.label}'") + " AS service_type",
        *(
            f"{fields.cast_field(expr, PLAIN_TYPES[name])} AS {name}"
            for name, expr in field_exprs.items()
        ),
    )
    parsed_df = materialize(parsed_df, "parsed")
    block_stats = aggregate_by(
        parsed_df,
        ["file_path", "filename", "block"],
        first_line="min(line_no)",
        records="count_if(is_record)",
        gaps="collect_list(if(is_record, NULL, line_no))",
        bad_records="count(problem)",
        problem="min(problem)",
    )
    # Derive each record's index from its line number to avoid shuffling or sorting the records.
    block_stats = with_columns(
        block_stats.repartition(index_partition_col),
        accepted=f"max(bad_records) OVER (PARTITION BY {index_partition_col}, file_path) = 0",
    )
    running_count = f"sum(if(accepted, records, 0)) {over([index_partition_col], ['file_path', 'block'])}"
    block_stats = materialize(
        with_columns(block_stats, shift=f"{running_count} - records - first_line"),
        "blocks",
    )
    block_offsets = broadcast_if_small(block_stats).where("accepted")
    accepted_df = parsed_df.where("is_record").join(
        block_offsets, ["file_path", "block"]
    )
    row_index_expr = (
        "line_no + shift - size(filter(gaps, gap -> gap < line_no)) AS row_index"
    )

    results_df = aggregate_by(
        block_stats,
        ["file_path"],
        record_count="sum(records)",
        bad_records="sum(bad_records)",
        problem="min(problem)",
    )
    parsed_files = ParsedFiles(
        accepted_df.selectExpr(
            "file_path", row_index_expr, "service_type", *TRIP_COLUMNS
        ),
        results_df.select("*", "problem.*").drop("problem"),
    )
    if log.isEnabledFor(logging.WARNING):
        log_rejections(parsed_files.rejected.toLocalIterator())
    return parsed_files
