"""Pre-load validation and profiling of delivered files. All functions take numbered lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from meterhouse.functions import fields
from meterhouse.functions.hashes import surrogate_key
from meterhouse.functions.text import literal
from meterhouse.layouts import SCORING_TYPES, TIMESTAMP_COLUMNS, TRIP_COLUMNS, Service
from meterhouse.loading.dialects import PARTITIONED, ROWSTORE, Dialect
from meterhouse.operators.broadcasts import broadcast_if_small
from meterhouse.operators.columns import aggregate_by
from meterhouse.operators.joins import find_cross_source_duplicates
from meterhouse.operators.ranking import add_group_row_index, top_n_per_group
from meterhouse.session import run_concurrently
from meterhouse.sinks.files import store_result
from meterhouse.sources.records import (
    LAYOUT_WIDTH,
    LINE_BLOCK,
    extract_headers,
    service_case_expr,
    extract_records,
    with_fields,
)
from meterhouse.storage import materialize

DECLARED_TYPES = {
    name: dtype
    for name, dtype in SCORING_TYPES.items()
    if name not in TIMESTAMP_COLUMNS
}


def validate_files(lines: DataFrame) -> DataFrame:
    """Count short, long and invalid records per file and flag which loaders would accept it."""
    records = extract_records(lines)
    suspect_records = with_fields(
        records.where(f"NOT {ROWSTORE.format.is_plainly_good()}")
    )
    field_count_diff = f"size(fields) - {LAYOUT_WIDTH}"
    error_flags = suspect_records.selectExpr(
        "file_path",
        f"{field_count_diff} < 0 AS is_short",
        f"{field_count_diff} > 0 AS is_long",
        f"{field_count_diff} >= 0 AND {PARTITIONED.format.invalid_column()} IS NOT NULL AS is_invalid",
        f"{ROWSTORE.format.invalid_column()} IS NOT NULL AS fails_rowstore",
    )
    all_flags = lines.selectExpr(
        "file_path", "line_no > 1 AND line_text != '' AS is_record"
    ).unionByName(error_flags, allowMissingColumns=True)
    return aggregate_by(
        all_flags,
        ["file_path"],
        record_count="count_if(is_record)",
        short_records="count_if(is_short)",
        long_records="count_if(is_long)",
        invalid_records="count_if(is_invalid)",
        partitioned_ok="count_if(is_short OR is_invalid) = 0",
        rowstore_ok="count_if(is_short OR is_long OR fails_rowstore) = 0",
    )


def quarantine_records(
    lines: DataFrame, valid_path: str, quarantine_path: str
) -> DataFrame:
    """Write typed valid records, and quarantine and return invalid ones with rejection reasons.

    Unlike the loaders, this keeps the valid records of a malformed file. A rerun overwrites both
    directories.
    """
    outputs = [
        (ROWSTORE.format.good_records(lines), valid_path),
        (ROWSTORE.format.bad_records(lines), quarantine_path),
    ]
    return run_concurrently(
        lines.sparkSession, lambda output: store_result(*output), outputs
    )[1]


def find_header_differences(lines: DataFrame) -> DataFrame:
    """Find missing, extra and moved header columns, which a positional load would misread."""

    def expected_header_expr(service: Service) -> str:
        return f"array({', '.join(literal(service.own_name(name)) for name in service.columns)})"

    headers = extract_headers(lines)
    actual = headers.selectExpr("file_path", "posexplode(header) AS (found, name)")
    expected = headers.selectExpr(
        "file_path",
        f"posexplode({service_case_expr(expected_header_expr)}) AS (expected, name)",
    )
    positions = aggregate_by(
        actual.unionByName(expected, allowMissingColumns=True).where("name != ''"),
        ["file_path", "lower(name) AS column_name"],
        expected_position="min(expected) + 1",
        found_position="min(found) + 1",
    )
    drift_expr = """CASE
        WHEN found_position IS NULL THEN 'missing'
        WHEN expected_position IS NULL THEN 'extra'
        ELSE 'moved'
    END"""
    return positions.where("NOT expected_position <=> found_position").selectExpr(
        "file_path",
        "column_name",
        f"{drift_expr} AS drift",
        "expected_position",
        "found_position",
    )


def infer_column_types(
    lines: DataFrame, declared_types: Mapping[str, str] = DECLARED_TYPES
) -> DataFrame:
    """Return each file column's narrowest inferred type and its final type after overrides."""
    headers = materialize(extract_headers(lines), "headers")
    header_widths = broadcast_if_small(headers).selectExpr(
        "file_path", "size(header) AS width"
    )
    values = (
        with_fields(extract_records(lines).join(header_widths, "file_path"))
        .where("size(fields) = width")
        .selectExpr("file_path", "posexplode(fields) AS (position, value)")
    )
    # Bitmask of the types compatible with a value: bigint = 1, double = 2, timestamp = 4.
    type_mask_expr = f"""CASE
        WHEN {fields.is_valid("value", fields.NUMBER_PATTERN)} THEN if(contains(value, '.'), 2, 3)
        WHEN {fields.is_valid("value", fields.TIMESTAMP_PATTERN)} THEN 4
        ELSE 0
    END"""
    type_masks = aggregate_by(
        values.where("value != ''"),
        ["file_path", "position"],
        fits=f"bit_and({type_mask_expr})",
    )
    columns = headers.selectExpr("file_path", "posexplode(header) AS (position, name)")
    inferred_type = "CASE fits WHEN 3 THEN 'bigint' WHEN 2 THEN 'double' WHEN 4 THEN 'timestamp_ntz' END"
    overrides = ", ".join(
        f"{literal(name)}, {literal(dtype)}" for name, dtype in declared_types.items()
    )
    override_type = (
        f"try_element_at(CAST(map({overrides}) AS map<string, string>), lower(name))"
    )
    return columns.join(type_masks, ["file_path", "position"], "left").selectExpr(
        "file_path",
        "position + 1 AS column_position",
        "nullif(name, '') AS column_name",
        f"coalesce({inferred_type}, 'string') AS inferred_type",
        f"coalesce({override_type}, {inferred_type}, 'string') AS final_type",
    )


def preview_records(lines: DataFrame, limit: int = 100) -> DataFrame:
    """Return the first `limit` records of each file, including invalid ones."""
    preview = top_n_per_group(
        extract_records(lines), ["file_path"], ["line_no"], limit, "record_no"
    )
    return preview.select("file_path", "record_no", "line_no", "line_text")


def plan_chunks(lines: DataFrame, chunk_sizes: Sequence[int]) -> DataFrame:
    """Compute row counts and bounds of each month's chunks, for each chunk size.

    A chunk can span multiple deliveries of the same month.
    """
    records = extract_records(lines).selectExpr(
        "filename", "file_path", "line_no", f"{LINE_BLOCK} AS block"
    )
    indexed = add_group_row_index(
        records, ["filename"], ["file_path", "block"], ["line_no"], "ordinal"
    )
    sizes = ", ".join(map(str, chunk_sizes))
    chunks = aggregate_by(
        indexed.selectExpr("*", f"explode(array({sizes})) AS chunk_size"),
        ["filename", "chunk_size", "ordinal DIV chunk_size + 1 AS chunk_no"],
        row_count="count(*)",
        first="min(struct(file_path, line_no))",
        last="max(struct(file_path, line_no))",
    )
    bounds = (
        f"{bound}.{name} AS {bound}_{name}"
        for bound in ("first", "last")
        for name in ("file_path", "line_no")
    )
    return chunks.selectExpr("filename", "chunk_size", "chunk_no", "row_count", *bounds)


def classify_delivery_changes(
    lines: DataFrame, dialect: Dialect = ROWSTORE
) -> DataFrame:
    """Classify each file by its counts of new, repeated, corrected and unreadable records.

    A record is repeated if an earlier file for the same service has the same parsed values, and
    corrected if an earlier file has the same trip key with different values. A file is an
    `instalment` if at least 90% of its readable records are new, a `repeat` if all are repeated,
    a `correction` if some are corrected and at most 10% are new, and `mixed` otherwise.
    A file with only unreadable records is `unreadable`; one with no records is `empty`.
    """
    trip_key = ["pickup_datetime", "pulocationid", "vendorid", "service"]
    records = dialect.format.good_records(lines)
    variants = aggregate_by(
        records, ["file_path", "service", *TRIP_COLUMNS], n="count(*)"
    )
    duplicate_window = f"OVER (PARTITION BY service, {', '.join(TRIP_COLUMNS)})"
    variants = variants.selectExpr(
        "file_path",
        "n",
        f"{surrogate_key(trip_key)} AS trip",
        f"file_path > min(file_path) {duplicate_window} AS is_repeat",
    )
    variants = materialize(variants, "variants")
    seen_trips = find_cross_source_duplicates(
        variants, ["trip"], "file_path"
    ).selectExpr("*", "true AS is_known")
    flagged_variants = variants.join(seen_trips, ["trip", "file_path"], "left")
    line_flags = lines.selectExpr(
        "file_path", "line_no > 1 AND line_text != '' AS is_record", "0L AS n"
    )
    counts = aggregate_by(
        line_flags.unionByName(flagged_variants, allowMissingColumns=True),
        ["file_path"],
        record_count="count_if(is_record)",
        new_records="sum(if(is_known, 0, n))",
        repeated_records="sum(if(is_repeat, n, 0))",
        corrected_records="sum(if(is_known AND NOT is_repeat, n, 0))",
        unreadable_records="count_if(is_record) - sum(n)",
    )
    kind_expr = """CASE
        WHEN record_count = 0 THEN 'empty'
        WHEN unreadable_records = record_count THEN 'unreadable'
        WHEN new_records >= 9 * (repeated_records + corrected_records) THEN 'instalment'
        WHEN new_records + corrected_records = 0 THEN 'repeat'
        WHEN corrected_records > 0 AND 9 * new_records <= repeated_records + corrected_records
            THEN 'correction'
        ELSE 'mixed'
    END"""
    return counts.selectExpr("*", f"{kind_expr} AS kind")
