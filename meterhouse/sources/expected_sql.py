"""DuckDB SQL fragments that serve as a reference for reading trips and parsing delivered lines."""

from meterhouse.layouts import (
    GREEN,
    MEASURE_COLUMNS,
    SERVICES,
    TIMESTAMP_COLUMNS,
    TRIP_COLUMNS,
    YELLOW,
    ColumnTypes,
    Service,
)

RECORDS = f"""records AS (
    SELECT 'Yellow' AS service_type, filename, {", ".join(YELLOW.shared_columns())}
    FROM yellow_trips
    UNION ALL
    SELECT 'Green', filename, {", ".join(GREEN.shared_columns())} FROM green_trips
)"""

_FIELD = '("(?:[^"]|"")*"|[^",]*)'


def _get_column_kind(column: str) -> str:
    if column == "store_and_fwd_flag":
        return "text"
    return (
        "time"
        if column in TIMESTAMP_COLUMNS
        else "number" if column in MEASURE_COLUMNS else "integer"
    )


_LAYOUT_ROWS = ", ".join(
    f"('{service.label}', {position}, '{name}', '{service.own_name(name)}', '{_get_column_kind(name)}')"
    for service in SERVICES
    for position, name in enumerate(service.columns, 1)
)

# `cells` has one row per field of each record, with flags for the types its value is valid for.
LINES = f"""layout (service_type, pos, shared_name, column_name, kind) AS (VALUES {_LAYOUT_ROWS}),
lines AS (
    SELECT *, split_part(file_path, '/', -1) AS filename,
        if(filename LIKE 'yellow%', 'Yellow', 'Green') AS service_type,
        if(service_type = 'Yellow', 18, 20) AS width,
        CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN [
            nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)
        ] ELSE [] END AS fields
    FROM trip_file_lines
),
headers AS (FROM lines WHERE line_no = 1),
header_names AS (
    SELECT file_path, service_type, unnest(fields) AS name, generate_subscripts(fields, 1) AS pos
    FROM headers
),
file_records AS (FROM lines WHERE line_no > 1 AND line_text <> ''),
cells AS (
    SELECT *,
        regexp_full_match(value, '-?[0-9]{{1,9}}') AS is_integer,
        is_integer OR regexp_full_match(value, '-?[0-9]{{0,9}}[.][0-9]{{1,2}}') AS is_number,
        if(value IS NULL, NULL, length(value) = 19 AND value NOT LIKE '0000%' AND value
            IS NOT DISTINCT FROM CAST(try_cast(value AS timestamp) AS varchar)) AS is_time
    FROM (
        SELECT file_path, line_no, service_type, len(fields) AS field_count,
            unnest(fields) AS value, generate_subscripts(fields, 1) AS pos
        FROM file_records
    )
),
invalid_cells AS (
    SELECT file_path, line_no, pos, column_name FROM cells JOIN layout USING (service_type, pos)
    WHERE shared_name NOT IN ('vendorid', 'ratecodeid', 'pulocationid', 'dolocationid')
        AND NOT CASE kind WHEN 'time' THEN is_time WHEN 'number' THEN is_number
            WHEN 'integer' THEN is_integer END
),
bad_records AS (
    SELECT file_path, line_no,
        CASE WHEN len(fields) < width THEN 'too_few_fields'
            WHEN len(fields) > width THEN 'too_many_fields' ELSE 'invalid_value' END AS reason,
        if(len(fields) = width, first_invalid, NULL) AS column_name, line_text
    FROM file_records LEFT JOIN (
        SELECT file_path, line_no, arg_min(column_name, pos) AS first_invalid
        FROM invalid_cells GROUP BY ALL
    ) USING (file_path, line_no)
    WHERE len(fields) <> width OR first_invalid IS NOT NULL
)"""


def typed_fields_sql(column_types: ColumnTypes) -> str:
    """Build a select list that casts a record's `fields` to the shared columns by position."""

    def field_expr(service: Service, name: str) -> str:
        return (
            f"fields[{service.columns.index(name) + 1}]"
            if name in service.columns
            else "NULL"
        )

    return ", ".join(
        f"try_cast(if(service_type = 'Yellow', {field_expr(YELLOW, name)}, {field_expr(GREEN, name)}) "
        f"AS {column_types[name].removesuffix('_ntz')}) AS {name}"
        for name in TRIP_COLUMNS
    )


_CASTS = {
    "text": "",
    "time": "::timestamp",
    "number": "::double",
    "integer": "::double::bigint",
}
_NAMED_VALUES = ", ".join(
    f"(max(value) FILTER (shared_name = '{name}')){_CASTS[_get_column_kind(name)]} AS {name}"
    for name in TRIP_COLUMNS
)

RECORDS_BY_NAME = f"""{LINES},
named_cells AS (
    FROM cells JOIN (
        SELECT file_path, shared_name, kind, min(h.pos) AS pos
        FROM header_names h JOIN layout l
            ON h.service_type = l.service_type AND lower(h.name) = l.column_name
        GROUP BY ALL
    ) USING (file_path, pos)
),
left_out AS (
    SELECT file_path FROM file_records r JOIN headers h USING (file_path)
    WHERE len(r.fields) <> len(h.fields)
    UNION
    SELECT file_path FROM named_cells
    WHERE NOT CASE kind WHEN 'time' THEN is_time WHEN 'number' THEN is_number
        WHEN 'integer' THEN regexp_full_match(value, '-?[0-9]{{1,9}}([.]0)?') END
),
records_by_name AS (
    SELECT r.file_path, row_number() OVER (PARTITION BY r.file_path ORDER BY r.line_no) - 1
        AS row_index, r.service_type, {_NAMED_VALUES}
    FROM (FROM file_records ANTI JOIN left_out USING (file_path)) r
    LEFT JOIN named_cells USING (file_path, line_no)
    GROUP BY r.file_path, r.line_no, r.service_type
)"""
