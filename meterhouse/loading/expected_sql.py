"""DuckDB reference SQL that the tests compare against the results of the loading queries."""

from meterhouse.sources.expected_sql import RECORDS

HASHED_RECORDS = """hashed AS (
    SELECT *,
        md5(concat(vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
            rtrim(rtrim(fare_amount::decimal(18,2)::varchar, '0'), '.'),
            rtrim(rtrim(trip_distance::decimal(18,2)::varchar, '0'), '.'))) AS seven,
        md5(concat(vendorid, pickup_datetime || '+00', dropoff_datetime || '+00', pulocationid,
            dolocationid)) AS five
    FROM records
)"""

EXPORT_TOTALS = f"""WITH {RECORDS}
SELECT replace(filename[:-5], '-', '_') AS folder_name, filename[-6:-5]::int AS month,
    count(*) AS row_count, sum(total_amount::decimal(18,6))::decimal(28,6) AS total_amount
FROM records GROUP BY ALL"""

ROWS_AFTER_WITHDRAWAL = f"""WITH {RECORDS}, {HASHED_RECORDS},
marked AS (
    SELECT *, filename > min(filename) OVER (PARTITION BY service_type) AS stays FROM hashed
),
judged AS (
    SELECT *, filename = min(filename) OVER same AS before,
        filename = min(filename) FILTER (stays) OVER same AS after
    FROM marked WINDOW same AS (PARTITION BY service_type, seven)
)
SELECT filename, count(*) FILTER (before) AS rows_before, count(*) FILTER (after) AS rows_after,
    coalesce(sum(total_amount::decimal(18,6)) FILTER (after), 0)::decimal(28,6) AS amount_after
FROM judged GROUP BY ALL"""
