"""DuckDB reference SQL that the tests compare against the data quality query results."""

from meterhouse.layouts import (
    CHARGE_COLUMNS,
    PLAIN_TYPES,
    ROWSTORE_TYPES,
    SERVICES,
    TRIP_COLUMNS,
)
from meterhouse.loading.expected_sql import HASHED_RECORDS
from meterhouse.plans.expected_sql import HIGH_WATER_FACT, MODELS
from meterhouse.sources.expected_sql import (
    LINES,
    RECORDS,
    RECORDS_BY_NAME,
    typed_fields_sql,
)

_RECORD_TUPLE = f"({', '.join(TRIP_COLUMNS)})"
_REFUND_MATCH_KEY = (
    "vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid"
)

TYPED_RECORDS_BY_NAME = f"WITH {RECORDS_BY_NAME} FROM records_by_name"

INFERRED_TYPES = f"""WITH {LINES},
inferred AS (
    SELECT file_path, pos, CASE WHEN bool_and(is_integer) THEN 'bigint'
        WHEN bool_and(is_number) THEN 'double'
        WHEN bool_and(is_time) THEN 'timestamp_ntz' END AS fit
    FROM cells JOIN headers USING (file_path) WHERE field_count = len(fields) GROUP BY ALL
)
SELECT file_path, pos::int AS column_position, name AS column_name,
    coalesce(fit, 'string') AS inferred_type,
    CASE WHEN lower(name) IN ('vendorid', 'ratecodeid', 'passenger_count', 'trip_type')
            THEN 'bigint'
        WHEN lower(name) IN ('store_and_fwd_flag', 'pulocationid', 'dolocationid', 'payment_type',
            'ehail_fee', 'congestion_surcharge') THEN 'string'
        WHEN lower(name) IN ('trip_distance', 'fare_amount', 'extra', 'mta_tax', 'tip_amount',
            'tolls_amount', 'improvement_surcharge', 'total_amount') THEN 'double'
        ELSE inferred_type END AS final_type
FROM header_names LEFT JOIN inferred USING (file_path, pos)"""

CHUNKS = f"""WITH {LINES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY filename ORDER BY file_path, line_no) - 1 AS n
    FROM file_records
)
SELECT filename, chunk_size, n // chunk_size + 1 AS chunk_no, count(*) AS row_count,
    arg_min(file_path, n) AS first_file_path, arg_min(line_no, n) AS first_line_no,
    arg_max(file_path, n) AS last_file_path, arg_max(line_no, n) AS last_line_no
FROM (SELECT *, unnest([100000, 100]) AS chunk_size FROM numbered) GROUP BY ALL"""

FIRST_RECORDS = """SELECT file_path,
    (row_number() OVER (PARTITION BY file_path ORDER BY line_no))::int AS record_no,
    line_no, line_text
FROM trip_file_lines WHERE line_no > 1 AND line_text <> '' QUALIFY record_no <= 100"""

FILE_VALIDATION_RESULTS = f"""WITH {LINES},
invalid AS (
    SELECT file_path, line_no, bool_or(column_name <> 'trip_type') AS for_both
    FROM invalid_cells GROUP BY ALL
)
SELECT h.file_path, count(r.line_no) AS record_count,
    count(*) FILTER (len(r.fields) < r.width) AS short_records,
    count(*) FILTER (len(r.fields) > r.width) AS long_records,
    count(*) FILTER (len(r.fields) >= r.width AND for_both) AS invalid_records,
    short_records + invalid_records = 0 AS partitioned_ok,
    h.file_path NOT IN (SELECT file_path FROM bad_records) AS rowstore_ok
FROM headers h LEFT JOIN file_records r USING (file_path)
LEFT JOIN invalid i ON i.file_path = r.file_path AND i.line_no = r.line_no
GROUP BY h.file_path"""

BAD_RECORDS = f"WITH {LINES} FROM bad_records"

HEADER_DIFFERENCES = f"""WITH {LINES},
found AS (
    SELECT file_path, lower(name) AS column_name, min(pos)::int AS found_position
    FROM header_names WHERE name IS NOT NULL GROUP BY ALL
),
expected AS (
    SELECT file_path, column_name, pos AS expected_position
    FROM headers JOIN layout USING (service_type)
)
SELECT file_path, column_name,
    CASE WHEN found_position IS NULL THEN 'missing' WHEN expected_position IS NULL THEN 'extra'
        ELSE 'moved' END AS drift, expected_position, found_position
FROM expected FULL JOIN found USING (file_path, column_name)
WHERE expected_position IS DISTINCT FROM found_position"""

NON_POSITIVE_FARES = (
    f"WITH {MODELS} SELECT trip_id, fare_amount FROM fact WHERE fare_amount <= 0"
)

UNMATCHED_KEYS = f"""WITH {MODELS}
SELECT relation, key_value, count(*) AS trip_count FROM (
    SELECT 'pickup_zone' AS relation, pickup_locationid AS key_value
    FROM trips ANTI JOIN taxi_zone_lookup ON locationid = pickup_locationid
    UNION ALL SELECT 'dropoff_zone', dropoff_locationid
    FROM trips ANTI JOIN taxi_zone_lookup ON locationid = dropoff_locationid
    UNION ALL SELECT 'payment_type', payment_type
    FROM trips ANTI JOIN payment_type_lookup USING (payment_type)
    UNION ALL SELECT 'vendor', vendorid FROM trips ANTI JOIN green_trips USING (vendorid)
) WHERE key_value IS NOT NULL GROUP BY ALL"""

RULE_COUNTS = f"""WITH {RECORDS},
outcomes AS (
    SELECT filename, service_type, unnest(map_entries(MAP {{
        'vendor': vendorid IN (1, 2, 4),
        'rate_code': ratecodeid IN (1, 2, 3, 4, 5, 6),
        'payment_type': payment_type IN (1, 2, 3, 4, 5, 6),
        'flag': store_and_fwd_flag IN ('Y', 'N'),
        'trip_type': trip_type IN (1, 2),
        'time_order': NOT dropoff_datetime < pickup_datetime,
        'positive_fare': fare_amount > 0,
        'total': total_amount::decimal(18,2)
            = coalesce(list_sum([{", ".join(CHARGE_COLUMNS)}]::decimal(18,2)[]), 0)
    }})) AS rule FROM records
)
SELECT filename, rule.key AS rule_name, count(*) FILTER (rule.value) AS passed_rows,
    count(*) FILTER (NOT rule.value) AS failed_rows,
    count(*) FILTER (rule.value IS NULL) AS null_rows
FROM outcomes WHERE NOT (rule.key = 'trip_type' AND service_type = 'Yellow') GROUP BY ALL"""

FARE_OUTLIERS = f"""WITH {MODELS},
paid AS (FROM trips WHERE fare_amount > 0),
routes AS (
    SELECT pickup_locationid, dropoff_locationid,
        list_sort(list(fare_amount))[ceil(count(*) / 4)::bigint] AS lower_quartile,
        list_sort(list(fare_amount))[ceil(3 * count(*) / 4)::bigint] AS upper_quartile
    FROM paid GROUP BY ALL HAVING count(*) >= 5
)
SELECT trip_id, pickup_locationid, dropoff_locationid, fare_amount, lower_quartile, upper_quartile
FROM paid JOIN routes USING (pickup_locationid, dropoff_locationid)
WHERE greatest(lower_quartile - fare_amount, fare_amount - upper_quartile)
    > 3 * (upper_quartile - lower_quartile)"""

LOADER_RECONCILIATION = f"""WITH {RECORDS}, {HASHED_RECORDS},
judged AS (
    SELECT *, filename = min(filename) OVER (PARTITION BY service_type, seven) AS by_seven,
        filename = min(filename) OVER (PARTITION BY service_type, five) AS by_five
    FROM hashed
)
SELECT filename, count(*) AS rows_read, count(*) FILTER (by_seven) AS rowstore_inserted,
    count(*) FILTER (by_five) AS partitioned_inserted,
    count(*) - count(DISTINCT seven) AS repeats_in_file,
    count(*) FILTER (by_seven AND NOT by_five) AS rowstore_only_rows,
    coalesce(sum(total_amount::decimal(18,6)) FILTER (by_seven AND NOT by_five), 0)::decimal(28,6)
        AS rowstore_only_amount
FROM judged GROUP BY ALL"""

HASH_COLLISIONS = f"""WITH {RECORDS}, {HASHED_RECORDS}
FROM (
    SELECT 'rowstore' AS dialect, service_type, seven AS unique_row_id, count(*) AS row_count,
        count(DISTINCT {_RECORD_TUPLE}) AS variant_count,
        count(DISTINCT ({_REFUND_MATCH_KEY}, fare_amount, trip_distance)) > 1 AS hashed_fields_differ
    FROM hashed GROUP BY ALL
    UNION ALL
    SELECT 'partitioned', service_type, five, count(*), count(DISTINCT {_RECORD_TUPLE}),
        count(DISTINCT ({_REFUND_MATCH_KEY})) > 1
    FROM hashed GROUP BY ALL
) WHERE variant_count > 1"""

DUPLICATE_GROUPS = f"""WITH {RECORDS}
SELECT md5(array_to_string([
        coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN
        [vendorid::varchar, pickup_datetime::varchar, pulocationid::varchar, service_type]
    ], '-')) AS trip_id,
    service_type, count(*) AS row_count, count(DISTINCT filename) AS file_count,
    count(DISTINCT {_RECORD_TUPLE}) AS variant_count,
    CASE WHEN variant_count = 1 THEN 'copies'
        WHEN count(DISTINCT [dropoff_datetime]) > 1 THEN 'dropoff_differs'
        ELSE 'values_differ' END AS kind
FROM records WHERE vendorid IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"""

REFUND_MATCHES = f"""WITH {RECORDS}
SELECT service_type, {_REFUND_MATCH_KEY}, abs(fare_amount)::decimal(18,6) AS fare_size,
    count(*) FILTER (fare_amount > 0) AS charge_count,
    count(*) FILTER (fare_amount < 0) AS refund_count,
    greatest(-sum(sign(fare_amount)), 0)::bigint AS unmatched_refunds,
    min(filename) FILTER (fare_amount > 0) AS charge_file,
    min(filename) FILTER (fare_amount < 0) AS refund_file
FROM records WHERE fare_amount <> 0 GROUP BY ALL HAVING refund_count > 0"""

FILE_PERIODS = f"""WITH {RECORDS},
dated AS (SELECT *, (filename[-11:-5] || '-01')::timestamp AS opens FROM records),
files AS (
    SELECT filename, opens, count(*) AS row_count,
        count(*) - count(pickup_datetime) AS null_pickups,
        count(*) FILTER (pickup_datetime < opens) AS before_month,
        count(*) FILTER (date_trunc('month', pickup_datetime) = opens) AS in_month,
        count(*) FILTER (pickup_datetime >= opens + INTERVAL 1 MONTH) AS after_month,
        min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
    FROM dated GROUP BY ALL
)
SELECT * EXCLUDE (opens), (
    SELECT max(pickup_datetime) FROM dated WHERE vendorid IS NOT NULL AND dated.opens <= files.opens
) AS high_water FROM files"""

MISSED_TRIPS = f"""WITH RECURSIVE {HIGH_WATER_FACT}
SELECT f.trip_id, if(s.trip_id IS NULL, 'missing', 'stale') AS finding, f.service_type,
    f.pickup_datetime, f.total_amount AS full_total_amount, s.total_amount AS stored_total_amount
FROM (FROM fact EXCEPT FROM stored_fact) f LEFT JOIN stored_fact s ON f.trip_id = s.trip_id"""

COLUMN_PROFILES = "\nUNION ALL\n".join(
    f"""SELECT '{service.name}_trips' AS table_name, '{service.own_name(name)}' AS column_name,
        {position} AS column_position, '{PLAIN_TYPES.get(name, "string")}' AS data_type,
        count(*) AS row_count, count({service.own_name(name)}) AS non_null_count
    FROM {service.name}_trips"""
    for service in SERVICES
    for position, name in enumerate(("filename", *service.columns), 1)
)

VENDOR_COUNTS = f"""WITH {RECORDS}
SELECT service_type, vendorid,
    MAP {{1: 'Creative Mobile Technologies', 2: 'VeriFone Inc.', 4: 'Unknown/Other'}}[vendorid]
        AS vendor_label,
    count(*) AS row_count
FROM records GROUP BY ALL"""

DELIVERY_CHANGES = f"""WITH {LINES},
good AS (
    SELECT file_path, service_type, {typed_fields_sql(ROWSTORE_TYPES)}
    FROM file_records ANTI JOIN bad_records USING (file_path, line_no)
),
judged AS (
    SELECT file_path, CASE
        WHEN rank() OVER (PARTITION BY service_type, {", ".join(TRIP_COLUMNS)}
            ORDER BY file_path) > 1 THEN 'repeated'
        WHEN rank() OVER (PARTITION BY service_type, vendorid, pickup_datetime, pulocationid
            ORDER BY file_path) > 1 THEN 'corrected'
        ELSE 'new' END AS status
    FROM good
    UNION ALL SELECT file_path, 'unreadable' FROM bad_records
    UNION ALL SELECT file_path, NULL FROM headers
)
SELECT file_path, count(status) AS record_count, count(*) FILTER (status = 'new') AS new_records,
    count(*) FILTER (status = 'repeated') AS repeated_records,
    count(*) FILTER (status = 'corrected') AS corrected_records,
    count(*) FILTER (status = 'unreadable') AS unreadable_records,
    CASE WHEN record_count = 0 THEN 'empty'
        WHEN record_count = unreadable_records THEN 'unreadable'
        WHEN 10 * new_records >= 9 * (record_count - unreadable_records) THEN 'instalment'
        WHEN repeated_records = record_count - unreadable_records THEN 'repeat'
        WHEN corrected_records > 0 AND 10 * new_records <= record_count - unreadable_records
            THEN 'correction'
        ELSE 'mixed' END AS kind
FROM judged GROUP BY file_path"""

FACT_RECONCILIATION = f"""WITH {MODELS},
raw AS (
    SELECT service_type, date_trunc('month', pickup_datetime)::date AS pickup_month,
        count(*) AS n, count(vendorid) AS staged_n,
        coalesce(sum(total_amount::decimal(18,6)), 0) AS amount,
        coalesce(sum(total_amount::decimal(18,6)) FILTER (vendorid NOTNULL), 0) AS staged_amount
    FROM records GROUP BY ALL
),
kept AS (
    SELECT service_type, date_trunc('month', pickup_datetime)::date AS pickup_month,
        count(*) AS n, sum(total_amount) AS amount
    FROM fact GROUP BY ALL
)
SELECT r.service_type, r.pickup_month, r.n AS raw_rows, r.n - staged_n AS no_vendor_rows,
    staged_n - coalesce(k.n, 0) AS superseded_rows, coalesce(k.n, 0) AS fact_rows,
    r.amount::decimal(28,6) AS raw_amount,
    (r.amount - staged_amount)::decimal(28,6) AS no_vendor_amount,
    (staged_amount - coalesce(k.amount, 0))::decimal(28,6) AS superseded_amount,
    coalesce(k.amount, 0)::decimal(28,6) AS fact_amount
FROM raw r LEFT JOIN kept k
    ON r.service_type = k.service_type AND r.pickup_month IS NOT DISTINCT FROM k.pickup_month"""
