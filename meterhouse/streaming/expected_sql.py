"""DuckDB reference queries that the tests compare with the streaming jobs' final output."""

from meterhouse.plans.expected_sql import MODELS
from meterhouse.responses.expected_sql import BRAND_TOTALS
from meterhouse.sources.expected_sql import LINES, RECORDS
from meterhouse.tips.expected_sql import SCORED_RECORDS_CTE

VALIDATED_RECORD_TOTALS = f"""WITH {LINES}
SELECT file_path, count(*) - count(reason) AS good_records, count(reason) AS bad_records,
    sum(if(reason IS NULL, fields[17], NULL)::decimal(18,6))::decimal(28,6) AS total_amount
FROM file_records LEFT JOIN bad_records USING (file_path, line_no) GROUP BY ALL"""

HOURLY_DEMAND = f"""WITH {RECORDS}
SELECT service_type, pulocationid, date_trunc('hour', pickup_datetime) AS hour_start,
    count(*) AS record_count, sum(total_amount::decimal(18,6))::decimal(28,6) AS total_amount
FROM records WHERE vendorid IS NOT NULL AND pickup_datetime IS NOT NULL GROUP BY ALL"""

FARE_ALERTS = f"""WITH {MODELS}
SELECT DISTINCT trip_id, fare_amount, service_type, pickup_datetime, zone AS pickup_zone
FROM keyed LEFT JOIN taxi_zone_lookup ON locationid = pickup_locationid WHERE fare_amount <= 0"""

SCORED_FEATURES = f"""WITH {SCORED_RECORDS_CTE}
SELECT filename, pickup_datetime, passenger_count, pulocationid, dolocationid, payment_type,
    fare_amount, tolls_amount, trip_distance, predicted_tip_amount
FROM scored"""

RUNNING_BRAND_PRICES = BRAND_TOTALS
