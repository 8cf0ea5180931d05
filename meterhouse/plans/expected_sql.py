"""What the models return, restated in DuckDB SQL; the tests compare the two."""

from meterhouse.sources.expected_sql import RECORDS

_DEDUP_ORDER = """dropoff_datetime, fare_amount DESC NULLS LAST, ratecodeid, dropoff_locationid,
    store_and_fwd_flag, passenger_count, trip_distance, trip_type, extra, mta_tax, tip_amount,
    tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type"""

STAGED_RECORDS = """staged AS (
    SELECT vendorid, ratecodeid, pulocationid AS pickup_locationid,
        dolocationid AS dropoff_locationid, pickup_datetime, dropoff_datetime, store_and_fwd_flag,
        passenger_count, trip_distance::decimal(18,6) AS trip_distance,
        if(service_type = 'Yellow', 1, trip_type) AS trip_type,
        fare_amount::decimal(18,6) AS fare_amount, extra::decimal(18,6) AS extra,
        mta_tax::decimal(18,6) AS mta_tax, tip_amount::decimal(18,6) AS tip_amount,
        tolls_amount::decimal(18,6) AS tolls_amount,
        if(service_type = 'Yellow', 0, ehail_fee)::decimal(18,6) AS ehail_fee,
        improvement_surcharge::decimal(18,6) AS improvement_surcharge,
        total_amount::decimal(18,6) AS total_amount, payment_type,
        CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip'
            ELSE 'EMPTY' END AS payment_type_description,
        service_type, filename
    FROM records WHERE vendorid IS NOT NULL
),
keyed AS (
    SELECT md5(array_to_string([
            coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN
            [vendorid::varchar, pickup_datetime::varchar, pickup_locationid::varchar, service_type]
        ], '-')) AS trip_id, vendorid, service_type,
        * EXCLUDE (vendorid, service_type, payment_type_description)
        REPLACE (coalesce(payment_type, 0) AS payment_type),
        filename[-11:-5] AS file_month
    FROM staged
)"""


def build_trips_sql(keyed: str, order: str = _DEDUP_ORDER, keep: str = "") -> str:
    return f"""SELECT k.* EXCLUDE (filename, file_month),
        coalesce(description, 'Unknown') AS payment_type_description {keep}
    FROM (FROM {keyed} QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY {order}) = 1) k
    LEFT JOIN payment_type_lookup p ON k.payment_type = p.payment_type"""


def build_fact_sql(trips: str) -> str:
    return f"""SELECT trip_id, vendorid, service_type, ratecodeid,
        pickup_locationid, origin.borough AS pickup_borough, origin.zone AS pickup_zone,
        dropoff_locationid, goal.borough AS dropoff_borough, goal.zone AS dropoff_zone,
        COLUMNS('_datetime$|^store_and|^passenger|^trip_distance|^trip_type'),
        (floor(epoch(dropoff_datetime) / 60) - floor(epoch(pickup_datetime) / 60))::bigint
            AS trip_duration_minutes,
        COLUMNS('_amount$|^extra|^mta|^ehail|^improvement|^payment')
    FROM {trips}
    LEFT JOIN taxi_zone_lookup origin ON origin.locationid = pickup_locationid
    LEFT JOIN taxi_zone_lookup goal ON goal.locationid = dropoff_locationid"""


MODEL_CTES = f"""{STAGED_RECORDS},
trips AS ({build_trips_sql("keyed")}),
fact AS ({build_fact_sql("trips")})"""

MODELS = f"{RECORDS}, {MODEL_CTES}"

# One step per file month, each adding the trips so far that lie beyond the stored maximum.
HIGH_WATER_FACT = f"""{MODELS},
numbered AS (
    FROM keyed JOIN (
        SELECT file_month, row_number() OVER (ORDER BY file_month) AS step
        FROM (SELECT DISTINCT filename[-11:-5] AS file_month FROM records)
    ) USING (file_month)
),
marks (step, mark) AS (
    SELECT 1::bigint, max(pickup_datetime) FROM numbered WHERE step = 1
    UNION ALL
    SELECT m.step + 1, coalesce((
        SELECT max(pickup_datetime) FROM numbered n
        WHERE n.step <= m.step + 1 AND n.pickup_datetime > m.mark
    ), m.mark)
    FROM marks m WHERE m.step < (SELECT max(step) FROM numbered)
),
taken AS (
    SELECT * EXCLUDE (step) FROM numbered n
    WHERE step = 1 OR EXISTS (
        FROM marks m WHERE n.step <= m.step + 1 AND n.pickup_datetime > m.mark
    )
),
stored_trips AS ({build_trips_sql("taken")}),
stored_fact AS ({build_fact_sql("stored_trips")})"""

STAGED_GREEN = f"""WITH {MODELS}
SELECT * EXCLUDE (service_type, filename) FROM staged WHERE service_type = 'Green'"""

STAGED_YELLOW = f"""WITH {MODELS}
SELECT * EXCLUDE (service_type, filename) FROM staged WHERE service_type = 'Yellow'"""

STAGED_UNION = f"WITH {MODELS} SELECT * EXCLUDE (filename) FROM staged"

UNIQUE_TRIPS = f"WITH {MODELS} FROM trips"

ZONES = "SELECT * RENAME (locationid AS location_id) FROM taxi_zone_lookup"

VENDORS = """SELECT DISTINCT vendorid,
    MAP {1: 'Creative Mobile Technologies, LLC', 2: 'VeriFone Inc.'}[vendorid] AS vendor_name
FROM green_trips WHERE vendorid IS NOT NULL"""

FULL_FACT = f"WITH {MODELS} FROM fact"

INCREMENTAL_FACT = f"WITH RECURSIVE {HIGH_WATER_FACT} FROM stored_fact"

REFRESHED_FACT = f"""WITH {MODELS}
FROM fact JOIN (SELECT trip_id, max(file_month) AS last_file_month FROM keyed GROUP BY ALL)
    USING (trip_id)"""

UPSERTED_TRIPS = f"WITH {MODELS} {build_trips_sql('keyed', 'filename DESC, ' + _DEDUP_ORDER, ', filename')}"
