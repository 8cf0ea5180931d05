"""DuckDB reference SQL that the tests compare against the report results."""

from meterhouse.plans.expected_sql import MODELS, VENDORS

ZONE_REVENUE = f"""WITH {MODELS}
SELECT date_trunc('month', pickup_datetime)::date AS revenue_month, service_type,
    pickup_locationid, pickup_zone, count(*) AS trip_count,
    sum(COLUMNS('^(fare|tip|tolls|total)_amount$'))::decimal(28,6),
    avg(passenger_count) AS avg_passenger_count, avg(trip_distance) AS avg_trip_distance
FROM fact GROUP BY ALL"""

VENDOR_DAILY_TOTALS = f"""WITH {MODELS},
days AS (
    SELECT pickup_datetime::date AS pickup_date, vendorid, vendor_name, count(*) AS trip_count,
        count(*) FILTER (store_and_fwd_flag = 'Y') AS forwarded_trips,
        sum(total_amount)::decimal(28,6) AS total_amount
    FROM trips LEFT JOIN ({VENDORS}) USING (vendorid)
    WHERE pickup_datetime IS NOT NULL GROUP BY ALL
)
SELECT d.*, sum(w.trip_count)::bigint AS week_trip_count,
    sum(w.total_amount)::decimal(28,6) AS week_total_amount
FROM days d JOIN days w ON w.vendorid = d.vendorid AND d.pickup_date - w.pickup_date BETWEEN 0 AND 6
GROUP BY ALL"""

PAYMENT_MIX = f"""WITH {MODELS}
SELECT date_trunc('month', pickup_datetime)::date AS pickup_month, service_type, payment_type,
    payment_type_description, count(*) AS trip_count,
    count(*) / sum(count(*)) OVER (PARTITION BY pickup_month, service_type) AS trip_share,
    (sum(tip_amount) FILTER (fare_amount > 0))::double
        / sum(fare_amount) FILTER (fare_amount > 0 AND tip_amount IS NOT NULL) AS tip_rate
FROM trips GROUP BY 1, 2, 3, 4"""

BOROUGH_ROLLUP = f"""WITH {MODELS}
SELECT (3 - grouping(service_type) - grouping(pickup_borough) - grouping(dropoff_borough))::int
        AS depth,
    service_type, pickup_borough, dropoff_borough, count(*) AS trip_count,
    sum(total_amount)::decimal(28,6) AS total_amount,
    sum(trip_distance)::decimal(28,6) AS trip_distance
FROM fact GROUP BY ROLLUP (service_type, pickup_borough, dropoff_borough) HAVING count(*) > 0"""

BUSIEST_ROUTES = f"""WITH {MODELS},
routes AS (
    SELECT date_trunc('month', pickup_datetime)::date AS pickup_month, service_type,
        pickup_locationid, dropoff_locationid, pickup_zone, dropoff_zone, count(*) AS trip_count,
        sum(total_amount)::decimal(28,6) AS total_amount
    FROM fact WHERE COLUMNS('pickup_datetime|_locationid') IS NOT NULL GROUP BY ALL
)
SELECT pickup_month, service_type, (row_number() OVER (
        PARTITION BY pickup_month, service_type
        ORDER BY trip_count DESC, pickup_locationid, dropoff_locationid
    ))::int AS route_rank, * EXCLUDE (pickup_month, service_type)
FROM routes QUALIFY route_rank <= 10"""

TRAVEL_TIMES = f"""WITH {MODELS}
SELECT service_type, pickup_locationid, dropoff_locationid, count(*) AS trip_count,
    quantile_cont(trip_duration_minutes, 0.5) AS median_minutes,
    quantile_cont(trip_duration_minutes, 0.9) AS p90_minutes,
    quantile_cont(trip_duration_minutes, 0.99) AS p99_minutes
FROM fact WHERE COLUMNS('_locationid') IS NOT NULL AND trip_duration_minutes >= 0 GROUP BY ALL"""

WEEKLY_PROFILE = f"""WITH {MODELS},
grid AS (
    SELECT *, unnest(range(24))::int AS hour_of_day FROM (
        SELECT *, unnest(range(1, 8))::int AS day_of_week
        FROM (SELECT DISTINCT pickup_borough FROM fact WHERE pickup_datetime IS NOT NULL)
    )
)
SELECT grid.*, count(*) FILTER (service_type = 'Yellow') AS yellow_count,
    count(*) FILTER (service_type = 'Green') AS green_count,
    avg(trip_duration_minutes) FILTER (trip_duration_minutes >= 0) AS avg_duration_minutes
FROM grid LEFT JOIN fact ON grid.pickup_borough IS NOT DISTINCT FROM fact.pickup_borough
    AND day_of_week = isodow(pickup_datetime) AND hour_of_day = hour(pickup_datetime)
GROUP BY ALL"""

DAILY_PEAKS = f"""WITH {MODELS},
moving AS (FROM trips WHERE dropoff_datetime > pickup_datetime),
levels AS (
    SELECT *, sum(step) OVER (PARTITION BY service_type ORDER BY moment) AS under_way FROM (
        SELECT service_type, pickup_datetime AS moment, 1 AS step FROM moving
        UNION ALL SELECT service_type, dropoff_datetime, -1 FROM moving
    )
)
SELECT service_type, moment::date AS pickup_date, max(under_way)::bigint AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_time
FROM levels WHERE step = 1 GROUP BY ALL"""
