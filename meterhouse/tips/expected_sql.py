"""DuckDB reference queries that the tests compare with the tip queries' results."""

from meterhouse.responses.expected_sql import at, document, number, string
from meterhouse.sources.expected_sql import RECORDS
from meterhouse.tips.scoring import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES


def _weight(term: str) -> str:
    return f"(SELECT weight FROM tip_model_weights WHERE term = {term})"


_ADDENDS = [
    _weight("'intercept'"),
    *(f"{name} * {_weight(repr(name))}" for name in NUMERIC_FEATURES),
    *(_weight(f"'{name}=' || {name}") for name in CATEGORICAL_FEATURES),
]

SCORED_RECORDS_CTE = f"""{RECORDS},
scored AS (
    SELECT *, coalesce(list_sum([{", ".join(_ADDENDS)}]), 0) AS predicted_tip_amount FROM records
)"""

MODEL_ERRORS = f"""WITH {SCORED_RECORDS_CTE}
SELECT filename, payment_type, count(*) AS row_count, avg(miss) AS mean_error,
    avg(abs(miss)) AS mean_absolute_error, sqrt(avg(miss ** 2)) AS rmse
FROM (SELECT *, predicted_tip_amount - tip_amount AS miss FROM scored)
WHERE miss IS NOT NULL GROUP BY ALL"""

PAIRED_PREDICTIONS = f"""WITH calls AS (
    SELECT call_id, {at(document("request_body"), "instances[*]")} AS instances,
        {at(document("body"), "predictions[*]")} AS predictions,
        coalesce(http_status < 400 AND len(predictions) = len(instances), false) AS answered
    FROM scoring_calls
),
pairs AS (
    SELECT call_id, answered, generate_subscripts(instances, 1)::int AS position,
        unnest(instances) AS sent, unnest(if(answered, predictions, [])) AS got
    FROM calls
)
SELECT call_id, position, {number(at("sent", "passenger_count"))} AS passenger_count,
    {string(at("sent", "PULocationID"))} AS pulocationid,
    {string(at("sent", "DOLocationID"))} AS dolocationid,
    {string(at("sent", "payment_type"))} AS payment_type,
    {number(at("sent", "fare_amount"))} AS fare_amount,
    {number(at("sent", "tolls_amount"))} AS tolls_amount,
    {number(at("sent", "trip_distance"))} AS trip_distance, answered,
    coalesce({number("got")}, {number("json_extract(got, '$[0]')")}) AS predicted_tip_amount
FROM pairs"""

_FEATURE_BINS = " UNION ALL ".join(
    f"SELECT filename, '{name}' AS feature, floor({name}) AS bin FROM records"
    for name in FEATURES
)

FEATURE_DRIFT = f"""WITH {RECORDS},
shares AS (
    SELECT filename, feature, bin,
        count(*) / sum(count(*)) OVER (PARTITION BY filename, feature) AS share
    FROM ({_FEATURE_BINS}) GROUP BY 1, 2, 3
),
pairs AS (
    SELECT filename, lag(filename) OVER (PARTITION BY service_type ORDER BY filename) AS previous
    FROM (SELECT DISTINCT service_type, filename FROM records) QUALIFY previous IS NOT NULL
),
bins AS (
    SELECT p.filename, feature, previous, bin, sum(if(s.filename = previous, 0, share)) AS now,
        sum(if(s.filename = previous, share, 0)) AS before
    FROM pairs p JOIN shares s ON s.filename IN (p.filename, previous) GROUP BY ALL
)
SELECT filename, feature, previous AS previous_filename, sum(abs(now - before)) / 2 AS drift,
    sum(if(bin IS NULL, now, 0)) AS null_share
FROM bins GROUP BY ALL"""
