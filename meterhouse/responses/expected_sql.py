"""DuckDB reference SQL used by the tests to verify the response queries."""

from meterhouse.responses.health import PAYLOAD_KEYS


def document(text: str) -> str:
    return f"if(json_valid({text}), {text}, NULL)::json"


def string(value: str) -> str:
    return f"if(json_type({value}) = 'VARCHAR', ({value}) ->> '$', NULL)"


def integer(value: str) -> str:
    return f"if(json_type({value}) LIKE '%BIGINT', try_cast({value} AS bigint), NULL)"


def number(value: str) -> str:
    is_number = f"json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, try_cast({value} AS double), NULL)"


def at(value: str, path: str) -> str:
    return f"json_extract({value}, '$.{path}')"


def _listing_field_sql(key: str) -> str:
    return at("listing", key)


def _text(key: str) -> str:
    decimal_text = f"rtrim(rtrim({number(_listing_field_sql(key))}::varchar::decimal(38,15)::varchar, '0'), '.')"
    value = f"coalesce({string(_listing_field_sql(key))}, {integer(_listing_field_sql(key))}::varchar, {decimal_text})"
    return f"if({_listing_field_sql(key)} IS NULL, 'N/A', {value}) AS {key}"


_LISTINGS = f"""listings AS (
    FROM (
        SELECT response_id, generate_subscripts(items, 1)::int AS position, fetched_at,
            unnest(items) AS listing
        FROM (SELECT *, {at(document("body"), "products[*]")} AS items FROM product_responses)
    ) WHERE json_type(listing) = 'OBJECT'
),
products AS (
    SELECT response_id, position, fetched_at, {integer(_listing_field_sql("id"))} AS product_id,
        {string(_listing_field_sql("title"))} AS title, {string(_listing_field_sql("category"))} AS category,
        {string(_listing_field_sql("brand"))} AS brand, {number(_listing_field_sql("price"))} AS price,
        {integer(_listing_field_sql("stock"))} AS stock,
        if(json_type({_listing_field_sql("tags")}) = 'ARRAY',
            [{string("tag")} FOR tag IN {_listing_field_sql("tags[*]")}], NULL) AS tags,
        {number(_listing_field_sql("dimensions.width"))} AS width,
        {number(_listing_field_sql("dimensions.height"))} AS height,
        {string(_listing_field_sql("description"))} AS description
    FROM listings
)"""

BRAND_TOTALS = f"""WITH {_LISTINGS},
priced AS (
    SELECT if({_listing_field_sql("brand")} IS NULL, 'N/A', {string(_listing_field_sql("brand"))}) AS brand,
        round({number(_listing_field_sql("price"))} * 100)::bigint AS cents
    FROM listings
)
SELECT brand, count(*) AS listing_count, count(cents) AS priced_count,
    (sign(sum(cents)) * ((abs(sum(cents)) * 10 // count(cents) + 5) // 10) * 0.01)::decimal(18,2)
        AS avg_price
FROM priced GROUP BY ALL"""

BRAND_RANKING = f"""SELECT brand, avg_price,
    row_number() OVER (ORDER BY avg_price DESC NULLS LAST, brand) AS price_rank
FROM ({BRAND_TOTALS})"""

PROJECTED_FIELDS = f"""WITH {_LISTINGS}
SELECT response_id, position, {", ".join(map(_text, ["id", "title", "category", "brand", "price"]))}
FROM listings"""

FLAT_PRODUCTS = f"WITH {_LISTINGS} FROM products"

CURRENT_PRODUCTS = f"""WITH {_LISTINGS}
SELECT product_id, title, brand, price::decimal(18,2) AS price, response_id,
    min(fetched_at) OVER (PARTITION BY product_id) AS first_seen, fetched_at AS last_seen
FROM products WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY fetched_at DESC, response_id DESC, position DESC
) = 1"""

PRICE_PERIODS = f"""WITH {_LISTINGS},
observations AS (
    SELECT product_id, fetched_at,
        last(price ORDER BY response_id, position)::decimal(18,2) AS price
    FROM products WHERE product_id IS NOT NULL AND products.price IS NOT NULL GROUP BY ALL
),
changes AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY fetched_at)
        AS changed
    FROM observations
),
versions AS (
    SELECT *, (sum(changed::int) OVER (PARTITION BY product_id ORDER BY fetched_at))::int AS version
    FROM changes
)
SELECT product_id, version, price, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY product_id ORDER BY version) AS valid_to,
    count(*) AS observation_count
FROM versions GROUP BY 1, 2, 3"""

_POLLS = f"""polls AS (
    SELECT *, {document("body")} AS answer, {at("answer", "pull_count")} AS pulls
    FROM image_responses
)"""

DOWNLOAD_COUNTS = f"""WITH {_POLLS}
SELECT response_id, image_name, fetched_at,
    coalesce(json_type(answer) = 'OBJECT', false) AS readable,
    if(readable AND pulls IS NULL, 'Not available',
        coalesce({string("pulls")}, {integer("pulls")}::varchar)) AS downloads
FROM polls"""

DOWNLOAD_GROWTH = f"""WITH {_POLLS},
days AS (
    SELECT image_name, fetched_at::date AS fetch_date,
        last({integer("pulls")} ORDER BY fetched_at, response_id) AS pull_count
    FROM polls WHERE {integer("pulls")} IS NOT NULL GROUP BY ALL
)
SELECT *, pull_count - lag(pull_count) OVER by_day AS new_downloads,
    (fetch_date - lag(fetch_date) OVER by_day)::int AS days_since_previous
FROM days WINDOW by_day AS (PARTITION BY image_name ORDER BY fetch_date)"""

CREW_MESSAGES = f"""WITH answers AS (
    SELECT response_id, {document("body")} AS answer,
        NOT coalesce(http_status < 400 AND {integer(at("answer", "number"))} IS NOT NULL
            AND json_type({at("answer", "people")}) = 'ARRAY', false) AS used_fallback,
        if(used_fallback, [
            json_object('name', 'Crew ' || n, 'craft', if(n < 10, 'Station A', 'Station B'))
            FOR n IN range(1, 13)
        ], {at("answer", "people[*]")}) AS people
    FROM crew_responses
)
SELECT response_id, position::int AS position, used_fallback,
    if(used_fallback, 12, {integer(at("answer", "number"))}) AS people_count,
    {string(at("person", "name"))} AS name, {string(at("person", "craft"))} AS craft,
    name || ' is currently in space flying on the ' || craft || '! Hello! :)' AS message
FROM (
    SELECT *, unnest(people) AS person, generate_subscripts(people, 1) AS position FROM answers
)"""

DAILY_OUTCOMES = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, fetched_at::date AS fetch_date,
        count(*) FILTER (NOT fine) AS failed_calls,
        count(*) FILTER (fine AND kind IS DISTINCT FROM 'OBJECT') AS unreadable_calls,
        count(*) FILTER (fine AND kind = 'OBJECT' AND NOT has_key) AS incomplete_calls,
        count(*) FILTER (fine AND has_key) AS good_calls
    FROM (
        SELECT fetched_at, coalesce(http_status < 400, false) AS fine, {document("body")} AS answer,
            json_type(answer) AS kind, json_exists(answer, '$.{key}') AS has_key
        FROM {table}
    ) GROUP BY ALL""" for table, key in PAYLOAD_KEYS.items()
)
