"""DuckDB SQL equivalents of the plans in :mod:`foregauge.plans.collection`."""

from foregauge.plans.inputs_sql import IS_SUCCESSFUL_RESPONSE, decoded
from foregauge.schemas import MEASURES

_HAS_VALID_COORDINATES = "abs(request_latitude) <= 90 AND abs(request_longitude) <= 180"
_DIGEST = "strlen(body) AS body_bytes, sha256(body) AS body_sha256"

READ_CITY_CONFIG = f"""
SELECT entry_id, collector_id, city_name, country, request_latitude, request_longitude,
    latitude, longitude,
    CASE WHEN ({_HAS_VALID_COORDINATES} AND abs(latitude) <= 90 AND abs(longitude) <= 180) IS NOT TRUE
            THEN 'bad_coordinates'
        WHEN entry_id > min(entry_id) OVER (PARTITION BY latitude, longitude) THEN 'repeated'
        WHEN replace(coalesce(city_name, ''), ' ', '') = '' THEN 'no_name' END AS problem
FROM city_config
"""

BUILD_FETCH_REQUESTS = f"""
SELECT collector_id, list(request_latitude ORDER BY entry_id) AS latitudes,
    list(request_longitude ORDER BY entry_id) AS longitudes, count(*) AS location_count,
    {MEASURES} AS hourly, 16 AS forecast_days
FROM city_config WHERE {_HAS_VALID_COORDINATES} GROUP BY collector_id
"""

ARCHIVE_SNAPSHOTS = f"""
SELECT collector_id, date_trunc('hour', fetched_at) AS fetch_time,
    strftime(fetch_time, 'raw_weahter_%Y-%m-%d_%H-%M.json') AS file_name, {_DIGEST}
FROM raw_snapshots WHERE {IS_SUCCESSFUL_RESPONSE}
QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY collector_id, fetch_time)
"""

PARTITIONED_ARCHIVE = f"""
SELECT snapshot_id, collector_id, date_trunc('hour', fetched_at) AS fetch_time,
    year(fetched_at)::INT AS year, month(fetched_at)::INT AS month, day(fetched_at)::INT AS day,
    {_DIGEST}
FROM raw_snapshots WHERE {IS_SUCCESSFUL_RESPONSE}
"""

_SUCCESSFUL_RESPONSES = f"""(
    SELECT answer_id AS source, asked_at AS fetch_time, body FROM service_answers WHERE {IS_SUCCESSFUL_RESPONSE}
)"""

ONBOARD_CITIES = f"""
WITH {decoded(_SUCCESSFUL_RESPONSES)}, places AS (
    SELECT request_latitude, request_longitude, latitude, longitude
    FROM sound_locations JOIN service_answers ON source = answer_id
    WHERE location_pos = 0 AND {_HAS_VALID_COORDINATES}
    QUALIFY row_number() OVER (
        PARTITION BY request_latitude, request_longitude ORDER BY asked_at, answer_id) = 1
), placed AS MATERIALIZED (
    FROM (SELECT * EXCLUDE (latitude, longitude) FROM city_config)
    LEFT JOIN places USING (request_latitude, request_longitude)
), unseen AS (
    FROM placed ANTI JOIN dim_cities USING (latitude, longitude) WHERE latitude IS NOT NULL
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY latitude, longitude)
), cities AS (
    FROM dim_cities UNION ALL BY NAME
    SELECT city_name, country, latitude, longitude, entry_id AS added_by,
        (SELECT coalesce(max(city_id), 0) FROM dim_cities)
            + row_number() OVER (ORDER BY entry_id) AS city_id
    FROM unseen
)
SELECT entry_id,
    CASE WHEN ({_HAS_VALID_COORDINATES}) IS NOT TRUE THEN 'bad_coordinates'
        WHEN city_id IS NULL THEN 'unanswered' WHEN added_by IS NULL THEN 'known'
        WHEN added_by = entry_id THEN 'added' ELSE 'repeated' END AS status,
    city_id, cities.city_name, cities.country, latitude, longitude
FROM placed LEFT JOIN cities USING (latitude, longitude)
"""

# Replayed response bodies for the successful requests, numbered in request order.
RECORDED_RESPONSES = f"""(
    WITH asked AS (
        SELECT * FROM (
            SELECT *, (row_number() OVER (PARTITION BY collector_id ORDER BY entry_id) - 1) // 100
                AS request_no
            FROM city_config WHERE {_HAS_VALID_COORDINATES}
        ), (SELECT DISTINCT date_trunc('hour', asked_at) AS fetch_time FROM service_answers),
            (SELECT unnest([1, 2, 3]) AS turn)
    ), answered AS (
        SELECT asked.*, http_status, body, {IS_SUCCESSFUL_RESPONSE} AS good
        FROM asked LEFT JOIN service_answers given
            ON given.request_latitude = asked.request_latitude
            AND given.request_longitude = asked.request_longitude
            AND date_trunc('hour', asked_at) = fetch_time AND attempt <= turn
        QUALIFY row_number() OVER (
            PARTITION BY entry_id, fetch_time, turn ORDER BY attempt DESC, answer_id) = 1
    ), replies AS (
        SELECT fetch_time, collector_id, request_no, turn, bool_and(good) AS succeeded,
            first(http_status ORDER BY good, entry_id) AS status,
            CASE WHEN count(*) = 1 THEN any_value(body)
                ELSE '[' || string_agg(body, ',' ORDER BY entry_id) || ']' END AS body
        FROM answered GROUP BY ALL
    )
    SELECT row_number() OVER (ORDER BY fetch_time, collector_id, request_no) AS source,
        fetch_time, body
    FROM (
        FROM replies WHERE turn = 3 OR status NOT IN (408, 429, 500, 502, 503, 504)
        QUALIFY turn = min(turn) OVER (PARTITION BY fetch_time, collector_id, request_no)
    ) WHERE succeeded
)"""
