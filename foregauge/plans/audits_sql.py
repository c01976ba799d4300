"""DuckDB reference queries for :mod:`foregauge.plans.audits`.

The two spatial queries compute all pairwise distances, so they only suit small tables.
"""

from foregauge.plans.inputs_sql import (
    DECODED_FILES,
    DECODED_SNAPSHOTS,
    READINGS,
    STORED_FACTS,
    VALID_READINGS,
)
from foregauge.schemas import FACT_ACTUAL, FACT_FORECAST, MEASURES, RAW_READINGS

_SAME_MEASURES = " AND ".join(
    f"r.{name} IS NOT DISTINCT FROM s.{name}" for name in MEASURES
)
_HAVERSINE_DISTANCE_M = """round(2 * 6371000 * asin(sqrt(least(1,
    pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))))::BIGINT"""

PROFILE_COLUMNS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{column.name}' AS column_name,
        '{column.dataType.simpleString()}' AS data_type, count(*) AS row_count,
        count(*) FILTER ({column.name}::VARCHAR NOT LIKE '%nan') AS non_null_count,
        row_count - non_null_count AS null_count
    FROM {table.name}"""
    for table in (RAW_READINGS, FACT_ACTUAL, FACT_FORECAST)
    for column in table.schema
)

RANGE_AUDIT = " UNION ALL ".join(
    f"""SELECT fetch_time, '{name}' AS measure, count(*) AS row_count,
        count(*) - count({name}) AS missing_count,
        count(*) FILTER ({name} < {min_value}) AS below_count,
        count(*) FILTER ({name} > {max_value}) AS above_count
    FROM {READINGS} GROUP BY fetch_time"""
    for name, min_value, max_value in [
        ("temperature_2m", -40, 60),
        ("relative_humidity_2m", 0, 100),
        ("precipitation", 0, "NULL"),
        ("precipitation_probability", 0, 100),
    ]
)

EXACT_FEED_CARDINALITY = f"""
SELECT fetch_time::DATE AS fetch_date, count(*) AS row_count,
    count(DISTINCT (latitude, longitude)) AS places,
    count(DISTINCT (time, latitude, longitude)) AS targets,
    count(DISTINCT (time, latitude, longitude, fetch_time)) AS versions
FROM {VALID_READINGS} GROUP BY ALL
"""

MISSED_RUNS = """
SELECT latitude, longitude, time AS last_seen,
    lead(time) OVER (PARTITION BY latitude, longitude ORDER BY time) AS next_seen,
    date_sub('hour', last_seen, next_seen) - 1 AS missed_hours
FROM fact_actual QUALIFY missed_hours > 0
"""

VERIFICATION_COVERAGE = """
SELECT latitude, longitude, city_id, count(*) AS forecast_count,
    count(a.lead_time) AS verified_count,
    count(*) FILTER (a.lead_time IS NULL AND time < newest) AS missed_count,
    forecast_count - verified_count - missed_count AS pending_count,
    verified_count / forecast_count AS verified_share
FROM fact_forecast f
LEFT JOIN fact_actual a USING (time, latitude, longitude)
LEFT JOIN (SELECT latitude, longitude, max(time) AS newest FROM fact_actual GROUP BY ALL)
    USING (latitude, longitude)
LEFT JOIN dim_cities USING (latitude, longitude)
WHERE f.lead_time > 0 GROUP BY latitude, longitude, city_id
"""

ACTUAL_SPIKES = """
SELECT latitude, longitude, a.time, b.temperature_2m AS value_before, a.temperature_2m AS value,
    c.temperature_2m AS value_after
FROM fact_actual a
JOIN fact_actual b USING (latitude, longitude) JOIN fact_actual c USING (latitude, longitude)
WHERE b.time = a.time - INTERVAL 1 HOUR AND c.time = a.time + INTERVAL 1 HOUR
    AND abs(value - value_before) > 10 AND abs(value - value_after) > 10
    AND (value > value_before) = (value > value_after)
"""

RESPONSE_COMPLETENESS = f"""
WITH {DECODED_SNAPSHOTS}, answered AS (
    SELECT source AS snapshot_id, fetch_time, list(DISTINCT [latitude, longitude]) AS places
    FROM sound_locations GROUP BY ALL
), lists AS (
    SELECT collector_id, list(DISTINCT [latitude, longitude]) AS wanted FROM city_config
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
)
SELECT snapshot_id, collector_id, fetch_time, len(places) AS place_count,
    len([one FOR one IN coalesce(wanted, []) IF NOT list_contains(places, one)]) AS missing_count,
    len([one FOR one IN places IF list_contains(wanted, one) IS NOT TRUE]) AS unlisted_count
FROM answered JOIN raw_snapshots USING (snapshot_id) LEFT JOIN lists USING (collector_id)
"""

RECONCILE_ARCHIVE = f"""
WITH {DECODED_FILES}, firsts AS (
    FROM sound_readings QUALIFY row_number() OVER (
        PARTITION BY source, time, latitude, longitude ORDER BY location_pos, hour_pos) = 1
), compared AS (
    SELECT source, CASE WHEN s.fact IS NULL THEN 'absent' WHEN {_SAME_MEASURES} THEN 'same'
        ELSE 'different' END AS outcome
    FROM firsts r LEFT JOIN {STORED_FACTS} s
        ON s.fact = r.fact AND s.time = r.time AND s.latitude = r.latitude
        AND s.longitude = r.longitude AND (r.fact = 'actual' OR s.fetch_time = r.fetch_time)
)
SELECT source AS file_path, fetch_time, count(outcome) AS reading_count,
    count(*) FILTER (outcome = 'same') AS same_count,
    count(*) FILTER (outcome = 'different') AS different_count,
    count(*) FILTER (outcome = 'absent') AS absent_count
FROM verdicts LEFT JOIN compared USING (source) WHERE reason IS NULL GROUP BY ALL
"""

MATCH_UNKNOWN_PLACES = f"""
WITH places AS (
    SELECT latitude, longitude, count(*) FILTER (fact = 'actual') AS actual_count,
        count(*) FILTER (fact = 'forecast') AS forecast_count
    FROM {STORED_FACTS} ANTI JOIN dim_cities USING (latitude, longitude) GROUP BY ALL
)
SELECT a.*, city_id, city_name,
    CASE WHEN city_id IS NOT NULL THEN {_HAVERSINE_DISTANCE_M} END AS distance_m
FROM places a LEFT JOIN dim_cities b ON {_HAVERSINE_DISTANCE_M} <= 25000
QUALIFY row_number() OVER (PARTITION BY a.latitude, a.longitude ORDER BY distance_m, city_id) = 1
"""

GROUP_DRIFTED_PLACES = f"""
WITH RECURSIVE places AS MATERIALIZED (
    SELECT latitude, longitude, min(city_id) AS city_id,
        row_number() OVER (ORDER BY latitude, longitude) AS id
    FROM (FROM {STORED_FACTS} UNION ALL BY NAME FROM dim_cities) GROUP BY latitude, longitude
), links AS MATERIALIZED (
    SELECT a.id, b.id AS neighbour FROM places a JOIN places b ON {_HAVERSINE_DISTANCE_M} <= 3000
), reachable AS (
    SELECT id, id AS member FROM places
    UNION SELECT r.id, neighbour FROM reachable r JOIN links ON links.id = member
)
SELECT p.latitude, p.longitude, arg_min(m.latitude, m.id) AS group_latitude,
    arg_min(m.longitude, m.id) AS group_longitude, count(*) AS group_size, min(m.city_id) AS city_id
FROM places p JOIN reachable USING (id) JOIN places m ON m.id = member GROUP BY ALL
"""
