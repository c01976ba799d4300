"""DuckDB SQL equivalents of the final output tables of :mod:`foregauge.plans.streams`."""

from foregauge.plans.inputs_sql import (
    IS_SUCCESSFUL_RESPONSE,
    CITY_PAIRS,
    DECODED_SNAPSHOTS,
    FACT_COLUMN_LIST,
    FACT_KEY,
    PREPARED_READINGS,
    STORED_FACTS,
    VALID_READINGS,
)

STREAM_INGEST = f"""
WITH {DECODED_SNAPSHOTS}
SELECT fact, {FACT_COLUMN_LIST} FROM sound_readings
QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY source, location_pos, hour_pos) = 1
"""

STREAM_DEDUP = f"""
SELECT fact, reading_id, {FACT_COLUMN_LIST} FROM (FROM {STORED_FACTS} UNION ALL BY NAME FROM {VALID_READINGS})
QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY reading_id NULLS FIRST) = 1
    AND reading_id IS NOT NULL
"""

STREAM_ERROR_CURVES = f"""
SELECT city_id, lead_time AS how_many_hours_before, avg(miss) AS error, count(*) AS samples_count
FROM {CITY_PAIRS} GROUP BY ALL
"""

STREAM_LATEST_FORECAST = f"""
SELECT {FACT_COLUMN_LIST} FROM {PREPARED_READINGS} WHERE lead_time > 0
QUALIFY row_number() OVER (
    PARTITION BY time, latitude, longitude ORDER BY fetch_time DESC, reading_id) = 1
"""

STREAM_FETCH_HEALTH = f"""
SELECT date_trunc('hour', fetched_at) AS fetch_time, count(*) AS request_count,
    count(*) FILTER (NOT {IS_SUCCESSFUL_RESPONSE}) AS failed_count,
    count(DISTINCT collector_id) AS collector_count, request_count - collector_count AS rerun_count,
    collector_count - count(DISTINCT collector_id) FILTER ({IS_SUCCESSFUL_RESPONSE}) AS unserved_count
FROM raw_snapshots GROUP BY fetch_time
"""
