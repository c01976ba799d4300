"""DuckDB SQL equivalents of the plans in :mod:`foregauge.plans.decoding`."""

from foregauge.plans.inputs_sql import (
    IS_SUCCESSFUL_RESPONSE,
    CLAMPED_COLUMNS,
    DECODED_FILES,
    DECODED_SNAPSHOTS,
    FACT_COLUMN_LIST,
    FACT_TYPE,
    LEAD_TIME,
    READING_COLUMN_LIST,
    parse_fetch_stamp_sql,
    parse_time_sql,
)
from foregauge.schemas import HOURLY_ARRAY_FIELDS, MEASURES

_ARRAY_LENGTHS_MATCH = " AND ".join(
    f"len(hourly.{name}) = len(hourly.time)" for name in MEASURES
)
_UNNESTED_COLUMNS = ", ".join(
    f"unnest(hourly.{name}) AS {name}" for name in HOURLY_ARRAY_FIELDS
)
_HOUR_POSITION = "(generate_subscripts(hourly.time, 1) - 1)::INT AS hour_pos"

VALIDATE_SNAPSHOTS = f"""
WITH {DECODED_SNAPSHOTS}
SELECT snapshot_id, CASE WHEN {IS_SUCCESSFUL_RESPONSE} THEN v.reason ELSE 'fetch_failed' END AS reason,
    CASE WHEN v.reason IS NULL THEN location_count END AS location_count,
    CASE WHEN v.reason IS NULL THEN reading_count END AS reading_count
FROM raw_snapshots LEFT JOIN verdicts v ON source = snapshot_id
"""

READ_SNAPSHOTS = f"""
WITH {DECODED_SNAPSHOTS}
SELECT source AS snapshot_id, location_pos::INT AS location_pos, (hour_pos - 1)::INT AS hour_pos,
    {READING_COLUMN_LIST}
FROM sound_hours
"""

READ_ARCHIVE_FILES = f"""
WITH {DECODED_FILES}
SELECT source AS file_path, location_pos::INT AS location_pos, fetch_time, latitude, longitude,
    len(times) AS hour_count, list_min(times) AS first_time, list_max(times) AS last_time
FROM sound_locations
"""

FLATTEN_HOURLY = f"""
SELECT series_id, {_HOUR_POSITION}, {_UNNESTED_COLUMNS}, latitude, longitude, fetch_stamp
FROM location_series WHERE {_ARRAY_LENGTHS_MATCH}
"""

PARSE_LEAD_TIMES = f"""
WITH listed AS (
    SELECT series_id, {_HOUR_POSITION}, unnest(hourly.time) AS text, fetch_stamp FROM location_series
), parsed AS (
    SELECT series_id, hour_pos, {parse_time_sql("text")} AS time,
        {parse_fetch_stamp_sql("fetch_stamp")} AS fetch_time
    FROM listed
)
SELECT *, date_sub('second', fetch_time, time) / 3600 AS hours_ahead, {LEAD_TIME} AS lead_time
FROM parsed
"""

TRANSFORM_SNAPSHOTS = f"""
WITH parsed AS (
    SELECT * REPLACE ({parse_time_sql("time")} AS time), {parse_fetch_stamp_sql("fetch_stamp")} AS fetch_time
    FROM ({FLATTEN_HOURLY})
), sound AS (
    SELECT * REPLACE ({CLAMPED_COLUMNS}), {LEAD_TIME} AS lead_time FROM parsed
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND fetch_time IS NOT NULL
    QUALIFY bool_and(time IS NOT NULL) OVER (PARTITION BY series_id)
)
SELECT {FACT_TYPE} AS fact, {FACT_COLUMN_LIST} FROM sound
QUALIFY row_number() OVER (
    PARTITION BY time, latitude, longitude, fetch_time ORDER BY series_id, hour_pos) = 1
"""
