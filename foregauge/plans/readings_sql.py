"""DuckDB SQL equivalents of the plans in :mod:`foregauge.plans.readings`."""

from foregauge.plans.inputs_sql import (
    CLAMPED_COLUMNS,
    FACT_COLUMN_LIST,
    FACTS_AFTER_LOAD,
    READING_COLUMN_LIST,
    READINGS,
    STORED_FACTS,
    VALID_READINGS,
)
from foregauge.schemas import MEASURES, SCALAR_MEASURES

_MISSING_NAMES = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in MEASURES
)
_NEIGHBOURS = ", ".join(
    f"{agg_func}(CASE WHEN {name} IS NOT NULL THEN {{'at': epoch(time), 'value': {name}}} END) "
    f"OVER {window} AS {name}_{window}"
    for name in SCALAR_MEASURES
    for agg_func, window in [("max", "earlier"), ("min", "later")]
)
_INTERPOLATED_COLUMNS = ", ".join(
    f"coalesce({name}, {name}_earlier.value + ({name}_later.value - {name}_earlier.value) * "
    f"((epoch(time) - {name}_earlier.at) / ({name}_later.at - {name}_earlier.at))) AS {name}"
    for name in SCALAR_MEASURES
)
_NON_NULL_COUNT = f"list_count([{', '.join(SCALAR_MEASURES)}])"

CLIP_RANGES = f"""
SELECT * REPLACE ({CLAMPED_COLUMNS}), coalesce(list_sum([
    (r.temperature_2m NOT BETWEEN -40 AND 60)::INT,
    (r.relative_humidity_2m NOT BETWEEN 0 AND 100)::INT,
    (r.precipitation_probability NOT BETWEEN 0 AND 100)::INT]), 0)::INT AS clipped_count
FROM {READINGS} r
"""

REJECT_OUT_OF_RANGE = f"""
WITH judged AS (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN temperature_2m NOT BETWEEN -40 AND 60 THEN 'temperature_2m' END,
        CASE WHEN relative_humidity_2m NOT BETWEEN 0 AND 100 THEN 'relative_humidity_2m' END,
        CASE WHEN precipitation < 0 THEN 'precipitation' END,
        CASE WHEN precipitation_probability NOT BETWEEN 0 AND 100
            THEN 'precipitation_probability' END), '') AS broken_rules
    FROM {READINGS}
)
SELECT reading_id, {READING_COLUMN_LIST}, broken_rules IS NULL AS accepted, broken_rules FROM judged
"""

HANDLE_MISSING = f"""
SELECT *, list_count([{_MISSING_NAMES}])::INT AS missing_count,
    nullif(concat_ws(',', {_MISSING_NAMES}), '') AS missing_measures, missing_count = 0 AS complete
FROM {READINGS}
"""

DEDUP_KEEP_FIRST = f"""
SELECT reading_id, {READING_COLUMN_LIST}, count(*) OVER version AS copies FROM {VALID_READINGS}
WINDOW version AS (PARTITION BY time, latitude, longitude, fetch_time)
QUALIFY row_number() OVER (version ORDER BY reading_id) = 1
"""

DEDUP_KEEP_LAST = f"""
SELECT reading_id, {READING_COLUMN_LIST}, count(*) OVER target AS copies FROM {VALID_READINGS}
WHERE lead_time = 0 WINDOW target AS (PARTITION BY time, latitude, longitude)
QUALIFY row_number() OVER (target ORDER BY reading_id DESC) = 1
"""

INTERPOLATE_MISSING = f"""
WITH flanked AS (
    SELECT *, {_NON_NULL_COUNT} AS known_count, {_NEIGHBOURS} FROM ({DEDUP_KEEP_FIRST})
    WINDOW earlier AS (PARTITION BY latitude, longitude, fetch_time ORDER BY time),
        later AS (PARTITION BY latitude, longitude, fetch_time ORDER BY time DESC)
)
SELECT {READING_COLUMN_LIST}, ({_NON_NULL_COUNT} - known_count)::INT AS filled_count
FROM (SELECT * REPLACE ({_INTERPOLATED_COLUMNS}) FROM flanked)
"""

NEAREST_LEAD_ACTUAL = f"""
WITH offers AS (
    SELECT * FROM {VALID_READINGS} WHERE lead_time >= 0
    QUALIFY row_number() OVER (
        PARTITION BY latitude, longitude, fetch_time ORDER BY lead_time, time, reading_id) = 1
)
SELECT {FACT_COLUMN_LIST}, lead_time > 0 AS substituted FROM offers
QUALIFY row_number() OVER (
    PARTITION BY time, latitude, longitude ORDER BY lead_time, fetch_time) = 1
"""

ENRICH_READINGS = f"""
SELECT reading_id, {READING_COLUMN_LIST}, city_id, city_name, country
FROM {READINGS} LEFT JOIN dim_cities USING (latitude, longitude)
"""

UNION_READINGS = f"""
SELECT 'raw_readings' AS source, reading_id, {READING_COLUMN_LIST}, NULL AS lead_time FROM {READINGS}
UNION ALL SELECT 'fact_' || fact, NULL, {FACT_COLUMN_LIST} FROM {STORED_FACTS}
"""

NEW_KEYS = f"""
SELECT fact, time, latitude, longitude, fetch_time, reading_id AS first_reading_id
FROM {FACTS_AFTER_LOAD} WHERE reading_id IS NOT NULL
"""
