"""DuckDB SQL equivalents of the plans in :mod:`foregauge.plans.loads`."""

from foregauge.plans.collection_sql import ONBOARD_CITIES, RECORDED_RESPONSES
from foregauge.plans.inputs_sql import (
    IS_SUCCESSFUL_RESPONSE,
    DECODED_FILES,
    DECODED_SNAPSHOTS,
    FACT_COLUMN_LIST,
    FACT_KEY,
    FACTS_AFTER_LOAD,
    LEAD_TIME,
    MEASURE_LIST,
    PREPARED_READINGS,
    READING_COLUMN_LIST,
    STORED_FACTS,
    decoded,
)
from foregauge.plans.readings_sql import REJECT_OUT_OF_RANGE
from foregauge.schemas import MEASURES, SCALAR_MEASURES

RUN_ETL = f"""
WITH {DECODED_SNAPSHOTS}
SELECT fact, {FACT_COLUMN_LIST} FROM (FROM {STORED_FACTS} UNION ALL BY NAME FROM sound_readings)
QUALIFY row_number() OVER (
    PARTITION BY {FACT_KEY} ORDER BY source NULLS FIRST, location_pos, hour_pos) = 1
"""

LOAD_NEW_SNAPSHOTS = f"""
WITH {DECODED_SNAPSHOTS}, winners AS (
    FROM (FROM {STORED_FACTS} UNION ALL BY NAME FROM sound_readings)
    QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY source NULLS FIRST) = 1
)
SELECT snapshot_id, date_trunc('hour', any_value(fetched_at)) AS fetch_time,
    snapshot_id IN (SELECT source FROM verdicts WHERE reason IS NULL) AS loaded,
    count(time) AS reading_count,
    count(*) FILTER (temperature_2m NOT BETWEEN -40 AND 60) AS temperature_clamped,
    count(*) FILTER (relative_humidity_2m NOT BETWEEN 0 AND 100) AS humidity_clamped,
    count(*) FILTER (precipitation_probability NOT BETWEEN 0 AND 100) AS probability_clamped,
    coalesce(any_value(actuals), 0) AS actuals_added,
    coalesce(any_value(forecasts), 0) AS forecasts_added,
    count(time) - coalesce(any_value(actuals + forecasts), 0) AS ignored_count
FROM raw_snapshots LEFT JOIN sound_hours ON source = snapshot_id
LEFT JOIN (
    SELECT source AS snapshot_id, count(*) FILTER (fact = 'actual') AS actuals,
        count(*) FILTER (fact = 'forecast') AS forecasts
    FROM winners GROUP BY source
) USING (snapshot_id)
GROUP BY snapshot_id
"""

STAGED_READINGS_WITHOUT_IDS = f"""
WITH {DECODED_SNAPSHOTS}
SELECT source AS snapshot_id, location_pos::INT AS location_pos, (hour_pos - 1)::INT AS hour_pos,
    {READING_COLUMN_LIST}
FROM sound_hours
"""

_HOURLY_ENTRIES = f"""(
    SELECT snapshot_id AS source, date_trunc('hour', fetched_at) AS fetch_time, body
    FROM raw_snapshots WHERE {IS_SUCCESSFUL_RESPONSE}
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY collector_id, fetch_time)
)"""
FACTS_OF_LAST_RESPONSE_PER_HOUR = f"""
WITH {decoded(_HOURLY_ENTRIES)}
SELECT fact, {FACT_COLUMN_LIST} FROM sound_readings JOIN raw_snapshots ON source = snapshot_id
QUALIFY row_number() OVER (
    PARTITION BY {FACT_KEY} ORDER BY fetch_time, collector_id, location_pos, hour_pos) = 1
"""

LOAD_FACTS = f"SELECT fact, {FACT_COLUMN_LIST} FROM {FACTS_AFTER_LOAD}"

UPSERT_FACTS = f"""
SELECT fact, {FACT_COLUMN_LIST},
    CASE WHEN reading_id IS NULL THEN 'kept'
        WHEN bool_or(reading_id IS NULL) OVER same_key THEN 'updated' ELSE 'inserted' END AS action
FROM (FROM {STORED_FACTS} UNION ALL BY NAME FROM {PREPARED_READINGS})
WINDOW same_key AS (PARTITION BY {FACT_KEY})
QUALIFY row_number() OVER (same_key ORDER BY reading_id DESC NULLS LAST) = 1
"""

BACKFILL_FROM_ARCHIVE = f"""
WITH {DECODED_FILES}
SELECT fact, {FACT_COLUMN_LIST} FROM sound_readings
QUALIFY row_number() OVER (
    PARTITION BY {FACT_KEY} ORDER BY fetch_time, source, location_pos, hour_pos) = 1
"""

SEED_CITIES = """
WITH unseen AS (
    SELECT * FROM city_config ANTI JOIN dim_cities USING (latitude, longitude)
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY latitude, longitude)
)
SELECT city_id, city_name, country, longitude, latitude, false AS is_new FROM dim_cities
UNION ALL
SELECT (SELECT coalesce(max(city_id), 0) FROM dim_cities) + row_number() OVER (ORDER BY entry_id),
    city_name, country, longitude, latitude, true
FROM unseen
"""

RESUME_INTERRUPTED_LOAD = f"""
SELECT fact, time::DATE AS target_date, count(*) FILTER (reading_id IS NULL) AS rows_before,
    count(*) FILTER (reading_id IS NULL OR fact = 'actual') AS rows_at_stop, count(*) AS rows_after
FROM {FACTS_AFTER_LOAD} GROUP BY ALL
"""


def _split_by_nearest_lead(deduplicated_sql: str, extra_columns: str = "") -> str:
    return f"""
SELECT fact, city_id, time AS target_time, fetch_time, lead_time_hours, {MEASURE_LIST},
    {extra_columns}
FROM (
    SELECT *, CASE WHEN lead_time_hours >= 0 AND row_number() OVER (
            PARTITION BY city_id, fetch_time ORDER BY lead_time_hours < 0, lead_time_hours, time
        ) = 1 THEN 'actual' ELSE 'forecast' END AS fact
    FROM (SELECT *, {LEAD_TIME} AS lead_time_hours FROM ({deduplicated_sql}))
)
QUALIFY fact = 'forecast' OR row_number() OVER (
    PARTITION BY fact, city_id, time ORDER BY lead_time_hours, fetch_time) = 1
"""


def _interpolate_sql(name: str) -> str:
    def build_lag_and_lead(expr: str) -> list[str]:
        return [f"{func}({expr} IGNORE NULLS) OVER series" for func in ("lag", "lead")]

    prev_value, next_value = build_lag_and_lead(name)
    prev_time, next_time = build_lag_and_lead(
        f"CASE WHEN {name} IS NOT NULL THEN epoch(time) END"
    )
    weight = f"(epoch(time) - {prev_time}) / ({next_time} - {prev_time})"
    return f"coalesce({name}, {prev_value} + ({next_value} - {prev_value}) * {weight}) AS {name}"


RUN_CITY_KEYED_ETL = _split_by_nearest_lead(f"""
    FROM ({REJECT_OUT_OF_RANGE}) JOIN dim_cities USING (latitude, longitude)
    WHERE accepted AND time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY city_id, time, fetch_time ORDER BY reading_id) = 1
""")

_NULL_COUNT = " + ".join(f"({name} IS NULL)::INT" for name in MEASURES)

COLLECT_CITY_KEYED_FACTS = _split_by_nearest_lead(
    f"""
    WITH all_cities AS MATERIALIZED (
        SELECT city_id, latitude, longitude FROM ({ONBOARD_CITIES})
        UNION SELECT city_id, latitude, longitude FROM dim_cities
    ), {decoded(RECORDED_RESPONSES)}, firsts AS (
        SELECT *, {_NULL_COUNT} AS gaps FROM sound_hours JOIN all_cities USING (latitude, longitude)
        WHERE (temperature_2m BETWEEN -40 AND 60 AND relative_humidity_2m BETWEEN 0 AND 100
            AND precipitation_probability BETWEEN 0 AND 100 AND precipitation >= 0) IS NOT FALSE
        QUALIFY row_number() OVER (
            PARTITION BY city_id, time, fetch_time ORDER BY source, location_pos, hour_pos) = 1
    )
    SELECT * REPLACE ({", ".join(map(_interpolate_sql, SCALAR_MEASURES))}) FROM firsts
    WINDOW series AS (PARTITION BY city_id, fetch_time ORDER BY time)
    """,
    f"gaps - ({_NULL_COUNT}) AS filled_count, {_NULL_COUNT} AS missing_count",
)
