"""DuckDB SQL fragments shared by multiple queries."""

from foregauge.schemas import MEASURES

MEASURE_LIST = ", ".join(MEASURES)
READING_COLUMN_LIST = f"time, {MEASURE_LIST}, latitude, longitude, fetch_time"
FACT_COLUMN_LIST = f"{READING_COLUMN_LIST}, lead_time"
LEAD_TIME = "date_sub('hour', fetch_time, time)"
FACT_TYPE = "CASE WHEN lead_time = 0 THEN 'actual' ELSE 'forecast' END"

# Actuals are not versioned, so the key includes the fetch time only for forecasts.
FACT_KEY = (
    "fact, time, latitude, longitude, CASE WHEN fact = 'forecast' THEN fetch_time END"
)

IS_SUCCESSFUL_RESPONSE = "coalesce(http_status < 400 AND body IS NOT NULL, false)"


def clamp_sql(column: str, lower: int, upper: int) -> str:
    return (
        f"CASE WHEN {column} < {lower} THEN {lower} WHEN {column} > {upper} THEN {upper} "
        f"ELSE {column} END AS {column}"
    )


CLAMPED_COLUMNS = ", ".join(
    [
        clamp_sql("temperature_2m", -40, 60),
        clamp_sql("relative_humidity_2m", 0, 100),
        clamp_sql("precipitation_probability", 0, 100),
    ]
)
NAN_TO_NULL_COLUMNS = ", ".join(
    f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in MEASURES
)

READINGS = f"(SELECT * REPLACE ({NAN_TO_NULL_COLUMNS}) FROM raw_readings)"
VALID_READINGS = f"""(
    SELECT *, {LEAD_TIME} AS lead_time, {FACT_TYPE} AS fact FROM {READINGS}
    WHERE time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
)"""
PREPARED_READINGS = f"(SELECT * REPLACE ({CLAMPED_COLUMNS}) FROM {VALID_READINGS})"
STORED_FACTS = f"""(
    SELECT 'actual' AS fact, {FACT_COLUMN_LIST} FROM fact_actual
    UNION ALL SELECT 'forecast', {FACT_COLUMN_LIST} FROM fact_forecast
)"""
FACTS_AFTER_LOAD = f"""(
    SELECT * FROM (FROM {STORED_FACTS} UNION ALL BY NAME FROM {PREPARED_READINGS})
    QUALIFY row_number() OVER (PARTITION BY {FACT_KEY} ORDER BY reading_id NULLS FIRST) = 1
)"""

PAIRS_OF_ANY_LEAD = """(
    SELECT f.time, f.latitude, f.longitude, f.fetch_time, f.lead_time,
        f.lead_time // 24 AS lead_day, f AS forecast, a AS observed,
        f.temperature_2m AS predicted, a.temperature_2m AS actual,
        abs(f.temperature_2m - a.temperature_2m) AS miss, c.city_id, c.city_name, c.country
    FROM fact_forecast f
    JOIN fact_actual a ON (a.time, a.latitude, a.longitude) = (f.time, f.latitude, f.longitude)
    LEFT JOIN dim_cities c ON c.latitude = f.latitude AND c.longitude = f.longitude
)"""
PAIRS = f"(FROM {PAIRS_OF_ANY_LEAD} WHERE lead_time > 0)"
SCORED_PAIRS = f"(FROM {PAIRS} WHERE miss IS NOT NULL)"
CITY_PAIRS = f"(FROM {PAIRS} WHERE city_id IS NOT NULL)"
SCORED_CITY_PAIRS = f"(FROM {CITY_PAIRS} WHERE miss IS NOT NULL)"


def parse_time_sql(expr: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
        THEN try_strptime({expr}, ['%Y-%m-%dT%H:%M', '%Y-%m-%dT%H:%M:%S']) END"""


def parse_fetch_stamp_sql(expr: str) -> str:
    return rf"""CASE
        WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d_([01]\d|2[0-3])-[0-5]\d')
        THEN try_strptime({expr}, '%Y-%m-%d_%H-%M') END"""


def decoded(responses_sql: str) -> str:
    """Build the CTEs that decode rows of ``source``, ``fetch_time`` and ``body``.

    They define ``verdicts`` (the validation result per response), plus ``sound_locations`` and
    ``sound_readings`` (the contents of the valid responses).
    """
    numeric_types = "'BIGINT', 'UBIGINT', 'DOUBLE'"
    has_valid_types = " AND ".join(
        f"json_type(item, '$.hourly.{name}') = 'ARRAY' AND "
        f"list_has_all([{numeric_types}, 'NULL'], json_type(item, '$.hourly.{name}[*]'))"
        for name in MEASURES
    )
    has_length_mismatch = " OR ".join(
        f"json_array_length(item, '$.hourly.{name}') <> len(times)" for name in MEASURES
    )
    unnested_measures = ", ".join(
        f"unnest((item ->> '$.hourly.{name}[*]')::DOUBLE[]) AS {name}"
        for name in MEASURES
    )
    return f"""
    listed AS MATERIALIZED (
        SELECT source, fetch_time, CASE WHEN json_valid(body) THEN CASE json_type(body)
            WHEN 'OBJECT' THEN [body::JSON] WHEN 'ARRAY' THEN body -> '$[*]' END END AS items
        FROM {responses_sql}
    ), items AS (
        SELECT source, fetch_time, unnest(items) AS item,
            generate_subscripts(items, 1) - 1 AS location_pos
        FROM listed
    ), timed AS MATERIALIZED (
        SELECT *, [{parse_time_sql("text")} FOR text IN (item ->> '$.hourly.time[*]')] AS times
        FROM items
    ), faults AS (
        SELECT source, count(*) AS location_count, sum(len(times))::BIGINT AS reading_count,
            min(CASE WHEN json_type(item) IS DISTINCT FROM 'OBJECT' THEN 1
                WHEN (json_type(item, '$.latitude') IN ({numeric_types})
                    AND json_type(item, '$.longitude') IN ({numeric_types})
                    AND json_type(item, '$.hourly.time') = 'ARRAY'
                    AND {has_valid_types}) IS NOT TRUE THEN 2
                WHEN {has_length_mismatch} THEN 3
                WHEN list_count(times) < len(times) THEN 4 ELSE 5 END) AS fault
        FROM timed GROUP BY source
    ), verdicts AS MATERIALIZED (
        SELECT source, fetch_time, location_count, reading_count,
            ['bad_json', 'missing_field', 'ragged', 'bad_time', NULL][coalesce(fault, 1)] AS reason
        FROM listed LEFT JOIN faults USING (source)
    ), sound_items AS MATERIALIZED (
        FROM timed WHERE source IN (SELECT source FROM verdicts WHERE reason IS NULL)
    ), sound_locations AS (
        SELECT *, (item ->> 'latitude')::DOUBLE AS latitude,
            (item ->> 'longitude')::DOUBLE AS longitude
        FROM sound_items
    ), sound_hours AS (
        SELECT source, location_pos, generate_subscripts(times, 1) AS hour_pos,
            unnest(times) AS time, {unnested_measures}, latitude, longitude, fetch_time
        FROM sound_locations
    ), sound_readings AS (
        SELECT * REPLACE ({CLAMPED_COLUMNS}), {LEAD_TIME} AS lead_time, {FACT_TYPE} AS fact FROM sound_hours
    )"""


FETCH_STAMP_FROM_PATH = r"""CASE WHEN file_path LIKE '%.gz'
    THEN replace(replace(regexp_extract(file_path, '(.{10}/weather_.{5})\.json\.gz$', 1)
        .regexp_extract('^\d+/\d+/.*'), '/weather', ''), '/', '-')
    ELSE regexp_extract(file_path, 'raw_weahter_(.{16})\.json$', 1) END"""

DECODED_SNAPSHOTS = decoded(f"""(
    SELECT snapshot_id AS source, date_trunc('hour', fetched_at) AS fetch_time, body
    FROM raw_snapshots WHERE {IS_SUCCESSFUL_RESPONSE}
)""")
DECODED_FILES = decoded(f"""(
    SELECT file_path AS source, {parse_fetch_stamp_sql("stamp")} AS fetch_time, body
    FROM (SELECT *, {FETCH_STAMP_FROM_PATH} AS stamp FROM archive_files) WHERE fetch_time IS NOT NULL
)""")
