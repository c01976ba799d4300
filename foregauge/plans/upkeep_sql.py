"""DuckDB SQL equivalents of the plans in :mod:`foregauge.plans.upkeep`."""

from foregauge.plans.accuracy_sql import ERROR_CURVES_ALL_CITIES
from foregauge.plans.inputs_sql import (
    FACTS_AFTER_LOAD,
    MEASURE_LIST,
    STORED_FACTS,
    VALID_READINGS,
)
from foregauge.plans.loads_sql import RUN_ETL, SEED_CITIES, UPSERT_FACTS

_PARTITION_DATE = (
    "(CASE WHEN fact = 'actual' THEN time ELSE fetch_time END)::DATE AS layout_date"
)

MATERIALIZE_ERROR_CURVES = ERROR_CURVES_ALL_CITIES

REFRESH_CURVES_AFTER_LOAD = f"""
WITH facts AS MATERIALIZED {FACTS_AFTER_LOAD}
SELECT city_id, f.lead_time, avg(abs(f.temperature_2m - a.temperature_2m)) AS error,
    count(*) AS samples_count, count(coalesce(f.reading_id, a.reading_id)) AS new_samples
FROM facts f JOIN facts a USING (time, latitude, longitude)
JOIN dim_cities USING (latitude, longitude)
WHERE f.lead_time > 0 AND a.fact = 'actual' GROUP BY ALL
"""


def _absolute_errors_sql(facts_sql: str, cities_sql: str = "dim_cities") -> str:
    return f"""(
    WITH facts AS MATERIALIZED ({facts_sql})
    SELECT city_id, city_name, f.lead_time, abs(f.temperature_2m - a.temperature_2m) AS miss
    FROM facts f JOIN facts a USING (time, latitude, longitude)
    JOIN {cities_sql} USING (latitude, longitude) WHERE f.lead_time > 0 AND a.fact = 'actual'
)"""


REFRESH_CURVES_AFTER_UPSERT = f"""
SELECT city_id, lead_time, avg(miss) FILTER (merged) AS error,
    count(*) FILTER (merged) AS samples_count, avg(miss) FILTER (NOT merged) AS previous_error,
    count(*) FILTER (NOT merged) AS previous_samples
FROM (
    SELECT *, true AS merged FROM {_absolute_errors_sql(UPSERT_FACTS)}
    UNION ALL SELECT *, false FROM {_absolute_errors_sql(STORED_FACTS)}
) GROUP BY ALL HAVING samples_count > 0
"""

CURRENT_CITY_CURVE = f"""
SELECT moment, lead_time AS how_many_hours_before, avg(miss) AS error, count(*) AS samples_count
FROM (
    SELECT *, 'before' AS moment FROM {_absolute_errors_sql(STORED_FACTS)}
    UNION ALL SELECT *, 'after' FROM {_absolute_errors_sql(RUN_ETL, f"({SEED_CITIES})")}
) WHERE city_name = 'Velmora' GROUP BY ALL
"""

COMPACT_FACTS = f"""
SELECT fact, {_PARTITION_DATE}, count(*) AS row_count,
    count(DISTINCT (latitude, longitude)) AS place_count,
    count(temperature_2m) AS temperature_count, min(time) AS first_time, max(time) AS last_time
FROM {STORED_FACTS} GROUP BY ALL
"""

CITY_KEYED_FACTS_WITHOUT_IDS = f"""
SELECT fact, city_id, time AS target_time, fetch_time, lead_time AS lead_time_hours, {MEASURE_LIST}
FROM {STORED_FACTS} JOIN dim_cities USING (latitude, longitude)
"""

REBUILD_DROPPED_TABLES = f"""
SELECT 'dim_cities' AS table_name, count(*) AS rows_before, NULL::BIGINT AS rows_after_drop,
    (SELECT count(DISTINCT (latitude, longitude)) FROM city_config
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS rows_after_load
FROM dim_cities
UNION ALL
SELECT 'fact_actual', count(*), count(*),
    (SELECT count(*) FROM {FACTS_AFTER_LOAD} WHERE fact = 'actual')
FROM fact_actual
UNION ALL
SELECT 'fact_forecast', count(*), NULL,
    (SELECT count(DISTINCT (time, latitude, longitude, fetch_time)) FROM {VALID_READINGS}
        WHERE fact = 'forecast')
FROM fact_forecast
"""

PUBLISH_TO_DATABASE = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) AS sent_count FROM {name}"
    for name in ("dim_cities", "fact_actual", "fact_forecast")
)
