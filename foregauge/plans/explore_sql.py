"""DuckDB SQL equivalents of the plans in :mod:`foregauge.plans.explore`."""

from foregauge.plans.inputs_sql import STORED_FACTS

QUERY_TABLES = """
SELECT city_id, city_name, country, time, temperature_2m, precipitation, wind_speed_10m
FROM fact_actual JOIN dim_cities USING (latitude, longitude)
WHERE city_name = 'O''Drannick' AND time::DATE BETWEEN '2026-07-24' AND '2026-07-30'
"""

ALL_WARM_HOURS = f"""
SELECT time, temperature_2m, wind_speed_10m FROM {STORED_FACTS} WHERE temperature_2m > 10
"""

WINDIEST_HOURS = f"""
SELECT time, longitude, latitude, wind_speed_10m FROM {STORED_FACTS}
WHERE wind_speed_10m IS NOT NULL ORDER BY wind_speed_10m DESC, time, latitude, longitude LIMIT 5
"""

LOCATION_SUMMARY = f"""
SELECT longitude, latitude, avg(apparent_temperature) AS srednia_temp,
    max(precipitation_probability) AS max_szansa_na_deszcz
FROM {STORED_FACTS} GROUP BY ALL
"""

HUMID_LOCATIONS = f"""
SELECT longitude, latitude FROM {STORED_FACTS}
GROUP BY longitude, latitude HAVING avg(relative_humidity_2m) > 75
"""

RAINY_LOW_PRESSURE_COUNT = f"""
SELECT count(*) AS liczba_pechowych FROM {STORED_FACTS} WHERE rain > 0 AND pressure_msl < 1005
"""

RAINY_LOW_PRESSURE_SPELLS = """
WITH steps AS (
    SELECT *, lag(time) OVER (PARTITION BY latitude, longitude ORDER BY time) AS previous
    FROM fact_actual WHERE rain > 0 AND pressure_msl < 1005
), started AS (
    SELECT *, max(CASE WHEN previous IS NULL OR time > previous + INTERVAL 1 HOUR THEN time END)
        OVER (PARTITION BY latitude, longitude ORDER BY time) AS start_time
    FROM steps
)
SELECT latitude, longitude, start_time, max(time) AS end_time, count(*) AS hour_count,
    sum(rain) AS total_rain, min(pressure_msl) AS min_pressure
FROM started GROUP BY ALL
"""
