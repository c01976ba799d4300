"""DuckDB reference queries for :mod:`foregauge.plans.accuracy`."""

from foregauge.plans.inputs_sql import CITY_PAIRS, PAIRS_OF_ANY_LEAD

_ERROR_AND_SAMPLES = "avg(miss) AS error, count(*) AS samples_count"

ERROR_BY_LEAD = f"""
SELECT lead_time AS how_many_hours_before, {_ERROR_AND_SAMPLES}
FROM {CITY_PAIRS} WHERE city_name = 'Velmora' GROUP BY ALL ORDER BY 1
"""

MAE_BY_LEAD = f"""
SELECT lead_time AS how_many_hours_before, avg(miss) AS error
FROM {CITY_PAIRS} WHERE city_name = 'QUOL' GROUP BY ALL
"""

ERROR_AT_LEAD = f"""
SELECT error, samples_count FROM ({ERROR_BY_LEAD}) WHERE how_many_hours_before = 24
"""

ERROR_CURVES_ALL_CITIES = f"""
SELECT city_name, lead_time AS how_many_hours_before, {_ERROR_AND_SAMPLES}
FROM {CITY_PAIRS} WHERE city_name IS NOT NULL GROUP BY ALL
"""

DASHBOARD_METRICS = f"""
WITH slots AS (
    SELECT city_name, unnest(range(169)) AS lead_time
    FROM (SELECT DISTINCT city_name FROM dim_cities WHERE city_name IS NOT NULL)
), curves AS (
    SELECT city_name, how_many_hours_before AS lead_time, samples_count,
        round_even(round(error * 1e9) / 1e8, 0)::BIGINT AS tenths
    FROM ({ERROR_CURVES_ALL_CITIES})
)
SELECT city_name, lead_time, upper(replace(city_name, 'ß', 'ss')) AS title,
    'Forecast error with ' || lead_time || 'h lead time' AS label,
    coalesce((tenths // 10) || '.' || (tenths % 10) || '°C', 'No data available') AS error_text,
    coalesce(samples_count, 0) AS samples_count
FROM slots LEFT JOIN curves USING (city_name, lead_time)
"""

FORECAST_HISTORY = f"""
SELECT time, longitude, latitude, actual AS actual_temp, fetch_time, predicted AS predicted_temp,
    lead_time AS how_many_hours_before, actual - predicted AS error, country, city_name
FROM {CITY_PAIRS} WHERE city_name = 'Velmora' AND time = TIMESTAMP '2026-07-30 11:00:00'
ORDER BY lead_time DESC
"""

FORECAST_HISTORY_ABS = f"""
SELECT * REPLACE (abs(error) AS error) FROM ({FORECAST_HISTORY}) ORDER BY longitude DESC
"""

PAIR_FORECASTS = f"""
SELECT time, latitude, longitude, fetch_time, lead_time, city_id, city_name, country,
    predicted AS predicted_temp, actual AS actual_temp,
    forecast.precipitation AS predicted_precipitation,
    observed.precipitation AS actual_precipitation,
    forecast.wind_speed_10m AS predicted_wind, observed.wind_speed_10m AS actual_wind
FROM {PAIRS_OF_ANY_LEAD} WHERE city_id IS NOT NULL
"""

FORECAST_ERROR = f"""
SELECT city_id, lead_time AS lead_time_hours, predicted, actual, predicted - actual AS error,
    miss AS abs_error
FROM {PAIRS_OF_ANY_LEAD} WHERE city_id IS NOT NULL
"""

ERROR_BY_HORIZON = f"""
SELECT 'hour' AS grain, lead_time AS horizon, {_ERROR_AND_SAMPLES} FROM {CITY_PAIRS} GROUP BY 2
UNION ALL SELECT 'day', lead_day, {_ERROR_AND_SAMPLES} FROM {CITY_PAIRS} GROUP BY 2
"""

HEADLINE_ERRORS = f"""
SELECT city_id, c.city_name,
    avg(miss) FILTER (lead_time = 24) AS error_24h, count(*) FILTER (lead_time = 24) AS samples_24h,
    avg(miss) FILTER (lead_time = 168) AS error_168h,
    count(*) FILTER (lead_time = 168) AS samples_168h
FROM dim_cities c LEFT JOIN {CITY_PAIRS} USING (city_id) GROUP BY ALL
"""
