"""DuckDB SQL equivalents of the plans in :mod:`foregauge.plans.scores`."""

from foregauge.plans.inputs_sql import PAIRS, SCORED_PAIRS
from foregauge.schemas import DIRECTION_BY_HEIGHT, SCALAR_MEASURES

_MEASURE_ERRORS = " UNION ALL ".join(
    f"SELECT '{name}' AS measure, lead_day, forecast.{name} - observed.{name} AS off FROM pairs"
    for name in SCALAR_MEASURES
)
_ANGULAR_DIFFERENCES = " UNION ALL ".join(
    f"SELECT {height} AS height_m, lead_day, abs(forecast.{name} - observed.{name}) % 360 AS turn "
    "FROM pairs"
    for height, name in DIRECTION_BY_HEIGHT.items()
)

MEASURE_SCORECARD = f"""
WITH pairs AS {PAIRS}
SELECT measure, lead_day, count(*) AS samples_count, avg(off) AS bias, avg(abs(off)) AS mae,
    sqrt(avg(off * off)) AS rmse
FROM ({_MEASURE_ERRORS}) WHERE off IS NOT NULL GROUP BY ALL
"""

WIND_DIRECTION_ERROR = f"""
WITH pairs AS {PAIRS}
SELECT height_m, lead_day, count(*) AS samples_count, avg(180 - abs(180 - turn)) AS mean_error,
    avg((turn <= 45 OR turn >= 315)::INT) AS share_within_45
FROM ({_ANGULAR_DIFFERENCES}) WHERE turn IS NOT NULL GROUP BY ALL
"""

RAIN_PROBABILITY_RELIABILITY = f"""
WITH chances AS (
    SELECT lead_day, forecast.precipitation_probability AS stated,
        (observed.precipitation > 0)::INT AS wet
    FROM {PAIRS}
)
SELECT lead_day, least(floor(stated / 10), 9)::INT AS probability_bin, count(*) AS samples_count,
    avg(stated / 100) AS mean_chance, avg(wet) AS observed_share,
    avg(pow(stated / 100 - wet, 2)) AS brier_score
FROM chances WHERE stated BETWEEN 0 AND 100 AND wet IS NOT NULL GROUP BY ALL
"""

SKILL_AGAINST_PERSISTENCE = f"""
SELECT p.lead_time, count(*) AS samples_count, avg(miss) AS forecast_mae,
    avg(abs(b.temperature_2m - actual)) AS persistence_mae,
    1 - forecast_mae / nullif(persistence_mae, 0) AS skill
FROM {SCORED_PAIRS} p
JOIN fact_actual b
    ON b.time = p.fetch_time AND b.latitude = p.latitude AND b.longitude = p.longitude
WHERE b.temperature_2m IS NOT NULL GROUP BY p.lead_time
"""

DAILY_EXTREMES_ERROR = """
WITH observed AS (
    SELECT latitude, longitude, time::DATE AS day,
        max(temperature_2m) AS high, min(temperature_2m) AS low
    FROM fact_actual WHERE temperature_2m IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT hour(time)) = 24
), predicted AS (
    SELECT latitude, longitude, fetch_time, time::DATE AS day,
        max(temperature_2m) AS high, min(temperature_2m) AS low
    FROM fact_forecast WHERE temperature_2m IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT hour(time)) = 24
)
SELECT (day - fetch_time::DATE)::INT AS days_ahead, count(*) AS samples_count,
    avg(abs(p.high - o.high)) AS high_mae, avg(abs(p.low - o.low)) AS low_mae
FROM predicted p JOIN observed o USING (latitude, longitude, day)
WHERE day > fetch_time::DATE GROUP BY ALL
"""

SORTED_ERRORS_BY_LEAD = f"""
SELECT lead_time, list(miss ORDER BY miss) AS errors FROM {SCORED_PAIRS} GROUP BY lead_time
"""
