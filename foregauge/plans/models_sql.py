"""DuckDB SQL for :mod:`foregauge.plans.models`: the error growth fit and other models' inputs."""

from foregauge.plans.inputs_sql import PAIRS, SCORED_CITY_PAIRS, SCORED_PAIRS

FIT_ERROR_GROWTH = f"""
WITH pairs AS {SCORED_CITY_PAIRS}, lines AS (
    SELECT city_id, count(*) AS samples_count, regr_slope(miss, lead_time / 24) AS growth_per_day,
        regr_intercept(miss, lead_time / 24) AS base_error
    FROM pairs GROUP BY city_id HAVING count(DISTINCT lead_time) > 1
)
SELECT lines.*,
    sqrt(avg(pow(miss - base_error - growth_per_day * lead_time / 24, 2))) AS residual_rmse
FROM lines JOIN pairs USING (city_id) GROUP BY ALL
"""

ERRORS_BY_PLACE_AND_LEAD_DAY = f"""
SELECT latitude, longitude, city_id, lead_day, count(*) AS pairs, sum(miss) AS error_sum
FROM {SCORED_PAIRS} GROUP BY ALL
"""

OUTCOMES_BY_STATED_PROBABILITY = f"""
SELECT lead_day, forecast.precipitation_probability AS stated_probability,
    count(*) AS samples_count, count(*) FILTER (observed.precipitation > 0) AS wet_count
FROM {PAIRS} WHERE stated_probability IS NOT NULL AND observed.precipitation IS NOT NULL
GROUP BY ALL
"""
