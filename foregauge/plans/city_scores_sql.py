"""DuckDB SQL equivalents of the plans in :mod:`foregauge.plans.city_scores`."""

from foregauge.plans.inputs_sql import CITY_PAIRS, SCORED_CITY_PAIRS

RAIN_HIT_RATES = f"""
SELECT city_id, lead_day, count(*) FILTER (forecast.rain > 0 AND observed.rain > 0) AS hits,
    count(*) FILTER (forecast.rain <= 0 AND observed.rain > 0) AS misses,
    count(*) FILTER (forecast.rain > 0 AND observed.rain <= 0) AS false_alarms,
    count(*) FILTER (forecast.rain <= 0 AND observed.rain <= 0) AS correct_dry,
    hits / nullif(hits + misses, 0) AS hit_rate,
    false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
FROM {CITY_PAIRS} WHERE forecast.rain + observed.rain IS NOT NULL GROUP BY city_id, lead_day
"""

ERROR_ROLLUP_BY_COUNTRY = f"""
WITH pairs AS {CITY_PAIRS}
SELECT level, country, city_id, lead_day, avg(miss) AS error, count(*) AS samples_count
FROM (
    SELECT 'city' AS level, country, city_id, lead_day, miss FROM pairs
    UNION ALL SELECT 'country', country, NULL, lead_day, miss FROM pairs
    UNION ALL SELECT 'all', NULL, NULL, lead_day, miss FROM pairs
) GROUP BY ALL
"""

ERROR_BY_HOUR_OF_DAY = f"""
SELECT city_id, hour(time)::INT AS hour_of_day, count(*) AS samples_count,
    avg(predicted - actual) AS bias, avg(miss) AS mae
FROM {SCORED_CITY_PAIRS} GROUP BY ALL
"""

ROLLING_ERROR_TREND = f"""
SELECT city_id, time::DATE AS target_date, count(*) AS samples_count, avg(miss) AS mae,
    (sum(count(*)) OVER week)::BIGINT AS samples_7d,
    sum(sum(miss)) OVER week / sum(count(*)) OVER week AS mae_7d
FROM {SCORED_CITY_PAIRS} WHERE lead_time <= 24 GROUP BY city_id, target_date
WINDOW week AS (PARTITION BY city_id ORDER BY target_date RANGE INTERVAL 6 DAYS PRECEDING)
"""

WORST_MISSES_PER_CITY = f"""
SELECT city_id,
    row_number() OVER (PARTITION BY city_id ORDER BY round(miss, 6) DESC, time, fetch_time)::INT
        AS miss_rank,
    time, fetch_time, lead_time, predicted AS predicted_temp, actual AS actual_temp,
    round(miss, 6) AS abs_error
FROM {SCORED_CITY_PAIRS} QUALIFY miss_rank <= 5
"""

CITY_ACCURACY_RANKING = f"""
SELECT city_id, city_name, country, count(*) AS samples_count, avg(miss) AS mae,
    rank() OVER (ORDER BY round(mae, 9)) AS overall_rank,
    rank() OVER (PARTITION BY country ORDER BY round(mae, 9)) AS country_rank
FROM {SCORED_CITY_PAIRS} WHERE lead_time = 24 GROUP BY city_id, city_name, country
"""

USABLE_HORIZON = f"""
SELECT city_id, min(lead_day) FILTER (round(error, 9) > 2) AS first_bad_day,
    first(error ORDER BY lead_day) FILTER (round(error, 9) > 2) AS first_bad_error,
    max(lead_day) AS last_scored_day
FROM (SELECT city_id, lead_day, avg(miss) AS error FROM {SCORED_CITY_PAIRS} GROUP BY ALL)
GROUP BY city_id
"""
