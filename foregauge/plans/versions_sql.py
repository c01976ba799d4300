"""DuckDB SQL equivalents of the queries in :mod:`foregauge.plans.versions`."""

from foregauge.plans.inputs_sql import FACT_COLUMN_LIST, PAIRS_OF_ANY_LEAD, SCORED_PAIRS

LATEST_FORECAST = f"""
SELECT {FACT_COLUMN_LIST}, count(*) OVER target AS version_count FROM fact_forecast WHERE lead_time > 0
WINDOW target AS (PARTITION BY time, latitude, longitude)
QUALIFY fetch_time = max(fetch_time) OVER target
"""

DAY_AHEAD_FORECAST = """
SELECT time, latitude, longitude, a.temperature_2m AS actual_temp, f.fetch_time, f.lead_time,
    f.temperature_2m AS predicted_temp, f.temperature_2m - a.temperature_2m AS error
FROM fact_actual a
LEFT JOIN (FROM fact_forecast WHERE lead_time >= 24 AND temperature_2m IS NOT NULL) f
    USING (time, latitude, longitude)
QUALIFY row_number() OVER (PARTITION BY time, latitude, longitude ORDER BY f.fetch_time DESC) = 1
"""

FORECAST_REVISIONS = """
WITH histories AS (
    SELECT time, latitude, longitude, list(temperature_2m ORDER BY fetch_time) AS versions
    FROM fact_forecast WHERE lead_time > 0 AND temperature_2m IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
), stepped AS (
    SELECT *, [versions[i + 1] - versions[i] FOR i IN range(1, len(versions))] AS changes
    FROM histories
), signed AS (
    SELECT *, [abs(step) FOR step IN changes] AS sizes,
        [step > 0 FOR step IN changes IF step <> 0] AS rises
    FROM stepped
)
SELECT time, latitude, longitude, len(versions) AS version_count,
    list_avg(sizes) AS mean_abs_change, list_max(sizes) AS max_abs_change,
    versions[-1] - versions[1] AS net_change,
    len([i FOR i IN range(1, len(rises)) IF rises[i] <> rises[i + 1]]) AS reversals
FROM signed
"""

HINDSIGHT_REVISIONS = f"""
SELECT -lead_time AS hours_later, count(*) AS samples_count, avg((miss > 0)::INT) AS revised_share,
    avg(predicted - actual) AS mean_revision, avg(miss) AS mean_abs_revision
FROM {PAIRS_OF_ANY_LEAD} WHERE lead_time < 0 AND miss IS NOT NULL GROUP BY ALL
"""

LAGGED_ENSEMBLE_SKILL = f"""
WITH blended AS (
    SELECT *, (predicted + lag(predicted) OVER target + lag(predicted, 2) OVER target) / 3 AS blend
    FROM {SCORED_PAIRS}
    WINDOW target AS (PARTITION BY time, latitude, longitude ORDER BY fetch_time)
)
SELECT lead_day, count(*) AS samples_count, avg(miss) AS newest_mae,
    avg(abs(blend - actual)) AS blend_mae, 1 - blend_mae / nullif(newest_mae, 0) AS skill
FROM blended WHERE blend IS NOT NULL GROUP BY lead_day
"""

FILL_MISSED_ACTUALS = f"""
SELECT {FACT_COLUMN_LIST} FROM fact_forecast f ANTI JOIN fact_actual USING (time, latitude, longitude)
WHERE abs(lead_time) <= 6 AND EXISTS (
    FROM fact_actual a
    WHERE a.latitude = f.latitude AND a.longitude = f.longitude AND a.time > f.time)
QUALIFY row_number() OVER (
    PARTITION BY time, latitude, longitude ORDER BY abs(lead_time), fetch_time DESC) = 1
"""
