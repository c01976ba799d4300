"""Test reports against hand-calculated results for a small synthetic dataset."""

import pytest

from foregauge.plans import (
    accuracy,
    audits,
    city_scores,
    explore,
    readings,
    scores,
    versions,
)
from tests.building import (
    DEFAULT_LOCATION,
    at,
    city,
    make_config_entry,
    fact,
    location,
    reading,
    make_snapshot,
    values,
    write_tables,
)

EAST, NEAR_HOME = (0.5, 40.0), (10.51, 20.25)
RAINY_CONDITIONS = {
    "rain": 1,
    "precipitation": 1,
    "pressure_msl": 1000,
    "relative_humidity_2m": 80,
}

# At the default location, hour 1 is a temperature spike and hours 3 and 4 are missing.
ACTUALS = [
    fact(0, 0, 10),
    fact(1, 0, 30),
    fact(
        2,
        0,
        12,
        **RAINY_CONDITIONS,
        apparent_temperature=11,
        wind_direction_10m=350,
        wind_speed_10m=20
    ),
    fact(5, 0, 14),
    fact(2, 0, 20, EAST),
]
# Forecast errors for hour 2 are +4, -1 and +2 at the default location, and +1 at EAST.
FORECASTS = [
    fact(2, 24, 16, rain=0, precipitation_probability=20),
    fact(
        2,
        2,
        11,
        rain=2,
        precipitation_probability=80,
        wind_direction_10m=10,
        wind_speed_10m=30,
    ),
    fact(2, 1, 14),
    fact(2, -1, 12.5),
    fact(3, 1, 13, wind_speed_10m=30),
    fact(9, 4, 15, wind_speed_10m=45),
    fact(2, 24, 21, EAST, wind_speed_10m=30),
    fact(2, 1, 5, NEAR_HOME),
]
READINGS = [
    reading(1, 1, 1, 10),
    reading(2, 2, 2, float("nan")),
    reading(3, 4, 4, 16),
    reading(4, 1, 1, 99),
    reading(5, 5, 0, 1),
    reading(6, 5, 0, 2),
]

# Maps each report to (columns to compare, expected sorted rows). "" compares all columns.
EXPECTED = {
    accuracy.error_by_horizon: (
        "",
        [("day", 0, 1.5, 2), ("day", 1, 2.5, 2)]
        + [("hour", 1, 2, 1), ("hour", 2, 1, 1), ("hour", 24, 2.5, 2)],
    ),
    accuracy.headline_errors: ("", [(1, "A", 4, 1, None, 0), (2, "A", 1, 1, None, 0)]),
    accuracy.error_curves_all_cities: (
        "",
        [("A", 1, 2, 1), ("A", 2, 1, 1), ("A", 24, 2.5, 2)],
    ),
    accuracy.forecast_error: (
        "city_id lead_time_hours error",
        [(1, -1, 0.5), (1, 1, 2), (1, 2, -1), (1, 24, 4), (2, 24, 1)],
    ),
    versions.latest_forecast: (
        "temperature_2m version_count",
        [(5, 1), (13, 1), (14, 3), (15, 1), (21, 1)],
    ),
    versions.day_ahead_forecast: (
        "actual_temp error",
        [(10, None), (12, 4), (14, None), (20, 1), (30, None)],
    ),
    versions.forecast_revisions: (
        "version_count mean_abs_change max_abs_change net_change reversals",
        [(3, 4, 5, -2, 1)],
    ),
    versions.hindsight_revisions: ("", [(1, 1, 1, 0.5, 0.5)]),
    versions.lagged_ensemble_skill: ("", [(0, 1, 2, 1.667, 0.167)]),
    versions.fill_missed_actuals: ("time temperature_2m", [(at(3), 13)]),
    scores.measure_scorecard: (
        "",
        [
            ("rain", 0, 1, 1, 1, 1),
            ("rain", 1, 1, -1, 1, 1),
            ("temperature_2m", 0, 2, 0.5, 1.5, 1.581),
            ("temperature_2m", 1, 2, 2.5, 2.5, 2.915),
            ("wind_speed_10m", 0, 1, 10, 10, 10),
        ],
    ),
    scores.wind_direction_error: ("", [(10, 0, 1, 20, 1)]),
    scores.rain_probability_reliability: (
        "",
        [(0, 8, 1, 0.8, 1, 0.04), (1, 2, 1, 0.2, 1, 0.64)],
    ),
    scores.skill_against_persistence: ("", [(1, 1, 2, 18, 0.889), (2, 1, 1, 2, 0.5)]),
    city_scores.rain_hit_rates: (
        "",
        [(1, 0, 1, 0, 0, 0, 1, 0), (1, 1, 0, 1, 0, 0, 0, None)],
    ),
    city_scores.error_rollup_by_country: (
        "",
        [
            ("all", None, None, 0, 1.5, 2),
            ("all", None, None, 1, 2.5, 2),
            ("city", "X", 1, 0, 1.5, 2),
            ("city", "X", 1, 1, 4, 1),
            ("city", "X", 2, 1, 1, 1),
            ("country", "X", None, 0, 1.5, 2),
            ("country", "X", None, 1, 2.5, 2),
        ],
    ),
    city_scores.error_by_hour_of_day: ("", [(1, 2, 3, 1.667, 2.333), (2, 2, 1, 1, 1)]),
    city_scores.worst_misses_per_city: (
        "city_id miss_rank abs_error",
        [(1, 1, 4), (1, 2, 2), (1, 3, 1), (2, 1, 1)],
    ),
    city_scores.city_accuracy_ranking: (
        "city_id mae overall_rank country_rank",
        [(1, 4, 2, 2), (2, 1, 1, 1)],
    ),
    city_scores.usable_horizon: ("", [(1, 1, 4, 1), (2, None, None, 1)]),
    audits.missed_runs: ("last_seen next_seen missed_hours", [(at(2), at(5), 2)]),
    audits.verification_coverage: (
        "city_id forecast_count verified_count missed_count pending_count",
        [(1, 5, 3, 1, 1), (2, 1, 1, 0, 0), (None, 1, 0, 0, 1)],
    ),
    audits.actual_spikes: (
        "time value_before value value_after",
        [(at(1), 10, 30, 12)],
    ),
    audits.response_completeness: (
        "place_count missing_count unlisted_count",
        [(2, 1, 1)],
    ),
    audits.match_unknown_places: ("latitude city_id distance_m", [(10.51, 1, 1112)]),
    audits.group_drifted_places: (
        "latitude group_size city_id",
        [(0.5, 1, 2), (10.5, 2, 1), (10.51, 2, 1)],
    ),
    explore.location_summary: (
        "latitude srednia_temp max_szansa_na_deszcz",
        [(0.5, None, None), (10.5, 11, 80), (10.51, None, None)],
    ),
    explore.humid_locations: ("", [(20.25, 10.5)]),
    explore.rainy_low_pressure_count: ("", [(1,)]),
    explore.rainy_low_pressure_spells: (
        "hour_count total_rain min_pressure",
        [(1, 1, 1000)],
    ),
    readings.interpolate_missing: (
        "temperature_2m filled_count",
        [(1, 0), (10, 0), (12, 1), (16, 0)],
    ),
    readings.dedup_keep_first: ("reading_id copies", [(1, 2), (2, 1), (3, 1), (5, 2)]),
    readings.dedup_keep_last: ("reading_id copies", [(6, 2)]),
    readings.nearest_lead_actual: (
        "temperature_2m substituted",
        [(1, False), (10, True)],
    ),
    readings.new_keys: ("fact first_reading_id", [("forecast", 1), ("forecast", 3)]),
    readings.clip_ranges: (
        "reading_id temperature_2m",
        [(1, 10), (2, None), (3, 16), (4, 60), (5, 1), (6, 2)],
    ),
}


@pytest.fixture(scope="module")
def history(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        dim_cities=[city(1, "A", DEFAULT_LOCATION, "X"), city(2, "A", EAST, "X")],
        city_config=[make_config_entry(1, "A"), make_config_entry(2, "A", EAST)],
        raw_snapshots=[
            make_snapshot(1, 0, [location(0, [1]), location(0, [1], NEAR_HOME)])
        ],
        fact_actual=ACTUALS,
        fact_forecast=FORECASTS,
        raw_readings=READINGS,
    )


@pytest.mark.parametrize("report", EXPECTED)
def test_report_matches_expected_rows(spark, history, report):
    columns, expected = EXPECTED[report]
    rounded = [
        tuple(round(value, 3) if isinstance(value, float) else value for value in row)
        for row in values(report(spark, history), *columns.split())
    ]
    assert rounded == expected


def test_forecast_history_abs_sorts_by_longitude_descending(spark, history):
    rows = accuracy.forecast_history_abs(spark, history, "A", at(2)).collect()
    assert [row.longitude for row in rows] == [40, 20.25, 20.25, 20.25]
    assert sorted(row.error for row in rows) == [1, 1, 2, 4]


def test_windiest_hours_breaks_ties_by_time_then_latitude(spark, history):
    rows = explore.windiest_hours(spark, history, count=4).drop("longitude").collect()
    assert rows == [
        (at(9), 10.5, 45),
        (at(2), 0.5, 30),
        (at(2), 10.5, 30),
        (at(3), 10.5, 30),
    ]


def test_daily_extremes_require_complete_days_and_trend_uses_7_day_window(
    spark, tmp_path
):
    hours = [*range(24, 48), 24 * 7, 24 * 8]
    data_dir = write_tables(
        tmp_path,
        dim_cities=[city(1, "A")],
        fact_actual=[fact(hour, 0, hour % 24) for hour in hours],
        fact_forecast=[
            fact(hour, hour % 24 + 1, 20 if hour < 48 else hour / 24) for hour in hours
        ],
    )
    assert values(scores.daily_extremes_error(spark, data_dir)) == [(1, 1, 3, 20)]
    trend = values(
        city_scores.rolling_error_trend(spark, data_dir), "mae", "samples_7d", "mae_7d"
    )
    assert trend == [(7, 25, 8.92), (8, 2, 7.5), (9, 24, 9)]
