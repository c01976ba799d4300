"""End-to-end tests from files to reports, on three hourly responses small enough to check by hand."""

import json

import pytest

from foregauge.plans import accuracy, explore, loads
from tests.building import at, make_config_entry, location, values, write_tables

ISLAND = (13.110721, -59.59018)
COAST = (54.62, 18.8)
CAPITAL = (51.5, -0.25)
CAPITAL_AS_REQUESTED = (51.5085, -0.1257)
RESPONSES_BY_HOUR = {
    9: [
        location(8, [26.0, 27.0, 27.5, 29.5, 30.0], ISLAND),
        location(9, [15, 16, 75], COAST),
        location(10, [20.0], CAPITAL_AS_REQUESTED),
    ],
    10: [
        location(9, [27.25, 28.0, 28.25], ISLAND),
        location(10, [17.0, None], COAST),
        location(10, [21.0], CAPITAL_AS_REQUESTED),
    ],
    11: [
        location(11, [28.5], ISLAND),
        location(11, [18.0], COAST),
        location(11, [5.0], ISLAND),
    ],
}


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory) -> str:
    archive_path, data_path, store_path = [
        tmp_path_factory.mktemp(name) for name in ("archive", "data", "store")
    ]
    for hour, body in RESPONSES_BY_HOUR.items():
        (archive_path / f"raw_weahter_2026-07-30_{hour:02d}-00.json").write_text(
            json.dumps(body)
        )
    cities = [
        make_config_entry(1, "Island", ISLAND),
        make_config_entry(2, "COAST", COAST),
        make_config_entry(3, "Capital", CAPITAL),
    ]
    data_dir = write_tables(data_path, city_config=cities)
    loads.seed_cities(spark, data_dir, str(store_path))
    loads.backfill_from_archive(
        spark, data_dir, str(store_path), archive_dir=str(archive_path)
    )
    return str(store_path)


def test_facts_are_split_by_lead_time(spark, loaded):
    sql = """SELECT (SELECT count(*) FROM fact_actual), count(*), count_if(lead_time < ?)
        FROM fact_forecast"""
    assert explore.query_tables(spark, loaded, sql, [0]).first() == (7, 10, 2)


def test_keeps_first_duplicate_and_excludes_unmatched_forecasts(spark, loaded):
    assert accuracy.error_by_lead(spark, loaded, "Island").collect() == [
        (1, 0.375, 2),
        (2, 1.0, 1),
    ]


def test_nulls_are_counted_but_not_averaged_and_outliers_are_clamped(spark, loaded):
    assert accuracy.error_by_lead(spark, loaded, "COAST").collect() == [
        (1, 1.0, 2),
        (2, 42.0, 1),
    ]


@pytest.mark.parametrize("name", ["Capital", "Coast", "Island ", "x' OR '1'='1"])
def test_names_and_coordinates_must_match_exactly(spark, loaded, name):
    assert accuracy.error_by_lead(spark, loaded, name).isEmpty()


def test_error_by_lead_supports_other_measures(spark, loaded):
    curve_df = accuracy.error_by_lead(spark, loaded, "COAST", measure="rain")
    assert curve_df.collect() == [(1, 0.0, 2), (2, 0.0, 1)]


def test_history_reports_actual_minus_predicted_by_descending_lead(spark, loaded):
    history_df = accuracy.forecast_history(spark, loaded, "Island", at(11))
    result_df = history_df.select(
        "how_many_hours_before", "actual_temp", "predicted_temp", "error"
    )
    assert result_df.collect() == [(2, 28.5, 29.5, -1.0), (1, 28.5, 28.25, 0.25)]


def test_forecast_error_is_predicted_minus_actual_and_keeps_negative_leads(
    spark, loaded
):
    errors_df = accuracy.forecast_error(spark, loaded).filter("city_id = 1")
    assert values(errors_df, "lead_time_hours", "error") == [
        (-1, 0.25),
        (1, -0.5),
        (1, -0.25),
        (2, 1),
    ]


@pytest.mark.parametrize(("lead", "expected"), [(0, []), (1, [(0.375, 2)]), (24, [])])
def test_error_at_lead_is_empty_without_matched_pairs(spark, loaded, lead, expected):
    assert accuracy.error_at_lead(spark, loaded, "Island", lead).collect() == expected
