"""Edge-case tests for column expressions."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from foregauge.functions import clock, labels
from foregauge.functions.errors import angle_between
from foregauge.functions.ranges import VALID_RANGES, nan_to_null

# This hour is skipped by the DST transition in the test session's time zone.
DST_GAP_HOUR = datetime(2026, 3, 29, 2)


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, data_type, cases):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        results = input_df.coalesce(1).select(column_fn(F.col("value"))).collect()
        assert dict(zip(cases, [row[0] for row in results])) == cases

    return assert_cases


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(check):
    invalid = [
        "2026-03-29 02:00",
        "2026-3-29T02:00",
        " 2026-03-29T02:00",
        "2026-03-29T02:00Z",
    ]
    invalid += [
        "2026-03-29T02:00\n",
        "2026-02-29T02:00",
        "2026-03-29T24:00",
        "0000-01-01T00:00",
    ]
    valid = {
        "2026-03-29T02:00": DST_GAP_HOUR,
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
    }
    check(clock.parse_time, "string", valid | dict.fromkeys([*invalid, "", None]))


def test_parse_stamp_accepts_only_valid_timestamps_in_exact_format(check):
    invalid = [
        "2026-03-29T02:00",
        "2026-03-29_02-00-00",
        "2026-13-01_02-00",
        "2026-03-29_02-60",
    ]
    cases = {"2026-03-29_02-00": DST_GAP_HOUR} | dict.fromkeys(invalid)
    check(clock.parse_stamp, "string", cases)


def test_session_time_zone_does_not_shift_timestamps(check):
    end_of_hour = DST_GAP_HOUR + timedelta(minutes=59, seconds=59.999999)
    check(clock.floor_to_hour, "timestamp_ntz", {end_of_hour: DST_GAP_HOUR})
    check(clock.format_stamp, "timestamp_ntz", {end_of_hour: "2026-03-29_02-59"})


def test_lead_times_are_truncated_toward_zero(check):
    fetched_at = DST_GAP_HOUR - timedelta(hours=2)
    leads = {-90: -1, -30: 0, 30: 0, 90: 1, 120: 2, 180: 3}
    check(
        lambda time: clock.whole_hours_between(
            clock.timestamp_literal(fetched_at), time
        ),
        "timestamp_ntz",
        {
            fetched_at + timedelta(minutes=minutes): lead
            for minutes, lead in leads.items()
        },
    )


def test_timezone_aware_datetimes_are_converted_to_utc():
    aware_dt = datetime(2026, 3, 29, 4, tzinfo=timezone(timedelta(hours=2)))
    assert (
        clock.to_naive_utc(aware_dt)
        == clock.to_naive_utc("2026-03-29 02:00")
        == DST_GAP_HOUR
    )


def test_lead_day_buckets_hours_into_days(check):
    check(clock.lead_day, "long", {1: 0, 23: 0, 24: 1, 25: 1, 168: 7, 383: 15})


def test_clamp_keeps_missing_values_null(check):
    cases = {-40.1: -40, -40.0: -40, 60.0: 60, 60.1: 60, None: None, float("nan"): None}
    check(
        lambda value: VALID_RANGES["temperature_2m"].clamp(nan_to_null(value)),
        "double",
        cases,
    )


def test_angle_between_returns_shortest_angular_distance(check):
    cases = {350.0: 20, 370.0: 0, 190.0: 180, -35.0: 45, None: None}
    check(lambda direction: angle_between(direction, F.lit(10.0)), "double", cases)


def test_error_text_rounds_half_to_even(check):
    cases = {0.25: "0.2°C", 0.35: "0.4°C", 0.2500000000001: "0.2°C", 0.250001: "0.3°C"}
    cases |= {0.0: "0.0°C", 3.0: "3.0°C", 1234.56: "1234.6°C", None: labels.NO_DATA}
    check(labels.error_text, "double", cases)


def test_fetch_time_is_parsed_from_both_archive_layouts(check):
    valid = [
        "a/raw_weahter_2026-03-29_02-00.json",
        "a/2026/03/29/weather_02-00.json.gz",
    ]
    invalid = [
        valid[0] + ".gz",
        valid[1] + ".7.tmp",
        "a/2026/03/32/weather_02-00.json.gz",
    ]
    cases = dict.fromkeys(valid, DST_GAP_HOUR) | dict.fromkeys(invalid)
    check(labels.fetch_time_in_path, "string", cases)
