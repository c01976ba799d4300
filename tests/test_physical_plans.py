"""Tests for physical plan properties that affect performance at scale."""

import contextlib
import io
import re
from functools import partial

import pytest
from pyspark.sql import DataFrame

from foregauge.cli import discover_commands
from foregauge.operators import facts, responses
from foregauge.plans import (
    accuracy,
    audits,
    city_scores,
    decoding,
    explore,
    readings,
    scores,
    versions,
)
from foregauge.schemas import RAW_SNAPSHOTS
from foregauge.sources.tables import read_table
from tests.building import values

pytestmark = pytest.mark.usefixtures("no_broadcasts")

REPORT_MODULES = {
    module.__name__ for module in (accuracy, city_scores, explore, scores, versions)
}
REPORTS = [
    plan for plan in discover_commands().values() if plan.__module__ in REPORT_MODULES
]
PLANS_WITH_LOCATION_JOIN = [
    accuracy.pair_forecasts,
    accuracy.forecast_error,
    accuracy.error_by_horizon,
    versions.fill_missed_actuals,
    audits.verification_coverage,
]


def get_explain_output(df: DataFrame, mode: str = "simple") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def test_city_filter_is_pushed_down_to_both_scans(spark, sample_dir):
    plan = get_explain_output(accuracy.error_by_lead(spark, sample_dir), "formatted")
    filters = re.findall("PushedFilters: (.*)", plan)
    assert ["EqualTo(latitude" in scan_filters for scan_filters in filters] == [
        True,
        True,
    ]
    assert "GreaterThan(lead_time,0)" in filters[0]
    assert [
        read_schema.count(":") for read_schema in re.findall("ReadSchema: (.*)", plan)
    ] == [5, 4]


def test_lead_time_filter_is_pushed_down_to_scan(spark, sample_dir):
    plan = get_explain_output(accuracy.error_at_lead(spark, sample_dir), "formatted")
    assert "EqualTo(lead_time,24)" in plan


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir):
    decoded_df = responses.decode_snapshots(
        read_table(spark, sample_dir, RAW_SNAPSHOTS)
    )
    plan = get_explain_output(
        facts.extract_prepared_readings(decoded_df).filter(facts.is_actual()),
        "formatted",
    )
    assert plan.count("from_json") == 2
    assert "Exchange" not in plan


def test_deduplication_and_key_lookup_share_a_shuffle(spark, sample_dir):
    plan = get_explain_output(readings.new_keys(spark, sample_dir))
    assert plan.count("Exchange") == 4
    assert len(re.findall("WindowGroupLimit .* Partial", plan)) == 2


def test_worst_misses_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = get_explain_output(city_scores.worst_misses_per_city(spark, sample_dir))
    assert re.search("WindowGroupLimit .* 5, Partial", plan)


def test_small_dimension_join_does_not_shuffle_readings(spark, sample_dir):
    assert "hashpartitioning" not in get_explain_output(
        readings.enrich_readings(spark, sample_dir)
    )


def test_transform_scans_explodes_and_shuffles_once(spark, sample_dir):
    plan = get_explain_output(decoding.transform_snapshots(spark, sample_dir))
    assert [
        plan.count(operator) for operator in ("FileScan", "posexplode", "Exchange")
    ] == [1, 1, 1]
