"""Stored error curves must match a full recomputation after any change to the fact tables."""

import shutil

import pytest

from foregauge.jobs import curves as curve_jobs
from foregauge.jobs.compaction import compact
from foregauge.jobs.curves import (
    CURVE_SUMS,
    compact_curves,
    refresh_curves,
    read_city_curves,
)
from foregauge.jobs.keyed import upsert
from foregauge.plans import loads, streams
from foregauge.schemas import DIM_CITIES, FACT_ACTUAL, FACT_FORECAST, RAW_SNAPSHOTS
from tests.building import (
    city,
    fact,
    make_dataframe,
    corrupt_files,
    values,
)


@pytest.fixture
def refreshed(spark, store):
    """Seed one actual with two scored forecasts; return a function to refresh and read the curve."""
    store.append(FACT_ACTUAL, make_dataframe(spark, FACT_ACTUAL, [fact(1, 0, 10.0)]))
    forecasts = [
        fact(1, 1, 11.0),
        fact(1, 2, None),
        fact(1, -1, 50.0),
        fact(48, 383, 7.0),
    ]
    store.append(FACT_FORECAST, make_dataframe(spark, FACT_FORECAST, forecasts))

    def refresh():
        refresh_curves(store)
        curves_df = read_city_curves(
            store, make_dataframe(spark, DIM_CITIES, [city(1, "A")])
        )
        return values(curves_df, "lead_time", "error", "samples_count")

    assert refresh() == [(1, 1.0, 1), (2, None, 1)]
    return refresh


def test_refresh_without_changes_writes_nothing(store, refreshed):
    listing_before = store.listing(CURVE_SUMS)
    refreshed()
    assert store.listing(CURVE_SUMS) == listing_before


def test_pair_is_counted_once_regardless_of_arrival_order(spark, store, refreshed):
    store.append(FACT_ACTUAL, make_dataframe(spark, FACT_ACTUAL, [fact(48, 0, 4.0)]))
    store.append(
        FACT_FORECAST,
        make_dataframe(spark, FACT_FORECAST, [fact(1, 3, 8.0), fact(48, 1, 2.0)]),
    )
    assert refreshed() == [(1, 1.5, 2), (2, None, 1), (3, 2.0, 1), (383, 3.0, 1)]


def test_upserts_to_both_fact_tables_replace_previous_errors(spark, store, refreshed):
    upsert(
        store,
        FACT_ACTUAL,
        make_dataframe(spark, FACT_ACTUAL, [fact(1, 0, 20.0)]),
        ["time"],
    )
    corrected_df = make_dataframe(
        spark, FACT_FORECAST, [fact(1, 1, None), fact(1, 2, 24.0)]
    )
    upsert(store, FACT_FORECAST, corrected_df, ["time"])
    assert refreshed() == [(1, None, 1), (2, 4.0, 1)]


def test_refresh_does_not_join_forecasts_for_unchanged_locations(
    spark, store, refreshed, monkeypatch
):
    for table, lead in [(FACT_ACTUAL, 0), (FACT_FORECAST, 1)]:
        unrelated_facts = [
            fact(1, lead, 5.0, (latitude, 0.0)) for latitude in range(50)
        ]
        store.append(table, make_dataframe(spark, table, unrelated_facts))
    refreshed()
    upsert(
        store,
        FACT_ACTUAL,
        make_dataframe(spark, FACT_ACTUAL, [fact(1, 0, 20.0)]),
        ["time"],
    )
    original_signed_errors = curve_jobs._signed_errors
    forecast_counts = []

    def spy_signed_errors(forecasts, actuals):
        forecast_counts.append(forecasts.count())
        return original_signed_errors(forecasts, actuals)

    monkeypatch.setattr(curve_jobs, "_signed_errors", spy_signed_errors)
    assert refreshed() == [(1, 9.0, 1), (2, None, 1)]
    assert sum(forecast_counts) == 3


def test_refresh_detects_values_swapped_within_series(spark, store, refreshed):
    store.append(FACT_ACTUAL, make_dataframe(spark, FACT_ACTUAL, [fact(2, 0, 30.0)]))
    store.append(
        FACT_FORECAST, make_dataframe(spark, FACT_FORECAST, [fact(2, 2, 32.0)])
    )
    assert refreshed() == [(1, 1.0, 1), (2, 2.0, 2)]
    swapped_df = make_dataframe(
        spark, FACT_FORECAST, [fact(1, 1, 32.0), fact(2, 2, 11.0)]
    )
    upsert(store, FACT_FORECAST, swapped_df, ["time"])
    assert refreshed() == [(1, 22.0, 1), (2, 19.0, 2)]


@pytest.mark.parametrize("cleaned_up", [False, True])
def test_compaction_preserves_curves(spark, store, refreshed, cleaned_up):
    store.append(FACT_FORECAST, make_dataframe(spark, FACT_FORECAST, [fact(9, 1, 0.0)]))
    assert compact(store, FACT_FORECAST)
    for folder in store.unused_folders() if cleaned_up else []:
        shutil.rmtree(folder)
    assert refreshed() == [(1, 1.0, 1), (2, None, 1)]


def test_dropping_forecast_table_clears_curves(store, refreshed):
    store.drop(FACT_FORECAST)
    assert refreshed() == []


def test_incremental_refresh_appends_deltas_and_prunes_date_partitions(
    spark, store, refreshed
):
    (initial_folder,) = store.listing(CURVE_SUMS).folders
    corrupt_files(store.root.path, "fact_*/*/layout_date=2026-07-[23]*/*.parquet")
    store.append(FACT_ACTUAL, make_dataframe(spark, FACT_ACTUAL, [fact(48, 0, 4.0)]))
    curve = refreshed()
    (new_folder,) = set(store.listing(CURVE_SUMS).folders) - {initial_folder}
    assert values(store.read_folders(CURVE_SUMS, [new_folder]), "lead_time") == [383]
    compact_curves(store)
    assert len(store.listing(CURVE_SUMS).folders) == 1
    assert refreshed() == curve == [(1, 1.0, 1), (2, None, 1), (383, 3.0, 1)]
