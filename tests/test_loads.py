"""Tests for loads: idempotency, arrival order, quarantine and failure recovery."""

from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from foregauge.jobs import city_keyed, loading
from foregauge.jobs.quarantine import (
    REJECTED_ENTRIES,
    REJECTED_READINGS,
    REJECTED_SNAPSHOTS,
    RejectedInputError,
)
from foregauge.jobs.reconciling import HOURLY_ARCHIVE_CHECK
from foregauge.plans import (
    collection,
    loads,
    loads_sql,
    readings,
    streams_sql,
)
from foregauge.schemas import (
    ACTUAL,
    DIM_CITIES,
    FACT_ACTUAL,
    FACT_FORECAST,
    HOURLY_ARCHIVE,
    RAW_READINGS,
    RAW_SNAPSHOTS,
    STAR_TABLES,
)
from foregauge.sources.store import Store
from foregauge.sources.tables import bootstrap_tables, read_table
from tests.building import (
    city,
    append_export_file,
    make_config_entry,
    fact,
    make_dataframe,
    location,
    reading,
    make_snapshot,
    corrupt_files,
    values,
    write_tables,
)
from tests.comparing import assert_same_table, run_duckdb_sql

BATCHES_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([23, 24]), st.integers(-1, 1), st.none() | st.integers(-60, 80)
    ),
    min_size=8,
    max_size=20,
).map(lambda rows: [reading(reading_id, *row) for reading_id, row in enumerate(rows)])


@pytest.mark.parametrize(
    "plan", [loads.run_etl, loads.backfill_from_archive, loads.run_city_keyed_etl]
)
def test_load_is_idempotent(spark, awkward_dir, output_dir, plan):
    first_run_df = plan(spark, awkward_dir, output_dir)
    listings = set(Path(output_dir).rglob("*.json"))
    assert_same_table(plan(spark, awkward_dir, output_dir), first_run_df)
    assert set(Path(output_dir).rglob("*.json")) == listings


@pytest.mark.parametrize(
    ("load", "step"), [(loading.load_readings, -1), (loading.merge_readings, 1)]
)
@given(rows=BATCHES_STRATEGY, cut=st.integers(0, 8))
def test_overlapping_batches_are_deduplicated_by_key(
    spark, tmp_path_factory, load, step, rows, cut
):
    store = Store(spark, tmp_path_factory.mktemp("store"))
    for batch in (rows[: cut + 3], rows[cut:]):
        load(store, make_dataframe(spark, RAW_READINGS, batch[::-1]))

    temperature_by_key = {
        (row["time"], row["lead_time"]): row["temperature_2m"] for row in rows[::step]
    }
    expected = sorted(
        (*key, value and max(-40, min(60, value)))
        for key, value in temperature_by_key.items()
    )
    assert (
        values(loading.read_facts(store), "time", "lead_time", "temperature_2m")
        == expected
    )


def test_hourly_job_inserts_new_cities_and_quarantines_invalid_responses(
    spark, tmp_path, store
):
    data_dir = write_tables(
        tmp_path,
        dim_cities=[city(7, "Stored")],
        city_config=[
            make_config_entry(1, "Renamed"),
            make_config_entry(2, "New", (1, 2)),
            make_config_entry(3, "Again", (1, 2)),
        ],
        raw_snapshots=[
            make_snapshot(1, 0, location(0, [1, 2])),
            make_snapshot(2, 0, None, None),
        ],
    )
    loads.run_etl(spark, data_dir, store.root.path)
    assert values(store.read(DIM_CITIES), "city_id", "city_name") == [
        (7, "Stored"),
        (8, "New"),
    ]
    assert values(store.read(REJECTED_SNAPSHOTS), "snapshot_id", "reason") == [
        (2, "fetch_failed")
    ]
    assert (
        not spark.sparkContext._jsc.getPersistentRDDs()
    ), "the staged batch was not released"


def test_hourly_job_skips_loaded_snapshots_and_loads_late_arrivals(spark, store):
    def append_and_load(*rows: dict) -> list:
        store.append(RAW_SNAPSHOTS, make_dataframe(spark, RAW_SNAPSHOTS, rows))
        log_df = loads.load_new_snapshots(spark, store.root.path, store.root.path)
        return values(
            log_df.drop("fetch_time", "humidity_clamped", "probability_clamped")
        )

    initial_log = append_and_load(
        make_snapshot(1, 0, location(0, [1, 99, None])), make_snapshot(2, 0, "{")
    )
    assert initial_log == [(1, True, 3, 1, 1, 2, 0), (2, False, 0, 0, 0, 0, 0)]
    corrupt_files(store.root / RAW_SNAPSHOTS.name)
    late_snapshot = make_snapshot(3, -840, location(-840, [3]))
    rerun_snapshot = make_snapshot(4, 0.5, location(0, [4] * 4))
    assert append_and_load(late_snapshot, rerun_snapshot) == [
        *initial_log,
        (3, True, 1, 0, 1, 0, 0),
        (4, True, 4, 0, 0, 1, 3),
    ]
    assert values(loading.read_facts(store), "temperature_2m") == [1, 3, 4, 60, None]


@pytest.mark.parametrize("failing", ["fact_forecast", "load_log"])
def test_hourly_job_recovers_from_write_failure_with_same_load_log(
    spark, awkward_dir, output_dir, monkeypatch, failing
):
    original_append = Store.append

    def failing_append(store, table, *args, **kwargs):
        if table.name == failing:
            raise ConnectionError("storage went away")
        return original_append(store, table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Store, "append", failing_append)
        loads.load_new_snapshots(spark, awkward_dir, output_dir)
    log_df = loads.load_new_snapshots(spark, awkward_dir, output_dir)
    assert_same_table(log_df, run_duckdb_sql(awkward_dir, loads_sql.LOAD_NEW_SNAPSHOTS))
    assert_same_table(
        loading.read_facts(Store(spark, output_dir)),
        run_duckdb_sql(awkward_dir, loads_sql.RUN_ETL),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_staged_readings_have_ordered_ids_and_match_direct_load(
    spark, request, output_dir, tables
):
    data_dir = request.getfixturevalue(tables)
    staged_df = loads.stage_readings(spark, data_dir, output_dir)
    expected = run_duckdb_sql(data_dir, loads_sql.STAGED_READINGS_WITHOUT_IDS)
    assert_same_table(staged_df.drop("series_id", "reading_id"), expected)
    for columns in (["series_id"], ["hour_pos", "reading_id"]):
        ids = [
            row[-1]
            for row in values(
                staged_df.select("snapshot_id", "location_pos", *columns).distinct()
            )
        ]
        assert ids == sorted(set(ids))
    assert_same_table(
        loads.load_facts(spark, output_dir),
        run_duckdb_sql(data_dir, streams_sql.STREAM_INGEST),
    )


def test_restaging_preserves_existing_ids_and_assigns_higher_ids(
    spark, tmp_path, output_dir
):
    states = []
    for rows in (
        [make_snapshot(5, 0, [location(0, [1, 2]), location(0, [3])])],
        [],
        [make_snapshot(2**60, -99, location(0, [4]))],
    ):
        append_export_file(tmp_path, RAW_SNAPSHOTS, rows)
        staged_df = loads.stage_readings(spark, str(tmp_path), output_dir)
        states.append(values(staged_df, "reading_id", "series_id", "temperature_2m"))
    assert states[0] == states[1] == states[2][:3]
    assert [temperature for *_, temperature in states[2]] == [1, 2, 3, 4]


def test_hourly_archive_replay_restores_latest_response_per_hour(
    spark, sample_dir, store
):
    collection.archive_snapshots(spark, sample_dir, store.root.path)
    expected = run_duckdb_sql(sample_dir, loads_sql.FACTS_OF_LAST_RESPONSE_PER_HOUR)
    for _ in range(2):
        assert_same_table(
            loads.replay_hourly_archive(spark, store.root.path, store.root.path),
            expected,
        )
    reconciliation_df = store.read(HOURLY_ARCHIVE_CHECK)
    assert set(values(reconciliation_df, "absent_count")) == {0}
    assert (
        reconciliation_df.count() + store.read(REJECTED_ENTRIES).count()
        == store.read(HOURLY_ARCHIVE).count()
    )


@pytest.mark.parametrize(
    ("keep", "replay"),
    [
        (collection.archive_snapshots, loads.replay_hourly_archive),
        (collection.partitioned_archive, loads.replay_daily_archive),
    ],
)
def test_high_volume_day_is_decoded_in_small_partitions(
    spark, tmp_path, store, monkeypatch, keep, replay
):
    rows = [
        make_snapshot(n, 1, location(1, [5], (n / 10, 0)), collector_id=n)
        for n in range(400)
    ]
    keep(spark, write_tables(tmp_path, raw_snapshots=rows), store.root.path)
    bytes_per_task = 10 * len(rows[0]["body"])
    monkeypatch.setattr(
        "foregauge.sources.archive.BODY_BYTES_PER_TASK", bytes_per_task, raising=False
    )
    original_load_decoded = loading.load_decoded
    partition_sizes = []

    def load_decoded_spy(target, decoded_df, *args):
        partition_sizes.extend(
            values(decoded_df.groupBy(F.spark_partition_id()).count(), "count")
        )
        return original_load_decoded(target, decoded_df, *args)

    monkeypatch.setattr(loading, "load_decoded", load_decoded_spy)
    restored_df = replay(spark, store.root.path, store.root.path)
    assert values(restored_df, "latitude") == [n / 10 for n in range(400)]
    assert max(partition_sizes) <= 25


def test_actual_before_midnight_is_not_duplicated_by_next_day_fetch(spark, store):
    for fetch_hour in (23, 24):
        response = make_snapshot(fetch_hour, fetch_hour, location(23.5, [fetch_hour]))
        loading.load_snapshots(store, make_dataframe(spark, RAW_SNAPSHOTS, [response]))
    assert values(loading.read_facts(store), "fact", "temperature_2m") == [
        ("actual", 23)
    ]


def test_only_optional_measures_may_be_missing(spark, tmp_path):
    rows = []
    for hour, missing_measure in enumerate(["rain", "pressure_msl", None]):
        body = location(hour, [hour])
        body["hourly"].pop(missing_measure, None)
        rows.append(make_snapshot(hour, hour, body))
    data_dir = write_tables(tmp_path, raw_snapshots=rows)
    facts_df = loads.run_etl(spark, data_dir, optional_measures=["rain"])
    assert values(facts_df, "temperature_2m", "rain") == [(0, None), (2, 1)]


def test_daily_archive_replays_selected_dates(spark, tmp_path, output_dir):
    rows = [
        make_snapshot(hour, hour + 0.1, location(hour, [hour])) for hour in (1, 30, 50)
    ]
    collection.partitioned_archive(
        spark, write_tables(tmp_path, raw_snapshots=rows), output_dir
    )
    facts_df = loads.replay_daily_archive(
        spark, output_dir, output_dir, ["2026-07-31", "2020-01-01"]
    )
    assert values(facts_df, "temperature_2m") == [30]
    facts_df = loads.replay_daily_archive(spark, output_dir, output_dir)
    assert values(facts_df, "temperature_2m") == [1, 30, 50]


def test_strict_mode_writes_no_facts_if_any_response_is_invalid(spark, store):
    rows = [make_snapshot(1, 0, location(0, [1, 2])), make_snapshot(2, 0, "[]")]
    with pytest.raises(RejectedInputError):
        loading.load_snapshots(
            store, make_dataframe(spark, RAW_SNAPSHOTS, rows), strict=True
        )
    assert not any(store.exists(table) for table in STAR_TABLES)


def test_rerun_completes_load_that_failed_between_writes(spark, store, monkeypatch):
    null_key_reading = reading(3, 1, 0, 9.0, (None, 1.0))
    batch_df = make_dataframe(
        spark,
        RAW_READINGS,
        [reading(1, 1, 0, 5.0), reading(2, 2, 1, 6.0), null_key_reading],
    )
    original_append = store.append

    def fail_on_forecast_append(table, *args):
        if table is FACT_FORECAST:
            raise ConnectionError("storage went away")
        return original_append(table, *args)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(store, "append", fail_on_forecast_append)
        loading.load_readings(store, batch_df)
    assert values(loading.read_facts(store), "fact") == ["actual"]
    loading.load_readings(store, batch_df)
    assert values(loading.read_facts(store), "fact") == ["actual", "forecast"]
    assert values(store.read(REJECTED_READINGS), "reading_id", "reason") == [
        (3, "null_key")
    ]


def test_task_retries_do_not_lose_or_duplicate_rows(spark, awkward_dir, store):
    @F.udf("long")
    def fail_first_attempt(reading_id):
        if not TaskContext.get().attemptNumber():
            raise ConnectionError("executor lost")
        return reading_id

    bootstrap_tables(store, awkward_dir, [FACT_ACTUAL, FACT_FORECAST])
    batch_df = read_table(spark, awkward_dir, RAW_READINGS)
    loading.load_readings(
        store, batch_df.withColumn("reading_id", fail_first_attempt("reading_id"))
    )
    assert_same_table(
        loading.read_facts(store), run_duckdb_sql(awkward_dir, loads_sql.LOAD_FACTS)
    )


def test_validate_and_load_quarantines_rejects_and_counts_them_per_rule(spark, store):
    rows = [
        reading(1, 1, 0, 99.0, precipitation=-1.0),
        *[reading(2, 1, 0, 61.0)] * 2,
        reading(3, 1, 0, 5.0, (0.0, 0.0)),
        reading(4, 1, 0, 5.0, time=None),
        reading(5, 3, 2, 5.0),
        reading(6, 4, 3, 6.0),
    ]
    cities_df = make_dataframe(spark, DIM_CITIES, [city(1, "A")])
    counts = city_keyed.validate_and_load(
        store, make_dataframe(spark, RAW_READINGS, rows), cities_df
    )
    assert counts == {
        "temperature_2m": 3,
        "precipitation": 1,
        "unknown_place": 1,
        "null_time": 1,
    }
    assert values(store.read(REJECTED_READINGS), "reading_id") == [1, 2, 3, 4]
    stored_rows = values(city_keyed.read_city_facts(store), "fact", "lead_time_hours")
    assert stored_rows == [("actual", 2), ("forecast", 3)]


def test_migration_rerun_preserves_existing_ids_and_assigns_higher_ids(spark, store):
    cities_df = make_dataframe(spark, DIM_CITIES, [city(1, "A")])
    states = []
    for hours in ([5, 30], [1, 5, 30]):
        actuals_df = make_dataframe(
            spark, FACT_ACTUAL, [fact(hour, 0, 1.0) for hour in hours]
        )
        city_keyed.migrate(store, {ACTUAL: actuals_df}, cities_df)
        states.append(
            values(store.read(city_keyed.CITY_ACTUALS), "id", "observed_time")
        )
    first_run, second_run = states
    assert second_run[:2] == first_run
    assert second_run[2][0] > first_run[1][0]


def test_range_validation_writes_each_reading_to_exactly_one_table(
    spark, tmp_path, store
):
    rows = [
        reading(1, 1, 0, 60.0),
        reading(2, 1, 0, float("nan")),
        *[reading(3, 1, 0, 61.0)] * 2,
    ]
    readings.reject_out_of_range(
        spark, write_tables(tmp_path, raw_readings=rows), store.root.path
    )
    assert values(store.read(readings.READINGS_IN_RANGE), "reading_id") == [1, 2]
    assert values(store.read(readings.READINGS_OUT_OF_RANGE), "reading_id") == [3, 3]


def test_drop_mode_returns_only_complete_readings(spark, awkward_dir):
    complete_df = readings.handle_missing(spark, awkward_dir).filter("complete")
    assert not complete_df.isEmpty()
    assert_same_table(
        readings.handle_missing(spark, awkward_dir, drop=True), complete_df
    )
