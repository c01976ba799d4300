"""Streams must end with the same table however they were cut into batches and restarted."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from foregauge.jobs.quarantine import REJECTED_SNAPSHOTS
from foregauge.plans import streams, streams_sql
from foregauge.schemas import FACT_ACTUAL, FACT_FORECAST, RAW_READINGS, RAW_SNAPSHOTS
from foregauge.streaming.sinks import FETCH_HEALTH
from tests.building import (
    INPUT_TABLES,
    append_export_file,
    make_dataframe,
    location,
    make_snapshot,
    values,
    write_tables,
)
from tests.comparing import assert_same_table, run_duckdb_sql

# The tables that each stream follows, and the order in which their rows are delivered.
FEEDS = {
    streams.stream_ingest: {RAW_SNAPSHOTS: ("snapshot_id", "ascending")},
    streams.stream_dedup: {RAW_READINGS: ("reading_id", "ascending")},
    streams.stream_latest_forecast: {RAW_READINGS: ("rain", "ascending")},
    streams.stream_fetch_health: {RAW_SNAPSHOTS: ("snapshot_id", "descending")},
    streams.stream_error_curves: {
        FACT_ACTUAL: ("time", "descending"),
        FACT_FORECAST: ("time", "ascending"),
    },
}


def delete_last_checkpoint_commit(output_dir: str) -> None:
    """Leave the progress as after a crash between a batch's writes and its commit."""
    (commits,) = Path(output_dir).glob("_progress/*/commits")
    last = max(int(path.name) for path in commits.glob("[0-9]*"))
    for name in (str(last), f".{last}.crc"):
        (commits / name).unlink()


@pytest.mark.parametrize("plan", FEEDS)
def test_restarts_and_replays_do_not_matter(
    spark, awkward_dir, tmp_path, output_dir, plan
):
    given = {
        table: pq.read_table(f"{awkward_dir}/{table.name}.parquet")
        for table in INPUT_TABLES
    }

    def deliver_third(number: int) -> None:
        for table, order in FEEDS[plan].items():
            rows = given[table].sort_by([order]).to_pylist()
            append_export_file(
                tmp_path,
                table,
                rows[number * len(rows) // 3 : (number + 1) * len(rows) // 3],
            )

    deliver_third(0)
    fixed = {
        table.name: given[table].to_pylist()
        for table in given.keys() - FEEDS[plan].keys()
    }
    data_dir = write_tables(tmp_path, **fixed)
    sql = getattr(streams_sql, plan.__name__.upper())
    assert_same_table(plan(spark, data_dir, output_dir), run_duckdb_sql(data_dir, sql))

    delete_last_checkpoint_commit(output_dir)
    deliver_third(1)
    deliver_third(2)
    final = plan(spark, data_dir, output_dir, files_per_batch=1)
    assert_same_table(final, run_duckdb_sql(awkward_dir, sql))
    assert len(list(Path(output_dir).glob("_progress/*/commits/[0-9]*"))) == 3


def test_a_restart_does_not_read_finished_files_again(spark, tmp_path, store):
    append_export_file(
        tmp_path, RAW_SNAPSHOTS, [make_snapshot(1, 0, location(0, [1.0]))]
    )
    streams.stream_ingest(spark, str(tmp_path), store.root.path)
    (finished,) = (tmp_path / "raw_snapshots.parquet").iterdir()
    finished.write_text("made unreadable for the test")

    rerun = make_snapshot(2, 0.5, location(0, [2.0]))
    late = make_snapshot(3, -900, location(-900, [3.0]))
    append_export_file(tmp_path, RAW_SNAPSHOTS, [rerun, late, make_snapshot(4, 1, "")])
    facts = streams.stream_ingest(spark, str(tmp_path), store.root.path)
    assert values(facts, "temperature_2m") == [1.0, 3.0]
    assert values(store.read(REJECTED_SNAPSHOTS), "snapshot_id") == [4]


def test_a_running_stream_picks_up_new_files(spark, tmp_path, store):
    def wait_for_requests(count: int) -> None:
        deadline = time.monotonic() + 300
        while values(store.read(FETCH_HEALTH), "request_count") != [count]:
            assert not running.done(), running.result()
            assert time.monotonic() < deadline
            time.sleep(0.2)

    store.create(FETCH_HEALTH)
    append_export_file(tmp_path, RAW_SNAPSHOTS, [make_snapshot(1, 0, None, None)])
    with ThreadPoolExecutor(1) as pool:
        folders = str(tmp_path), store.root.path
        running = pool.submit(
            streams.stream_fetch_health, spark, *folders, every="1 second"
        )
        try:
            wait_for_requests(1)
            append_export_file(tmp_path, RAW_SNAPSHOTS, [make_snapshot(2, 0.5, "{}")])
            wait_for_requests(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert values(
        running.result(), "failed_count", "rerun_count", "unserved_count"
    ) == [(1, 1, 0)]


def test_a_stream_sees_only_committed_writes_of_a_store(spark, tmp_path, store):
    def write(snapshot_id: int, expected_count: int) -> None:
        rows = make_dataframe(
            spark, RAW_SNAPSHOTS, [make_snapshot(snapshot_id, snapshot_id, "{}")]
        )
        store.replace(RAW_SNAPSHOTS, rows, folders=(), expected_count=expected_count)

    write(1, expected_count=1)
    with pytest.raises(RuntimeError):
        write(2, expected_count=0)
    write(3, expected_count=1)
    health = streams.stream_fetch_health(
        spark, store.root.path, str(tmp_path), files_per_batch=1
    )
    assert [moment.hour for moment in values(health, "fetch_time")] == [1, 3]
