"""Tests for the city list, fetching and archiving. The service is mocked and needs no network."""

import gzip
import io
import json
import urllib.error
import urllib.request
from datetime import date
from pathlib import Path

import pytest

from foregauge.jobs import archiving
from foregauge.jobs.quarantine import REJECTED_FILES, REJECTED_READINGS
from foregauge.operators.cities import build_forecast_requests
from foregauge.plans import audits, collection, loads, streams
from foregauge.schemas import CITY_CONFIG, DIM_CITIES, MEASURES, RAW_SNAPSHOTS
from foregauge.sources.archive import read_daily_archive, read_file_tree
from foregauge.sources.service import LiveService, http_transport, send_requests
from foregauge.sources.store import Store
from tests.building import (
    make_service_response,
    at,
    city,
    make_config_entry,
    make_dataframe,
    location,
    make_snapshot,
    values,
    write_tables,
)
from tests.comparing import assert_same_table

EDGE_CASE_BODIES = ["", "\n", "line\r\nbreaks\n", '"quoted" \\ °C   \0 😀', "null"]


def test_long_city_list_is_batched_into_ordered_requests(spark):
    entries = [make_config_entry(1000 - 10 * i, "A", (float(i), 0.0)) for i in range(7)]
    entries += [
        make_config_entry(5, "B", (1.0, 1.0), collector_id=2),
        make_config_entry(6, "Off", (91.0, 0.0)),
    ]
    requests_df = build_forecast_requests(
        make_dataframe(spark, CITY_CONFIG, entries), most_locations=3
    )
    expected = [(1, [0]), (1, [3, 2, 1]), (1, [6, 5, 4]), (2, [1])]
    assert values(requests_df, "collector_id", "latitudes") == expected


def test_retries_transient_errors_and_records_permanent_failures(spark, tmp_path):
    call_log_path = tmp_path / "calls"

    def fake_transport(params):
        with call_log_path.open("a") as log:
            log.write(params["latitude"] + "\n")
        attempts = call_log_path.read_text().split().count(params["latitude"])
        if params["latitude"] == "4.0":
            raise TimeoutError("no answer")
        statuses = {"1.0": 200, "2.0": 429 if attempts == 1 else 200, "3.0": 400}
        return statuses[params["latitude"]], json.dumps(params)

    entries = [make_config_entry(i, "A", (float(i), 0.5), i) for i in (1, 2, 3, 4)]
    requests_df = build_forecast_requests(make_dataframe(spark, CITY_CONFIG, entries))
    responses_df = send_requests(
        requests_df, fake_transport, at(0), connections=2, first_pause_s=0
    )
    assert values(responses_df, "collector_id", "http_status", "attempts", "error") == [
        (1, 200, 1, None),
        (2, 200, 2, None),
        (3, 400, 1, None),
        (4, None, 3, "TimeoutError: no answer"),
    ]
    assert json.loads(values(responses_df, "body")[0]) == {
        "latitude": "1.0",
        "longitude": "0.5",
        "hourly": ",".join(MEASURES),
        "forecast_days": "16",
    }
    assert (
        len(call_log_path.read_text().split()) == 7
    ), "reading the result sent requests again"


def test_http_transport_returns_http_errors_as_responses(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(url, 429, "busy", {}, io.BytesIO(url.encode()))

    monkeypatch.setattr(urllib.request, "urlopen", raise_http_error)
    response = http_transport("https://weather.invalid/forecast?model=a")(
        {"latitude": "1.5,-2"}
    )
    assert response == (429, "https://weather.invalid/forecast?model=a&latitude=1.5,-2")


def test_fetched_responses_get_unique_ids_and_are_archived_and_loadable(spark, store):
    config_df = make_dataframe(
        spark,
        CITY_CONFIG,
        [
            make_config_entry(1, "A"),
            make_config_entry(2, "B", (0.0, 0.0), collector_id=2),
        ],
    )
    store.append(CITY_CONFIG, config_df)
    for run_at, temperature in [(at(5.25), 1.0), (at(5.75), 2.0)]:
        body = json.dumps(location(5, [temperature] * 2))

        def fake_transport(params, body=body):
            return (502, "busy") if params["latitude"] == "0.0" else (200, body)

        archiving.fetch(
            store, config_df, LiveService(fake_transport, run_at, 2, first_pause_s=0)
        )

    log_df = store.read(archiving.FETCH_LOG)
    assert len(set(values(log_df, "snapshot_id"))) == 4
    assert (
        values(log_df, "fetch_time", "http_status")
        == [(at(5), 200)] * 2 + [(at(5), 502)] * 2
    )
    archived_df = read_daily_archive(spark, store.root / archiving.DAILY_ARCHIVE_FOLDER)
    assert values(archived_df, "fetched_at") == [at(5.25), at(5.75)]
    facts_df = loads.run_etl(spark, store.root.path, store.root.path)
    assert values(facts_df, "fact", "temperature_2m") == [
        ("actual", 1.0),
        ("forecast", 1.0),
    ]
    assert_same_table(streams.stream_ingest(spark, store.root.path), facts_df)


def test_hourly_archive_keeps_latest_successful_response(spark, store):
    batches = [
        [make_snapshot(1, 0.1, "first"), make_snapshot(2, 1.1, "next hour")],
        [
            make_snapshot(3, 0.5, EDGE_CASE_BODIES[3]),
            make_snapshot(4, 0.9, "busy", 502),
        ],
        [make_snapshot(1, 0.1, "first")],
    ]
    for rows in batches:
        archiving.archive_by_hour(store, make_dataframe(spark, RAW_SNAPSHOTS, rows))
    assert values(store.read(archiving.HOURLY_ARCHIVE), "file_name", "body") == [
        ("raw_weahter_2026-07-30_00-00.json", EDGE_CASE_BODIES[3]),
        ("raw_weahter_2026-07-30_01-00.json", "next hour"),
    ]


def test_daily_archive_round_trip_is_lossless(spark, tmp_path):
    rows = [
        make_snapshot(i, 12.3456789 * i, body)
        for i, body in enumerate(EDGE_CASE_BODIES)
    ]
    for batch in (rows[:3], rows, rows):
        archiving.archive_by_day(
            make_dataframe(spark, RAW_SNAPSHOTS, batch), str(tmp_path)
        )
    archived_df = read_daily_archive(spark, str(tmp_path)).select(RAW_SNAPSHOTS.columns)
    assert_same_table(archived_df, make_dataframe(spark, RAW_SNAPSHOTS, rows))

    partition_df = read_daily_archive(spark, str(tmp_path), {date(2026, 8, 1)})
    (path,) = (tmp_path / "year=2026/month=8/day=1").glob("*.json.gz")
    assert [Path(name).name for name in partition_df.inputFiles()] == [path.name]
    assert json.loads(gzip.decompress(path.read_bytes()))["snapshot_id"] == 4


def test_read_file_tree_reads_whole_files_and_returns_null_body_if_corrupt(
    spark, tmp_path
):
    contents = {
        "a b+c%/plain.json": "two\nlines °\n".encode(),
        "2026/07/30/packed.json.gz": gzip.compress(b"packed\ntext"),
        "damaged.json.gz": b"made up: not gzip at all",
    }
    root = tmp_path / "raw files"
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    bodies = ["two\nlines °\n", "packed\ntext", None]
    assert dict(values(read_file_tree(spark, str(root)))) == dict(zip(contents, bodies))


def test_import_city_list_resolves_fields_by_name(spark, tmp_path, output_dir):
    entries = [
        dict(reversed(make_config_entry(1, "Łąka").items())) | {"note": "extra"},
        {"entry_id": 2},
    ]
    path = tmp_path / "cities.json"
    path.write_text(json.dumps(entries, indent=2))
    validated_df = collection.import_city_list(
        spark, output_dir, str(path), one_array=True
    )
    expected = [("Łąka", 10.5, None), (None, None, "bad_coordinates")]
    assert values(validated_df, "city_name", "latitude", "problem") == expected

    path.write_text('[{"entry_id": 1, "latitude": "10,5"}]')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED_RECORD"):
        collection.import_city_list(spark, output_dir, str(path), one_array=True)
    assert collection.build_fetch_requests(spark, output_dir).count() == 1


def test_fetch_reports_every_request(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, city_config=[make_config_entry(1, "A"), make_config_entry(2, "B")]
    )
    report_df = collection.fetch_snapshots(spark, data_dir, lambda params: (200, "°"))
    assert values(report_df, "location_count", "archived", "body_bytes") == [
        (2, True, 2)
    ]


def test_fetch_resumes_from_exported_snapshots(spark, tmp_path):
    existing_snapshots = [
        make_snapshot(1, 1, location(1, [1.0])),
        make_snapshot(7, 2, location(2, [2.0])),
    ]
    data_dir = write_tables(
        tmp_path,
        city_config=[make_config_entry(1, "A")],
        raw_snapshots=existing_snapshots,
    )
    collection.partitioned_archive(spark, data_dir, data_dir)
    body = json.dumps(location(3, [3.0]))
    report_df = collection.fetch_snapshots(
        spark, data_dir, lambda _: (200, body), data_dir, run_at=at(3)
    )
    ((snapshot_id, is_archived),) = values(report_df, "snapshot_id", "archived")
    assert snapshot_id > 7 and is_archived
    assert (
        read_daily_archive(
            spark, f"{data_dir}/{archiving.DAILY_ARCHIVE_FOLDER}"
        ).count()
        == 3
    )
    assert values(loads.run_etl(spark, data_dir, data_dir), "temperature_2m") == [
        1.0,
        2.0,
        3.0,
    ]


def test_backfill_reads_underscore_directories_and_quarantines_empty_files(
    spark, tmp_path, store
):
    name = "raw_weahter_2026-07-30_00-00.json"
    root = tmp_path / "raw"
    for subdir, text in {"_north": json.dumps(location(0, [4.0])), "south": ""}.items():
        (root / subdir).mkdir(parents=True)
        (root / subdir / name).write_text(text)
    facts_df = loads.backfill_from_archive(
        spark, str(tmp_path), store.root.path, str(root)
    )
    assert values(facts_df, "temperature_2m") == [4.0]
    assert values(store.read(REJECTED_FILES), "file_path", "reason") == [
        (f"south/{name}", "bad_json")
    ]
    reconciled_df = audits.reconcile_archive(spark, store.root.path, str(root))
    assert values(reconciled_df) == [(f"_north/{name}", at(0), 1, 1, 0, 0)]


def test_recorded_service_replays_responses_retries_and_failures(spark, tmp_path):
    a, b, c, d, unrecorded = [(float(i), 0.0) for i in range(5)]
    points_by_collector = {
        1: [a],
        2: [b, a, b],
        3: [a, c, d],
        4: [a, d],
        5: [unrecorded, a],
    }
    entries = [
        make_config_entry(10 * collector_id + i, "A", point, collector_id)
        for collector_id in points_by_collector
        for i, point in enumerate(points_by_collector[collector_id])
    ]
    responses = [
        make_service_response(1, a, 0.2, "a"),
        make_service_response(2, a, 0.1, "recorded twice"),
        make_service_response(3, b, 0.1, "busy", 429),
        make_service_response(4, b, 0.2, "b", attempt=3),
        make_service_response(5, c, 0.1, "no", 403),
        make_service_response(6, c, 0.2, "never asked", attempt=2),
        make_service_response(7, d, 0.1, "down", 503),
        make_service_response(8, d, 0.2, "too late", attempt=4),
        make_service_response(9, a, 1.5, "later"),
    ]
    data_dir = write_tables(tmp_path, city_config=entries, service_answers=responses)
    assert (
        collection.fetch_snapshots(spark, data_dir, output_dir=data_dir)
        .filter("archived")
        .count()
        == 3
    )
    log_df = Store(spark, data_dir).read(archiving.FETCH_LOG).orderBy("snapshot_id")
    assert log_df.select("http_status", "body", "attempts").collect() == [
        (200, "a", 1),
        (200, "[b,a,b]", 3),
        (403, "no", 1),
        (503, "down", 3),
        (None, None, 3),
        (200, "later", 1),
        *[(None, None, 3)] * 4,
    ]


def test_onboarding_uses_coordinates_from_first_valid_response(spark, tmp_path, store):
    points = [(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 4.0), (95.0, 5.0)]
    responses = [
        make_service_response(1, points[0], 0, location(0, [1])),
        make_service_response(2, points[1], 0, "<html>"),
        make_service_response(3, points[1], 2, location(0, [1], (9.0, 9.0))),
        make_service_response(4, points[1], 1, location(0, [1], (2.5, 2.5)), attempt=7),
        make_service_response(
            5, points[2], 0, [location(0, [1], (2.5, 2.5)), location(0, [1])]
        ),
        make_service_response(6, points[3], 0, location(0, [1]), 500),
        make_service_response(7, points[4], 0, location(0, [1])),
    ]
    entries = [make_config_entry(i, f"E{i}", point) for i, point in enumerate(points)]
    data_dir = write_tables(
        tmp_path,
        dim_cities=[city(7, "Old")],
        city_config=entries,
        service_answers=responses,
    )
    assert values(
        collection.onboard_cities(spark, data_dir, store.root.path).drop("country")
    ) == [
        (0, "known", 7, "Old", 10.5, 20.25),
        (1, "added", 8, "E1", 2.5, 2.5),
        (2, "repeated", 8, "E1", 2.5, 2.5),
        (3, "unanswered", None, None, None, None),
        (4, "bad_coordinates", None, None, None, None),
    ]
    assert (
        values(
            collection.onboard_cities(spark, data_dir, store.root.path), "status"
        ).count("known")
        == 3
    )
    assert store.read(DIM_CITIES).count() == 2


def test_collects_city_keyed_facts_from_city_file(spark, tmp_path, store):
    path = tmp_path / "cities.json"
    path.write_text(
        '{"name": "Łąka", "country": "PL", "latitude": 10.49, "longitude": 20.3}\n\n'
    )
    body = json.dumps(location(5, [10.0, None, 99.0, 16.0, None]))
    store_dir = store.root.path
    facts_df = loads.collect_city_keyed_facts(
        spark, store_dir, store_dir, str(path), lambda _: (200, body), at(5.2)
    )
    assert values(store.read(DIM_CITIES)) == [(1, "Łąka", "PL", 20.25, 10.5)]
    assert values(
        facts_df,
        "lead_time_hours",
        "fact",
        "temperature_2m",
        "filled_count",
        "missing_count",
    ) == [
        (0, "actual", 10.0, 0, 0),
        (1, "forecast", 12.0, 1, 0),
        (3, "forecast", 16.0, 0, 0),
        (4, "forecast", None, 0, 1),
    ]
    assert values(store.read(REJECTED_READINGS), "temperature_2m", "reason") == [
        (99.0, "temperature_2m")
    ]
    for gap_policy, expected in {
        "drop": [10.0, 16.0],
        "flag": [10.0, 16.0, None, None],
    }.items():
        assert (
            values(
                loads.run_city_keyed_etl(spark, store_dir, gaps=gap_policy),
                "temperature_2m",
            )
            == expected
        )
