"""Tests for response validation. The malformed bodies are synthetic."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from foregauge.jobs.quarantine import (
    REJECTED_FILES,
    REJECTED_SERIES,
    REJECTED_SNAPSHOTS,
    RejectedInputError,
)
from foregauge.operators.responses import decode_snapshots
from foregauge.plans import decoding
from foregauge.schemas import RAW_SNAPSHOTS
from tests.building import make_dataframe, location, make_snapshot, values, write_tables

VALID_RESPONSE = location(0, [1.5, None])
VALID_RESPONSE_JSON = json.dumps(VALID_RESPONSE)


def override_hourly_fields(**overrides) -> dict:
    return VALID_RESPONSE | {"hourly": VALID_RESPONSE["hourly"] | overrides}


BODIES_BY_REASON = {
    None: [
        VALID_RESPONSE,
        [VALID_RESPONSE, VALID_RESPONSE],
        location(0, []),
        override_hourly_fields(rain=[1e3, -(10**30)], unknown=["extra"]),
        VALID_RESPONSE
        | {"unreadable": "a field like any other", "listed": [None], "fence": [1]},
        "\r\n\t " + json.dumps([VALID_RESPONSE], indent=2, sort_keys=True) + "\n",
    ],
    "bad_json": [
        *["", " ", "null", "7", '"text"', "[]", "[1]", "<html></html>"],
        *[
            VALID_RESPONSE_JSON[:-1],
            VALID_RESPONSE_JSON[: len(VALID_RESPONSE_JSON) // 2],
            f"[{VALID_RESPONSE_JSON}",
            f"[{VALID_RESPONSE_JSON},]",
            f"[[{VALID_RESPONSE_JSON}]]",
        ],
        *[
            VALID_RESPONSE_JSON + suffix
            for suffix in [
                "x",
                "}",
                "]",
                "]}",
                ",null",
                VALID_RESPONSE_JSON,
                "," + VALID_RESPONSE_JSON,
                '],"x":[1',
            ]
        ],
        *[
            VALID_RESPONSE_JSON + suffix
            for suffix in [
                ",null]} <html>",
                ',null],"x":[1',
                f'],"bare":[{VALID_RESPONSE_JSON},{VALID_RESPONSE_JSON}',
            ]
        ],
        *[f"[{VALID_RESPONSE_JSON}]" + suffix for suffix in ["]", ",[]", " trailing"]],
        *[
            VALID_RESPONSE_JSON.replace("1.5", token)
            for token in ["NaN", "Infinity", "01", "1.5,"]
        ],
        VALID_RESPONSE_JSON.replace('"', "'"),
        [VALID_RESPONSE, None],
        [override_hourly_fields(rain=None), 3],
    ],
    "missing_field": [
        {},
        {"error": True, "reason": "too many requests"},
        *[
            VALID_RESPONSE | {"latitude": invalid_value}
            for invalid_value in [None, "10.5", "", True, [1]]
        ],
        *[
            VALID_RESPONSE | {"hourly": invalid_value}
            for invalid_value in [None, [], "", 1]
        ],
        *[
            override_hourly_fields(rain=invalid_value)
            for invalid_value in [None, 1, {}]
        ],
        *[
            override_hourly_fields(rain=[invalid_value, 1])
            for invalid_value in ["1", "NaN", True, [1]]
        ],
        override_hourly_fields(time="2026-07-30T00:00"),
        [override_hourly_fields(rain=[1]), override_hourly_fields(rain=None)],
    ],
    "ragged": [
        override_hourly_fields(rain=[]),
        override_hourly_fields(time=["bad"]),
        [override_hourly_fields(time=[1, 2]), override_hourly_fields(rain=[1])],
    ],
    "bad_time": [
        override_hourly_fields(time=["2026-07-30T00:00", invalid_value])
        for invalid_value in [None, 5, {}, "", "2026-07-30T25:00"]
    ],
}


@pytest.mark.parametrize("reason", BODIES_BY_REASON)
def test_rejection_reason_is_first_failed_check(spark, reason):
    rows = [
        make_snapshot(snapshot_id, 0, body)
        for snapshot_id, body in enumerate(BODIES_BY_REASON[reason])
    ]
    results = values(
        decode_snapshots(make_dataframe(spark, RAW_SNAPSHOTS, rows)),
        "snapshot_id",
        "reason",
    )
    assert results == [(snapshot_id, reason) for snapshot_id in range(len(rows))]


JSON_SUFFIXES_STRATEGY = st.lists(
    st.sampled_from(
        [
            *',]}[{" \n1',
            "null",
            ",null]}",
            '"x":',
            '"bare":[',
            '"listed":[',
            VALID_RESPONSE_JSON,
        ]
    ),
    max_size=6,
).map("".join)


@given(
    tails=st.lists(
        st.tuples(st.integers(0, 3), JSON_SUFFIXES_STRATEGY),
        min_size=100,
        max_size=100,
        unique=True,
    )
)
def test_validation_matches_strict_parser_on_truncated_and_extended_json(spark, tails):
    def is_nonempty_json(body: str) -> bool:
        try:
            return bool(json.loads(body))
        except ValueError:
            return False

    bodies = [
        valid_body[: len(valid_body) - trim_length] + suffix
        for valid_body in (VALID_RESPONSE_JSON, f"[{VALID_RESPONSE_JSON}]")
        for trim_length, suffix in tails
    ]
    rows = [
        make_snapshot(snapshot_id, 0, body) for snapshot_id, body in enumerate(bodies)
    ]
    results = values(
        decode_snapshots(make_dataframe(spark, RAW_SNAPSHOTS, rows)),
        "snapshot_id",
        "reason",
    )
    assert [reason != "bad_json" for _, reason in results] == list(
        map(is_nonempty_json, bodies)
    )


def test_failed_request_is_rejected_regardless_of_body(spark):
    rows = [
        make_snapshot(1, 0, VALID_RESPONSE, 400),
        make_snapshot(2, 0, VALID_RESPONSE, None),
        make_snapshot(3, 0, None),
    ]
    rows.append(make_snapshot(4, 0, VALID_RESPONSE, 399))
    reasons = values(
        decode_snapshots(make_dataframe(spark, RAW_SNAPSHOTS, rows)), "reason"
    )
    assert reasons == ["fetch_failed"] * 3 + [None]


def test_rejected_snapshots_are_quarantined_once_with_their_body(
    spark, tmp_path, store
):
    data_dir = write_tables(
        tmp_path,
        raw_snapshots=[
            make_snapshot(1, 0, VALID_RESPONSE),
            make_snapshot(2, 0, "{cut"),
        ],
    )
    for _ in range(2):
        decoding.validate_snapshots(spark, data_dir, store.root.path)
    rejected_rows = values(
        store.read(REJECTED_SNAPSHOTS), "snapshot_id", "body", "reason"
    )
    assert rejected_rows == [(2, "{cut", "bad_json")]


def test_strict_mode_fails_only_on_a_rejected_snapshot(spark, tmp_path):
    valid_dir = write_tables(
        tmp_path / "clean",
        raw_snapshots=[make_snapshot(1, 0, [VALID_RESPONSE, VALID_RESPONSE])],
    )
    assert values(decoding.validate_snapshots(spark, valid_dir, strict=True)) == [
        (1, None, 2, 4)
    ]
    invalid_dir = write_tables(
        tmp_path / "dirty",
        raw_snapshots=[make_snapshot(1, 0, override_hourly_fields(rain=[]))],
    )
    with pytest.raises(RejectedInputError, match="1 ragged"):
        decoding.validate_snapshots(spark, invalid_dir, strict=True)


@pytest.mark.parametrize(
    ("plan", "reasons"),
    [
        (decoding.flatten_hourly, [(2, "missing_field"), (3, "ragged")]),
        (
            decoding.transform_snapshots,
            [(1, "bad_stamp"), (2, "missing_field"), (3, "ragged")],
        ),
    ],
)
def test_invalid_series_are_quarantined(spark, tmp_path, store, plan, reasons):
    series = [
        VALID_RESPONSE,
        VALID_RESPONSE | {"fetch_stamp": "noon"},
        override_hourly_fields(rain=None),
        override_hourly_fields(rain=[1]),
    ]
    fetch_stamp = "2026-07-30_00-00"
    rows = [
        {"series_id": series_id, "fetch_stamp": fetch_stamp} | row
        for series_id, row in enumerate(series)
    ]
    plan(spark, write_tables(tmp_path, location_series=rows), store.root.path)
    rejected_df = store.read(REJECTED_SERIES).filter("hourly IS NOT NULL")
    assert values(rejected_df, "series_id", "reason") == reasons


def test_skipped_files_are_reported(spark, tmp_path, store):
    name = "raw_weahter_2026-07-30_00-00.json"
    bodies = {
        f"a/{name}": VALID_RESPONSE_JSON,
        f"a/{name}.tmp": VALID_RESPONSE_JSON,
        f"b/{name}": VALID_RESPONSE_JSON[:9],
    }
    files = [{"file_path": path, "body": body} for path, body in bodies.items()]
    decoding.read_archive_files(
        spark, write_tables(tmp_path, archive_files=files), store.root.path
    )
    skipped_files = values(store.read(REJECTED_FILES), "file_path", "reason")
    assert skipped_files == [(f"a/{name}.tmp", "bad_path"), (f"b/{name}", "bad_json")]
