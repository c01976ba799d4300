"""Small test tables covering edge cases that are rare in real data.

All data is synthetic, including the deliberately corrupted responses. The timestamps span a
daylight saving transition and a month boundary. The coordinates include positive and negative
zero, a pole and both sides of the antimeridian.
"""

import json
import random
from datetime import datetime
from pathlib import Path

from foregauge.schemas import MEASURES
from tests.building import (
    BASE_TIME,
    at,
    city,
    make_config_entry,
    fact,
    location,
    make_snapshot,
    write_tables,
)

DST_START_HOUR = int((datetime(2026, 3, 29) - BASE_TIME).total_seconds() // 3600)
HOURS = [*range(DST_START_HOUR, DST_START_HOUR + 80), *range(-3, 14), 6.5]
FETCH_HOURS = [
    DST_START_HOUR - 150,
    DST_START_HOUR - 20,
    DST_START_HOUR + 1,
    DST_START_HOUR + 2,
    DST_START_HOUR + 30,
    -13,
    2,
    9,
]

CITIES = [
    city(3, "Velmora", (0.0, 0.0), "North"),
    city(8, "Velmora", (12.5, 179.999), "South"),
    city(9, "QUOL", (89.999, 10.0), "North"),
    city(15, "O'Drannick", (-33.0, 70.123456789012345)),
    city(16, "Straße ", (48.0, 8.0)),
    city(40, None, (5.0, 5.0), "north"),
]
PLACES = [
    *[(row["latitude"], row["longitude"]) for row in CITIES if row["city_id"] != 16],
    (12.5, -179.99),
    (12.5, -179.965),
    (89.999, -170.0),
    (-60.0, 0.0),
]


def write_edge_case_tables(folder: Path) -> str:
    rng = random.Random(7)
    fact_keys = [
        (hour, hour, coordinates) for coordinates in PLACES[:-1] for hour in HOURS
    ]
    fact_keys += [
        (hour, fetch_hour, coordinates)
        for coordinates in PLACES
        for fetch_hour in FETCH_HOURS
        for hour in HOURS
        if -3 <= hour - fetch_hour <= 200 and abs(hour - fetch_hour) >= 1
    ]
    facts = [_make_fact(rng, *key) for key in fact_keys if rng.random() > 0.02]
    bodies = _make_response_bodies(rng)
    return write_tables(
        folder,
        dim_cities=CITIES,
        city_config=_make_config_entries(),
        fact_actual=[row for row in facts if row["lead_time"] == 0],
        fact_forecast=[row for row in facts if row["lead_time"] != 0],
        raw_readings=_make_readings(rng),
        raw_snapshots=_make_snapshots(rng, bodies),
        archive_files=_make_archive_files(bodies),
        location_series=_make_series(rng),
    )


def _randomize_zero_signs(rng: random.Random, coordinates: tuple) -> tuple:
    return tuple(
        rng.choice([0.0, -0.0]) if value == 0 else value for value in coordinates
    )


def _make_fact(
    rng: random.Random, hour: float, fetch_hour: float, coordinates: tuple
) -> dict:
    measures = {name: rng.randrange(-20, 400) / 4 for name in MEASURES} | {
        "temperature_2m": rng.randrange(-10, 20) / 4,
        "rain": rng.choice([0.0, 0.5, 0.5, 2.0]),
        "precipitation": rng.choice([0.0, 1.0]),
        "precipitation_probability": rng.choice([0.0, 9.5, 10.0, 55.0, 100.0, 101.0]),
        "pressure_msl": rng.choice([990.0, 1000.0, 1004.0, 1005.0]),
        "wind_direction_10m": rng.choice([0.0, 10.0, 45.0, 350.0, 360.0, -30.0, 725.0]),
    }
    sampled_measures = {
        name: value for name, value in measures.items() if rng.random() > 0.02
    }
    row = fact(
        hour, int(hour - fetch_hour), None, _randomize_zero_signs(rng, coordinates)
    )
    return row | sampled_measures | {"fetch_time": at(fetch_hour // 1)}


def _make_readings(rng: random.Random) -> list[dict]:
    rows = []
    for reading_id in rng.sample(range(-50, 2000), 700):
        fetch_hour = rng.choice(
            [DST_START_HOUR + 1, DST_START_HOUR + 2, DST_START_HOUR + 3, 2, 9, 14, 15]
        )
        hour = fetch_hour + rng.choice([-1.5, -1, -0.5, 0, 0.5, 1, 1.5, 2, 3, 5, 24])
        row = {
            "reading_id": reading_id,
            **_make_fact(rng, hour, fetch_hour, rng.choice(PLACES)),
        }
        for name in rng.sample(MEASURES, 3):
            row[name] = rng.choice([None, float("nan"), 999.9, -41.0, row.get(name)])
        if rng.random() < 0.05:
            row[rng.choice(["time", "latitude", "longitude"])] = None
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


def _make_config_entries() -> list[dict]:
    locations = [
        *PLACES,
        (-0.0, 0.0),
        (-60.0, -0.0),
        (None, 3.0),
        *[(95.0, 0.0)] * 2,
        (1.0, 2.0),
    ]
    names = ['A "quoted"\nname', None, "", "  ", "\xa0", "Łąka"]
    return [
        make_config_entry(
            100 - 7 * index, names[index % len(names)], coordinates, index % 3
        )
        for index, coordinates in enumerate(locations)
    ]


def _make_location(rng: random.Random) -> dict:
    temperatures = [
        rng.choice([None, 1, 2.5, 75, -1e2]) for _ in range(rng.randrange(6))
    ]
    first_hour = rng.choice([DST_START_HOUR, DST_START_HOUR + 1.5, 0, 1.5, 8])
    return location(
        first_hour, temperatures, _randomize_zero_signs(rng, rng.choice(PLACES[:3]))
    )


def _make_response_bodies(rng: random.Random) -> list[str]:
    valid_location = location(0, [1.0, 2.0])
    valid_json = json.dumps(valid_location)
    invalid_overrides = [
        {"rain": [1]},
        {"rain": None},
        {"rain": ["1", 2]},
        {"time": [None, "2026-07-30"]},
    ]
    return [
        *[
            json.dumps([_make_location(rng) for _ in range(3)], indent=1)
            for _ in range(14)
        ],
        *[
            json.dumps(
                [
                    valid_location,
                    valid_location | {"hourly": valid_location["hourly"] | override},
                ]
            )
            for override in invalid_overrides
        ],
        json.dumps(location(0, []) | {"unit": "°C "}, ensure_ascii=False),
        *[
            valid_json,
            valid_json[:-1],
            valid_json + "]",
            f"[{valid_json},null]",
            "[]",
            "",
            "<html>\r\n</html>",
        ],
    ]


def _make_snapshots(rng: random.Random, bodies: list[str]) -> list[dict]:
    hours = [DST_START_HOUR + 2, 1, 2, 9]
    responses = [(body, 200) for body in bodies]
    responses += [(bodies[0], 429), (bodies[1], None), (None, None), (None, 200)]
    return [
        make_snapshot(index, rng.choice(hours) + rng.random(), body, status, index % 4)
        for index, (body, status) in enumerate(rng.sample(responses, len(responses)))
    ]


def _make_archive_files(bodies: list[str]) -> list[dict]:
    names = [
        "raw_weahter_2026-03-29_02-00.json",
        "2026/07/30/weather_02-00.json.gz",
        "raw_weahter_2026-07-30_01-30.json",
        "2026/07/30/weather_09-00.json.gz",
    ]
    invalid_names = [
        "raw_weahter_2026-02-30_02-00.json",
        "2026/07/30/weather_24-00.json.gz",
    ]
    invalid_names += [names[0] + ".tmp", names[0].upper(), names[0] + "\n"]
    files = [(names[index % len(names)], body) for index, body in enumerate(bodies)]
    files += [(name, bodies[0]) for name in invalid_names]
    return [
        {"file_path": f"c{n}/{name}", "body": body}
        for n, (name, body) in enumerate(files)
    ]


def _make_series(rng: random.Random) -> list[dict]:
    fetch_stamps = ["2026-03-29_02-00", "2026-07-30_02-00", "2026-07-30_01-30"]
    rows = [
        {"fetch_stamp": rng.choice(fetch_stamps), **_make_location(rng)}
        for _ in range(30)
    ]
    valid_row = {"fetch_stamp": fetch_stamps[0], **location(0, [1.0, 2.0])}
    rows += [
        valid_row | {"fetch_stamp": text}
        for text in ["", "2026-07-30T02:00", fetch_stamps[0] + " "]
    ]
    rows += [valid_row | {"hourly": None}, valid_row | {"latitude": None}]
    invalid_times = [None, "2026-07-30T02:00:30", "2026-07-30 02:00"]
    invalid_times += ["2026-02-29T00:00", "2026-07-30T02:00\n"]
    invalid_overrides = [{"time": ["2026-07-30T05:00", text]} for text in invalid_times]
    invalid_overrides += [{"time": None}, {"rain": None}, {"rain": [1.0]}]
    rows += [
        valid_row | {"hourly": valid_row["hourly"] | override}
        for override in invalid_overrides
    ]
    return [{"series_id": 500 - index, **row} for index, row in enumerate(rows)]
