"""Builders for small test tables and responses. All weather data is synthetic."""

import json
import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from foregauge import schemas
from foregauge.schemas import MEASURES, Table

INPUT_TABLES = [
    schemas.CITY_CONFIG,
    schemas.SERVICE_ANSWERS,
    schemas.RAW_SNAPSHOTS,
    schemas.ARCHIVE_FILES,
    schemas.LOCATION_SERIES,
    schemas.RAW_READINGS,
    *schemas.STAR_TABLES,
]
BASE_TIME = datetime(2026, 7, 30)
DEFAULT_LOCATION = (10.5, 20.25)

Coordinates = tuple[float | None, float | None]


def at(hours: float) -> datetime:
    return BASE_TIME + timedelta(hours=hours)


def location_fields(coordinates: Coordinates) -> dict:
    return dict(zip(schemas.LOCATION_KEY, coordinates))


def city(
    city_id: int,
    name: str | None,
    coordinates: Coordinates = DEFAULT_LOCATION,
    country: str | None = None,
) -> dict:
    return {
        "city_id": city_id,
        "city_name": name,
        "country": country,
        **location_fields(coordinates),
    }


def make_config_entry(
    entry_id: int,
    name: str | None,
    coordinates: Coordinates = DEFAULT_LOCATION,
    collector_id: int = 1,
) -> dict:
    request_fields = {
        "request_latitude": coordinates[0],
        "request_longitude": coordinates[1],
    }
    entry_fields = {
        "entry_id": entry_id,
        "collector_id": collector_id,
        "city_name": name,
    }
    return {**entry_fields, **request_fields, **location_fields(coordinates)}


def fact(
    hour: float,
    lead_time: int,
    temperature: float | None,
    coordinates: Coordinates = DEFAULT_LOCATION,
    **overrides,
) -> dict:
    time_fields = {
        "time": at(hour),
        "fetch_time": at(hour - lead_time),
        "lead_time": lead_time,
    }
    return {
        **time_fields,
        "temperature_2m": temperature,
        **location_fields(coordinates),
        **overrides,
    }


def reading(reading_id: int, *args, **kwargs) -> dict:
    return {"reading_id": reading_id, **fact(*args, **kwargs)}


def location(
    first_hour: float,
    temperatures: Sequence,
    coordinates: Coordinates = DEFAULT_LOCATION,
) -> dict:
    """Build one location of a response, with hourly temperatures and all other measures set to 1."""
    times = [
        f"{at(first_hour + offset):%Y-%m-%dT%H:%M}"
        for offset in range(len(temperatures))
    ]
    hourly = {"time": times, **{name: [1] * len(times) for name in MEASURES}}
    return {
        **location_fields(coordinates),
        "hourly": {**hourly, "temperature_2m": list(temperatures)},
    }


def make_snapshot(
    snapshot_id: int,
    hour: float,
    body: object,
    status: int | None = 200,
    collector_id: int = 1,
) -> dict:
    return {
        "snapshot_id": snapshot_id,
        "collector_id": collector_id,
        "fetched_at": at(hour),
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, (dict, list)) else body,
    }


def make_service_response(
    answer_id: int,
    coordinates: Coordinates,
    hour: float,
    body: object,
    status: int | None = 200,
    attempt: int = 1,
) -> dict:
    request_fields = {"answer_id": answer_id, "asked_at": at(hour), "attempt": attempt}
    return {
        **make_snapshot(answer_id, hour, body, status),
        **request_fields,
        **dict(zip(schemas.REQUEST_COORDINATES, coordinates)),
    }


def corrupt_files(folder: str | Path, pattern: str = "**/*.parquet") -> None:
    """Corrupt the matching files so a test can verify that a job does not read them."""
    paths = list(Path(folder).glob(pattern))
    assert paths, f"nothing matches {pattern}"
    for path in paths:
        path.write_text("made unreadable for the test")


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(folder: Path, **rows_by_table: Iterable[dict]) -> str:
    """Export all input tables to a directory. Tables that are not given are written empty."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        path = folder / f"{table.name}.parquet"
        if not path.is_dir():
            pq.write_table(
                make_arrow_table(table, rows_by_table.pop(table.name, [])), path
            )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(folder)


def append_export_file(folder: Path, table: Table, rows: Iterable[dict]) -> None:
    """Add a file to a table's export, with a modification time a month after the previous one."""
    export_dir = folder / f"{table.name}.parquet"
    export_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(export_dir.iterdir()))
    temp_path = export_dir / ".draft"
    pq.write_table(make_arrow_table(table, rows), temp_path)
    os.utime(temp_path, (0, at(720 * file_index).timestamp()))
    temp_path.rename(export_dir / f"delivery-{file_index}.parquet")


def values(df: DataFrame, *columns: str) -> list:
    """Collect columns as sorted tuples, or as sorted scalars if one is given. Nulls sort last."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    sorted_rows = sorted(
        rows, key=lambda row: [(value is None, value) for value in row]
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows
