"""Forecast ingestion: city configuration, API requests and raw response archiving."""

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foregauge.jobs import archiving
from foregauge.jobs.onboarding import onboard
from foregauge.operators.cities import validate_city_list, build_forecast_requests
from foregauge.schemas import CITY_CONFIG, HOURLY_ARCHIVE, LONG, RAW_SNAPSHOTS
from foregauge.sources.archive import DATE_PARTITION_COLUMNS, read_daily_archive
from foregauge.sources.city_list import read_city_list, write_city_list
from foregauge.sources.service import Transport
from foregauge.sources.tables import open_store, read_table


def read_city_config(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the city list as editable JSON, read it back and flag invalid entries."""
    export_dir = (
        open_store(spark, output_dir).root / f"city_list-{uuid.uuid4().hex[:8]}"
    )
    write_city_list(read_table(spark, data_dir, CITY_CONFIG), export_dir)
    return validate_city_list(read_city_list(spark, export_dir))


def import_city_list(
    spark: SparkSession, data_dir: str, json_path: str, one_array: bool = False
) -> DataFrame:
    """Overwrite the city list in ``data_dir`` from JSON and flag invalid entries."""
    store = open_store(spark, data_dir)
    store.replace(CITY_CONFIG, read_city_list(spark, json_path, one_array))
    return validate_city_list(store.read(CITY_CONFIG))


def onboard_cities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_path: str | None = None,
    service: str | Transport | None = None,
) -> DataFrame:
    """Add cities by name, country and coordinates, resolving each location through the service.

    Entries come from the city list in ``data_dir``, or from the plain list in ``json_path``,
    which then overwrites the list in ``output_dir``. See ``fetch_snapshots`` for ``service``.
    Returns each entry's city and its ``status``: added, known, repeated (duplicates an earlier
    entry's new location), unanswered or bad_coordinates.
    """
    client = archiving.open_service(spark, data_dir, service)
    return onboard(open_store(spark, output_dir), data_dir, client, json_path)[1]


def build_fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one batched forecast request per collector, with coordinates in city list order."""
    return build_forecast_requests(read_table(spark, data_dir, CITY_CONFIG))


def fetch_snapshots(
    spark: SparkSession,
    data_dir: str,
    service: str | Transport | None = None,
    output_dir: str | None = None,
    run_at: datetime | str | None = None,
    connections: int = 8,
    first_pause_s: float = 1.0,
) -> DataFrame:
    """Fetch forecasts for all configured cities, archive the responses and log failures.

    ``service`` is the forecast endpoint URL or a transport for it. ``connections`` caps the number
    of concurrent requests, regardless of cluster size. ``run_at`` overrides the current time.
    Without a service, every hour of ``service_answers`` in ``data_dir`` is replayed.
    Returns one row per request. Run it hourly, followed by ``run_etl`` on the same ``output_dir``.
    """
    client = archiving.open_service(
        spark, data_dir, service, run_at, connections, first_pause_s
    )
    city_config_df = read_table(spark, data_dir, CITY_CONFIG)
    fetch_log_df = archiving.fetch(
        open_store(spark, output_dir), city_config_df, client
    )
    return fetch_log_df.select("*", *_body_digest()).drop("body")


def archive_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive raw responses by collector and hour. A rerun in the same hour overwrites the entry.

    Returns the archive entries with the size and checksum of each response body.
    """
    store = open_store(spark, output_dir)
    archiving.archive_by_hour(store, read_table(spark, data_dir, RAW_SNAPSHOTS))
    archive_df = store.read(HOURLY_ARCHIVE)
    return archive_df.select("collector_id", "fetch_time", "file_name", *_body_digest())


def partitioned_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all responses, including reruns, as date-partitioned gzip JSON for per-day replay.

    Returns the archive entries with the size and checksum of each response body.
    """
    archive_dir = open_store(spark, output_dir).root / archiving.DAILY_ARCHIVE_FOLDER
    archiving.archive_by_day(read_table(spark, data_dir, RAW_SNAPSHOTS), archive_dir)
    archive_df = read_daily_archive(spark, archive_dir)
    return archive_df.select(
        "snapshot_id",
        "collector_id",
        "fetch_time",
        *DATE_PARTITION_COLUMNS,
        *_body_digest(),
    )


def _body_digest() -> list[Column]:
    body_size = F.octet_length("body").cast(LONG)
    return [body_size.alias("body_bytes"), F.sha2("body", 256).alias("body_sha256")]
