"""Fetch and archive raw responses before they are parsed."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foregauge.functions.clock import to_naive_utc
from foregauge.functions.labels import archive_file_name
from foregauge.jobs.keyed import read_overlapping_rows, upsert
from foregauge.operators.cities import build_forecast_requests
from foregauge.operators.responses import is_successful_response, with_fetch_time
from foregauge.operators.selection import deduplicate, filter_new_records
from foregauge.schemas import (
    HOURLY_ARCHIVE,
    INT,
    LONG,
    RAW_SNAPSHOTS,
    SERVICE_ANSWERS,
    STRING,
    TIMESTAMP,
)
from foregauge.sources.archive import append_to_daily_archive, read_daily_archive
from foregauge.sources.layout import Footprint
from foregauge.sources.recording import RecordedService
from foregauge.sources.service import LiveService, Transport, http_transport
from foregauge.sources.store import Store
from foregauge.sources.tables import bootstrap_tables, read_table

log = logging.getLogger(__name__)

DAILY_ARCHIVE_FOLDER = "daily_archive"
LOCATIONS_PER_REQUEST = 100

# The snapshot table as written by the fetch job. Other jobs read its first five columns.
FETCH_LOG = RAW_SNAPSHOTS.extended(
    fetch_time=TIMESTAMP,
    request_no=LONG,
    location_count=LONG,
    attempts=INT,
    error=STRING,
)
# Two logs that share an archive may use the same id for different responses.
ARCHIVE_ID_COLUMNS = ["snapshot_id", "collector_id", "fetched_at"]

Service = LiveService | RecordedService


def open_service(
    spark: SparkSession,
    data_dir: str,
    service: str | Transport | None,
    run_at: datetime | str | None = None,
    connections: int = 8,
    initial_backoff_s: float = 1.0,
) -> Service:
    """Return a live service for a URL or transport, or else the recorded one in ``data_dir``."""
    if service is None:
        return RecordedService(read_table(spark, data_dir, SERVICE_ANSWERS))
    transport = http_transport(service) if isinstance(service, str) else service
    started_at = to_naive_utc(run_at or datetime.now(timezone.utc))
    return LiveService(transport, started_at, connections, initial_backoff_s)


def fetch(store: Store, locations: DataFrame, service: Service) -> DataFrame:
    """Request every listed location, log all outcomes and archive the successful responses.

    Returns the new log rows with an ``archived`` flag for those found in the archive. Their ids
    continue from the highest in the store's folder, ordered by hour, collector and request.
    """
    bootstrap_tables(store, store.root.path, [RAW_SNAPSHOTS])
    responses = service.replies(
        build_forecast_requests(locations, most_locations=LOCATIONS_PER_REQUEST)
    )
    snapshots = responses.orderBy(
        "fetched_at", "collector_id", "request_no"
    ).withColumn(
        "snapshot_id", F.monotonically_increasing_id() + store.next_id(FETCH_LOG)
    )
    log_entries = store.read_folders(
        FETCH_LOG, store.append(FETCH_LOG, with_fetch_time(snapshots)).folders
    )
    archive_dir = store.root / DAILY_ARCHIVE_FOLDER
    archive_by_day(log_entries, archive_dir)
    if failed_count := log_entries.filter(~is_successful_response()).count():
        log.warning(
            "%d requests failed; see %s", failed_count, store.root / FETCH_LOG.name
        )

    archived_ids = _read_archive_for_batch(log_entries, archive_dir).select(
        *ARCHIVE_ID_COLUMNS, F.lit(True).alias("archived")
    )
    return log_entries.join(archived_ids, ARCHIVE_ID_COLUMNS, "left").fillna(
        False, "archived"
    )


def archive_by_hour(store: Store, snapshots: DataFrame) -> None:
    """Upsert the latest successful response per collector and hour, ignoring older replays."""
    key = list(HOURLY_ARCHIVE.key)
    successful = with_fetch_time(snapshots.filter(is_successful_response()))
    latest = deduplicate(successful, key, ["snapshot_id"], "last")
    archived = read_overlapping_rows(
        store, HOURLY_ARCHIVE, Footprint.of(snapshots, "fetched_at")
    )
    joined = latest.join(
        archived.select(*key, F.col("snapshot_id").alias("kept")), key, "left"
    )
    newer = joined.filter(F.isnull("kept") | (F.col("snapshot_id") > F.col("kept")))
    updates = newer.withColumn("file_name", archive_file_name(F.col("fetch_time")))
    upsert(
        store, HOURLY_ARCHIVE, updates.select(HOURLY_ARCHIVE.columns), ["snapshot_id"]
    )


def archive_by_day(snapshots: DataFrame, archive_dir: str) -> None:
    """Append new successful responses to the gzip archive, reading only the batch's dates."""
    successful = with_fetch_time(snapshots.filter(is_successful_response()))
    archived = _read_archive_for_batch(snapshots, archive_dir)
    append_to_daily_archive(
        filter_new_records(successful, archived, ARCHIVE_ID_COLUMNS), archive_dir
    )


def _read_archive_for_batch(snapshots: DataFrame, archive_dir: str) -> DataFrame:
    dates = Footprint.of(snapshots, "fetched_at").dates
    return read_daily_archive(snapshots.sparkSession, archive_dir, dates)
