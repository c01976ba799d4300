"""Quarantine tables for rejected input. Each row is stored once, with its rejection reason."""

import logging

from pyspark.sql import DataFrame

from foregauge.jobs.keyed import insert_new
from foregauge.operators.responses import filter_rejected
from foregauge.schemas import (
    ARCHIVE_FILES,
    HOURLY_ARCHIVE,
    LOCATION_SERIES,
    RAW_READINGS,
    RAW_SNAPSHOTS,
    STRING,
    Table,
)
from foregauge.sources.store import Store

log = logging.getLogger(__name__)


class RejectedInputError(ValueError):
    """Raised in strict mode when any input fails validation."""


def _quarantine_table(source: Table, name: str, time_col: str | None = None) -> Table:
    key = source.key or [source.row_id]
    return Table(name, source.extended(reason=STRING).schema, key, time_col)


REJECTED_SNAPSHOTS = _quarantine_table(
    RAW_SNAPSHOTS, "rejected_snapshots", "fetched_at"
)
REJECTED_ENTRIES = _quarantine_table(HOURLY_ARCHIVE, "rejected_entries", "fetch_time")
REJECTED_FILES = _quarantine_table(ARCHIVE_FILES, "rejected_files")
REJECTED_SERIES = _quarantine_table(LOCATION_SERIES, "rejected_series")
REJECTED_READINGS = _quarantine_table(RAW_READINGS, "rejected_readings", "fetch_time")


def quarantine(store: Store, table: Table, checked: DataFrame) -> None:
    """Insert rows with a rejection ``reason``, skipping those already quarantined."""
    inserted = insert_new(
        store, table, filter_rejected(checked).select(table.columns), arrival=["reason"]
    )
    if inserted.count:
        log.warning(
            "%d rows were set aside in %s", inserted.count, store.root / table.name
        )


def count_reasons(checked: DataFrame) -> dict[str, int]:
    """Count rejected rows by reason."""
    return dict(sorted(filter_rejected(checked).groupBy("reason").count().collect()))


def fail_if_rejected(checked: DataFrame) -> None:
    """Enforce strict mode by raising ``RejectedInputError`` if any row was rejected."""
    if counts := count_reasons(checked):
        summary = ", ".join(f"{count} {reason}" for reason, count in counts.items())
        raise RejectedInputError(f"Input was rejected: {summary}")
