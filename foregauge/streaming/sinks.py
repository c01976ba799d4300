"""Micro-batch sinks for the streaming queries.

State is kept in stored tables rather than in Spark's state store. Keys never expire and an
actual may arrive weeks after its forecast, so a watermark would drop rows, while a state store
without one would hold the whole history on the executors. A date-partitioned table lets each
batch read only the partitions it affects, and makes replaying a batch idempotent.
"""

import logging
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foregauge.jobs.curves import (
    CURVE_SUMS,
    STAR_CURVES,
    CurveTables,
    compact_curves,
    refresh_curves,
)
from foregauge.jobs.keyed import insert_new, read_overlapping_rows
from foregauge.operators import cleaning, facts, responses
from foregauge.operators.selection import deduplicate, filter_new_records
from foregauge.schemas import (
    ACTUAL,
    BOOLEAN,
    DOUBLE,
    FACT_TABLES,
    FORECAST,
    LONG,
    PLACE_TYPES,
    READING_TYPES,
    TARGET_KEY,
    TIMESTAMP,
    Table,
    struct_of,
)
from foregauge.session import run_concurrently, staged
from foregauge.sources.layout import Footprint, filter_partitions_by_date
from foregauge.sources.store import Store

log = logging.getLogger(__name__)

COMPACTION_INTERVAL = 24

FACT_WITH_ID_SCHEMA = struct_of(reading_id=LONG, **READING_TYPES, lead_time=LONG)
TEMPERATURE_FACT_SCHEMA = struct_of(
    **PLACE_TYPES,
    time=TIMESTAMP,
    fetch_time=TIMESTAMP,
    lead_time=LONG,
    temperature_2m=DOUBLE,
)

FIRST_SEEN = {
    fact: Table(
        f"first_seen_{fact}",
        FACT_WITH_ID_SCHEMA,
        table.key,
        table.dated_by,
        "reading_id",
    )
    for fact, table in FACT_TABLES.items()
}
ARRIVED = {
    fact: replace(table, name=f"arrived_{fact}", schema=TEMPERATURE_FACT_SCHEMA)
    for fact, table in FACT_TABLES.items()
}
ARRIVED_CURVES = CurveTables(
    ARRIVED[ACTUAL], ARRIVED[FORECAST], replace(CURVE_SUMS, name="arrived_curve_sums")
)
LATEST_FORECAST = Table(
    "latest_forecast", FACT_WITH_ID_SCHEMA, key=TARGET_KEY, dated_by="time"
)
REQUEST_OUTCOMES = Table(
    "request_outcomes",
    struct_of(
        snapshot_id=LONG, collector_id=LONG, fetch_time=TIMESTAMP, answered=BOOLEAN
    ),
    key=["snapshot_id"],
    dated_by="fetch_time",
)
FETCH_HEALTH = Table(
    "fetch_health",
    struct_of(
        fetch_time=TIMESTAMP,
        request_count=LONG,
        failed_count=LONG,
        collector_count=LONG,
        rerun_count=LONG,
        unserved_count=LONG,
    ),
    key=["fetch_time"],
    dated_by="fetch_time",
)


def keep_first_seen(
    store: Store,
    readings: DataFrame,
    already_seen: Callable[[Table, set[date]], DataFrame],
) -> None:
    """Insert the first reading per key, skipping keys from earlier batches or the fact tables.

    ``already_seen`` returns a fact table's rows for the given dates.
    """

    def insert_unseen(fact: str, batch: DataFrame) -> None:
        read_existing_facts = partial(already_seen, FACT_TABLES[fact])
        insert_new(
            store,
            FIRST_SEEN[fact],
            batch,
            ["reading_id"],
            also_seen=read_existing_facts,
        )

    with staged(facts.with_lead_time(cleaning.clean_readings(readings))) as cached:
        max_stored_id = max(store.next_id(table) for table in FIRST_SEEN.values()) - 1
        if max_stored_id and (
            late_count := cached.filter(F.col("reading_id") < max_stored_id).count()
        ):
            log.warning(
                "%d readings came after higher ids; keys passed on stay as they are",
                late_count,
            )
        batches = facts.split_facts(cached).items()
        run_concurrently(
            store.spark,
            [partial(insert_unseen, fact, batch) for fact, batch in batches],
        )


def add_to_curves(store: Store, arrivals: DataFrame) -> None:
    """Insert new facts without duplicates and add completed forecast/actual pairs to the curves."""
    with staged(arrivals) as cached:
        inserts = [
            partial(insert_new, store, table, cached.filter(F.col("fact") == fact))
            for fact, table in ARRIVED.items()
        ]
        run_concurrently(store.spark, inserts)
    _refresh_and_compact(store, ARRIVED_CURVES, store)


def follow_with_curves(store: Store, _commits: DataFrame, data_dir: str) -> None:
    """Update the curves for facts added to or removed from ``data_dir``, without copying them."""
    tables = replace(STAR_CURVES, sums=ARRIVED_CURVES.sums)
    _refresh_and_compact(store, tables, Store(store.spark, data_dir))


def merge_latest(store: Store, readings: DataFrame) -> None:
    """Upsert the latest forecast per key by fetch time, breaking ties by lowest reading id."""
    forecasts = facts.prepare_readings(cleaning.clean_readings(readings)).filter(
        facts.is_issued_before_target()
    )
    order_by = ["fetch_time", F.bitwise_not("reading_id")]
    with staged(forecasts.select(LATEST_FORECAST.columns)) as batch:
        _overwrite_affected_partitions(
            store,
            LATEST_FORECAST,
            Footprint.of(batch, "time"),
            lambda existing: deduplicate(
                existing.union(batch), TARGET_KEY, order_by, "last"
            ),
        )


def update_fetch_health(store: Store, snapshots: DataFrame) -> None:
    """Log each request's outcome, then recompute the batch's hourly counts from that log."""
    outcomes = responses.with_fetch_time(snapshots).withColumn(
        "answered", responses.is_successful_response()
    )
    with staged(outcomes.select(REQUEST_OUTCOMES.columns)) as batch:
        footprint = Footprint.of(batch, "fetch_time")
        insert_new(store, REQUEST_OUTCOMES, batch, ["fetch_time"])
    hourly_counts = _count_requests(
        read_overlapping_rows(store, REQUEST_OUTCOMES, footprint)
    )
    _overwrite_affected_partitions(
        store,
        FETCH_HEALTH,
        footprint,
        lambda existing: filter_new_records(
            existing, hourly_counts, FETCH_HEALTH.key
        ).unionByName(hourly_counts),
    )


def _refresh_and_compact(store: Store, tables: CurveTables, source: Store) -> None:
    """Refresh the curve sums and compact them when needed, as the stream is their only writer."""
    refresh_curves(store, tables, source)
    if len(store.listing(tables.sums).folders) > COMPACTION_INTERVAL:
        compact_curves(store, tables.sums)


def _overwrite_affected_partitions(
    store: Store,
    table: Table,
    footprint: Footprint,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions affected by a batch with ``transform`` applied to their rows."""
    partitions = filter_partitions_by_date(
        store.listing(table).folders, footprint.dates
    )
    existing = store.read_folders(table, partitions)
    rows_by_date = (
        footprint.rows_by_date | Footprint.of(existing, table.dated_by).rows_by_date
    )
    store.replace(table, transform(existing), rows_by_date, partitions)


def _count_requests(requests: DataFrame) -> DataFrame:
    counts_by_collector = requests.groupBy("fetch_time", "collector_id").agg(
        F.count("*").alias("requests"), F.count_if(~F.col("answered")).alias("failures")
    )
    return counts_by_collector.groupBy("fetch_time").agg(
        F.sum("requests").alias("request_count"),
        F.sum("failures").alias("failed_count"),
        F.count("*").alias("collector_count"),
        (F.sum("requests") - F.count("*")).alias("rerun_count"),
        F.count_if(F.col("failures") == F.col("requests")).alias("unserved_count"),
    )
