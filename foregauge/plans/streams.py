"""Streaming jobs that consume new Parquet files from exports or new commits from stored tables.

Each job checkpoints its progress in ``output_dir`` and resumes from there on restart. By default
it processes the available files, ``files_per_batch`` at a time or all at once, and returns its
output table. If ``every`` is set to a trigger interval such as ``"1 hour"``, it keeps running.
Late data is never dropped. Jobs that keep the first row per key require files to arrive in ID
order, which holds when IDs are assigned on arrival.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foregauge.jobs import loading
from foregauge.jobs.curves import read_city_curves
from foregauge.operators import facts
from foregauge.plans.accuracy import HOURS_BEFORE
from foregauge.schemas import (
    DIM_CITIES,
    FACT_TABLES,
    FORECAST,
    RAW_READINGS,
    RAW_SNAPSHOTS,
)
from foregauge.sources.store import Store
from foregauge.sources.tables import is_export_only, open_store, read_table
from foregauge.streaming import sinks
from foregauge.streaming.feeds import (
    stream_new_rows,
    read_commit_stream,
    read_export_stream,
    run_stream,
)


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Load responses into both fact tables as they arrive, quarantining invalid ones."""
    store = open_store(spark, output_dir)
    for table in FACT_TABLES.values():
        store.create(table)
    stream_new_rows(
        "ingest",
        data_dir,
        RAW_SNAPSHOTS,
        store,
        loading.load_snapshots,
        files_per_batch,
        every,
    )
    return loading.read_facts(store)


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the reading stream by fact key, skipping keys already in the fact tables."""
    store = open_store(spark, output_dir)
    for table in sinks.FIRST_SEEN.values():
        store.create(table)
    sink = partial(
        sinks.keep_first_seen, already_seen=partial(read_table, spark, data_dir)
    )
    stream_new_rows(
        "dedup", data_dir, RAW_READINGS, store, sink, files_per_batch, every
    )
    return facts.union_facts(
        {fact: store.read(table) for fact, table in sinks.FIRST_SEEN.items()}
    )


def stream_error_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each city's error curve as forecasts and actuals arrive in any order."""
    store = open_store(spark, output_dir)
    store.create(sinks.ARRIVED_CURVES.sums)
    source = Store(spark, data_dir)
    if all(is_export_only(source, table) for table in FACT_TABLES.values()):
        streams = {
            fact: read_export_stream(spark, data_dir, table, files_per_batch)
            for fact, table in FACT_TABLES.items()
        }
        streams[FORECAST] = streams[FORECAST].filter(facts.is_issued_before_target())
        fact_stream = facts.union_facts(streams).select(
            "fact", *sinks.TEMPERATURE_FACT_SCHEMA.fieldNames()
        )
        run_stream("error_curves", fact_stream, store, sinks.add_to_curves, every)
    else:
        commit_stream = facts.union_facts(
            {
                fact: read_commit_stream(source, table, files_per_batch)
                for fact, table in FACT_TABLES.items()
            }
        )
        sink = partial(sinks.follow_with_curves, data_dir=data_dir)
        run_stream("error_curves_of_store", commit_stream, store, sink, every)
    curves = read_city_curves(
        store, read_table(spark, data_dir, DIM_CITIES), sinks.ARRIVED_CURVES
    )
    return curves.withColumnRenamed("lead_time", HOURS_BEFORE)


def stream_latest_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert the latest forecast per location and target hour.

    A late-arriving older fetch never overwrites a newer one.
    """
    store = open_store(spark, output_dir)
    store.create(sinks.LATEST_FORECAST)
    sink = sinks.merge_latest
    stream_new_rows(
        "latest_forecast", data_dir, RAW_READINGS, store, sink, files_per_batch, every
    )
    return store.read(sinks.LATEST_FORECAST).drop("reading_id")


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count requests, failures, reruns and collectors with no successful response by fetch hour."""
    store = open_store(spark, output_dir)
    store.create(sinks.FETCH_HEALTH)
    sink = sinks.update_fetch_health
    stream_new_rows(
        "fetch_health", data_dir, RAW_SNAPSHOTS, store, sink, files_per_batch, every
    )
    return store.read(sinks.FETCH_HEALTH)
