"""Jobs that load and update the stored tables.

Jobs write to the store in ``output_dir``. On the first run, the store is bootstrapped from the
existing tables in ``data_dir``, which is only read. For routine use, pass the same directory
as both. All jobs are idempotent.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foregauge.jobs import city_keyed, loading
from foregauge.jobs.archiving import DAILY_ARCHIVE_FOLDER, fetch, open_service
from foregauge.jobs.load_log import LOAD_LOG, load_unlogged
from foregauge.jobs.onboarding import onboard
from foregauge.jobs.reconciling import HOURLY_ARCHIVE_CHECK, reconcile
from foregauge.jobs.staging import STAGED_READINGS, stage
from foregauge.operators.responses import decode_bodies
from foregauge.operators.selection import union_with_label
from foregauge.plans.inputs import Inputs
from foregauge.schemas import (
    ACTUAL,
    CITY_CONFIG,
    DIM_CITIES,
    FACT_TABLES,
    HOURLY_ARCHIVE,
    RAW_READINGS,
    RAW_SNAPSHOTS,
    READING_COLUMNS,
)
from foregauge.session import run_concurrently, staged
from foregauge.sources.archive import read_daily_archive, repartition_by_body_size
from foregauge.sources.layout import Footprint
from foregauge.sources.service import Transport
from foregauge.sources.tables import (
    bootstrap_tables,
    load_archived_files,
    open_store,
    read_table,
)


def run_etl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    optional_measures: Sequence[str] = (),
) -> DataFrame:
    """Run the hourly ETL: validate and flatten responses, and insert new cities and facts.

    Processes only responses that no earlier run has logged, regardless of age, and refreshes
    the stored error curves. With ``strict``, an invalid response fails the load instead of
    being quarantined. Any ``optional_measures`` missing from a response are stored as null.
    Returns both fact tables.
    """
    store = open_store(spark, output_dir)
    tasks = [
        partial(
            load_new_snapshots,
            spark,
            data_dir,
            store.root.path,
            strict,
            optional_measures,
        ),
        partial(seed_cities, spark, data_dir, store.root.path),
    ]
    run_concurrently(spark, tasks)
    return loading.read_facts(store)


def load_new_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    optional_measures: Sequence[str] = (),
) -> DataFrame:
    """Load facts incrementally as in ``run_etl`` and return the log of all processed responses.

    For each response, the log counts the readings, the values clamped by each rule, the inserted
    keys and the readings skipped as duplicates of an existing key.
    """
    store = open_store(spark, output_dir)
    bootstrap_tables(store, data_dir, FACT_TABLES.values())
    load_unlogged(store, data_dir, strict, optional_measures)
    return store.read(LOAD_LOG)


def stage_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage new responses as ``location_series`` and ``raw_readings`` for downstream jobs.

    Nothing is clamped, imputed or deduplicated. Returns all staged readings with lineage columns.
    """
    store = open_store(spark, output_dir)
    stage(store, data_dir)
    lineage_columns = ["snapshot_id", *loading.POSITION, "series_id", "reading_id"]
    readings_df = store.read(STAGED_READINGS).filter(F.isnotnull("snapshot_id"))
    return readings_df.select(*lineage_columns, *READING_COLUMNS)


def load_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert a batch of readings with first-write-wins semantics. Returns both fact tables."""
    store = open_store(spark, output_dir)
    bootstrap_tables(store, data_dir, FACT_TABLES.values())
    loading.load_readings(store, read_table(spark, data_dir, RAW_READINGS))
    return loading.read_facts(store)


def upsert_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert corrected readings with last-write-wins semantics.

    Returns both fact tables, with each row's ``action``: inserted, updated or kept.
    """
    store = open_store(spark, output_dir)
    bootstrap_tables(store, data_dir, FACT_TABLES.values())
    return loading.merge_readings(store, read_table(spark, data_dir, RAW_READINGS))


def backfill_from_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    strict: bool = False,
    optional_measures: Sequence[str] = (),
) -> DataFrame:
    """Rebuild both fact tables from archived files and return them.

    Reads plain or gzip files from ``archive_dir`` if given, otherwise the ``archive_files`` table.
    See ``run_etl`` for ``strict`` and ``optional_measures``.
    """
    store = open_store(spark, output_dir)
    files_df = load_archived_files(spark, data_dir, archive_dir)
    loading.load_archive_files(store, files_df, strict, optional_measures)
    return loading.read_facts(store)


def replay_daily_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: Sequence[str] = (),
) -> DataFrame:
    """Replay the gzip archive in ``data_dir`` for the given ISO ``days``, or all days by default.

    This restores facts that were lost or dropped. Returns both fact tables.
    """
    store = open_store(spark, output_dir)
    dates = {date.fromisoformat(day) for day in days} or None
    archive_df = read_daily_archive(spark, f"{data_dir}/{DAILY_ARCHIVE_FOLDER}", dates)
    loading.load_snapshots(store, archive_df.select(RAW_SNAPSHOTS.columns))
    return loading.read_facts(store)


def replay_hourly_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore both fact tables from the output of ``archive_snapshots`` and return them.

    Also writes ``hourly_archive_check``, which counts for each valid entry the readings that
    match, differ from or are missing from the stored facts.
    """
    store = open_store(spark, output_dir)
    archive_df = repartition_by_body_size(
        read_table(spark, data_dir, HOURLY_ARCHIVE), HOURLY_ARCHIVE.key
    )
    with staged(decode_bodies(archive_df, earlier_reason=F.lit(None))) as decoded_df:
        loading.load_hourly_entries(store, decoded_df)
        fetch_hours = Footprint.of(decoded_df, "fetch_time")
        store.replace(
            HOURLY_ARCHIVE_CHECK,
            reconcile(decoded_df, "collector_id", fetch_hours, store.root.path),
        )
    return loading.read_facts(store)


def seed_cities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert new locations from the city list. Returns all cities with an ``is_new`` flag."""
    store = open_store(spark, output_dir)
    bootstrap_tables(store, data_dir, [DIM_CITIES])
    existing_df = store.read(DIM_CITIES)
    new_df = loading.add_cities(store, read_table(spark, data_dir, CITY_CONFIG))
    return existing_df.withColumn("is_new", F.lit(False)).union(
        new_df.withColumn("is_new", F.lit(True))
    )


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate failure recovery: interrupt a load between its two table writes, then rerun it.

    The rerun relies only on persisted state. Returns row counts per table and target date
    before the load, at the interruption and after the rerun.
    """
    store = open_store(spark, output_dir)
    bootstrap_tables(store, data_dir, FACT_TABLES.values())
    readings_df = read_table(spark, data_dir, RAW_READINGS)
    facts_by_phase = {"rows_before": loading.read_facts(store)}
    loading.load_readings(store, readings_df, facts=[ACTUAL])
    facts_by_phase["rows_at_stop"] = loading.read_facts(store)
    loading.load_readings(store, readings_df)
    facts_by_phase["rows_after"] = loading.read_facts(store)

    target_date = F.col("time").cast("date").alias("target_date")
    by_date = union_with_label(facts_by_phase, "moment").groupBy("fact", target_date)
    return by_date.agg(
        *[F.count_if(F.col("moment") == phase).alias(phase) for phase in facts_by_phase]
    )


def run_city_keyed_etl(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gaps: str = "flag",
) -> DataFrame:
    """Load the fact tables keyed by city ID, using stricter validation. Returns both tables.

    Rejects and logs out-of-range values instead of clamping them, and uses each fetch's
    shortest lead time as the actual. ``gaps`` is one of fill, drop or flag.
    """
    store = open_store(spark, output_dir)
    inputs = Inputs(spark, data_dir)
    city_keyed.validate_and_load(store, inputs.raw_readings, inputs.cities, gaps)
    return city_keyed.read_city_facts(store).drop("id")


def collect_city_keyed_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_path: str | None = None,
    service: str | Transport | None = None,
    run_at: datetime | str | None = None,
    gaps: str = "fill",
) -> DataFrame:
    """Run the strict pipeline end to end: onboard cities, fetch, stage, validate and load.

    See ``onboard_cities``, ``fetch_snapshots`` and ``run_city_keyed_etl`` for the options.
    Data fetched by an interrupted run is loaded by the next run. Returns both city-keyed tables,
    with per-row counts of imputed and missing measures.
    """
    store = open_store(spark, output_dir)
    client = open_service(spark, data_dir, service, run_at)
    city_config_df, _ = onboard(store, data_dir, client, json_path)
    fetch(store, city_config_df, client)
    stage(store, store.root.path)

    change = store.change_since(
        STAGED_READINGS, store.listing(city_keyed.CITY_FORECASTS).notes
    )
    readings_df = store.read_folders(RAW_READINGS, change.added)
    city_keyed.validate_and_load(store, readings_df, store.read(DIM_CITIES), gaps)
    store.note(city_keyed.CITY_FORECASTS, change.bookmark)
    return city_keyed.read_city_facts(
        store, city_keyed.CITY_FACT_TABLES_WITH_GAP_COUNTS
    ).drop("id")
