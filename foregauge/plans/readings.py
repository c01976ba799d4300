"""Standalone cleaning steps for incoming readings. Every step returns NaN values as null."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foregauge.operators import cleaning, facts
from foregauge.operators.cities import with_city
from foregauge.operators.selection import (
    deduplicate,
    deduplicate_with_count,
    union_with_label,
    filter_new_records,
)
from foregauge.plans.inputs import Inputs
from foregauge.schemas import (
    BOOLEAN,
    FACT_COLUMNS,
    FACT_TABLES,
    LONG,
    LOCATION_KEY,
    READING_COLUMNS,
    READING_TYPES,
    STRING,
    TARGET_KEY,
    VERSION_KEY,
    Table,
    struct_of,
)
from foregauge.session import run_concurrently
from foregauge.sources.layout import Footprint
from foregauge.sources.tables import read_overlapping_facts, open_store

ARRIVAL = ["reading_id"]

RANGE_CHECKED = struct_of(
    reading_id=LONG, **READING_TYPES, accepted=BOOLEAN, broken_rules=STRING
)
READINGS_IN_RANGE = Table("readings_in_range", RANGE_CHECKED)
READINGS_OUT_OF_RANGE = Table("readings_out_of_range", RANGE_CHECKED)


def clip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with temperature, humidity and probability clamped to valid ranges."""
    return cleaning.clamp(Inputs(spark, data_dir).readings, count_as="clipped_count")


def reject_out_of_range(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write readings that pass all range checks to one table and the rest to a quarantine table.

    Returns the union of both tables, including the rules each rejected reading violates.
    """
    store = open_store(spark, output_dir)
    flagged = cleaning.flag_out_of_range(Inputs(spark, data_dir).readings)
    is_valid = F.col("accepted")
    writes = [
        partial(store.replace, READINGS_IN_RANGE, flagged.filter(is_valid)),
        partial(store.replace, READINGS_OUT_OF_RANGE, flagged.filter(~is_valid)),
    ]
    run_concurrently(spark, writes)
    return store.read(READINGS_IN_RANGE).union(store.read(READINGS_OUT_OF_RANGE))


def handle_missing(spark: SparkSession, data_dir: str, drop: bool = False) -> DataFrame:
    """Flag each reading's missing measures. If ``drop`` is set, return only complete readings."""
    readings = Inputs(spark, data_dir).readings
    return cleaning.flag_missing(
        cleaning.drop_incomplete(readings) if drop else readings
    )


def interpolate_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first reading per key and linearly interpolate gaps within each fetched series."""
    deduplicated = deduplicate(
        Inputs(spark, data_dir).usable_readings, VERSION_KEY, ARRIVAL
    )
    return cleaning.interpolate(deduplicated.select(READING_COLUMNS))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first reading per location, target hour and fetch time, preserving all versions."""
    readings = Inputs(spark, data_dir).usable_readings
    return deduplicate_with_count(readings, VERSION_KEY, "reading_id", "copies")


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the most recently received actual per location and hour across all fetches."""
    readings = facts.with_lead_time(Inputs(spark, data_dir).usable_readings)
    actuals = readings.filter(facts.is_actual()).drop("lead_time")
    return deduplicate_with_count(
        actuals, TARGET_KEY, "reading_id", "copies", keep="last"
    )


def nearest_lead_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actuals, falling back to the nearest lead time if a fetch has no zero-lead reading.

    Fallback rows are flagged as ``substituted``.
    """
    readings = facts.with_lead_time(Inputs(spark, data_dir).usable_readings)
    actuals = facts.nearest_lead_actuals(readings, ARRIVAL)
    return actuals.select(
        *FACT_COLUMNS, facts.is_issued_before_target().alias("substituted")
    )


def enrich_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join readings to the city dimension. Unmatched coordinates get null city columns."""
    inputs = Inputs(spark, data_dir)
    return with_city(inputs.readings, inputs.cities)


def union_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union incoming readings and stored facts, tagging each row with its ``source``."""
    return cleaning.replace_nan_measures(
        union_with_label(Inputs(spark, data_dir).reading_tables, "source")
    )


def new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the keys a load would insert, each with the ID of its source reading."""
    keyed_readings = Inputs(spark, data_dir).raw_readings.filter(cleaning.has_key())
    existing = read_overlapping_facts(
        spark, data_dir, Footprint.of(keyed_readings, "fetch_time")
    )
    columns = [
        "time",
        *LOCATION_KEY,
        "fetch_time",
        F.col("reading_id").alias("first_reading_id"),
    ]
    inserts = {}
    for fact, batch in facts.split_facts(facts.with_lead_time(keyed_readings)).items():
        key = FACT_TABLES[fact].key
        deduplicated = deduplicate(batch.select(columns), key, ["first_reading_id"])
        inserts[fact] = filter_new_records(deduplicated, existing[fact], key)
    return facts.union_facts(inserts)
