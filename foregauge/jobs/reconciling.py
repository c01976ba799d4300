"""Reconcile archived responses against the fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foregauge.operators import facts
from foregauge.operators.selection import deduplicate
from foregauge.schemas import (
    ACTUAL,
    HOURLY_ARCHIVE,
    LONG,
    MEASURES,
    TARGET_KEY,
    TIMESTAMP,
    VERSION_KEY,
    Table,
    struct_of,
)
from foregauge.sources.layout import Footprint
from foregauge.sources.tables import read_overlapping_facts

COUNTS = ["reading_count", "same_count", "different_count", "absent_count"]
HOURLY_ARCHIVE_CHECK = Table(
    "hourly_archive_check",
    struct_of(collector_id=LONG, fetch_time=TIMESTAMP, **dict.fromkeys(COUNTS, LONG)),
    key=HOURLY_ARCHIVE.key,
)


def reconcile(
    decoded: DataFrame, source_col: str, fetch_hours: Footprint, data_dir: str
) -> DataFrame:
    """Count each valid response's readings that match, differ from or are missing from the facts.

    ``source_col`` distinguishes responses with the same fetch time. Only facts around
    ``fetch_hours`` are read.
    """
    extracted = facts.extract_prepared_readings(decoded, keep_empty=True)
    readings = deduplicate(
        extracted, [*VERSION_KEY, source_col], ["location_pos", "hour_pos"]
    )
    overlapping_facts = read_overlapping_facts(
        decoded.sparkSession, data_dir, fetch_hours
    )

    # Actuals are not versioned, so they join on location and hour regardless of fetch time.
    version = F.when(F.col("fact") == ACTUAL, F.col("time")).otherwise(
        F.col("fetch_time")
    )
    classified = readings.select("*", facts.fact_type())
    stored = facts.union_facts(overlapping_facts).select(
        *TARGET_KEY,
        "fact",
        version.alias("version"),
        F.struct(MEASURES).alias("stored")
    )
    join_keys = [*TARGET_KEY, "version", "fact"]
    joined = classified.withColumn("version", version).join(stored, join_keys, "left")
    is_match = F.struct(MEASURES) == F.col("stored")
    return joined.groupBy(source_col, "fetch_time").agg(
        F.count("time").alias("reading_count"),
        F.count_if(is_match).alias("same_count"),
        F.count_if(~is_match).alias("different_count"),
        (F.count("time") - F.count("stored")).alias("absent_count"),
    )
