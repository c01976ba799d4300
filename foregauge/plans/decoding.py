"""Standalone steps that transform raw responses into clean readings.

Invalid input is written to a quarantine table in ``output_dir`` with the rejection reason.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foregauge.functions.clock import hours_between, parse_stamp, parse_time
from foregauge.jobs.quarantine import (
    REJECTED_FILES,
    REJECTED_SERIES,
    REJECTED_SNAPSHOTS,
    fail_if_rejected,
    quarantine,
)
from foregauge.operators import facts, responses
from foregauge.operators.selection import deduplicate
from foregauge.schemas import (
    FACT_COLUMNS,
    HOURLY_ARRAY_FIELDS,
    LOCATION_SERIES,
    LONG,
    LOCATION_KEY,
    RAW_SNAPSHOTS,
    READING_COLUMNS,
    SERIES_KEY,
    VERSION_KEY,
)
from foregauge.session import checkpoint_dataframe
from foregauge.sources.tables import load_archived_files, open_store, read_table


def validate_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return each response's rejection reason, or its location and reading counts if valid.

    The reasons, in order of precedence, are ``fetch_failed``, ``bad_json``, ``missing_field``,
    ``ragged`` and ``bad_time``. With ``strict``, any rejection fails the job.
    """
    count_columns = {
        "location_count": F.array_size("locations").cast(LONG),
        "reading_count": responses.reading_count(),
    }
    decoded_df = responses.decode_snapshots(read_table(spark, data_dir, RAW_SNAPSHOTS))
    validated_df = checkpoint_dataframe(
        decoded_df.withColumns(count_columns).drop("locations")
    )
    quarantine(open_store(spark, output_dir), REJECTED_SNAPSHOTS, validated_df)
    if strict:
        fail_if_rejected(validated_df)
    return validated_df.select("snapshot_id", "reason", *count_columns)


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw readings from all valid responses, with their positions in the response.

    Nothing is clamped or deduplicated, so a stored value can be traced to its source.
    """
    decoded_df = responses.decode_snapshots(read_table(spark, data_dir, RAW_SNAPSHOTS))
    readings_df = responses.explode_hours(
        responses.explode_locations(responses.accepted(decoded_df))
    )
    return readings_df.select(
        "snapshot_id", "location_pos", "hour_pos", *READING_COLUMNS
    )


def read_archive_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Summarize the locations in each archived file, with the fetch time parsed from its path.

    Reads plain or gzip files from ``archive_dir`` if given, otherwise the ``archive_files`` table.
    """

    def summarize_location(location: Column) -> Column:
        times = location["hourly"]["time"]
        return F.struct(
            location["latitude"].alias("latitude"),
            location["longitude"].alias("longitude"),
            F.size(times).cast(LONG).alias("hour_count"),
            F.array_min(times).alias("first_time"),
            F.array_max(times).alias("last_time"),
        )

    decoded_df = responses.decode_archive_files(
        load_archived_files(spark, data_dir, archive_dir)
    )
    summary_df = checkpoint_dataframe(
        decoded_df.withColumn("locations", F.transform("locations", summarize_location))
    )
    quarantine(open_store(spark, output_dir), REJECTED_FILES, summary_df)
    locations_df = responses.accepted(summary_df).select(
        "file_path",
        F.posexplode("locations").alias("location_pos", "location"),
        "fetch_time",
    )
    return locations_df.select("file_path", "location_pos", "fetch_time", "location.*")


def flatten_hourly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode each location's hourly arrays into one row per index, without parsing or clamping."""
    validated_df = responses.validate_hourly_arrays(
        read_table(spark, data_dir, LOCATION_SERIES)
    )
    quarantine(open_store(spark, output_dir), REJECTED_SERIES, validated_df)
    hourly_df = responses.explode_hours(responses.accepted(validated_df))
    return hourly_df.select(
        "series_id", "hour_pos", *HOURLY_ARRAY_FIELDS, *LOCATION_KEY, "fetch_stamp"
    )


def parse_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's target time, fetch time and lead time. Unparseable values become null."""
    series_df = read_table(spark, data_dir, LOCATION_SERIES)
    with_fetch_time_df = series_df.withColumn(
        "fetch_time", parse_stamp(F.col("fetch_stamp"))
    )
    exploded_df = with_fetch_time_df.select(
        "series_id", F.posexplode("hourly.time").alias("hour_pos", "time"), "fetch_time"
    )
    parsed_df = exploded_df.withColumn("time", parse_time(F.col("time")))
    hours_ahead_df = parsed_df.withColumn(
        "hours_ahead", hours_between(F.col("fetch_time"), F.col("time"))
    )
    return facts.with_lead_time(hours_ahead_df)


def transform_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Transform decoded responses from multiple fetches into clean actuals and forecast versions."""
    validated_df = responses.validate_series(
        read_table(spark, data_dir, LOCATION_SERIES)
    )
    quarantine(open_store(spark, output_dir), REJECTED_SERIES, validated_df)
    accepted_df = responses.accepted(validated_df).select(
        "series_id", *SERIES_KEY, F.col("timed").alias("hourly")
    )
    deduplicated_df = deduplicate(
        responses.explode_hours(accepted_df), VERSION_KEY, ["series_id", "hour_pos"]
    )
    return facts.prepare_readings(deduplicated_df).select(
        facts.fact_type(), *FACT_COLUMNS
    )
