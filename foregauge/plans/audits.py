"""Data quality audits for missing data, inconsistencies and records excluded from reports."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foregauge.functions.clock import whole_hours_between
from foregauge.functions.labels import fetch_time_in_path
from foregauge.jobs.reconciling import reconcile
from foregauge.operators import cleaning, facts, responses, spatial
from foregauge.operators.lookup import join_dimension
from foregauge.operators.profiling import estimate_distinct, profile_dataframe
from foregauge.operators.selection import union_with_label
from foregauge.operators.timeline import find_gaps
from foregauge.plans.inputs import Inputs
from foregauge.schemas import (
    ACTUAL,
    CITY_CONFIG,
    FACT_TABLES,
    FORECAST,
    LOCATION_KEY,
    RAW_SNAPSHOTS,
    TARGET_KEY,
    TEMPERATURE,
    VERSION_KEY,
)
from foregauge.session import checkpoint_dataframe, checkpoint_to_parquet
from foregauge.sources.layout import Footprint
from foregauge.sources.tables import load_archived_files, read_table


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, non-null count and null count per column of raw and stored readings."""
    tables = Inputs(spark, data_dir).reading_tables
    return union_with_label(
        {name: profile_dataframe(df) for name, df in tables.items()}, "table_name"
    )


def range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values each range rule would clamp or reject per fetch, so none go unnoticed."""
    return cleaning.count_out_of_range(Inputs(spark, data_dir).readings, "fetch_time")


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct locations, target hours and versions per fetch date, to size a load."""
    readings = Inputs(spark, data_dir).raw_readings.filter(cleaning.has_key())
    keys = {
        "approx_places": LOCATION_KEY,
        "approx_targets": TARGET_KEY,
        "approx_versions": VERSION_KEY,
    }
    by_day = readings.groupBy(F.col("fetch_time").cast("date").alias("fetch_date"))
    return by_day.agg(F.count("*").alias("row_count"), *estimate_distinct(keys))


def missed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each location's actuals caused by missed hourly runs."""
    gaps = find_gaps(Inputs(spark, data_dir).actuals, LOCATION_KEY, timedelta(hours=2))
    gap_hours = whole_hours_between(F.col("last_seen"), F.col("next_seen"))
    return gaps.withColumn("missed_hours", gap_hours - 1)


def verification_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forecasts per location by whether their actual is present, missed or pending.

    An absent actual counts as missed once the location has a later one.
    """
    inputs = Inputs(spark, data_dir)
    forecasts = inputs.forecasts.filter(facts.is_issued_before_target())
    is_forecast = F.col("fact") == FORECAST
    by_hour = facts.union_facts({ACTUAL: inputs.actuals, FORECAST: forecasts}).groupBy(
        TARGET_KEY
    )
    hourly_counts = by_hour.agg(
        F.count_if(is_forecast).alias("count"),
        F.bool_or(~is_forecast).alias("verified"),
    )
    status = (
        F.when(F.col("verified"), "verified")
        .when(F.col("time") < F.col("newest_actual"), "missed")
        .otherwise("pending")
    )
    status_counts = [
        F.sum(F.when(status == name, F.col("count")).otherwise(0)).alias(
            f"{name}_count"
        )
        for name in ("verified", "missed", "pending")
    ]
    forecast_hours = inputs.with_newest_actual(hourly_counts.filter(F.col("count") > 0))
    counts = forecast_hours.groupBy(LOCATION_KEY).agg(
        F.sum("count").alias("forecast_count"), *status_counts
    )
    with_city_id = inputs.cities.select(*LOCATION_KEY, "city_id").join(
        counts, LOCATION_KEY, "right"
    )
    return with_city_id.withColumn(
        "verified_share", F.col("verified_count") / F.col("forecast_count")
    )


def actual_spikes(
    spark: SparkSession, data_dir: str, jump: float = 10.0, measure: str = TEMPERATURE
) -> DataFrame:
    """Find actuals that are more than ``jump`` above or below both adjacent hours.

    A clamped outlier passes the range rules but distorts the score of every forecast for its hour.
    Each value is exploded to its adjacent hours to avoid a window over a location's full history.
    """
    actuals = Inputs(spark, data_dir).actuals.filter(F.isnotnull(measure))
    exploded = actuals.withColumn("shift", F.explode(F.lit([-1, 0, 1])))
    shifted_time = F.col("time") + F.make_dt_interval(hours="shift")
    value_columns = [
        F.max(F.when(F.col("shift") == shift, F.col(measure))).alias(name)
        for name, shift in {"value_before": 1, "value": 0, "value_after": -1}.items()
    ]
    hourly_values = exploded.groupBy(*LOCATION_KEY, shifted_time.alias("time")).agg(
        *value_columns
    )
    diff_prev = F.col("value") - F.col("value_before")
    diff_next = F.col("value") - F.col("value_after")
    return hourly_values.filter(
        ((diff_prev > jump) & (diff_next > jump))
        | ((diff_prev < -jump) & (diff_next < -jump))
    )


def response_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unexpected locations per valid response, against its collector's config.

    Both together are an early sign that the provider's grid has shifted, before reports drop a city.
    """
    join_keys = ["collector_id", *LOCATION_KEY]
    expected = (
        read_table(spark, data_dir, CITY_CONFIG).select(join_keys).dropna().distinct()
    )
    decoded = responses.decode_snapshots(read_table(spark, data_dir, RAW_SNAPSHOTS))
    locations = responses.explode_locations(responses.accepted(decoded))
    received = locations.select("snapshot_id", "fetch_time", *join_keys).distinct()

    flagged = received.join(
        expected.withColumn("is_listed", F.lit(True)), join_keys, "left"
    )
    counts = flagged.groupBy("snapshot_id", "collector_id", "fetch_time").agg(
        F.count("*").alias("place_count"), F.count("is_listed").alias("found")
    )
    expected_counts = checkpoint_dataframe(expected.groupBy("collector_id").count())
    with_expected = join_dimension(
        counts, expected_counts, ["collector_id"], spread_by=["snapshot_id"]
    )
    return with_expected.withColumns(
        {
            "missing_count": F.coalesce("count", F.lit(0)) - F.col("found"),
            "unlisted_count": F.col("place_count") - F.col("found"),
        }
    ).drop("count", "found")


def reconcile_archive(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Count each archived file's readings that match, differ from or are absent from the store.

    Absent readings mean the file was never loaded. Differences mean another response was loaded
    first, or a rerun overwrote the file after it was loaded. Files (plain or gzip) are read from
    ``archive_dir`` if given, otherwise from the ``archive_files`` table.
    """
    files = load_archived_files(spark, data_dir, archive_dir)
    fetch_times = files.select(
        fetch_time_in_path(F.col("file_path")).alias("fetch_time")
    )
    fetch_hours = Footprint.of(fetch_times, "fetch_time")
    return reconcile(
        responses.decode_archive_files(files), "file_path", fetch_hours, data_dir
    )


def match_unknown_places(
    spark: SparkSession, data_dir: str, radius_m: int = 25_000
) -> DataFrame:
    """Find the nearest city for stored locations that reports drop for lack of an exact match."""
    inputs = Inputs(spark, data_dir)
    counts = [
        F.count_if(F.col("fact") == fact).alias(f"{fact}_count") for fact in FACT_TABLES
    ]
    locations = facts.union_facts(inputs.facts).groupBy(LOCATION_KEY).agg(*counts)
    unmatched = checkpoint_to_parquet(
        locations.join(inputs.cities, LOCATION_KEY, "left_anti")
    )
    nearest = spatial.find_nearest_city(unmatched, inputs.cities, radius_m)
    suggestions = nearest.join(inputs.cities.select("city_id", "city_name"), "city_id")
    with_suggestions = unmatched.join(suggestions, LOCATION_KEY, "left")
    return with_suggestions.select(
        *unmatched.columns, "city_id", "city_name", "distance_m"
    )


def group_drifted_places(
    spark: SparkSession, data_dir: str, link_m: int = 3_000
) -> DataFrame:
    """Cluster locations that result from a city's coordinates drifting on the provider's grid.

    Each cluster is identified by its southernmost location and takes its lowest city id.
    """
    inputs = Inputs(spark, data_dir)
    all_locations = inputs.cities.unionByName(
        inputs.all_facts.select(LOCATION_KEY), allowMissingColumns=True
    )
    locations = checkpoint_to_parquet(
        all_locations.groupBy(LOCATION_KEY).agg(F.min("city_id").alias("own_city_id"))
    )
    clustered = checkpoint_to_parquet(spatial.cluster_by_distance(locations, link_m))
    clusters = clustered.groupBy("group").agg(
        F.min(F.struct(LOCATION_KEY)).alias("first"),
        F.count("*").alias("group_size"),
        F.min("own_city_id").alias("city_id"),
    )
    cluster_coords = [
        F.col(f"first.{name}").alias(f"group_{name}") for name in LOCATION_KEY
    ]
    enriched = join_dimension(
        clustered, checkpoint_dataframe(clusters), ["group"], spread_by=LOCATION_KEY
    )
    return enriched.select(*LOCATION_KEY, *cluster_coords, "group_size", "city_id")
