"""Build facts from readings: compute lead times and split actuals from forecast versions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foregauge.functions.clock import whole_hours_between
from foregauge.operators import cleaning, responses
from foregauge.operators.selection import deduplicate, union_with_label
from foregauge.schemas import ACTUAL, FORECAST, LOCATION_KEY, SERIES_KEY


def with_lead_time(readings: DataFrame) -> DataFrame:
    """Add ``lead_time``, the whole hours from fetch time to target time.

    Series start at midnight, so lead times can be negative.
    """
    return readings.withColumn(
        "lead_time", whole_hours_between(F.col("fetch_time"), F.col("time"))
    )


def prepare_readings(readings: DataFrame) -> DataFrame:
    """Prepare valid readings for storage by clamping values and adding ``lead_time``."""
    return with_lead_time(cleaning.clamp(readings))


def extract_prepared_readings(
    validated_df: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Flatten valid responses into prepared readings, with their positions in the response."""
    locations = responses.explode_locations(responses.accepted(validated_df))
    return prepare_readings(responses.explode_hours(locations, keep_empty))


def is_actual() -> Column:
    return F.col("lead_time") == 0


def fact_type() -> Column:
    return F.when(is_actual(), ACTUAL).otherwise(FORECAST).alias("fact")


def is_issued_before_target() -> Column:
    """Check that a forecast version was issued before its target hour.

    Other versions are stored but are not predictions.
    """
    return F.col("lead_time") > 0


def split_facts(readings: DataFrame) -> dict[str, DataFrame]:
    """Split readings into actuals (lead time 0) and forecasts (all other lead times)."""
    return {
        ACTUAL: readings.filter(is_actual()),
        FORECAST: readings.filter(~is_actual()),
    }


def union_facts(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union actuals and forecasts, with a ``fact`` column identifying the type."""
    return union_with_label(batches, "fact")


def nearest_lead_actuals(readings: DataFrame, arrival_cols: Sequence[str]) -> DataFrame:
    """Select one actual per location and hour, even when a fetch has no row with lead time 0.

    Each fetch's candidate is its row with the smallest non-negative lead time. Candidates for the
    same hour are deduplicated by smallest lead time, then earliest fetch time.
    """
    upcoming_df = readings.filter(F.col("lead_time") >= 0)
    candidates = deduplicate(upcoming_df, SERIES_KEY, ["time", *arrival_cols])
    return _deduplicate_by_nearest_lead(candidates, LOCATION_KEY)


def mark_nearest_lead(readings: DataFrame, location_key: Sequence[str]) -> DataFrame:
    """Add ``is_nearest`` to flag the candidate actual for each location and fetch.

    Readings must be unique by key, which bounds each window by the forecast horizon.
    """
    upcoming_time = F.when(F.col("lead_time") >= 0, F.col("time"))
    nearest_time = F.min(upcoming_time).over(
        Window.partitionBy(*location_key, "fetch_time")
    )
    return readings.withColumn("is_nearest", F.col("time").eqNullSafe(nearest_time))


def split_by_nearest_lead(
    flagged_df: DataFrame, location_key: Sequence[str]
) -> dict[str, DataFrame]:
    """Split rows into actuals (see :func:`nearest_lead_actuals`) and forecasts (non-candidates)."""
    return {
        ACTUAL: _deduplicate_by_nearest_lead(
            flagged_df.filter("is_nearest").drop("is_nearest"), location_key
        ),
        FORECAST: flagged_df.filter(~F.col("is_nearest")).drop("is_nearest"),
    }


def _deduplicate_by_nearest_lead(
    candidates: DataFrame, location_key: Sequence[str]
) -> DataFrame:
    return deduplicate(candidates, [*location_key, "time"], ["lead_time", "fetch_time"])
