"""Reports on successive forecast versions for each location and target hour."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foregauge.functions.errors import absolute_error, signed_error
from foregauge.operators import pairing
from foregauge.operators.facts import is_issued_before_target
from foregauge.operators.selection import (
    deduplicate,
    deduplicate_with_count,
    filter_new_records,
)
from foregauge.plans.inputs import Inputs
from foregauge.schemas import FACT_COLUMNS, LOCATION_KEY, TARGET_KEY, TEMPERATURE


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast and the version count for each location and target hour."""
    versions = Inputs(spark, data_dir).forecasts.filter(is_issued_before_target())
    return deduplicate_with_count(
        versions, TARGET_KEY, "fetch_time", "version_count", keep="last"
    )


def day_ahead_forecast(
    spark: SparkSession, data_dir: str, least_lead: int = 24
) -> DataFrame:
    """Left join each actual to its day-ahead forecast.

    Uses the latest version with a non-null temperature and a lead time of at least ``least_lead``
    hours, so a missed fetch falls back to the previous one.
    """
    inputs = Inputs(spark, data_dir)
    candidates = inputs.forecasts.filter(
        (F.col("lead_time") >= least_lead) & F.isnotnull(TEMPERATURE)
    )
    day_ahead = candidates.groupBy(TARGET_KEY).agg(
        F.max("fetch_time").alias("fetch_time"),
        F.max_by("lead_time", "fetch_time").alias("lead_time"),
        F.max_by(TEMPERATURE, "fetch_time").alias("predicted_temp"),
    )
    actuals = inputs.actuals.select(
        "time", *LOCATION_KEY, F.col(TEMPERATURE).alias("actual_temp")
    )
    return actuals.join(day_ahead, TARGET_KEY, "left").select(
        *actuals.columns,
        "fetch_time",
        "lead_time",
        "predicted_temp",
        (F.col("predicted_temp") - F.col("actual_temp")).alias("error"),
    )


def forecast_revisions(
    spark: SparkSession, data_dir: str, measure: str = TEMPERATURE
) -> DataFrame:
    """Summarize changes between consecutive forecast versions per location and target hour.

    ``reversals`` counts changes of direction. Unchanged versions are skipped, so they neither
    count as a reversal nor mask one.
    """
    value, change = F.col(measure), F.col("change")
    versions = Inputs(spark, data_dir).forecasts.filter(
        is_issued_before_target() & value.isNotNull()
    )
    fetch_window = Window.partitionBy(TARGET_KEY).orderBy("fetch_time")
    preceding_window = fetch_window.rowsBetween(Window.unboundedPreceding, -1)
    is_increase = F.when(change != 0, change > 0)
    deltas = versions.withColumn(
        "change", value - F.lag(value).over(fetch_window)
    ).withColumn(
        "reverses",
        is_increase != F.last(is_increase, ignorenulls=True).over(preceding_window),
    )
    revisions = deltas.groupBy("time", *LOCATION_KEY).agg(
        F.count("*").alias("version_count"),
        F.avg(F.abs(change)).alias("mean_abs_change"),
        F.max(F.abs(change)).alias("max_abs_change"),
        (F.max_by(value, "fetch_time") - F.min_by(value, "fetch_time")).alias(
            "net_change"
        ),
        F.count_if("reverses").alias("reversals"),
    )
    return revisions.filter(F.col("version_count") > 1)


def hindsight_revisions(
    spark: SparkSession, data_dir: str, measure: str = TEMPERATURE
) -> DataFrame:
    """Measure how much the weather service later revises the values stored as actuals.

    An actual is the service's own estimate, not a measurement. Versions with a negative lead time
    show how stable it is, and therefore the smallest forecast error distinguishable from noise.
    """
    inputs = Inputs(spark, data_dir)
    pairs = pairing.filter_complete_pairs(
        pairing.pair_measure(inputs.actuals, inputs.forecasts, measure)
    )
    hours_later = -F.col("lead_time")
    return (
        pairs.filter(hours_later > 0)
        .groupBy(hours_later.alias("hours_later"))
        .agg(
            F.count("*").alias("samples_count"),
            F.avg((signed_error() != 0).cast("int")).alias("revised_share"),
            F.avg(signed_error()).alias("mean_revision"),
            F.avg(absolute_error()).alias("mean_abs_revision"),
        )
    )


def lagged_ensemble_skill(
    spark: SparkSession, data_dir: str, members: int = 3, measure: str = TEMPERATURE
) -> DataFrame:
    """Score the mean of the last ``members`` versions against the latest version, per lead day.

    Both are scored only on versions with a full ensemble window. A positive ``skill`` means that
    successive versions fluctuate more than they improve, so averaging them reduces the error.
    """
    window = (
        Window.partitionBy(TARGET_KEY).orderBy("fetch_time").rowsBetween(1 - members, 0)
    )
    ensembles = (
        Inputs(spark, data_dir)
        .scored_pairs(measure)
        .withColumns(
            {
                "blend": F.avg("predicted").over(window),
                "blended": F.count("*").over(window),
            }
        )
    )
    errors = (
        ensembles.filter(F.col("blended") == members)
        .groupBy("lead_day")
        .agg(
            F.count("*").alias("samples_count"),
            F.avg(absolute_error()).alias("newest_mae"),
            F.avg(F.abs(F.col("blend") - F.col("actual"))).alias("blend_mae"),
        )
    )
    return errors.withColumn("skill", 1 - F.try_divide("blend_mae", "newest_mae"))


def fill_missed_actuals(
    spark: SparkSession, data_dir: str, within_hours: int = 6
) -> DataFrame:
    """Impute actuals for missed runs from the version fetched closest to each missing hour.

    An hour is missing if it has no actual but its location has a later one. Ties are broken by
    the later fetch time. The result is not written to storage.
    """
    inputs = Inputs(spark, data_dir)
    abs_lead_time = F.abs("lead_time")
    candidates = inputs.forecasts.filter(abs_lead_time <= within_hours)
    closest = deduplicate(
        candidates, TARGET_KEY, [-abs_lead_time, "fetch_time"], "last"
    )
    unmatched = inputs.with_newest_actual(
        filter_new_records(closest, inputs.actuals, TARGET_KEY)
    )
    return unmatched.filter(F.col("time") < F.col("newest_actual")).select(FACT_COLUMNS)
