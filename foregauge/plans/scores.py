"""Forecast verification metrics across all locations, including those with no matching city."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foregauge.functions.clock import HOURS_PER_DAY, hour_bit
from foregauge.functions.errors import absolute_error, angle_between
from foregauge.operators import pairing
from foregauge.plans.inputs import Inputs
from foregauge.schemas import (
    DIRECTION_BY_HEIGHT,
    LOCATION_KEY,
    SCALAR_MEASURES,
    SERIES_KEY,
    TEMPERATURE,
)

CLOSE_ENOUGH_DEGREES = 45
ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def measure_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias, mean absolute error and root mean square error per measure and lead day.

    Each measure is scored on pairs where both values are non-null. Wind directions are excluded.
    """

    def build_metrics(name: str) -> Column:
        error = F.col(f"predicted_{name}") - F.col(f"actual_{name}")
        return F.struct(
            F.lit(name).alias("measure"),
            "lead_day",
            F.count(error).alias("samples_count"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(error)).alias("mae"),
            F.sqrt(F.avg(error * error)).alias("rmse"),
        )

    return _score_by_lead_day(
        Inputs(spark, data_dir), {name: build_metrics(name) for name in SCALAR_MEASURES}
    )


def wind_direction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the angular error of wind direction forecasts per height and lead day."""

    def build_metrics(height: int, name: str) -> Column:
        angle = angle_between(F.col(f"predicted_{name}"), F.col(f"actual_{name}"))
        return F.struct(
            F.lit(height).alias("height_m"),
            "lead_day",
            F.count(angle).alias("samples_count"),
            F.avg(angle).alias("mean_error"),
            F.avg((angle <= CLOSE_ENOUGH_DEGREES).cast("int")).alias("share_within_45"),
        )

    metrics = {
        name: build_metrics(height, name)
        for height, name in DIRECTION_BY_HEIGHT.items()
    }
    return _score_by_lead_day(Inputs(spark, data_dir), metrics)


def rain_probability_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare precipitation probabilities with observed frequencies, in ten bins per lead day."""
    percent = F.col("stated_probability")
    wet = F.col("wet")
    outcomes = Inputs(spark, data_dir).stated_chances().filter(percent.between(0, 100))
    probability_bin = F.least(F.floor(percent / 10), F.lit(9)).cast("int")
    probability = percent / 100
    return outcomes.groupBy("lead_day", probability_bin.alias("probability_bin")).agg(
        F.count("*").alias("samples_count"),
        F.avg(probability).alias("mean_chance"),
        F.avg(wet).alias("observed_share"),
        F.avg((probability - wet) * (probability - wet)).alias("brier_score"),
    )


def skill_against_persistence(
    spark: SparkSession, data_dir: str, measure: str = TEMPERATURE
) -> DataFrame:
    """Compute skill per lead time against a persistence baseline (the actual at fetch time).

    ``skill`` is 1 for a perfect forecast, 0 if its MAE equals the baseline's and negative if worse.
    """
    inputs = Inputs(spark, data_dir)
    baselines = inputs.actuals.filter(F.isnotnull(measure)).select(
        *LOCATION_KEY,
        F.col("time").alias("fetch_time"),
        F.col(measure).alias("baseline"),
    )
    joined = inputs.scored_pairs(measure).join(baselines, SERIES_KEY)
    errors = joined.groupBy("lead_time").agg(
        F.count("*").alias("samples_count"),
        F.avg(absolute_error()).alias("forecast_mae"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("persistence_mae"),
    )
    return errors.withColumn(
        "skill", 1 - F.try_divide("forecast_mae", "persistence_mae")
    )


def daily_extremes_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE of daily highs and lows by days ahead, using only days with all 24 hours."""
    inputs = Inputs(spark, data_dir)
    days_ahead = F.datediff(
        F.col("time").cast("date"), F.col("fetch_time").cast("date")
    )
    forecasts = inputs.forecasts.withColumn("days_ahead", days_ahead).filter(
        days_ahead >= 1
    )
    predicted = _complete_day_extremes(
        forecasts, [*SERIES_KEY, "days_ahead"], "predicted"
    )
    joined = predicted.join(
        _complete_day_extremes(inputs.actuals, LOCATION_KEY, "actual"),
        [*LOCATION_KEY, "day"],
    )
    mae_columns = [
        F.avg(F.abs(F.col(f"predicted_{stat}") - F.col(f"actual_{stat}"))).alias(
            f"{stat}_mae"
        )
        for stat in ("high", "low")
    ]
    return joined.groupBy("days_ahead").agg(
        F.count("*").alias("samples_count"), *mae_columns
    )


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, measure: str = TEMPERATURE
) -> DataFrame:
    """Estimate absolute error quantiles per lead time using bounded-size sketches."""
    estimates = F.percentile_approx(
        absolute_error(), list(ERROR_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = [
        estimates[index].alias(name) for index, name in enumerate(ERROR_QUANTILES)
    ]
    by_lead = Inputs(spark, data_dir).scored_pairs(measure).groupBy("lead_time")
    return by_lead.agg(F.count("*").alias("samples_count"), *quantiles)


def _score_by_lead_day(inputs: Inputs, metrics: dict[str, Column]) -> DataFrame:
    """Compute all metrics in one aggregation, then explode to one row per measure and lead day."""
    pairs = pairing.pair_measures(
        inputs.actuals, inputs.forecasts, {name: name for name in metrics}
    )
    by_lead_day = pairing.filter_verifiable_pairs(pairs).groupBy("lead_day")
    aggregated = by_lead_day.agg(F.array(*metrics.values()).alias("scores"))
    return aggregated.select(F.inline_outer("scores")).filter(
        F.col("samples_count") > 0
    )


def _complete_day_extremes(
    readings: DataFrame, series: list[str], prefix: str
) -> DataFrame:
    """Return daily highs and lows per series for days with a temperature in all 24 hours."""
    non_null_readings = readings.filter(F.isnotnull(TEMPERATURE))
    daily_stats = non_null_readings.groupBy(
        *series, F.col("time").cast("date").alias("day")
    ).agg(
        F.max(TEMPERATURE).alias(f"{prefix}_high"),
        F.min(TEMPERATURE).alias(f"{prefix}_low"),
        F.bit_or(hour_bit(F.col("time"))).alias("hours_seen"),
    )
    return daily_stats.filter(F.bit_count("hours_seen") == HOURS_PER_DAY).drop(
        "hours_seen"
    )
