"""Verification scores per city.

Scores are computed per location before joining to the city dimension, to keep the join small.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foregauge.functions.errors import (
    absolute_error,
    error_totals,
    pooled_mae_and_sample_count,
    signed_error,
    round_to_decimals,
)
from foregauge.operators.cities import CITY_COLUMNS
from foregauge.operators.ranking import with_ranks
from foregauge.plans.inputs import Inputs
from foregauge.schemas import LOCATION_KEY, TEMPERATURE

TRAILING_DAYS = 7

# Round means before comparing them, so floating-point summation order does not affect results.
COMPARED_DECIMALS = 9


def rain_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rain contingency table, hit rate and false alarm ratio per city and lead day."""
    inputs = Inputs(spark, data_dir)
    rain_predicted = F.col("predicted") > 0
    rain_observed = F.col("actual") > 0
    outcomes = {
        "hits": rain_predicted & rain_observed,
        "misses": ~rain_predicted & rain_observed,
        "false_alarms": rain_predicted & ~rain_observed,
        "correct_dry": ~rain_predicted & ~rain_observed,
    }
    by_location = inputs.scored_pairs("rain").groupBy(*LOCATION_KEY, "lead_day")
    counts = by_location.agg(
        *[F.count_if(condition).alias(name) for name, condition in outcomes.items()]
    )
    hits = F.col("hits")
    misses = F.col("misses")
    false_alarms = F.col("false_alarms")
    return inputs.at_cities(counts).select(
        "city_id",
        "lead_day",
        *outcomes,
        F.try_divide(hits, hits + misses).alias("hit_rate"),
        F.try_divide(false_alarms, hits + false_alarms).alias("false_alarm_ratio"),
    )


def error_rollup_by_country(
    spark: SparkSession, data_dir: str, measure: str = TEMPERATURE
) -> DataFrame:
    """Roll up MAE per lead day at the city, country and overall levels."""
    inputs = Inputs(spark, data_dir)
    totals = (
        inputs.pairs(measure).groupBy(*LOCATION_KEY, "lead_day").agg(*error_totals())
    )
    group_columns = ["country", "city_id", "lead_day"]
    grouping_sets = [group_columns, ["country", "lead_day"], ["lead_day"]]
    level = (
        F.when(F.grouping("country") == 1, "all")
        .when(F.grouping("city_id") == 1, "country")
        .otherwise("city")
    )
    grouped = inputs.at_cities(totals).groupingSets(grouping_sets, *group_columns)
    rollup = grouped.agg(level.alias("level"), *pooled_mae_and_sample_count())
    return rollup.select("level", *group_columns, "error", "samples_count")


def error_by_hour_of_day(
    spark: SparkSession, data_dir: str, measure: str = TEMPERATURE
) -> DataFrame:
    """Compute bias and MAE per city and UTC hour. Positive bias means forecasts are too high."""
    inputs = Inputs(spark, data_dir)
    by_hour = inputs.scored_pairs(measure).groupBy(
        *LOCATION_KEY, F.hour("time").alias("hour_of_day")
    )
    errors = by_hour.agg(
        F.count("*").alias("samples_count"),
        F.avg(signed_error()).alias("bias"),
        F.avg(absolute_error()).alias("mae"),
    )
    return inputs.by_city_id(errors)


def rolling_error_trend(
    spark: SparkSession,
    data_dir: str,
    longest_lead: int = 24,
    measure: str = TEMPERATURE,
) -> DataFrame:
    """Compute each city's short-range MAE per day and over a trailing seven calendar days."""
    inputs = Inputs(spark, data_dir)
    pairs = inputs.scored_pairs(measure).filter(F.col("lead_time") <= longest_lead)
    target_date = F.col("time").cast("date").alias("target_date")
    daily_totals = inputs.by_city_id(
        pairs.groupBy(*LOCATION_KEY, target_date).agg(*error_totals())
    )
    city_window = Window.partitionBy("city_id").orderBy(F.unix_date("target_date"))
    rolling_window = city_window.rangeBetween(1 - TRAILING_DAYS, 0)
    rolling_count = F.sum("samples_count").over(rolling_window)
    return daily_totals.select(
        "city_id",
        "target_date",
        "samples_count",
        (F.col("error_sum") / F.col("samples_count")).alias("mae"),
        rolling_count.alias("samples_7d"),
        (F.sum("error_sum").over(rolling_window) / rolling_count).alias("mae_7d"),
    )


def worst_misses_per_city(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return each city's largest temperature errors. Ties go to the earliest hour, then fetch.

    Spark also applies the rank limit before the shuffle, so even a skewed city contributes only
    a few rows per task.
    """
    inputs = Inputs(spark, data_dir)
    rank_window = Window.partitionBy(LOCATION_KEY).orderBy(
        F.desc("abs_error"), "time", "fetch_time"
    )
    errors = inputs.scored_pairs().withColumn(
        "abs_error", round_to_decimals(absolute_error(), 6)
    )
    ranked = errors.select(
        *LOCATION_KEY,
        F.row_number().over(rank_window).alias("miss_rank"),
        "time",
        "fetch_time",
        "lead_time",
        F.col("predicted").alias("predicted_temp"),
        F.col("actual").alias("actual_temp"),
        "abs_error",
    )
    return inputs.by_city_id(ranked.filter(F.col("miss_rank") <= count))


def city_accuracy_ranking(
    spark: SparkSession, data_dir: str, lead_time: int = 24, measure: str = TEMPERATURE
) -> DataFrame:
    """Rank cities by MAE at the given lead time, overall and within each country."""
    inputs = Inputs(spark, data_dir)
    pairs = inputs.scored_pairs(measure).filter(F.col("lead_time") == lead_time)
    errors = pairs.groupBy(LOCATION_KEY).agg(
        F.count("*").alias("samples_count"), F.avg(absolute_error()).alias("mae")
    )
    score = round_to_decimals(F.col("mae"), COMPARED_DECIMALS).alias("score")
    cities = inputs.at_cities(errors).select(
        *CITY_COLUMNS, "samples_count", "mae", score
    )
    rank_partitions = {"overall_rank": [], "country_rank": ["country"]}
    return with_ranks(cities, "score", rank_partitions, spread_ties_by="city_id").drop(
        "score"
    )


def usable_horizon(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = 2.0,
    measure: str = TEMPERATURE,
) -> DataFrame:
    """Find the first lead day, if any, on which each city's MAE exceeds ``tolerance``."""
    inputs = Inputs(spark, data_dir)
    by_day = inputs.scored_pairs(measure).groupBy(*LOCATION_KEY, "lead_day")
    errors = by_day.agg(F.avg(absolute_error()).alias("error"))
    day_over_tolerance = F.when(
        round_to_decimals(F.col("error"), COMPARED_DECIMALS) > tolerance,
        F.col("lead_day"),
    )
    horizons = errors.groupBy(LOCATION_KEY).agg(
        F.min(day_over_tolerance).alias("first_bad_day"),
        F.min_by("error", day_over_tolerance).alias("first_bad_error"),
        F.max("lead_day").alias("last_scored_day"),
    )
    return inputs.by_city_id(horizons)
