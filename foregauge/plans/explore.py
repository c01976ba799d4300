"""Exploratory queries on stored weather data. All forecast versions are included unless noted."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foregauge.operators.timeline import sessionize
from foregauge.plans.inputs import Inputs
from foregauge.schemas import LOCATION_KEY, TEMPERATURE
from foregauge.sources.tables import run_sql

LOW_PRESSURE_HPA = 1005.0

CITY_ACTUALS_SQL = """
    SELECT city_id, city_name, country, time, temperature_2m, precipitation, wind_speed_10m
    FROM fact_actual JOIN dim_cities USING (latitude, longitude)
    WHERE city_name = :city_name AND time >= :start AND time < :end
        AND layout_date BETWEEN date(:start) AND date(:end)
"""
CITY_ACTUALS_VALUES = {
    "city_name": "O'Drannick",
    "start": datetime(2026, 7, 24),
    "end": datetime(2026, 7, 31),
}


def query_tables(
    spark: SparkSession,
    data_dir: str,
    sql: str = CITY_ACTUALS_SQL,
    values: Mapping[str, object] = CITY_ACTUALS_VALUES,
) -> DataFrame:
    """Run parameterized SQL on the stored tables. Defaults to one week of a city's actuals."""
    return run_sql(spark, data_dir, sql, values)


def warm_hours(
    spark: SparkSession, data_dir: str, warmer_than: float = 10.0, count: int = 15
) -> DataFrame:
    """Preview warm readings. The limit is unordered, so the scan stops once it has enough rows."""
    warm_df = Inputs(spark, data_dir).all_facts.filter(F.col(TEMPERATURE) > warmer_than)
    return warm_df.select("time", TEMPERATURE, "wind_speed_10m").limit(count)


def windiest_hours(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the top readings by wind speed, breaking ties by earliest time, then lowest latitude."""
    non_null_df = Inputs(spark, data_dir).all_facts.filter(
        F.isnotnull("wind_speed_10m")
    )
    readings_df = non_null_df.select("time", "longitude", "latitude", "wind_speed_10m")
    return readings_df.orderBy(F.desc("wind_speed_10m"), "time", *LOCATION_KEY).limit(
        count
    )


def location_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean apparent temperature and maximum precipitation probability per location.

    Both columns keep the Polish names that downstream consumers expect.
    """
    by_location = Inputs(spark, data_dir).all_facts.groupBy("longitude", "latitude")
    return by_location.agg(
        F.avg("apparent_temperature").alias("srednia_temp"),
        F.max("precipitation_probability").alias("max_szansa_na_deszcz"),
    )


def humid_locations(
    spark: SparkSession, data_dir: str, above_percent: float = 75.0
) -> DataFrame:
    """Return the locations whose mean relative humidity exceeds ``above_percent``."""
    by_location = Inputs(spark, data_dir).all_facts.groupBy("longitude", "latitude")
    mean_humidity_df = by_location.agg(F.avg("relative_humidity_2m").alias("humidity"))
    return mean_humidity_df.filter(F.col("humidity") > above_percent).drop("humidity")


def rainy_low_pressure_count(
    spark: SparkSession, data_dir: str, below_hpa: float = LOW_PRESSURE_HPA
) -> DataFrame:
    """Count the readings with both rain and low pressure, as ``liczba_pechowych``."""
    rainy_df = Inputs(spark, data_dir).all_facts.filter(
        _is_rainy_low_pressure(below_hpa)
    )
    return rainy_df.agg(F.count("*").alias("liczba_pechowych"))


def rainy_low_pressure_spells(
    spark: SparkSession, data_dir: str, below_hpa: float = LOW_PRESSURE_HPA
) -> DataFrame:
    """Sessionize consecutive rainy, low-pressure actuals. A dry or missing hour ends a session."""
    rainy_df = Inputs(spark, data_dir).actuals.filter(_is_rainy_low_pressure(below_hpa))
    hourly_df = rainy_df.withColumns(
        {
            "hour_count": F.lit(1),
            "total_rain": F.col("rain"),
            "min_pressure": F.col("pressure_msl"),
        }
    )
    aggregations = {"hour_count": F.sum, "total_rain": F.sum, "min_pressure": F.min}
    return sessionize(hourly_df, LOCATION_KEY, timedelta(hours=1), aggregations)


def _is_rainy_low_pressure(below_hpa: float) -> Column:
    return (F.col("rain") > 0) & (F.col("pressure_msl") < below_hpa)
