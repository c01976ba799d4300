"""Core accuracy reports: forecast error by lead time.

A *pair* is a forecast version with a positive lead time, joined to the actual for its location
and hour. In the curves, ``error`` is the mean absolute error (MAE) over pairs where both values
are non-null, while ``samples_count`` counts all pairs. City names are matched exactly, and cities
that share a name are aggregated together.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foregauge.functions import labels
from foregauge.functions.clock import lead_day, timestamp_literal, to_naive_utc
from foregauge.functions.errors import (
    absolute_error,
    mae_and_sample_count,
    error_totals,
    pooled_mae_and_sample_count,
    signed_error,
)
from foregauge.jobs.city_keyed import CITY_ACTUALS, CITY_FORECASTS
from foregauge.jobs.curves import CURVE_SUMS, aggregate_curves
from foregauge.operators import pairing
from foregauge.operators.cities import (
    CITY_COLUMNS,
    filter_by_city_name,
    make_place_filter,
)
from foregauge.plans.inputs import Inputs
from foregauge.schemas import (
    DIM_CITIES,
    FACT_ACTUAL,
    FACT_FORECAST,
    LONG,
    LOCATION_KEY,
    TEMPERATURE,
)
from foregauge.sources.tables import read_table

HOURS_BEFORE = "how_many_hours_before"
DEFAULT_CITY = "Velmora"
DEFAULT_HOUR = "2026-07-30 11:00:00"
HEADLINE_LEADS = (24, 168)
LONGEST_SLIDER_LEAD = 168


def error_by_lead(
    spark: SparkSession,
    data_dir: str,
    city_name: str = DEFAULT_CITY,
    measure: str = TEMPERATURE,
) -> DataFrame:
    """Return a city's error curve: MAE and sample count per lead time, shortest first."""
    return _build_error_curve(spark, data_dir, city_name, measure).orderBy(HOURS_BEFORE)


def stored_error_by_lead(
    spark: SparkSession,
    data_dir: str,
    city_name: str = DEFAULT_CITY,
    summary_dir: str | None = None,
) -> DataFrame:
    """Return a city's temperature error curve from the summary table, without scanning facts.

    ``materialize_error_curves`` creates the summary, in ``data_dir`` or ``summary_dir``.
    """
    filter_to_city = make_place_filter(
        filter_by_city_name(read_table(spark, data_dir, DIM_CITIES), city_name)
    )
    curve = aggregate_curves(
        filter_to_city(read_table(spark, summary_dir or data_dir, CURVE_SUMS))
    )
    return curve.withColumnRenamed("lead_time", HOURS_BEFORE).orderBy(HOURS_BEFORE)


def mae_by_lead(
    spark: SparkSession,
    data_dir: str,
    city_name: str = "QUOL",
    measure: str = TEMPERATURE,
) -> DataFrame:
    """Return a city's MAE per lead time, unsorted and without sample counts."""
    return _build_error_curve(spark, data_dir, city_name, measure).drop("samples_count")


def error_at_lead(
    spark: SparkSession,
    data_dir: str,
    city_name: str = DEFAULT_CITY,
    lead_time: int = 24,
    measure: str = TEMPERATURE,
) -> DataFrame:
    """Return a city's error at one lead time. Empty if there is no data, as always at lead 0."""
    curve = _build_error_curve(spark, data_dir, city_name, measure)
    return curve.filter(F.col(HOURS_BEFORE) == lead_time).drop(HOURS_BEFORE)


def error_curves_all_cities(
    spark: SparkSession, data_dir: str, measure: str = TEMPERATURE
) -> DataFrame:
    """Compute the error curve for every city name in a single pass over the fact tables."""
    totals = _totals_by_city_name(Inputs(spark, data_dir), measure)
    by_lead = totals.groupBy("city_name", F.col("lead_time").alias(HOURS_BEFORE))
    return by_lead.agg(*pooled_mae_and_sample_count())


def dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dashboard labels for every city name and slider lead time, even without data."""
    inputs = Inputs(spark, data_dir)
    leads = F.sequence(F.lit(0).cast(LONG), F.lit(LONGEST_SLIDER_LEAD))
    city_lead_spine = inputs.cities.filter(F.isnotnull("city_name")).select(
        "city_name",
        F.explode(leads).alias("lead_time"),
        F.lit(0).alias("samples_count"),
    )
    totals = _totals_by_city_name(inputs, TEMPERATURE).filter(
        F.col("lead_time") <= LONGEST_SLIDER_LEAD
    )
    filled = totals.unionByName(city_lead_spine, allowMissingColumns=True)
    curves = filled.groupBy("city_name", "lead_time").agg(
        *pooled_mae_and_sample_count()
    )
    return curves.select(
        "city_name",
        "lead_time",
        labels.city_title(F.col("city_name")).alias("title"),
        labels.lead_label(F.col("lead_time")).alias("label"),
        labels.error_text(F.col("error")).alias("error_text"),
        "samples_count",
    )


def forecast_history(
    spark: SparkSession,
    data_dir: str,
    city_name: str = DEFAULT_CITY,
    hour: datetime | str = DEFAULT_HOUR,
) -> DataFrame:
    """Return all prior forecasts for a city and target hour, longest lead time first.

    Here ``error`` is actual minus predicted, so a positive value means the forecast was too low.
    """
    return _history(spark, data_dir, city_name, hour).orderBy(F.desc(HOURS_BEFORE))


def forecast_history_abs(
    spark: SparkSession,
    data_dir: str,
    city_name: str = DEFAULT_CITY,
    hour: datetime | str = DEFAULT_HOUR,
) -> DataFrame:
    """Return prior forecasts for a city and hour with absolute errors, by descending longitude."""
    history = _history(spark, data_dir, city_name, hour)
    return history.withColumn("error", F.abs("error")).orderBy(F.desc("longitude"))


def pair_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join forecast versions of any lead time to their actual and city, for downstream analysis."""
    inputs = Inputs(spark, data_dir)
    measures = {
        "temp": TEMPERATURE,
        "precipitation": "precipitation",
        "wind": "wind_speed_10m",
    }
    actuals = inputs.city_actuals
    pairs = pairing.pair_measures(
        actuals, inputs.forecasts, measures, carry=CITY_COLUMNS
    )
    value_columns = [
        f"{prefix}_{alias}" for alias in measures for prefix in ("predicted", "actual")
    ]
    return pairs.select(
        "time", *LOCATION_KEY, "fetch_time", "lead_time", *CITY_COLUMNS, *value_columns
    )


def forecast_error(
    spark: SparkSession, data_dir: str, measure: str = TEMPERATURE
) -> DataFrame:
    """Return city id and error (predicted minus actual) per forecast version, at any lead time."""
    inputs = Inputs(spark, data_dir)
    actuals = inputs.city_actuals
    pairs = pairing.pair_measure(actuals, inputs.forecasts, measure, carry=["city_id"])
    return pairs.select(
        "city_id", F.col("lead_time").alias("lead_time_hours"), *_error_columns()
    )


def pair_by_city_id(
    spark: SparkSession, data_dir: str, measure: str = TEMPERATURE
) -> DataFrame:
    """Return ``forecast_error`` rows with key columns, from a store's city-keyed fact tables."""
    actuals = read_table(spark, data_dir, CITY_ACTUALS).select(
        "city_id",
        F.col("observed_time").alias("target_time"),
        F.col(measure).alias("actual"),
    )
    forecasts = read_table(spark, data_dir, CITY_FORECASTS).withColumn(
        "predicted", F.col(measure)
    )
    pairs = forecasts.join(actuals, ["city_id", "target_time"])
    return pairs.select(
        "city_id", "target_time", "fetch_time", "lead_time_hours", *_error_columns()
    )


def error_by_horizon(
    spark: SparkSession, data_dir: str, measure: str = TEMPERATURE
) -> DataFrame:
    """Compute the error curve across all cities, per lead hour and per lead day."""
    inputs = Inputs(spark, data_dir)
    pairs = pairing.pair_measure(inputs.city_actuals, inputs.forecasts, measure)
    totals = (
        pairing.filter_verifiable_pairs(pairs).groupBy("lead_time").agg(*error_totals())
    )
    lead_time = F.col("lead_time")
    horizons = F.create_map(F.lit("hour"), lead_time, F.lit("day"), lead_day(lead_time))
    totals_by_grain = totals.select("*", F.explode(horizons).alias("grain", "horizon"))
    return totals_by_grain.groupBy("grain", "horizon").agg(
        *pooled_mae_and_sample_count()
    )


def headline_errors(
    spark: SparkSession, data_dir: str, measure: str = TEMPERATURE
) -> DataFrame:
    """Return each city's MAE at lead times of exactly 24h and 168h, keeping cities without pairs."""
    inputs = Inputs(spark, data_dir)
    metrics = {}
    for lead in HEADLINE_LEADS:
        at_lead = F.col("lead_time") == lead
        metrics[f"error_{lead}h"] = F.avg(F.when(at_lead, absolute_error()))
        metrics[f"samples_{lead}h"] = F.count_if(at_lead)
    pairs = inputs.pairs(measure).filter(F.col("lead_time").isin(*HEADLINE_LEADS))
    by_location = pairs.groupBy(LOCATION_KEY).agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )
    by_city = inputs.cities.join(by_location, LOCATION_KEY, "left").select(
        "city_id", "city_name", *metrics
    )
    return by_city.fillna(0, [f"samples_{lead}h" for lead in HEADLINE_LEADS])


def _error_columns() -> list[Column | str]:
    signed = signed_error().alias("error")
    absolute = absolute_error().alias("abs_error")
    return ["predicted", "actual", signed, absolute]


def _build_error_curve(
    spark: SparkSession, data_dir: str, city_name: str, measure: str
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    filter_to_city = make_place_filter(filter_by_city_name(inputs.cities, city_name))
    pairs = pairing.pair_measure(
        filter_to_city(inputs.actuals), filter_to_city(inputs.forecasts), measure
    )
    curve = (
        pairing.filter_verifiable_pairs(pairs)
        .groupBy("lead_time")
        .agg(*mae_and_sample_count())
    )
    return curve.withColumnRenamed("lead_time", HOURS_BEFORE)


def _totals_by_city_name(inputs: Inputs, measure: str) -> DataFrame:
    totals = (
        inputs.pairs(measure).groupBy(*LOCATION_KEY, "lead_time").agg(*error_totals())
    )
    return inputs.at_cities(totals).filter(F.isnotnull("city_name"))


def _history(
    spark: SparkSession, data_dir: str, city_name: str, hour: datetime | str
) -> DataFrame:
    cities = filter_by_city_name(read_table(spark, data_dir, DIM_CITIES), city_name)
    filter_to_city = make_place_filter(cities)
    target_date = to_naive_utc(hour).date()
    is_target_hour = F.col("time") == timestamp_literal(hour)
    actuals = read_table(spark, data_dir, FACT_ACTUAL, dates=[target_date]).filter(
        is_target_hour
    )
    forecasts = read_table(
        spark, data_dir, FACT_FORECAST, reaching=[target_date]
    ).filter(is_target_hour)
    city_actuals = filter_to_city(actuals).join(cities, LOCATION_KEY)
    pairs = pairing.pair_measure(
        city_actuals, filter_to_city(forecasts), carry=CITY_COLUMNS
    )
    return pairing.filter_verifiable_pairs(pairs).select(
        "time",
        "longitude",
        "latitude",
        F.col("actual").alias("actual_temp"),
        "fetch_time",
        F.col("predicted").alias("predicted_temp"),
        F.col("lead_time").alias(HOURS_BEFORE),
        (F.col("actual") - F.col("predicted")).alias("error"),
        "country",
        "city_name",
    )
