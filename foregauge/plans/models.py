"""Forecast error models: uncertainty estimates, error drivers and bias correction."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foregauge.functions.clock import HOURS_PER_DAY, timestamp_literal
from foregauge.functions.errors import absolute_error, error_totals, signed_error
from foregauge.learning.bootstrap import bootstrap_mae_intervals
from foregauge.learning.calibration import with_isotonic_fit
from foregauge.learning.clustering import k_means
from foregauge.learning.correction import fit_bias
from foregauge.learning.effects import adjust_for_lead
from foregauge.operators import pairing
from foregauge.operators.lookup import join_dimension
from foregauge.plans.inputs import Inputs
from foregauge.schemas import FORECAST_DAYS, LOCATION_KEY, TEMPERATURE, VERSION_KEY
from foregauge.session import checkpoint_dataframe

CLUSTERED_DAYS = 3
DEFAULT_CUT = "2026-07-27 00:00:00"


def bootstrap_error_intervals(
    spark: SparkSession,
    data_dir: str,
    confidence: float = 0.95,
    seed: int = 0,
    measure: str = TEMPERATURE,
) -> DataFrame:
    """Bootstrap MAE confidence intervals per lead day, allowing for within-location correlation."""
    pairs = Inputs(spark, data_dir).scored_pairs(measure)
    return bootstrap_mae_intervals(pairs, "lead_day", confidence, seed=seed)


def city_and_lead_effects(
    spark: SparkSession, data_dir: str, measure: str = TEMPERATURE
) -> DataFrame:
    """Estimate each city's error, adjusted to a common lead time distribution."""
    inputs = Inputs(spark, data_dir)
    totals = (
        inputs.scored_pairs(measure)
        .groupBy(*LOCATION_KEY, "lead_day")
        .agg(*error_totals())
    )
    return adjust_for_lead(inputs.by_city_id(totals))


def cluster_error_curves(
    spark: SparkSession, data_dir: str, clusters: int = 3, measure: str = TEMPERATURE
) -> DataFrame:
    """Cluster cities by MAE on the first three lead days. Cluster 0 has the lowest error."""
    inputs = Inputs(spark, data_dir)
    pairs = inputs.scored_pairs(measure).filter(
        F.col("lead_time") < CLUSTERED_DAYS * HOURS_PER_DAY
    )
    features = {
        f"mae_day{day}": F.avg(F.when(F.col("lead_day") == day, absolute_error()))
        for day in range(CLUSTERED_DAYS)
    }
    curves = pairs.groupBy(LOCATION_KEY).agg(
        *[expr.alias(name) for name, expr in features.items()]
    )
    return k_means(inputs.by_city_id(curves.dropna()), list(features), clusters)


def fit_error_growth(
    spark: SparkSession, data_dir: str, measure: str = TEMPERATURE
) -> DataFrame:
    """Fit a least-squares regression of absolute error on lead time in days for each city.

    Cities with fewer than two distinct lead times are excluded.
    """
    inputs = Inputs(spark, data_dir)
    error = absolute_error()
    lead_days = F.col("lead_time") / HOURS_PER_DAY
    slope = F.regr_slope(error, lead_days)
    residual_var = F.var_pop(error) - slope * F.covar_pop(error, lead_days)
    # A perfect fit leaves floating-point noise here, which the square root would amplify.
    rmse = F.when(
        residual_var > 1e-14 * F.var_pop(error), F.sqrt(residual_var)
    ).otherwise(0.0)
    fits = (
        inputs.scored_pairs(measure)
        .groupBy(LOCATION_KEY)
        .agg(
            F.count("*").alias("samples_count"),
            slope.alias("growth_per_day"),
            (F.avg(error) - slope * F.avg(lead_days)).alias("base_error"),
            rmse.alias("residual_rmse"),
            (F.min("lead_time") < F.max("lead_time")).alias("has_slope"),
        )
    )
    return inputs.by_city_id(fits.filter("has_slope").drop("has_slope"))


def learn_temperature_correction(
    spark: SparkSession,
    data_dir: str,
    cut: datetime | str = DEFAULT_CUT,
    largest_error: float = 8.0,
    days_of_growth: int = FORECAST_DAYS,
) -> DataFrame:
    """Fit a bias model on target hours before ``cut`` and correct forecasts fetched from then on.

    ``actual_temp`` is returned for evaluation only and is not used in the correction. Training
    errors are clipped to ``largest_error`` degrees to limit the influence of outliers.
    The bias is assumed to be constant beyond a lead time of ``days_of_growth`` days.
    """
    train_df, test_df = _train_test_split(Inputs(spark, data_dir), cut)
    model = fit_bias(train_df, largest_error, days_of_growth)
    return model.correct(test_df).select(_temperature_columns("corrected"))


def temperature_intervals(
    spark: SparkSession,
    data_dir: str,
    cut: datetime | str = DEFAULT_CUT,
    coverage: float = 0.9,
) -> DataFrame:
    """Return forecasts fetched at or after ``cut`` with prediction intervals.

    Each interval spans the central ``coverage`` fraction of its lead day's errors before ``cut``.
    ``past_error_count`` is the number of those errors; if it is zero, the bounds are null.
    """
    train_df, test_df = _train_test_split(Inputs(spark, data_dir), cut)
    tail = (1 - coverage) / 2
    quantiles = F.percentile_approx(signed_error(), [tail, 1 - tail]).alias("ends")
    error_stats = checkpoint_dataframe(
        train_df.groupBy("lead_day").agg(quantiles, F.count("*").alias("past_errors"))
    )
    predicted = F.col("predicted")
    error_bounds = F.col("ends")
    intervals = join_dimension(
        test_df, error_stats, ["lead_day"], spread_by=VERSION_KEY
    ).withColumns(
        {"lowest": predicted - error_bounds[1], "highest": predicted - error_bounds[0]}
    )
    error_count = F.coalesce("past_errors", F.lit(0)).alias("past_error_count")
    return intervals.select(*_temperature_columns("lowest", "highest"), error_count)


def calibrate_rain_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate forecast precipitation probabilities per lead day with isotonic regression."""
    outcomes = Inputs(spark, data_dir).stated_chances()
    outcome_counts = outcomes.groupBy("lead_day", "stated_probability").agg(
        F.count("*").alias("samples_count"), F.sum("wet").alias("wet_count")
    )
    return with_isotonic_fit(
        outcome_counts,
        group="lead_day",
        value="stated_probability",
        trials="samples_count",
        successes="wet_count",
        name="calibrated_chance",
    )


def _train_test_split(
    inputs: Inputs, cut: datetime | str
) -> tuple[DataFrame, DataFrame]:
    """Split into training pairs with target times before ``cut`` and forecasts fetched since.

    The test set includes forecasts that have no matching actual.
    """
    cutoff = timestamp_literal(cut)
    is_test = F.isnotnull(TEMPERATURE) & (F.col("fetch_time") >= cutoff)
    test_df = pairing.pair_measure(
        inputs.actuals, inputs.forecasts.filter(is_test), how="left"
    )
    return inputs.scored_pairs().filter(
        F.col("time") < cutoff
    ), pairing.filter_verifiable_pairs(test_df)


def _temperature_columns(*estimates: str) -> list[Column | str]:
    names = ["predicted", "actual", *estimates]
    temperatures = [F.col(name).alias(f"{name}_temp") for name in names]
    return ["time", *LOCATION_KEY, "fetch_time", "lead_time", *temperatures]
