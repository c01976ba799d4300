"""Adjust each city's error for its mix of lead times, using a two-way fixed effects model.

The model is ``error = city effect + lead day effect``, fitted by least squares. Given the lead
effects, a city's effect is its mean residual. Substituting that leaves one equation per lead
day, regardless of the number of cities. Spark aggregates the coefficients, and the resulting
small linear system is solved directly, without iteration.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foregauge.session import checkpoint_dataframe


def adjust_for_lead(error_totals: DataFrame) -> DataFrame:
    """Return ``samples_count``, ``raw_mae`` and ``adjusted_mae`` for each city.

    ``error_totals`` has ``error_sum`` and ``samples_count`` per ``city_id`` and ``lead_day``.
    """
    error_totals = checkpoint_dataframe(error_totals)
    lead_effects = [
        F.when(_is_lead_day(day), effect)
        for day, effect in _fit_lead_effects(error_totals).items()
    ]
    explained_error = F.col("samples_count") * F.coalesce(*lead_effects, F.lit(0.0))
    count = F.sum("samples_count")
    return error_totals.groupBy("city_id").agg(
        count.alias("samples_count"),
        (F.sum("error_sum") / count).alias("raw_mae"),
        (F.sum(F.col("error_sum") - explained_error) / count).alias("adjusted_mae"),
    )


def _fit_lead_effects(error_totals: DataFrame) -> dict[int, float]:
    """Fit each lead day's effect. The horizon in days bounds window sizes and collected rows."""
    days = sorted(
        day for (day,) in error_totals.select("lead_day").distinct().collect()
    )
    if not days:
        return {}
    city_window = Window.partitionBy("city_id")
    sample_count = F.col("samples_count")
    city_samples = F.sum(sample_count).over(city_window)
    shares = [
        F.sum(F.when(_is_lead_day(day), sample_count).otherwise(0)).over(city_window)
        / city_samples
        for day in days
    ]
    city_mean = F.sum("error_sum").over(city_window) / city_samples
    terms = [
        F.col("error_sum") - sample_count * city_mean,
        *[sample_count * share for share in shares],
    ]

    terms_df = error_totals.select(
        "lead_day", *[term.alias(f"term{i}") for i, term in enumerate(terms)]
    )
    equations = np.array(
        sorted(terms_df.groupBy("lead_day").sum(*terms_df.columns[1:]).collect())
    )
    return dict(
        zip(
            days,
            _solve_effects(shared=equations[:, 2:], excesses=equations[:, 1]).tolist(),
        )
    )


def _solve_effects(shared: np.ndarray, excesses: np.ndarray) -> np.ndarray:
    """Solve for effects with a weighted mean of 0 within each connected component of lead days."""
    sample_counts = shared.sum(axis=1)
    connected = np.linalg.matrix_power(shared > 0, len(sample_counts))
    zero_mean_constraint = (
        connected
        * np.outer(sample_counts, sample_counts)
        / (connected @ sample_counts)[:, None]
    )
    return np.linalg.solve(
        np.diag(sample_counts) - shared + zero_mean_constraint, excesses
    )


def _is_lead_day(day: int) -> Column:
    return F.col("lead_day") == day
