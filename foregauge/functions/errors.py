"""Forecast error metrics over pairs with a ``predicted`` and an ``actual`` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FULL_CIRCLE_DEGREES = 360.0


def signed_error() -> Column:
    """Return predicted minus actual, so a positive error means the forecast was too high."""
    return F.col("predicted") - F.col("actual")


def absolute_error() -> Column:
    return F.abs(signed_error())


def angle_between(first: Column, second: Column) -> Column:
    """Return the smaller angle between two compass directions, from 0 to 180 degrees."""
    full_circle = F.lit(FULL_CIRCLE_DEGREES)
    angle_diff = F.abs(F.pmod(first, full_circle) - F.pmod(second, full_circle))
    return F.least(angle_diff, full_circle - angle_diff)


def mae_and_sample_count() -> list[Column]:
    """Return the mean absolute error of pairs with both values, and the count of all pairs."""
    return [F.avg(absolute_error()).alias("error"), F.count("*").alias("samples_count")]


def error_totals() -> list[Column]:
    """Return partial aggregates that :func:`pooled_mae_and_sample_count` can roll up."""
    return [
        F.sum(absolute_error()).alias("error_sum"),
        F.count(absolute_error()).alias("scored_count"),
        F.count("*").alias("samples_count"),
    ]


def pooled_mae_and_sample_count() -> list[Column]:
    """Compute :func:`mae_and_sample_count` from the partial aggregates of :func:`error_totals`."""
    return [
        F.try_divide(F.sum("error_sum"), F.sum("scored_count")).alias("error"),
        F.sum("samples_count").alias("samples_count"),
    ]


def round_to_decimals(value: Column, digits: int) -> Column:
    """Round to remove floating-point noise before values are compared.

    ``F.round`` gives the same result but allocates a decimal object for every row.
    """
    scale = 10.0**digits
    return F.rint(value * scale) / scale
