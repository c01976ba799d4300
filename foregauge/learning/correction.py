"""Bias correction for temperature forecasts.

Bias is modeled as a smooth function of lead time and local time of day, shared by all locations,
plus a per-location offset that is shrunk toward zero when data is sparse. Training is a single
pass that aggregates cross-product sums per location, which are sufficient to fit both parts.
"""

import itertools
import math
import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foregauge.functions.clock import HOURS_PER_DAY
from foregauge.functions.errors import FULL_CIRCLE_DEGREES, signed_error
from foregauge.functions.ranges import Bounds
from foregauge.operators.lookup import join_dimension
from foregauge.schemas import LOCATION_KEY
from foregauge.session import checkpoint_dataframe

# Regularization strength: the number of pairs at which data and zero-bias prior have equal weight.
SHARED_PRIOR_PAIRS = 10.0
PLACE_PRIOR_PAIRS = 100.0


@dataclass(frozen=True)
class BiasModel:
    """Fitted weights for the shared regression terms, and a table of ``offset`` per location."""

    weights: list[float]
    place_offsets: DataFrame
    days_of_growth: int

    def correct(self, forecasts: DataFrame) -> DataFrame:
        """Add ``corrected``, which is ``predicted`` minus bias. Unseen locations get offset 0."""
        with_offsets = join_dimension(
            forecasts,
            self.place_offsets,
            LOCATION_KEY,
            spread_by=["time", "fetch_time"],
        )
        location_bias = F.coalesce("offset", F.lit(0.0)) * _lead_growth_factor(
            self.days_of_growth
        )
        shared_bias = _weighted_sum(
            _regression_terms(self.days_of_growth), self.weights
        )
        corrected = F.col("predicted") - shared_bias - location_bias
        return with_offsets.select(*forecasts.columns, corrected.alias("corrected"))


def fit_bias(pairs: DataFrame, max_abs_error: float, days_of_growth: int) -> BiasModel:
    """Fit the model to pairs that have both temperatures. Empty input yields a no-op model."""
    terms = _regression_terms(days_of_growth)
    num_terms = len(terms)
    values = [*terms, Bounds(-max_abs_error, max_abs_error).clamp(signed_error())]
    training_df = pairs.select(
        *LOCATION_KEY, *[value.alias(f"v{i}") for i, value in enumerate(values)]
    )
    index_pairs = list(itertools.combinations_with_replacement(range(num_terms + 1), 2))
    sums = [F.expr(f"sum(v{i} * v{j}) AS s{i}_{j}") for i, j in index_pairs]
    location_sums = checkpoint_dataframe(training_df.groupBy(LOCATION_KEY).agg(*sums))

    totals = location_sums.selectExpr(
        [f"sum(s{i}_{j})" for i, j in index_pairs]
    ).first()
    gram_matrix = np.zeros((num_terms + 1, num_terms + 1))
    for (i, j), total in zip(index_pairs, totals):
        gram_matrix[i, j] = gram_matrix[j, i] = total or 0.0
    regularized = gram_matrix[:num_terms, :num_terms] + SHARED_PRIOR_PAIRS * np.eye(
        num_terms
    )
    weights = np.linalg.solve(regularized, gram_matrix[:num_terms, num_terms]).tolist()

    # A location's offset multiplies the first term, so it only needs that term's cross-products.
    *term_products, error_product = [F.col(f"s0_{j}") for j in range(num_terms + 1)]
    offset = (error_product - _weighted_sum(term_products, weights)) / (
        term_products[0] + PLACE_PRIOR_PAIRS
    )
    return BiasModel(
        weights,
        location_sums.select(*LOCATION_KEY, offset.alias("offset")),
        days_of_growth,
    )


def _lead_growth_factor(max_days: int) -> Column:
    """Return the square root of the capped lead time in days, since bias growth slows over time."""
    return F.sqrt(F.least(F.col("lead_time") / HOURS_PER_DAY, F.lit(max_days)))


def _regression_terms(days_of_growth: int) -> list[Column]:
    """Return intercept and diurnal terms (local solar time), with and without the growth factor."""
    angle = (
        2
        * math.pi
        * (F.hour("time") / HOURS_PER_DAY + F.col("longitude") / FULL_CIRCLE_DEGREES)
    )
    harmonics = [F.lit(1.0), F.sin(angle), F.cos(angle)]
    growth = _lead_growth_factor(days_of_growth)
    return [growth * harmonic for harmonic in harmonics] + harmonics


def _weighted_sum(terms: list[Column], weights: list[float]) -> Column:
    return reduce(operator.add, [term * weight for term, weight in zip(terms, weights)])
