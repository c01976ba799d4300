"""Confidence intervals for pooled MAE, using a Poisson bootstrap clustered by location.

Errors at the same location are correlated, so pairs cannot be resampled individually. Each
location gets an independent Poisson(1) weight in every resample, so no task needs the full
list of locations (Chamandy et al., "Estimating Uncertainty for Massive Data Streams", 2012).
Weights are derived from a hash, making them deterministic across retries and reruns.
"""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foregauge.functions.errors import absolute_error
from foregauge.schemas import LOCATION_KEY
from foregauge.session import get_parallelism

MIN_PLACES = 20

# The probability of a higher Poisson(1) weight is about one in ten billion.
MAX_POISSON_WEIGHT = 12


def bootstrap_mae_intervals(
    pairs: DataFrame,
    group_col: str,
    confidence: float = 0.95,
    num_resamples: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Return the exact ``mae`` and its confidence interval (``low``, ``high``) per group.

    The interval is null for groups with fewer than 20 locations, where resampling is unreliable.
    """
    location_totals = pairs.groupBy(group_col, *LOCATION_KEY).agg(
        F.sum(absolute_error()).alias("error_sum"), F.count("*").alias("pair_count")
    )
    seeded = location_totals.withColumn(
        "draw", F.xxhash64(group_col, *LOCATION_KEY, F.lit(seed))
    ).drop(*LOCATION_KEY)
    # The data is small but compute-heavy. Repartition so AQE does not coalesce it into one task.
    repartitioned = seeded.repartition(get_parallelism(pairs.sparkSession), "draw")
    exploded = repartitioned.withColumn(
        "resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples)))
    )

    is_original = F.col("resample") == 0
    weight = F.when(is_original, 1).otherwise(_poisson_weight(F.col("bits")))
    hashed = exploded.withColumn("bits", F.xxhash64("draw", "resample"))
    weighted = hashed.withColumn("weight", weight)
    totals = weighted.groupBy(group_col, "resample").agg(
        F.count("*").alias("place_count"),
        F.sum(F.col("weight") * F.col("pair_count")).alias("samples_count"),
        F.sum(F.col("weight") * F.col("error_sum")).alias("error_sum"),
    )

    mae = F.try_divide("error_sum", "samples_count")
    tail_prob = (1 - confidence) / 2
    summary = totals.groupBy(group_col).agg(
        F.max(F.when(is_original, F.col("samples_count"))).alias("samples_count"),
        F.max("place_count").alias("place_count"),
        F.max(F.when(is_original, mae)).alias("mae"),
        F.percentile(F.when(~is_original, mae), [tail_prob, 1 - tail_prob]).alias(
            "ends"
        ),
    )
    bounds = F.when(F.col("place_count") >= MIN_PLACES, F.col("ends"))
    return summary.withColumns({"low": bounds[0], "high": bounds[1]}).drop("ends")


def _poisson_weight(random_bits: Column) -> Column:
    """Map a uniform 64-bit integer to a Poisson(1) count by inverse transform sampling."""
    probabilities = [
        math.exp(-1) / math.factorial(count) for count in range(MAX_POISSON_WEIGHT)
    ]
    thresholds = [
        int((cdf - 0.5) * 2**64) for cdf in itertools.accumulate(probabilities)
    ]
    count = F.when(random_bits < thresholds[0], 0)
    for weight, threshold in enumerate(thresholds[1:], start=1):
        count = count.when(random_bits < threshold, weight)
    return count.otherwise(MAX_POISSON_WEIGHT)
