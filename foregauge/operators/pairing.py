"""Join forecast versions to actuals on location and target hour.

The join key includes the hour, and each hour has at most one version per fetch in the horizon,
so the join stays balanced even when the data is skewed by location. To avoid reintroducing skew,
reports join cities to the actuals or to per-location aggregates, never to the pairs.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foregauge.functions.clock import lead_day
from foregauge.operators.facts import is_issued_before_target
from foregauge.schemas import TARGET_KEY, TEMPERATURE, VERSION_KEY


def pair_measures(
    actuals: DataFrame,
    forecasts: DataFrame,
    measures: Mapping[str, str],
    carry: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join forecasts to actuals, producing ``predicted_<alias>`` and ``actual_<alias>`` columns.

    Each row includes the version key and lead time. ``measures`` maps aliases to measure columns,
    and ``carry`` lists additional columns to pass through from ``actuals``.
    """

    def alias_measures(prefix: str) -> list:
        return [
            F.col(name).alias(f"{prefix}_{alias}") for alias, name in measures.items()
        ]

    predicted_df = forecasts.select(
        *VERSION_KEY, "lead_time", *alias_measures("predicted")
    )
    return predicted_df.join(
        actuals.select(*TARGET_KEY, *carry, *alias_measures("actual")), TARGET_KEY, how
    )


def pair_measure(
    actuals: DataFrame,
    forecasts: DataFrame,
    measure: str = TEMPERATURE,
    carry: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Pair the ``predicted`` and ``actual`` values of a single measure across all lead times."""
    pairs = pair_measures(actuals, forecasts, {"value": measure}, carry, how)
    return pairs.withColumnsRenamed(
        {"predicted_value": "predicted", "actual_value": "actual"}
    )


def filter_verifiable_pairs(pairs: DataFrame) -> DataFrame:
    """Keep pairs whose forecast was issued before the target hour and add ``lead_day``."""
    return pairs.filter(is_issued_before_target()).withColumn(
        "lead_day", lead_day(F.col("lead_time"))
    )


def filter_complete_pairs(pairs: DataFrame) -> DataFrame:
    """Keep pairs where both values are non-null. Spark pushes each predicate below the join."""
    return pairs.filter(F.isnotnull("predicted") & F.isnotnull("actual"))
