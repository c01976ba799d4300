"""Cleaning rules for missing and out-of-range values in readings."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foregauge.functions.clock import micros_between
from foregauge.functions.ranges import CLAMPED_RANGES, VALID_RANGES, Bounds, nan_to_null
from foregauge.schemas import MEASURES, SCALAR_MEASURES, SERIES_KEY, VERSION_KEY

GAP_TREATMENTS = ("fill", "drop", "flag")


def has_key() -> Column:
    """Check that all key columns are non-null, since null keys never match in a join."""
    return reduce(operator.and_, [F.col(name).isNotNull() for name in VERSION_KEY])


def replace_nan_measures(readings: DataFrame) -> DataFrame:
    """Replace NaN measures with null. The other functions in this module assume this has run."""
    return readings.withColumns({name: nan_to_null(name) for name in MEASURES})


def clean_readings(readings: DataFrame) -> DataFrame:
    """Drop readings with a null key column and replace NaN measures with null."""
    return replace_nan_measures(readings.filter(has_key()))


def clamp(
    readings: DataFrame,
    ranges: Mapping[str, Bounds] = CLAMPED_RANGES,
    count_as: str | None = None,
) -> DataFrame:
    """Clamp out-of-range values, optionally counting them per row in the ``count_as`` column."""
    columns = {name: bounds.clamp(F.col(name)) for name, bounds in ranges.items()}
    if count_as:
        columns[count_as] = _count_true(_range_violations(ranges))
    return readings.withColumns(columns)


def broken_rules(ranges: Mapping[str, Bounds] = VALID_RANGES) -> Column:
    """Return the comma-separated names of a row's out-of-range measures, or null if none."""
    return _true_condition_names(_range_violations(ranges))


def flag_out_of_range(
    readings: DataFrame, ranges: Mapping[str, Bounds] = VALID_RANGES
) -> DataFrame:
    """Add ``accepted`` and ``broken_rules``, for loads that reject instead of clamping."""
    flagged_df = readings.withColumn("broken_rules", broken_rules(ranges))
    is_valid = F.col("broken_rules").isNull()
    return flagged_df.select(
        *readings.columns, is_valid.alias("accepted"), "broken_rules"
    )


def count_out_of_range(
    readings: DataFrame, group_col: str, ranges: Mapping[str, Bounds] = VALID_RANGES
) -> DataFrame:
    """Count null, below-range and above-range values per group and measure in a single pass."""
    count_structs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("missing_count"),
            F.count_if(bounds.below(F.col(name))).alias("below_count"),
            F.count_if(bounds.above(F.col(name))).alias("above_count"),
        )
        for name, bounds in ranges.items()
    ]
    counts = readings.groupBy(group_col).agg(F.array(count_structs).alias("tallies"))
    return counts.select(group_col, F.inline_outer("tallies"))


def flag_missing(readings: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Add ``missing_count``, ``missing_measures`` and ``complete``."""
    null_checks = {name: F.isnull(name) for name in measures}
    flagged_df = readings.withColumns(
        {
            "missing_count": _count_true(null_checks),
            "missing_measures": _true_condition_names(null_checks),
        }
    )
    return flagged_df.withColumn("complete", F.col("missing_count") == 0)


def drop_incomplete(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Drop readings with a null in any of the given measures."""
    return readings.dropna(subset=list(measures))


def handle_gaps(
    readings: DataFrame, strategy: str, series: Sequence[str] = SERIES_KEY
) -> DataFrame:
    """Apply a gap strategy (``fill``, ``drop`` or ``flag``) and add filled and missing counts."""
    if strategy not in GAP_TREATMENTS:
        raise ValueError(
            f"Gaps are treated by one of {GAP_TREATMENTS}, not by {strategy!r}."
        )
    if strategy == "fill":
        return flag_missing(interpolate(readings, series=series))
    retained_df = drop_incomplete(readings) if strategy == "drop" else readings
    return flag_missing(retained_df.withColumn("filled_count", F.lit(0)))


def interpolate(
    readings: DataFrame,
    measures: Sequence[str] = SCALAR_MEASURES,
    series: Sequence[str] = SERIES_KEY,
) -> DataFrame:
    """Linearly interpolate nulls over time within each series and add ``filled_count``.

    Leading and trailing nulls are not filled. Wind directions wrap around, so they are excluded by
    default. Readings must be unique by key, which bounds each window by the forecast horizon even
    for skewed locations. The lag and lead share a single sort.
    """
    series_window = Window.partitionBy(*series).orderBy("offset")
    offset = F.col("offset")
    offsets_df = readings.withColumn(
        "offset", micros_between(F.col("fetch_time"), F.col("time"))
    )
    offsets_df = offsets_df.withColumns(
        {f"{name}_offset": F.when(F.isnotnull(name), offset) for name in measures}
    )

    def get_adjacent_values(name: str) -> list[Column]:
        return [
            F.expr(f"{func}({name}) IGNORE NULLS").over(series_window)
            for func in ("lag", "lead")
        ]

    def interpolate_measure(name: str) -> Column:
        prev_value, next_value = get_adjacent_values(name)
        prev_offset, next_offset = get_adjacent_values(f"{name}_offset")
        fraction = (offset - prev_offset) / (next_offset - prev_offset)
        return F.when(F.isnull(name), prev_value + (next_value - prev_value) * fraction)

    estimated_df = offsets_df.withColumns(
        {f"{name}_estimate": interpolate_measure(name) for name in measures}
    )
    filled_df = estimated_df.withColumns(
        {name: F.coalesce(name, f"{name}_estimate") for name in measures}
    )
    filled_count = _count_true(
        {name: F.isnotnull(f"{name}_estimate") for name in measures}
    )
    return filled_df.select(*readings.columns, filled_count.alias("filled_count"))


def _range_violations(ranges: Mapping[str, Bounds]) -> dict[str, Column]:
    return {name: bounds.broken_by(F.col(name)) for name, bounds in ranges.items()}


def _count_true(conditions: Mapping[str, Column]) -> Column:
    return reduce(
        operator.add, [condition.cast("int") for condition in conditions.values()]
    )


def _true_condition_names(conditions: Mapping[str, Column]) -> Column:
    names = F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
    return F.nullif(names, F.lit(""))
