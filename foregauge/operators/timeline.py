"""Gap detection and sessionization for time series.

A series can span many years, so windows are first partitioned by month to bound their size.
Only rows at month boundaries go through a second, much smaller window.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def find_gaps(df: DataFrame, key: Sequence[str], min_gap: timedelta) -> DataFrame:
    """Return ``last_seen`` and ``next_seen`` for consecutive times at least ``min_gap`` apart."""
    month_window = Window.partitionBy(*key, _truncate_to_month(F.col("time"))).orderBy(
        "time"
    )
    monthly_intervals = df.select(
        *key,
        F.lag("time").over(month_window).alias("last_seen"),
        F.col("time").alias("next_seen"),
        F.lead("time").over(month_window).isNull().alias("closes_month"),
    ).withColumn("opens_month", F.isnull("last_seen"))

    previous_boundary = F.lag("next_seen").over(
        Window.partitionBy(*key).orderBy("next_seen")
    )
    boundary_rows = monthly_intervals.filter(
        F.col("opens_month") | F.col("closes_month")
    )
    cross_month_intervals = boundary_rows.withColumn(
        "last_seen", previous_boundary
    ).filter("opens_month")
    intervals = monthly_intervals.union(cross_month_intervals).select(
        *key, "last_seen", "next_seen"
    )
    return intervals.filter(F.col("next_seen") - F.col("last_seen") >= F.lit(min_gap))


def sessionize(
    df: DataFrame,
    key: Sequence[str],
    max_gap: timedelta,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Return each session's ``start_time`` and ``end_time``, splitting on gaps over ``max_gap``.

    ``aggregations`` maps columns to functions that can re-aggregate partial results, such as
    sum or min.
    """
    start = F.col("start_time")
    end = F.col("end_time")
    gap = F.lit(max_gap)

    def merge_intervals(
        intervals: DataFrame, partition_columns: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*partition_columns).orderBy(start)
        is_new_session = start - F.lag(end).over(window) > gap
        with_session_id = intervals.withColumn(
            "spell", F.count_if(is_new_session).over(window)
        )
        sessions = with_session_id.groupBy(*partition_columns, "spell").agg(
            F.min(start).alias("start_time"),
            F.max(end).alias("end_time"),
            *[agg_func(name).alias(name) for name, agg_func in aggregations.items()],
        )
        return sessions.select(*key, start, end, *aggregations)

    time = F.col("time")
    events = df.withColumns(
        {"start_time": time, "end_time": time, "month": _truncate_to_month(time)}
    )
    monthly_sessions = merge_intervals(events, [*key, "month"])
    may_span_months = _truncate_to_month(start - gap) != _truncate_to_month(end + gap)
    return monthly_sessions.filter(~may_span_months).union(
        merge_intervals(monthly_sessions.filter(may_span_months), key)
    )


def _truncate_to_month(time: Column) -> Column:
    return F.trunc(time.cast("date"), "month")
