"""Storage layout of date-partitioned tables.

Every write creates one partition folder per date in its rows, e.g. ``layout_date=2026-07-30``.
Everything collected or broadcast here is bounded by the date range, not by the data volume.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foregauge.functions.clock import EPOCH, HOURS_PER_DAY, epoch_hour, hour_bit
from foregauge.schemas import Table
from foregauge.session import get_parallelism

LAYOUT_DATE = "layout_date"

# A batch with more hours than this is a backfill, where filtering by hour saves little.
MOST_HOURS_IN_FILTER = 2_000


@dataclass(frozen=True)
class Footprint:
    """The time coverage of a batch: its row count per date and its distinct epoch hours."""

    rows_by_date: Counter[date]
    hours: set[int]

    @classmethod
    def of(
        cls, rows: DataFrame, timestamp_column: str, weight: Column | int = 1
    ) -> "Footprint":
        """Compute the footprint, collecting one row per day. Input rows each count ``weight`` times."""
        timestamp = F.col(timestamp_column)
        by_date = rows.filter(timestamp.isNotNull()).groupBy(timestamp.cast("date"))
        daily_stats = by_date.agg(
            F.sum(F.lit(weight)), F.bit_or(hour_bit(timestamp))
        ).collect()
        hours = {
            (day - EPOCH).days * HOURS_PER_DAY + hour
            for day, _, hour_mask in daily_stats
            for hour in range(HOURS_PER_DAY)
            if hour_mask >> hour & 1
        }
        return cls(Counter({day: count for day, count, _ in daily_stats}), hours)

    @property
    def dates(self) -> set[date]:
        return {EPOCH + timedelta(hour // HOURS_PER_DAY) for hour in self.hours}

    def widened(self, margin_hours: int) -> "Footprint":
        """Return a footprint that also covers ``margin_hours`` before and after each hour."""
        offsets = range(-margin_hours, margin_hours + 1)
        return Footprint(
            self.rows_by_date,
            {hour + offset for hour in self.hours for offset in offsets},
        )

    def thin_out(self, rows: DataFrame, timestamp_column: str) -> DataFrame:
        """Pre-filter a join input to the footprint's hours, since other rows cannot match."""
        if len(self.hours) > MOST_HOURS_IN_FILTER:
            return rows
        hours = ", ".join(map(str, sorted(self.hours))) or "NULL"
        with_epoch_hour = rows.withColumn(
            "epoch_hour", epoch_hour(F.col(timestamp_column))
        )
        return with_epoch_hour.filter(f"epoch_hour IN ({hours})").drop("epoch_hour")


def layout_date(table: Table) -> Column:
    """Return the partition date column for a date-partitioned table."""
    return F.col(table.dated_by).cast("date").alias(LAYOUT_DATE)


def into_folders(
    table: Table, rows: DataFrame, row_counts: Mapping[date, int]
) -> DataFrame:
    """Add the ``layout_date`` partition column and rebalance the rows by it.

    Dates that are skewed according to ``row_counts`` are salted. Rebalancing then coalesces small
    shuffle partitions and splits any that are still large.
    """
    salted = rows.select(
        "*", layout_date(table), _partition_salt(table, rows, row_counts).alias("slice")
    )
    return salted.hint("rebalance", LAYOUT_DATE, "slice").drop("slice")


def date_of(folder: str) -> date:
    return date.fromisoformat(folder.rpartition(f"/{LAYOUT_DATE}=")[2])


def filter_partitions_by_date(
    folders: Iterable[str], dates: Iterable[date]
) -> list[str]:
    target_dates = set(dates)
    return [folder for folder in folders if date_of(folder) in target_dates]


def _partition_salt(
    table: Table, rows: DataFrame, row_counts: Mapping[date, int]
) -> Column:
    """Return a salt for dates that exceed the average rows per task, constant within a series."""
    rows_per_task = sum(row_counts.values()) / get_parallelism(rows.sparkSession)
    skewed_dates = [day for day, count in row_counts.items() if count > rows_per_task]
    num_buckets = max(
        (math.ceil(2 * row_counts[day] / rows_per_task) for day in skewed_dates),
        default=1,
    )
    series_key = table.key[:-1] or rows.columns[:1]
    return F.when(
        layout_date(table).isin(skewed_dates), F.pmod(F.hash(*series_key), num_buckets)
    )
