"""Maintain error curves incrementally, without rescanning the full history.

The stored table holds sums per location and lead time, plus a bookmark of the version of each
fact table they cover. A refresh processes only the changes since that bookmark::

    pair deltas = changed forecasts ⋈ current actuals + previous forecasts ⋈ changed actuals

Added rows count +1 and replaced or deleted rows -1. A refresh appends only these signed sums, and
compaction merges them. Sums and bookmark are committed atomically, so failures and replays never
double-count a pair. Cities are joined at read time, so a late-arriving city gets the full history
of its location.
"""

import operator
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foregauge.functions.errors import absolute_error
from foregauge.operators import sieve
from foregauge.operators.facts import is_issued_before_target
from foregauge.schemas import (
    DATE,
    DOUBLE,
    FACT_ACTUAL,
    FACT_FORECAST,
    LONG,
    LOCATION_KEY,
    PLACE_TYPES,
    TARGET_KEY,
    TEMPERATURE,
    Table,
    struct_of,
)
from foregauge.session import checkpoint_dataframe
from foregauge.sources.layout import date_of, filter_partitions_by_date
from foregauge.sources.store import TableChange, Store
from foregauge.sources.tables import is_export_only, read_table

SCORED = [*TARGET_KEY, "lead_time", TEMPERATURE]
SUMS = {"error_sum": DOUBLE, "scored_count": LONG, "samples_count": LONG}
CURVE_SUMS = Table(
    "error_curve_sums",
    struct_of(**PLACE_TYPES, lead_time=LONG, **SUMS),
    key=[*LOCATION_KEY, "lead_time"],
)


@dataclass(frozen=True)
class CurveTables:
    """Two fact tables and the aggregate table derived exclusively from them."""

    actuals: Table
    forecasts: Table
    sums: Table


STAR_CURVES = CurveTables(FACT_ACTUAL, FACT_FORECAST, CURVE_SUMS)


def rebuild_curves(
    store: Store, source: Store, tables: CurveTables = STAR_CURVES
) -> None:
    """Recompute and overwrite the sums from all facts in ``source``, stored or exported."""
    fact_dfs, bookmarks = [], {}
    for table in (tables.actuals, tables.forecasts):
        change = source.change_since(table, {})
        bookmarks |= change.bookmark
        if is_export_only(source, table):
            fact_dfs.append(read_table(source.spark, source.root.path, table))
        else:
            fact_dfs.append(source.read_folders(table, change.added))
    actuals, forecasts = fact_dfs
    pairs = _signed_errors(forecasts.withColumn("sign", F.lit(1)), actuals)
    store.replace(tables.sums, _aggregate_sums(pairs), notes=bookmarks)


def refresh_curves(
    store: Store, tables: CurveTables = STAR_CURVES, source: Store | None = None
) -> None:
    """Incrementally update the sums from the facts in ``source``, which defaults to ``store``.

    Falls back to a full rebuild if no sums exist or the bookmarked version has been cleaned up.
    """
    source = source or store
    bookmarks = store.listing(tables.sums).notes
    actuals = source.change_since(tables.actuals, bookmarks)
    forecasts = source.change_since(tables.forecasts, bookmarks)
    changes = {tables.actuals: actuals, tables.forecasts: forecasts}
    if not all(
        change.before.number and source.holds(table, change.removed)
        for table, change in changes.items()
    ):
        rebuild_curves(store, source, tables)
    elif any(change.added or change.removed for change in changes.values()):
        pairs = _changed_pairs(source, tables, actuals, forecasts)
        store.append(
            tables.sums,
            _aggregate_sums(pairs),
            notes=actuals.bookmark | forecasts.bookmark,
        )


def refresh_curves_if_present(store: Store) -> None:
    """Refresh the store's curves if they exist. Every job that modifies facts calls this last."""
    if store.exists(CURVE_SUMS):
        refresh_curves(store)


def compact_curves(store: Store, sums: Table = CURVE_SUMS) -> None:
    """Merge the deltas appended by refreshes into one row per location and lead time."""
    folders = store.listing(sums).folders
    if len(folders) > 1:
        compacted = _aggregate_sums(store.read_folders(sums, folders))
        store.replace(
            sums, compacted.filter(F.col("samples_count") > 0), folders=folders
        )


def aggregate_curves(sums: DataFrame, *columns: str) -> DataFrame:
    """Return the temperature MAE and pair count, grouped by ``columns`` and lead time."""
    totals = sums.groupBy(*columns, "lead_time").agg(
        *[F.sum(name).alias(name) for name in SUMS]
    )
    mae = F.try_divide(F.greatest("error_sum", F.lit(0.0)), F.col("scored_count"))
    non_empty = totals.filter(F.col("samples_count") > 0)
    return non_empty.select(*columns, "lead_time", mae.alias("error"), "samples_count")


def read_city_curves(
    store: Store, cities: DataFrame, tables: CurveTables = STAR_CURVES
) -> DataFrame:
    """Return the error curve for each city id."""
    return aggregate_curves(
        store.read(tables.sums).join(cities, LOCATION_KEY), "city_id"
    )


def _changed_pairs(
    source: Store, tables: CurveTables, actuals: TableChange, forecasts: TableChange
) -> DataFrame:
    """Join each side's changed rows to the other side, pruned to partitions with matching dates.

    Previous forecasts are shuffled only for locations and dates with a changed actual.
    """
    actual_dates = sorted(set(map(date_of, actuals.now.folders)))
    required_dates = set()
    for listing, folders in [
        (forecasts.now, forecasts.added),
        (forecasts.before, forecasts.removed),
    ]:
        for folder in folders:
            required_dates.update(listing.dates_reached(folder, actual_dates))
    current_actuals = source.read_folders(
        tables.actuals, filter_partitions_by_date(actuals.now.folders, required_dates)
    )

    changed_dates = set(map(date_of, actuals.added + actuals.removed))
    previous_forecasts = source.read_folders(
        tables.forecasts, forecasts.before.folders_reaching(changed_dates)
    )
    actual_deltas = _row_deltas(source, tables.actuals, actuals)
    affected_forecasts = sieve.filter_in_buckets(
        previous_forecasts,
        tables.actuals,
        sieve.distinct_buckets(actual_deltas, tables.actuals),
    )
    pairs = _signed_errors(
        _row_deltas(source, tables.forecasts, forecasts), current_actuals
    )
    return pairs.union(_signed_errors(affected_forecasts, actual_deltas))


def _row_deltas(source: Store, table: Table, change: TableChange) -> DataFrame:
    """Return added and removed rows as signed deltas. Rows that only changed folder cancel out."""

    def read_with_sign(folders: Iterable[str], sign: int) -> DataFrame:
        return source.read_folders(table, folders).withColumn("sign", F.lit(sign))

    rewritten_folders = filter_partitions_by_date(
        change.added, map(date_of, change.removed)
    )
    appended = read_with_sign(set(change.added) - set(rewritten_folders), 1).select(
        *SCORED, "sign"
    )
    if not change.removed:
        return appended
    signed_rows = read_with_sign(rewritten_folders, 1).union(
        read_with_sign(change.removed, -1)
    )
    candidates = sieve.filter_in_buckets(
        signed_rows, table, checkpoint_dataframe(_changed_buckets(signed_rows, table))
    )
    net_deltas = candidates.groupBy(SCORED).agg(F.sum("sign").alias("sign"))
    return appended.union(net_deltas.filter(F.col("sign") != 0))


def _changed_buckets(signed_rows: DataFrame, table: Table) -> DataFrame:
    """Return the buckets whose added and removed rows differ in count or 64-bit checksums.

    Checksums are summed as separate 32-bit halves to avoid overflow.
    """
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*SCORED, *map(F.isnull, SCORED))
    hashed = signed_rows.withColumns(
        {sieve.BUCKET: sieve.bucket(table), "content": row_hash}
    )
    checksum_terms = [
        F.lit(1),
        F.shiftright("content", 32),
        F.col("content").bitwiseAND(2**32 - 1),
    ]
    has_changed = F.greatest(
        *[F.sum(F.col("sign") * term) != 0 for term in checksum_terms]
    )
    bucket_flags = hashed.groupBy(sieve.BUCKET).agg(has_changed.alias("differs"))
    return bucket_flags.filter("differs").select(sieve.BUCKET)


def _signed_errors(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Return each pair's contribution to the sums. Exactly one input must have ``sign``."""
    sign = F.col("sign").cast(LONG)
    error = absolute_error()
    return _join_pairs_by_month(forecasts, actuals).select(
        *CURVE_SUMS.key,
        (sign * error).alias("error_sum"),
        F.when(error.isNull(), 0).otherwise(sign).alias("scored_count"),
        sign.alias("samples_count"),
    )


def _join_pairs_by_month(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Join forecasts to actuals on location and hour, partitioned by location and month.

    Each task can then pre-aggregate by lead time, whereas a plain join would spread a curve across
    all tasks and reshuffle nearly every pair. The forecast horizon bounds the rows per month,
    even for a hot location.
    """

    def value_columns(df: DataFrame, alias: str) -> list:
        return [F.col(TEMPERATURE).alias(alias), *{"sign"}.intersection(df.columns)]

    valid_forecasts = forecasts.filter(is_issued_before_target())
    predicted = valid_forecasts.select(
        *TARGET_KEY, "lead_time", *value_columns(forecasts, "predicted")
    )
    observed = actuals.select(
        *TARGET_KEY, F.struct(value_columns(actuals, "actual")).alias("observed")
    )
    has_join_key = reduce(operator.and_, map(F.isnotnull, TARGET_KEY))
    combined = predicted.unionByName(observed, allowMissingColumns=True).filter(
        has_join_key
    )
    partition_key = F.xxhash64(
        *LOCATION_KEY, F.trunc(F.col("time").cast(DATE), "month")
    )
    partitioned = combined.withColumn("stretch", partition_key).repartition("stretch")
    matching_actuals = F.collect_list("observed").over(
        Window.partitionBy("stretch", *TARGET_KEY)
    )
    matched = partitioned.withColumn("observed", matching_actuals).filter(
        is_issued_before_target()
    )
    return matched.select("*", F.inline("observed"))


def _aggregate_sums(sums: DataFrame) -> DataFrame:
    return sums.groupBy(*CURVE_SUMS.key).agg(
        *[F.sum(name).alias(name) for name in SUMS]
    )
