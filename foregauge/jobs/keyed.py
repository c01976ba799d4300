"""Enforce unique keys on Parquet tables, which have no native constraints.

A batch is compared only with existing rows for the hours it covers, so the cost of a load scales
with batch size rather than table size.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foregauge.operators import sieve
from foregauge.operators.selection import deduplicate, filter_new_records
from foregauge.schemas import STRING, Table
from foregauge.session import checkpoint_dataframe, with_small_splits
from foregauge.sources.layout import Footprint, filter_partitions_by_date, layout_date
from foregauge.sources.store import Store, WriteResult


def read_overlapping_rows(
    store: Store, table: Table, footprint: Footprint
) -> DataFrame:
    """Read existing rows that could share a key with a batch; empty if the table does not exist."""
    folders = filter_partitions_by_date(store.listing(table).folders, footprint.dates)
    return footprint.thin_out(store.read_folders(table, folders), table.dated_by)


def insert_new(
    store: Store,
    table: Table,
    batch: DataFrame,
    arrival: Sequence[str] = (),
    also_seen: Callable[[set[date]], DataFrame] | None = None,
    footprint: Footprint | None = None,
) -> WriteResult:
    """Append rows whose key is not in the table yet (first write wins).

    The batch is deduplicated by key, keeping the first row in ``arrival`` order. Omit ``arrival``
    if its keys are already unique. ``also_seen`` reads, by date, extra rows to treat as existing.
    Passing a ``footprint`` known to cover the batch avoids an extra scan of it.
    """
    store.create(table)
    deduplicated = deduplicate(batch, table.key, arrival) if arrival else batch
    if not table.dated_by:
        return store.append(
            table, filter_new_records(deduplicated, store.read(table), table.key)
        )

    footprint = footprint or Footprint.of(batch, table.dated_by)
    if not footprint.hours:
        return WriteResult([], 0)
    existing = read_overlapping_rows(store, table, footprint)
    if also_seen:
        extra_existing = footprint.thin_out(also_seen(footprint.dates), table.dated_by)
        existing = existing.unionByName(extra_existing, allowMissingColumns=True)
    return store.append(
        table,
        filter_new_records(deduplicated, existing, table.key),
        footprint.rows_by_date,
    )


def upsert(
    store: Store, table: Table, batch: DataFrame, arrival: Sequence[str]
) -> DataFrame:
    """Upsert the last row per key in ``arrival`` order, replacing matched rows in full.

    Only date partitions with an updated key are rewritten; all others are appended to. In the
    rewritten partitions, only series that also occur in the batch are shuffled, and the rest are
    copied without a shuffle. Returns the resulting table with each row's ``action``: inserted,
    updated or kept.
    """
    footprint = Footprint.of(batch, table.dated_by)
    overlapping = read_overlapping_rows(store, table, footprint)
    shared_buckets = checkpoint_dataframe(
        sieve.shared_buckets(overlapping, batch, table)
    )
    existing_folders = store.listing(table).folders
    folders_to_rewrite = filter_partitions_by_date(
        existing_folders,
        _dates_with_key_conflicts(table, overlapping, batch, shared_buckets),
    )

    existing = sieve.filter_in_buckets(
        store.read_folders(table, folders_to_rewrite), table, shared_buckets
    )
    copy_source = Store(with_small_splits(store.spark), store.root.path).read_folders(
        table, folders_to_rewrite
    )
    passthrough = sieve.filter_not_in_buckets(
        copy_source, table, shared_buckets
    ).withColumn("action", F.lit("kept"))
    merged = _merge(table, existing, deduplicate(batch, table.key, arrival, "last"))
    rows_by_date = (
        footprint.rows_by_date + Footprint.of(existing, table.dated_by).rows_by_date
    )

    # The new files store the action for auditing. Readers of the table do not select it.
    table_with_action = table.extended(action=STRING)
    write_result = store.replace(
        table_with_action, merged, rows_by_date, folders_to_rewrite, carried=passthrough
    )
    untouched_rows = store.read_folders(
        table, set(existing_folders) - set(folders_to_rewrite)
    )
    written_rows = store.read_folders(table_with_action, write_result.folders)
    return written_rows.unionByName(untouched_rows.withColumn("action", F.lit("kept")))


def _dates_with_key_conflicts(
    table: Table, existing: DataFrame, batch: DataFrame, shared_buckets: DataFrame
) -> list[date]:
    """Return the dates where a batch key already exists. All are within ``shared_buckets``."""
    old, new = [
        sieve.filter_in_buckets(df, table, shared_buckets) for df in (existing, batch)
    ]
    batch_keys = deduplicate(new.select(*table.key), table.key, table.key)
    conflicts = old.join(batch_keys, list(table.key), "left_semi")
    return [day for (day,) in conflicts.select(layout_date(table)).distinct().collect()]


def _merge(table: Table, existing: DataFrame, batch: DataFrame) -> DataFrame:
    values = F.struct([name for name in table.columns if name not in table.key])
    old = existing.select(*table.key, values.alias("old"))
    new = batch.select(*table.key, values.alias("new"))
    action = (
        F.when(F.isnull("new"), "kept")
        .when(F.isnull("old"), "inserted")
        .otherwise("updated")
    )
    joined = old.join(new, list(table.key), "full")
    merged = joined.withColumns({"winner": F.coalesce("new", "old"), "action": action})
    return merged.select(*table.key, "winner.*", "action")
