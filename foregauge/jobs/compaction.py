"""Compact the small files from hourly appends into one folder per date."""

from collections import Counter

from pyspark.sql import DataFrame

from foregauge.schemas import Table
from foregauge.sources.layout import date_of, filter_partitions_by_date
from foregauge.sources.store import Store


def rewrite_by_date(
    store: Store, table: Table, df: DataFrame, folders: list[str] | None = None
) -> None:
    """Overwrite the table or the given folders, only if the written row count matches ``df``."""
    store.replace(table, df, folders=folders, expected_count=df.count())


def compact(store: Store, table: Table) -> list[str]:
    """Compact date partitions that span multiple folders, and return the replaced folders."""
    folders = store.listing(table).folders
    folder_counts = Counter(map(date_of, folders))
    to_compact = filter_partitions_by_date(
        folders, [day for day, count in folder_counts.items() if count > 1]
    )
    if to_compact:
        rewrite_by_date(store, table, store.read_folders(table, to_compact), to_compact)
    return to_compact
