"""Access to the tables in a data directory, as DataFrames or through SQL."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from foregauge.functions.clock import timestamp_literal
from foregauge.schemas import (
    ACTUAL,
    ARCHIVE_FILES,
    FACT_TABLES,
    FORECAST,
    STAR_TABLES,
    Table,
)
from foregauge.session import resolve_output_dir, run_concurrently
from foregauge.sources.archive import read_file_tree
from foregauge.sources.layout import Footprint, layout_date
from foregauge.sources.store import Store


def export_name(table: Table) -> str:
    """Return the file or directory name of a table's plain Parquet export."""
    return f"{table.name}.parquet"


def is_export_only(store: Store, table: Table) -> bool:
    """Check whether the table has an export and no commits in the store.

    An export is stale once the store in the same directory has created or dropped the table.
    """
    return not store.listing(table).number and store.root.has(export_name(table))


def has_table(spark: SparkSession, data_dir: str, table: Table) -> bool:
    store = Store(spark, data_dir)
    return store.exists(table) or is_export_only(store, table)


def read_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    dates: Iterable[date] | None = None,
    reaching: Iterable[date] | None = None,
) -> DataFrame:
    """Read a table with its declared schema from the store, falling back to its export.

    ``dates`` and ``reaching`` prune a store's partitions, as in :meth:`Store.read`. They are not
    row filters: the result may contain other rows.
    """
    store = Store(spark, data_dir)
    if is_export_only(store, table):
        export_df = spark.read.schema(table.schema).parquet(
            store.root / export_name(table)
        )
        return export_df.select(table.columns)
    return store.read(table, dates, reaching)


def read_overlapping_facts(
    spark: SparkSession, data_dir: str, fetch_footprint: Footprint
) -> dict[str, DataFrame]:
    """Read the facts that could share a key with readings from the given fetches.

    The range is widened for actuals, whose time is within an hour of their fetch time.
    """
    overlapping = {}
    for fact, footprint in {
        ACTUAL: fetch_footprint.widened(1),
        FORECAST: fetch_footprint,
    }.items():
        table = FACT_TABLES[fact]
        df = read_table(spark, data_dir, table, footprint.dates)
        overlapping[fact] = footprint.thin_out(df, table.dated_by)
    return overlapping


def load_archived_files(
    spark: SparkSession, data_dir: str, archive_dir: str | None
) -> DataFrame:
    """Load the files under ``archive_dir`` if given, or else the archive table in ``data_dir``."""
    if archive_dir:
        return read_file_tree(spark, archive_dir)
    return read_table(spark, data_dir, ARCHIVE_FILES)


def open_store(spark: SparkSession, output_dir: str | None) -> Store:
    """Open the store in ``output_dir``, defaulting to a new one in the shared directory."""
    return Store(spark, resolve_output_dir(spark, output_dir))


def bootstrap_tables(store: Store, data_dir: str, tables: Iterable[Table]) -> None:
    """Initialize each table that is new to the store from ``data_dir``, or empty if absent there.

    A dropped table is recreated empty, so its old rows are not restored.
    """

    def bootstrap_table(table: Table) -> None:
        if not store.listing(table).number and has_table(store.spark, data_dir, table):
            store.replace(table, read_table(store.spark, data_dir, table))
        else:
            store.create(table)

    run_concurrently(store.spark, [partial(bootstrap_table, table) for table in tables])


def run_sql(
    spark: SparkSession,
    data_dir: str,
    sql: str,
    params: Mapping[str, object] | Sequence[object] = (),
    tables: Iterable[Table] = STAR_TABLES,
) -> DataFrame:
    """Register the tables in ``data_dir`` as temporary views under their names and run a query.

    Parameters are bound to ``:name`` or ``?`` markers and never interpolated into the SQL.
    Date-partitioned tables have an extra ``layout_date`` column; filtering on it prunes partitions.
    """
    for table in tables:
        if has_table(spark, data_dir, table):
            _read_with_partition_date(
                Store(spark, data_dir), table
            ).createOrReplaceTempView(table.name)
        else:
            spark.catalog.dropTempView(table.name)
    if isinstance(params, Mapping):
        return spark.sql(
            sql, args={name: _to_sql_parameter(value) for name, value in params.items()}
        )
    return spark.sql(sql, args=[_to_sql_parameter(value) for value in params])


def _read_with_partition_date(store: Store, table: Table) -> DataFrame:
    if table.dated_by and store.exists(table):
        return store.read_with_dates(table)
    df = read_table(store.spark, store.root.path, table)
    return df.select("*", layout_date(table)) if table.dated_by else df


def _to_sql_parameter(value: object) -> object:
    return timestamp_literal(value) if isinstance(value, datetime) else value
