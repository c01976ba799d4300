"""Parquet tables with atomic commits, so a failed job cannot corrupt them.

Every write is an ordinary Spark write to a new directory. Only after it succeeds is a small
JSON manifest committed, listing the directories that now make up the table::

    <root>/fact_forecast/write=00000007-3fa2c1d0/layout_date=2026-07-30/part-*.parquet
    <root>/fact_forecast/_listings/000000/00000007.json

Readers therefore never see a partial write, a DataFrame is a snapshot of the table at read
time, and a load scans only the date partitions it affects. Nothing is overwritten or deleted:
:meth:`Store.unused_folders` lists the paths that a retention policy can clean up. Each table
supports one writer at a time.
"""

import bisect
import json
import logging
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foregauge.functions.clock import EPOCH
from foregauge.schemas import DATE, Table
from foregauge.session import create_empty_dataframe
from foregauge.sources.files import Folder
from foregauge.sources.layout import (
    LAYOUT_DATE,
    date_of,
    filter_partitions_by_date,
    into_folders,
    layout_date,
)

log = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """The table was never created, or has been dropped."""


@dataclass(frozen=True)
class Manifest:
    """One version of a table. ``notes`` holds metadata committed atomically with its rows.

    ``reach`` holds each partition's min and max of the ``Table.reaches`` column, in epoch days.
    """

    number: int = 0
    exists: bool = False
    folders: list[str] = field(default_factory=list)
    notes: dict[str, int] = field(default_factory=dict)
    reach: dict[str, list[int]] = field(default_factory=dict)

    def dates_reached(self, folder: str, dates: list[date]) -> list[date]:
        """Filter sorted dates to a partition's min/max range. Return all if it has no statistics."""
        if folder not in self.reach:
            return dates
        min_day, max_day = self.reach[folder]
        start = bisect.bisect_left(dates, min_day, key=_to_epoch_day)
        return dates[start : bisect.bisect_right(dates, max_day, key=_to_epoch_day)]

    def folders_reaching(self, dates: Iterable[date]) -> list[str]:
        sorted_dates = sorted(dates)
        return [
            folder
            for folder in self.folders
            if self.dates_reached(folder, sorted_dates)
        ]


@dataclass(frozen=True)
class TableChange:
    """The diff between two table versions. Consumers save ``bookmark`` to resume from ``now``."""

    before: Manifest
    now: Manifest
    bookmark: dict[str, int]

    @property
    def added(self) -> list[str]:
        return sorted(set(self.now.folders) - set(self.before.folders))

    @property
    def removed(self) -> list[str]:
        return sorted(set(self.before.folders) - set(self.now.folders))


@dataclass(frozen=True)
class WriteResult:
    """The directories and number of rows that one write added to a table."""

    folders: list[str]
    count: int


class Store:
    """Reads and writes the versioned tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def exists(self, table: Table) -> bool:
        return self.listing(table).exists

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        current = self.listing(table)
        if not current.exists:
            self._publish(table, Manifest(current.number + 1, exists=True))

    def drop(self, table: Table) -> None:
        """Drop the table if it exists. As with an external table, its files are not deleted."""
        current = self.listing(table)
        if current.exists:
            self._publish(table, Manifest(current.number + 1))

    def read(
        self,
        table: Table,
        dates: Iterable[date] | None = None,
        reaching: Iterable[date] | None = None,
    ) -> DataFrame:
        """Read the current version of the table, optionally pruning partitions.

        ``dates`` prunes by partition date, and ``reaching`` by the min/max date statistics.
        """
        current = self._existing(table)
        folders = (
            current.folders if reaching is None else current.folders_reaching(reaching)
        )
        return self.read_folders(
            table,
            folders if dates is None else filter_partitions_by_date(folders, dates),
        )

    def read_with_dates(self, table: Table) -> DataFrame:
        """Read a date-partitioned table with its ``layout_date`` column, for partition pruning."""
        partitioned_table = table.extended(**{LAYOUT_DATE: DATE})
        paths = [
            self.root / f"{table.name}/{name}" for name in self._existing(table).folders
        ]
        if not paths:
            return create_empty_dataframe(self.spark, partitioned_table.schema)
        reader = self.spark.read.schema(partitioned_table.schema).option(
            "basePath", self.root / table.name
        )
        return reader.parquet(*paths).select(partitioned_table.columns)

    def read_folders(self, table: Table, folders: Iterable[str]) -> DataFrame:
        """Read the given directories of a table, named as in its manifest."""
        paths = [self.root / f"{table.name}/{name}" for name in folders]
        if not paths:
            return create_empty_dataframe(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def append(
        self,
        table: Table,
        rows: DataFrame,
        rows_by_date: Mapping[date, int] | None = None,
        notes: Mapping[str, int] | None = None,
    ) -> WriteResult:
        """Append rows to the table, creating it if it does not exist."""
        return self.replace(table, rows, rows_by_date, folders=(), notes=notes)

    def note(self, table: Table, notes: Mapping[str, int]) -> None:
        """Update the table's metadata without changing its rows."""
        current = self.listing(table)
        if not notes.items() <= current.notes.items():
            metadata = {**current.notes, **notes}
            self._publish(
                table,
                Manifest(
                    current.number + 1, True, current.folders, metadata, current.reach
                ),
            )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        rows_by_date: Mapping[date, int] | None = None,
        folders: Collection[str] | None = None,
        notes: Mapping[str, int] | None = None,
        expected_count: int | None = None,
        carried: DataFrame | None = None,
    ) -> WriteResult:
        """Overwrite the whole table, or only the given ``folders``, with ``rows``.

        Columns are matched by name. ``rows_by_date`` gives approximate row counts, so that a large
        partition can be split across tasks. If the written row count differs from
        ``expected_count``, this raises without committing. A full overwrite also clears the
        table's existing metadata.

        ``carried`` holds additional rows read from the table's own directories. They are already
        partitioned, so they are written without a shuffle.
        """
        current = self.listing(table)
        write_dir = f"write={current.number + 1:08d}-{uuid.uuid4().hex[:8]}"
        last_id = current.notes.get("last_id", 0)
        metrics = self._write(
            table, rows, write_dir, rows_by_date or {}, last_id, carried
        )
        count = metrics.pop("count")
        if expected_count not in (None, count):
            raise RuntimeError(
                f"{table.name}: wrote {count} rows instead of {expected_count}"
            )

        added = (self._date_folders(table, write_dir) or [write_dir]) if count else []
        retained = (
            [] if folders is None else sorted(set(current.folders) - set(folders))
        )
        metadata = {**({} if folders is None else current.notes), **(notes or {})}
        if count and table.row_id:
            metadata["last_id"] = max(metrics["last_id"], metadata.get("last_id", 0))
        date_ranges = {
            folder: current.reach[folder]
            for folder in retained
            if folder in current.reach
        }
        if count and table.reaches:
            date_ranges |= _partition_date_ranges(added, metrics["day_pairs"])
        if (
            not current.exists
            or sorted(current.folders) != retained + added
            or metadata != current.notes
        ):
            self._publish(
                table,
                Manifest(
                    current.number + 1, True, retained + added, metadata, date_ranges
                ),
            )
        log.info("%s: wrote %d rows", table.name, count)
        return WriteResult(added, count)

    def listing(self, table: Table) -> Manifest:
        """Return the table's latest manifest."""
        manifest_dir = f"{table.name}/_listings"
        for subdir in reversed(self.root.names_in(manifest_dir)):
            for name in reversed(self.root.names_in(f"{manifest_dir}/{subdir}")):
                if name.endswith(".json"):
                    return self.past_listing(table, int(name.removesuffix(".json")))
        return Manifest()

    def past_listing(self, table: Table, version: int) -> Manifest | None:
        """Return the manifest of the given table version, or None if it is missing."""
        path = _manifest_path(table, version)
        if not self.root.has(path):
            return None
        return Manifest(**json.loads(self.root.read_text(path))["listing"])

    def change_since(self, table: Table, notes: Mapping[str, int]) -> TableChange:
        """Return the changes since the bookmark in ``notes``. Without one, all data counts as new."""
        key = f"{self.root.url()}/{table.name}"
        previous = self.past_listing(table, notes.get(key, 0)) or Manifest()
        current = self.listing(table)
        return TableChange(previous, current, {key: current.number})

    def next_id(self, table: Table) -> int:
        """Return a row id greater than any in the table."""
        return self.listing(table).notes.get("last_id", 0) + 1

    def listing_files(self, table: Table) -> str:
        """Return a glob pattern for the table's manifest files. Each commit adds one."""
        return self.root / f"{table.name}/_listings/*/*.json"

    def holds(self, table: Table, folders: Iterable[str]) -> bool:
        """Check whether the given directories of an earlier version all still exist."""
        return all(self.root.has(f"{table.name}/{name}") for name in folders)

    def unused_folders(self) -> list[str]:
        """List paths orphaned by overwrites, drops or failed writes.

        Call this only while no job is writing.
        """
        unused = []
        for table in [Table(name, StructType()) for name in self.root.names_in("")]:
            referenced = set(self.listing(table).folders)
            for write_dir in self.root.names_in(table.name):
                if write_dir.startswith("write="):
                    partitions = set(
                        self._date_folders(table, write_dir) or [write_dir]
                    )
                    stale = (
                        sorted(partitions - referenced)
                        if partitions & referenced
                        else [write_dir]
                    )
                    unused += [self.root / f"{table.name}/{name}" for name in stale]
        return unused

    def _existing(self, table: Table) -> Manifest:
        current = self.listing(table)
        if not current.exists:
            raise MissingTableError(f"{self.root.path} holds no table {table.name}")
        return current

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        write_dir: str,
        rows_by_date: Mapping[date, int],
        last_id: int,
        carried: DataFrame | None,
    ) -> dict:
        """Write a few evenly sized files, sorted by key so that scans can skip row groups.

        Tables with no key and no date partitioning are written without a shuffle.
        """
        missing_id_column = table.row_id if table.row_id not in rows.columns else None
        rows = rows.select(
            [name for name in table.columns if name != missing_id_column]
        )
        partition_columns = [LAYOUT_DATE] if table.dated_by else []
        if partition_columns:
            rows = into_folders(table, rows, rows_by_date)
        elif table.key:
            rows = rows.hint("rebalance")
        if carried is not None:
            carried_with_date = carried.withColumns(
                {name: layout_date(table) for name in partition_columns}
            )
            rows = rows.union(carried_with_date.select(rows.columns))
        if sort_columns := partition_columns + [
            name for name in table.key if name != missing_id_column
        ]:
            rows = rows.sortWithinPartitions(sort_columns)

        metrics = [F.count("*").alias("count")]
        if missing_id_column:
            # Assign ids after the last shuffle, so a retried task regenerates the same id range.
            rows = rows.withColumn(
                missing_id_column, F.monotonically_increasing_id() + (last_id + 1)
            )
        if table.row_id:
            metrics.append(F.max(table.row_id).alias("last_id"))
        if table.reaches:
            epoch_days = [
                F.unix_date(F.col(name).cast(DATE))
                for name in (LAYOUT_DATE, table.reaches)
            ]
            metrics.append(
                F.to_json(F.collect_set(F.array(epoch_days))).alias("day_pairs")
            )
        observation = Observation()
        writer = (
            rows.select(table.columns + partition_columns)
            .observe(observation, *metrics)
            .write
        )
        writer.partitionBy(partition_columns).parquet(
            self.root / f"{table.name}/{write_dir}"
        )
        return dict(observation.get)

    def _date_folders(self, table: Table, write_dir: str) -> list[str]:
        names = self.root.names_in(f"{table.name}/{write_dir}")
        return [
            f"{write_dir}/{name}"
            for name in names
            if name.startswith(f"{LAYOUT_DATE}=")
        ]

    def _publish(self, table: Table, manifest: Manifest) -> None:
        text = json.dumps(
            {"schema": table.schema.simpleString(), "listing": asdict(manifest)}
        )
        self.root.create_text(_manifest_path(table, manifest.number), text)


def _to_epoch_day(day: date) -> int:
    return (day - EPOCH).days


def _partition_date_ranges(folders: list[str], day_pairs: str) -> dict[str, list[int]]:
    """Compute each new partition's min/max day from (partition day, ``reaches`` day) pairs."""
    days_by_partition = {}
    for partition_day, value_day in json.loads(day_pairs):
        days_by_partition.setdefault(partition_day, []).append(value_day)
    days_by_folder = {
        folder: days_by_partition[_to_epoch_day(date_of(folder))] for folder in folders
    }
    return {folder: [min(days), max(days)] for folder, days in days_by_folder.items()}


def _manifest_path(table: Table, version: int) -> str:
    """Return the path of a version's manifest.

    Manifests are grouped 100 per directory, so finding the latest stays fast after years of loads.
    """
    return f"{table.name}/_listings/{version // 100:06d}/{version:08d}.json"
