"""The raw archive: unmodified service responses, stored for replay."""

import gzip
import math
import posixpath
import zlib
from collections.abc import Container, Iterator, Sequence
from datetime import date

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foregauge.schemas import INT, SNAPSHOT_TYPES, TIMESTAMP, struct_of
from foregauge.session import (
    checkpoint_dataframe,
    create_empty_dataframe,
    add_package_to_worker_path,
    get_parallelism,
)
from foregauge.sources.files import Folder, arrow_file_system

DATE_PARTITION_COLUMNS = ["year", "month", "day"]
DAILY_ARCHIVE_SCHEMA = struct_of(
    **SNAPSHOT_TYPES, fetch_time=TIMESTAMP, **dict.fromkeys(DATE_PARTITION_COLUMNS, INT)
)
TIMESTAMP_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
BODY_BYTES_PER_TASK = 16 * 2**20


def read_file_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read each file under ``root`` into one row of ``file_path`` and decompressed ``body``.

    Spark's built-in readers ignore empty files and names that begin with a dot or an underscore,
    and can only fail on a corrupt gzip file or skip it, so the executors list and read the files
    directly. A corrupt file yields a row with a null body. Files are only opened if ``body``
    is used.
    """
    add_package_to_worker_path(spark)
    url = Folder(spark, root).url()

    @F.arrow_udf("binary")
    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        file_system, base_path = arrow_file_system(url)
        for path in (path for batch in batches for path in batch.to_pylist()):
            with file_system.open_input_file(f"{base_path}/{path}") as stream:
                content = stream.read()
            yield pa.array(
                [_try_decompress(content) if path.endswith(".gz") else content],
                pa.binary(),
            )

    paths = _list_files_recursively(spark, url).repartition(
        get_parallelism(spark), "file_path"
    )
    return paths.withColumn("body", read_contents("file_path").cast("string"))


def repartition_by_body_size(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition entries by ``key``, deriving the partition count from their total body size.

    Spark splits files by their compressed size and never within a row group, so a single task
    would otherwise decode a large part of a high-volume day.
    """
    total_bytes = entries.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    cores = entries.sparkSession.sparkContext.defaultParallelism
    return entries.repartition(
        max(cores, math.ceil(total_bytes / BODY_BYTES_PER_TASK)), *key
    )


def append_to_daily_archive(snapshots: DataFrame, archive_dir: str) -> None:
    """Append snapshots as gzipped JSON Lines, partitioned by the date of ``fetch_time``.

    Gzip files are not splittable, so each day is rebalanced into files small enough for one task.
    """
    date_columns = {
        "year": F.year("fetch_time"),
        "month": F.month("fetch_time"),
        "day": F.dayofmonth("fetch_time"),
    }
    archive_rows = snapshots.withColumns(date_columns).select(
        DAILY_ARCHIVE_SCHEMA.fieldNames()
    )
    writer = archive_rows.hint("rebalance", *DATE_PARTITION_COLUMNS).write.partitionBy(
        DATE_PARTITION_COLUMNS
    )
    writer.options(**TIMESTAMP_FORMAT_OPTIONS).json(
        archive_dir, mode="append", compression="gzip"
    )


def read_daily_archive(
    spark: SparkSession, archive_dir: str, dates: Container[date] | None = None
) -> DataFrame:
    """Read archived snapshots, pruning partitions to ``dates`` if given."""
    folder = Folder(spark, archive_dir)
    partitions = _list_date_partitions(folder)
    paths = [
        folder / name
        for day, name in partitions.items()
        if dates is None or day in dates
    ]
    if not paths:
        return create_empty_dataframe(spark, DAILY_ARCHIVE_SCHEMA)
    return spark.read.options(basePath=folder.path, **TIMESTAMP_FORMAT_OPTIONS).json(
        paths, DAILY_ARCHIVE_SCHEMA
    )


def _list_date_partitions(folder: Folder) -> dict[date, str]:
    """Return the existing ``year=/month=/day=`` partition paths, keyed by date."""
    partitions = [[]]
    for column in DATE_PARTITION_COLUMNS:
        partitions = [
            [*parts, name]
            for parts in partitions
            for name in folder.names_in("/".join(parts))
            if name.startswith(f"{column}=")
        ]
    return {
        date(*[int(name.partition("=")[2]) for name in parts]): "/".join(parts)
        for parts in partitions
    }


def _list_files_recursively(spark: SparkSession, url: str) -> DataFrame:
    """Return the relative ``file_path`` of every file, listing each tree level in parallel."""

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = arrow_file_system(url)
        for folder in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            if entries := file_system.get_file_info(
                fs.FileSelector(posixpath.join(base_path, folder))
            ):
                paths = [posixpath.join(folder, entry.base_name) for entry in entries]
                is_folder = [entry.type == fs.FileType.Directory for entry in entries]
                yield pa.record_batch({"file_path": paths, "is_folder": is_folder})

    folders = spark.range(1).select(F.lit("").alias("file_path"))
    files = folders.limit(0)
    while not folders.isEmpty():
        repartitioned = folders.repartition(get_parallelism(spark), "file_path")
        children = checkpoint_dataframe(
            repartitioned.mapInArrow(
                list_entries, "file_path string, is_folder boolean"
            )
        )
        files = files.union(children.filter("NOT is_folder").select("file_path"))
        folders = children.filter("is_folder")
    return files


def _try_decompress(content: bytes) -> bytes | None:
    try:
        return gzip.decompress(content)
    except (OSError, EOFError, zlib.error):
        return None
