"""Read tables as file streams and run streaming queries until they terminate."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from foregauge.schemas import Table
from foregauge.sources.files import Folder
from foregauge.sources.store import Manifest, Store
from foregauge.sources.tables import export_name, is_export_only

CHECKPOINT_DIR = "_progress"

# Applies one micro-batch to a store. Must be idempotent.
Sink = Callable[[Store, DataFrame], None]


def read_export_stream(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files of an exported table as they arrive, oldest first."""
    reader = _file_reader(spark, files_per_batch).schema(table.schema)
    folder = Folder(spark, data_dir)
    name = export_name(table)
    if folder.has_file(name):
        # The file source requires a directory or a glob, so pass a single file as a glob.
        name = "{" + name + "}"
    return reader.parquet(folder / name).select(table.columns)


def read_commit_stream(
    source: Store, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the version ``number`` of each manifest of a stored table as it is committed."""
    reader = _file_reader(source.spark, files_per_batch).schema(
        "listing struct<number: long>"
    )
    return reader.json(source.listing_files(table)).select("listing.number")


def stream_new_rows(
    name: str,
    data_dir: str,
    table: Table,
    store: Store,
    sink: Sink,
    files_per_batch: int | None,
    every: str | None,
) -> None:
    """Stream a table's new rows to ``sink``, from new export files or from committed writes.

    Files left in a store by a failed write are not in any manifest, so they never reach the sink.
    """
    source = Store(store.spark, data_dir)
    if is_export_only(source, table):
        run_stream(
            name,
            read_export_stream(store.spark, data_dir, table, files_per_batch),
            store,
            sink,
            every,
        )
        return

    def process_commits(target: Store, commits: DataFrame) -> None:
        min_version, max_version = commits.agg(F.min("number"), F.max("number")).first()
        previous = source.past_listing(table, min_version - 1) or Manifest()
        added = set(source.past_listing(table, max_version).folders) - set(
            previous.folders
        )
        sink(target, Store(target.spark, data_dir).read_folders(table, sorted(added)))

    run_stream(
        f"{name}_of_store",
        read_commit_stream(source, table, files_per_batch),
        store,
        process_commits,
        every,
    )


def run_stream(
    name: str, stream: DataFrame, store: Store, sink: Sink, every: str | None
) -> None:
    """Pass each micro-batch to ``sink``, resuming from the checkpoint for ``name``.

    Without ``every``, process all currently available files and return, which suits scheduled
    jobs. With a trigger interval such as ``"1 hour"``, run until stopped.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        sink(Store(batch.sparkSession, store.root.path), batch)

    writer = stream.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=store.root / f"{CHECKPOINT_DIR}/{name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _file_reader(spark: SparkSession, files_per_batch: int | None) -> DataStreamReader:
    """Build a stream reader with effectively no file age limit.

    By default, Spark skips files more than a week older than the newest one.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
