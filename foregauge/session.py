"""Spark session setup and execution utilities shared by jobs."""

import os
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Result = TypeVar("Result")

# These settings do not affect results, so the library also runs in an externally created session.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128m",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Sorting fact rows takes about fifteen times their on-disk size in memory.
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Omit ``master`` under spark-submit."""
    builder = SparkSession.builder.appName("foregauge")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine and therefore share its file system."""
    return spark.sparkContext.master.startswith("local")


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the ``PYTHONPATH`` of local workers. On a cluster, use ``--py-files``."""
    if is_local(spark):
        environment = spark.sparkContext.environment
        existing_paths = filter(
            None, environment.get("PYTHONPATH", "").split(os.pathsep)
        )
        root = str(Path(__file__).resolve().parents[1])
        environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys([*existing_paths, root])
        )


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    A local session falls back to a temporary directory. On a cluster that directory would be
    lost with its node, so the setting is required there.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        context.setCheckpointDir(
            configured_dir or tempfile.mkdtemp(prefix="foregauge-")
        )
    return configured_dir or context.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return (
        output_dir
        or f"{get_shared_dir(spark).rstrip('/')}/foregauge-{uuid.uuid4().hex}"
    )


def with_small_splits(spark: SparkSession) -> SparkSession:
    """Return a copy of the session with input splits small enough to sort in memory.

    Spark has no reader option for the split size, and the caller's config must not be modified.
    """
    new_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | SMALL_SPLIT_SETTINGS
    ).items() - new_session.conf.getAll.items():
        # Application-wide settings cannot be set at runtime, but already apply to the new session.
        with suppress(AnalysisException):
            new_session.conf.set(name, value)
    return new_session


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so that joins with it are eliminated."""
    return spark.sql(
        f"SELECT inline(CAST(array() AS ARRAY<{schema.simpleString()}>)) LIMIT 0"
    )


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so that they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet, which also resets Spark's size estimate.

    Use this instead of :func:`checkpoint_dataframe` in loops with joins. A regular checkpoint
    inherits the estimate, which every join squares, until computing it takes longer than the job.
    """
    checkpoint_dir = resolve_output_dir(rows.sparkSession, None)
    rows.write.parquet(checkpoint_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(checkpoint_dir)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for reuse within a ``with`` block, and unpersist them on exit."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently, wait for all of them, and return their results in order.

    Writing a small table leaves most executors idle; this lets a larger write use them.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def get_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, for when input size does not reflect cost."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)
