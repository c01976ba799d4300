"""Run NumPy code on executors over size-bounded Arrow batches."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foregauge.session import add_package_to_worker_path, get_parallelism

# Splitting text into words, n-grams or ids takes about 30 times its size in working memory.
SLICE_BYTES = 2 * 2**20
# A batch sent to Python has three off-heap copies in transit. Spark's default size is 64 MB.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 7 * 2**20

BatchMapper = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]
BlockSearch = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


def map_slices(df: DataFrame, func: BatchMapper, schema: str) -> DataFrame:
    """Apply ``mapInArrow`` to batches of at most ``SLICE_BYTES``, or of a single oversized row."""
    _configure_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: _release_memory_after(func(_slice_batches(batches))), schema
    )


def make_arrow_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to each size-bounded slice of a column."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _release_memory_after(map(func, _slice_batches(batches)))

    _configure_batch_size(SparkSession.active())
    return F.arrow_udf(apply_to_slices, return_type)


def search_blocks(
    df: DataFrame, build_search: Callable[[pa.RecordBatch], BlockSearch], schema: str
) -> DataFrame:
    """Run each query against the indexed rows of its block.

    ``df`` has ``block`` and ``is_query`` columns. ``build_search`` receives a block's indexed rows,
    whose size the caller must bound, and returns a search function. Queries are streamed through
    that function, so a block may have any number of them.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block_batches in itertools.groupby(
            _split_at_block_boundaries(batches), lambda batch: batch["block"][0].as_py()
        ):
            index_batches, search = [], None
            for batch in block_batches:
                if not batch["is_query"][0].as_py():
                    index_batches.append(batch)
                elif index_batches:
                    search = search or build_search(pa.concat_batches(index_batches))
                    yield from search(batch)

    repartitioned = df.repartition(get_parallelism(df.sparkSession), "block")
    return map_slices(
        repartitioned.sortWithinPartitions("block", "is_query"),
        search_partition,
        schema,
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a list array, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. The inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _configure_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size, unless the session already configures one."""
    add_package_to_worker_path(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def _release_memory_after[Result](results: Iterable[Result]) -> Iterator[Result]:
    """Yield results, then release Arrow memory that reused workers would withhold from the JVM."""
    yield from results
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _slice_batches[Batch: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Batch],
) -> Iterator[Batch]:
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
            half = len(batch) // 2
            yield from _slice_batches([batch.slice(0, half), batch.slice(half)])
        elif len(batch):
            yield batch


def _split_at_block_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever ``block`` or ``is_query`` changes."""
    for batch in batches:
        block = batch["block"].to_numpy()
        is_query = batch["is_query"].to_numpy(zero_copy_only=False)
        boundaries = (
            np.flatnonzero((block[1:] != block[:-1]) | (is_query[1:] != is_query[:-1]))
            + 1
        )
        for start, end in itertools.pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, end - start)
