"""Approximate nearest neighbour search by inner product, using a k-means tree index.

The tree is fitted on a bounded sample and broadcast, and every vector is assigned to a leaf.
Leaves are grouped into blocks of bounded size: adjacent leaves share a block, and an oversized
leaf is split across several. Each query is routed to the blocks that hold the leaves it visits.

The number of leaves to visit is calibrated on a sample of the queries. Their exact neighbours
are computed by brute force, and the number is increased until the target recall is reached.
"""

import functools
import itertools
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foregauge.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    flatten_lists,
    map_slices,
    search_blocks,
)
from foregauge.llm.corpus import sample_for_training, deduplicate_by_id
from foregauge.llm.kmeans_tree import KMeansTree
from foregauge.session import (
    create_empty_dataframe,
    get_parallelism,
    checkpoint_to_parquet,
)

log = logging.getLogger(__name__)

CANDIDATE_SCHEMA = "query_id long, vec_id long, leaf int, score double"
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
QUERY_BATCH_SIZE = 256
# Small tables use smaller blocks for parallelism, but queries are replicated per block they visit.
MIN_BLOCK_SIZE = 1_024


@dataclass(frozen=True)
class SearchSettings:
    """Index and search parameters.

    ``most_fitted`` and ``most_probes`` cap the training and calibration samples collected to the
    driver. They do not limit how many rows are indexed.
    """

    recall: float = 0.95
    most_fitted: int = 40_000
    most_probes: int = 400
    branching: int = 32
    leaf_size: int = 64
    block_size: int = 8_192


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's approximate top ``k``.

    Both inputs need ``vec_id`` and ``embedding``. A query never matches its own id. The score is
    the inner product in double precision, and ties are broken by the smaller id. A query has
    fewer than ``k`` rows only if there are not enough vectors.

    Vectors that are null, all zero, contain null or non-finite components, or differ from the
    most common dimension are excluded. Rows with a null id are dropped, and duplicate ids keep
    the greatest vector.
    """
    spark = vectors.sparkSession
    vectors, queries = _valid_embeddings(vectors), _valid_embeddings(queries)
    dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    most_common_dim = dim_counts.orderBy(F.desc("count"), "length").first()
    if most_common_dim is None:
        return create_empty_dataframe(spark, StructType.fromDDL(RESULT_SCHEMA))
    vectors, queries = [
        df.filter(F.size("embedding") == most_common_dim.length)
        for df in (vectors, queries)
    ]

    sample = _embedding_matrix(
        sample_for_training(vectors, "vec_id", settings.most_fitted).toArrow()
    )
    tree = spark.sparkContext.broadcast(
        KMeansTree(sample, settings.branching, settings.leaf_size)
    )
    indexed_df = checkpoint_to_parquet(
        map_slices(
            vectors,
            functools.partial(_assign_leaves, tree),
            "vec_id long, embedding array<double>, leaf int",
        )
    )
    leaf_sizes = np.zeros(tree.value.leaf_count, np.int64)
    for leaf, count in indexed_df.groupBy("leaf").count().collect():
        leaf_sizes[leaf] = count
    rows_per_task = max(
        MIN_BLOCK_SIZE, math.ceil(leaf_sizes.sum() / get_parallelism(spark))
    )
    layout = _BlockLayout(leaf_sizes, min(rows_per_task, settings.block_size))

    visits = _calibrate_leaf_visits(indexed_df, queries, tree.value, k, settings)
    routed_df = map_slices(
        queries.repartition(get_parallelism(spark), "vec_id"),
        functools.partial(_route_queries, tree, layout, visits, k),
        "vec_id long, embedding array<double>, block long, leaves array<int>",
    )
    combined_df = (
        layout.with_blocks(indexed_df)
        .withColumn("is_query", F.lit(False))
        .unionByName(
            routed_df.withColumn("is_query", F.lit(True)), allowMissingColumns=True
        )
    )
    candidates_df = search_blocks(
        combined_df, lambda batch: _IndexBlock(batch, k).search_leaves, CANDIDATE_SCHEMA
    )
    return _top_k(candidates_df, k).select("query_id", "rank", "vec_id", "score")


def _valid_embeddings(df: DataFrame) -> DataFrame:
    df = df.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("embedding"),
    )
    # Spark orders NaN above infinity, so the comparison rules out both.
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    valid_df = df.filter(is_finite & F.exists("embedding", lambda value: value != 0))
    return deduplicate_by_id(valid_df, "vec_id", "embedding")


def _embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.stack(rows["embedding"].to_numpy(zero_copy_only=False))


def _assign_leaves(
    tree: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "leaf", pa.array(tree.value.leaves_of(_embedding_matrix(batch)))
        )


def _top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates_df.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _calibrate_leaf_visits(
    indexed_df: DataFrame,
    queries: DataFrame,
    tree: KMeansTree,
    k: int,
    settings: SearchSettings,
) -> int:
    """Return the minimum number of leaves to visit to reach the target recall.

    The mean recall of the sampled queries, minus two standard errors, must meet the target.
    """
    sample = sample_for_training(queries, "vec_id", settings.most_probes).toArrow()
    if not len(sample):
        return 1
    query_ids = sample["vec_id"].to_numpy()
    vectors = _embedding_matrix(sample)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _IndexBlock(batch, k).search_all(query_ids, vectors) for batch in batches
        )

    ground_truth = _top_k(
        map_slices(indexed_df, brute_force_search, CANDIDATE_SCHEMA), k
    ).toArrow()
    if not len(ground_truth):
        return 1
    truth_query_ids = ground_truth["query_id"].to_numpy()
    leaves = ground_truth["leaf"].to_numpy()
    recalls = []
    for query_id, vector in zip(query_ids, vectors):
        leaf_hits = np.bincount(
            leaves[truth_query_ids == query_id], minlength=tree.leaf_count
        )
        if leaf_hits.any():
            recalls.append(
                leaf_hits[list(tree.best_bins(vector))].cumsum() / leaf_hits.sum()
            )
    lower_bounds = np.mean(recalls, axis=0) - 2 * np.std(recalls, axis=0) / math.sqrt(
        len(recalls)
    )
    visits = 1
    while visits < tree.leaf_count and lower_bounds[visits - 1] < settings.recall:
        visits += 1
    log.info(
        "Visiting %d of %d leaves for a recall of %.3f",
        visits,
        tree.leaf_count,
        lower_bounds[visits - 1],
    )
    return visits


class _BlockLayout:
    """Maps each leaf to ``blocks[leaf]`` consecutive blocks, starting at ``first_block[leaf]``."""

    def __init__(self, sizes: np.ndarray, block_size: int):
        self.sizes = sizes
        self.blocks = np.maximum(1, -(-sizes // block_size))
        self.first_block = np.empty_like(sizes)
        num_blocks, free_space = 0, -1
        for leaf, size in enumerate(sizes):
            if size > free_space:
                num_blocks = num_blocks + self.blocks[leaf]
                free_space = block_size
            self.first_block[leaf] = num_blocks - self.blocks[leaf]
            free_space -= size

    def with_blocks(self, df: DataFrame) -> DataFrame:
        leaves = np.arange(len(self.sizes), dtype=np.int32)
        table = pa.table(
            {"leaf": leaves, "first_block": self.first_block, "blocks": self.blocks}
        )
        block = F.col("first_block") + F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
        joined_df = df.join(F.broadcast(df.sparkSession.createDataFrame(table)), "leaf")
        return joined_df.select(*df.columns, block.alias("block"))

    def stops(self, leaves: list[int]) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each block that contains any of ``leaves``, with the subset it contains."""
        leaves = np.sort(np.array(leaves, np.int32))
        first_blocks, split_indices = np.unique(
            self.first_block[leaves], return_index=True
        )
        for first_block, block_leaves in zip(
            first_blocks, np.split(leaves, split_indices[1:])
        ):
            for block in range(first_block, first_block + self.blocks[block_leaves[0]]):
                yield block, block_leaves


def _route_queries(
    tree: Broadcast,
    layout: _BlockLayout,
    visits: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and target block.

    A query visits more than ``visits`` leaves if needed to cover ``k`` vectors besides itself.
    """

    def iter_routes(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray]]:
        for row, query in enumerate(_embedding_matrix(batch)):
            ranked_leaves = tree.value.best_bins(query)
            leaves = list(itertools.islice(ranked_leaves, visits))
            while layout.sizes[leaves].sum() <= k and len(leaves) < len(layout.sizes):
                leaves.append(next(ranked_leaves))
            yield from (
                (row, block, block_leaves)
                for block, block_leaves in layout.stops(leaves)
            )

    for batch in batches:
        for routes in itertools.batched(iter_routes(batch), 16 * QUERY_BATCH_SIZE):
            rows, blocks, leaves = zip(*routes)
            leaf_lists = to_list_array(
                np.concatenate(leaves), lengths_to_offsets(list(map(len, leaves)))
            )
            replicated = batch.take(list(rows)).append_column("block", pa.array(blocks))
            yield replicated.append_column("leaves", leaf_lists)


class _IndexBlock:
    """Indexed vectors held in one task's memory, sorted by leaf."""

    def __init__(self, batch: pa.RecordBatch, k: int):
        batch = batch.sort_by([("leaf", "ascending"), ("vec_id", "ascending")])
        vectors = _embedding_matrix(batch)
        # Ties go to the smaller id, so duplicates after the first k + 1 cannot be in the top k.
        keep_mask = _count_prior_duplicates(vectors) <= k
        self._k, self._vectors = k, vectors[keep_mask]
        self._ids, self._leaves = (
            batch[name].to_numpy()[keep_mask] for name in ("vec_id", "leaf")
        )

    def search_all(self, query_ids: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        return self._nearest(query_ids, queries, queries @ self._vectors.T)

    def search_leaves(self, routed_queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Score each leaf against only the queries routed to it."""
        for start in range(0, len(routed_queries), QUERY_BATCH_SIZE):
            batch = routed_queries.slice(start, QUERY_BATCH_SIZE)
            queries = _embedding_matrix(batch)
            leaves, offsets = flatten_lists(batch["leaves"])
            query_idx = np.repeat(np.arange(len(batch)), np.diff(offsets))
            scores = np.full((len(batch), len(self._ids)), -np.inf)
            for leaf in np.unique(leaves):
                rows = query_idx[leaves == leaf]
                leaf_slice = slice(*self._leaves.searchsorted([leaf, leaf + 1]))
                scores[rows, leaf_slice] = queries[rows] @ self._vectors[leaf_slice].T
            yield self._nearest(batch["vec_id"].to_numpy(), queries, scores)

    def _nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, scores: np.ndarray
    ) -> pa.RecordBatch:
        """Return the top ``k`` matches for each query.

        Rounding in a matrix product varies by position, so ``scores`` only preselects candidates,
        with a tolerance for that error. Candidates are then rescored one dimension at a time,
        which gives identical results in every block.
        """
        scores[query_ids[:, None] == self._ids] = -np.inf
        kth = max(0, len(self._ids) - self._k)
        magnitude_bound = np.abs(queries) @ np.abs(self._vectors).max(axis=0)
        tolerance = 4 * queries.shape[1] * np.finfo(float).eps * magnitude_bound
        thresholds = np.partition(scores, kth, axis=1)[:, kth] - tolerance
        query_idx, vector_idx = np.nonzero(
            (scores >= thresholds[:, None]) & (scores > -np.inf)
        )

        final_scores = np.zeros(len(query_idx))
        for query_components, vector_components in zip(queries.T, self._vectors.T):
            final_scores += query_components[query_idx] * vector_components[vector_idx]
        order = np.lexsort((self._ids[vector_idx], -final_scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < self._k
        ]
        return pa.record_batch(
            {
                "query_id": query_ids[query_idx[top_k]],
                "vec_id": self._ids[vector_idx[top_k]],
                "leaf": self._leaves[vector_idx[top_k]],
                "score": final_scores[top_k],
            }
        )


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """For each row, count the earlier rows that are identical to it."""
    counters = {}
    return np.array(
        [next(counters.setdefault(row.tobytes(), itertools.count())) for row in vectors]
    )
