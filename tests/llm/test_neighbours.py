import logging
import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from foregauge.llm import queries
from foregauge.llm.corpus import read_corpus_table
from foregauge.llm.kmeans_tree import KMeansTree
from foregauge.llm.neighbours import SearchSettings, nearest_neighbours

SMALL_SEARCH_SETTINGS = SearchSettings(
    most_fitted=1500, most_probes=60, branching=6, leaf_size=24, block_size=300
)


def embeddings(spark, rows):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def listed(neighbours_df) -> dict[int, list[tuple[int, float]]]:
    neighbours_by_query = defaultdict(list)
    for query_id, rank, vec_id, score in sorted(neighbours_df.collect()):
        neighbours_by_query[query_id].append((vec_id, score))
        assert rank == len(neighbours_by_query[query_id])
    return neighbours_by_query


def validate_and_compute_recall(neighbours_by_query, vectors: np.ndarray) -> float:
    """Return recall@20, asserting that every 20th vector has 20 exact scores in rank order."""
    assert sorted(neighbours_by_query) == list(range(0, len(vectors), 20))
    vectors, hits = vectors.astype(float), 0
    for query_id, neighbours in neighbours_by_query.items():
        scores = (vectors * vectors[query_id]).cumsum(axis=1)[:, -1]
        ranking = [
            int(vec_id)
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        ids = {vec_id for vec_id, _ in neighbours}
        assert len(ids) == 20 and neighbours == [
            (vec_id, scores[vec_id]) for vec_id in ranking if vec_id in ids
        ]
        hits += len(ids & set(ranking[:20]))
    return hits / (20 * len(neighbours_by_query))


def search(spark, vectors: np.ndarray):
    df = embeddings(spark, list(enumerate(vectors)))
    return listed(
        nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 20, SMALL_SEARCH_SETTINGS)
    )


def test_best_bins_yields_each_leaf_once():
    vectors = np.random.default_rng(0).normal(size=(500, 8))
    tree = KMeansTree(vectors, branching=4, leaf_size=10)
    assert sorted(tree.best_bins(vectors[0])) == list(range(tree.leaf_count))
    assert tree.leaf_count >= 50 and np.bincount(tree.leaves_of(vectors)).max() <= 15
    assert KMeansTree(np.ones((100, 8)), branching=4, leaf_size=10).leaf_count == 1


def test_visits_few_leaves_for_clustered_vectors_with_varying_norms(spark, caplog):
    rng = np.random.default_rng(1)
    directions = rng.normal(size=(40, 24))[rng.integers(40, size=4000)]
    vectors = (directions + 0.3 * rng.normal(size=(4000, 24))) * rng.uniform(
        0.7, 1.4, (4000, 1)
    )
    vectors = vectors.astype(np.float32)
    with caplog.at_level(logging.INFO, "foregauge.llm.neighbours"):
        assert validate_and_compute_recall(search(spark, vectors), vectors) >= 0.9
    num_visits, num_leaves, _ = caplog.records[-1].args
    assert num_visits < num_leaves / 4


def test_handles_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 32)).astype(np.float32)
    vectors[::3] = vectors[0]
    neighbours_by_query = search(spark, vectors)
    assert validate_and_compute_recall(neighbours_by_query, vectors) >= 0.9
    assert [vec_id for vec_id, _ in neighbours_by_query[0]] == list(range(3, 63, 3))


def test_query_meets_recall_target(spark, large_sample_dir):
    rows = (
        read_corpus_table(spark, large_sample_dir, "embeddings")
        .orderBy("vec_id")
        .collect()
    )
    vectors = np.array([row.embedding for row in rows])
    assert (
        validate_and_compute_recall(
            listed(queries.embedding_neighbours(spark, large_sample_dir)), vectors
        )
        >= 0.9
    )


def test_ignores_invalid_rows(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [2, 5]),
        (2, [2, -5]),
        (3, [-1, 0]),
        (3, [-1, 0]),
        (1, [0, 1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [math.nan, 1],
        [-math.inf, 1],
        [9, 9, 9],
    ]
    df = embeddings(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [7, 7])]
    )
    df = df.withColumns(
        {name: F.lit("mine") for name in ("leaf", "block", "score", "rank", "count")}
    )
    neighbours_by_query = listed(nearest_neighbours(df, df))
    assert neighbours_by_query.keys() == {0, 1, 2, 3}
    assert neighbours_by_query[0] == [(1, 2.0), (2, 2.0), (3, -1.0)]


def test_returns_empty_result_when_no_neighbours_exist(spark):
    empty_df = embeddings(spark, [])
    single_df = embeddings(spark, [(0, [1.0])])
    for vectors_df, queries_df in [
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ]:
        neighbours_df = nearest_neighbours(vectors_df, queries_df)
        assert (
            neighbours_df.columns == ["query_id", "rank", "vec_id", "score"]
            and neighbours_df.count() == 0
        )
