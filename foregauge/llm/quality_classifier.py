"""A quality classifier: logistic regression on hashed word n-grams.

It is trained with FTRL-Proximal; see McMahan et al., "Ad Click Prediction: a View from the
Trenches" (KDD 2013). One model per shard of examples is trained in parallel on the executors, and
the weights are averaged. Scoring takes the dot product of the weights with a sparse feature
vector, so it requires no shuffle.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foregauge.llm.batches import make_arrow_udf, map_slices
from foregauge.llm.corpus import labelled_texts
from foregauge.llm.words import Words, ngram_hashes, split_words
from foregauge.session import checkpoint_to_parquet

FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
INTERCEPT_INDEX = 0
NGRAM_SIZES = (1, 2)
ACCEPTANCE_THRESHOLD = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. At most ``most_examples`` labelled documents are used, untruncated."""

    most_examples: int = 24_000
    examples_per_shard: int = 4_000
    epochs: int = 5
    learning_rate: float = 0.5
    rate_smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability of label 1. Null or empty text is scored on the intercept only."""
        weights = SparkSession.active().sparkContext.broadcast(self.weights)

        def score_batch(texts: pa.Array) -> pa.Array:
            rows = _extract_features(texts)
            products = weights.value[rows.features] * rows.values
            return pa.array(_sigmoid(np.add.reduceat(products, rows.bounds[:-1])))

        # Mark the UDF nondeterministic, or Spark may re-evaluate it for each use of the score.
        return make_arrow_udf(score_batch, "double").asNondeterministic()(
            text.cast("string")
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model to predict ``label`` (0 or 1) from the text alone.

    Without labels, every text scores 0.5. Training is deterministic for the same rows, regardless
    of how they are partitioned.
    """
    examples_df = checkpoint_to_parquet(
        labelled_texts(docs, labels, training.most_examples)
    )
    num_shards = max(1, math.ceil(examples_df.count() / training.examples_per_shard))
    sharded_df = examples_df.repartitionById(
        num_shards, F.pmod(F.hash("doc_id"), F.lit(num_shards))
    )
    weights_df = map_slices(
        sharded_df.sortWithinPartitions("doc_id", "text"),
        functools.partial(_train_shard, training),
        "feature long, weight double",
    )
    # Sum as decimals so the result does not depend on aggregation order.
    total = F.sum(F.col("weight").cast("decimal(18, 12)")).cast("double")
    mean_weights = (
        weights_df.groupBy("feature")
        .agg((total / num_shards).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(NUM_FEATURES)
    weights[mean_weights["feature"].to_numpy()] = mean_weights["weight"].to_numpy()
    return QualityModel(weights)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row."""
    scored_df = docs.select("doc_id", model.score(F.col("text")).alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = ACCEPTANCE_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return docs.filter(model.score(F.col("text")) >= threshold)


class _SparseRows(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def _extract_features(texts: pa.Array) -> _SparseRows:
    """Build a sparse feature vector for each text.

    It holds the intercept and the square root of each hashed n-gram's relative frequency.
    """
    words = split_words(texts)
    row_keys = np.arange(len(texts)) << FEATURE_BITS
    keys = [row_keys + INTERCEPT_INDEX]
    for sequence in (words.hashes(), _word_shapes(words)):
        for n in NGRAM_SIZES:
            hashes, offsets = ngram_hashes(sequence, words.bounds, n)
            features = np.maximum(hashes >> np.uint64(64 - FEATURE_BITS), 1).astype(
                np.int64
            )
            keys.append(np.repeat(row_keys, np.diff(offsets)) + features)

    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> FEATURE_BITS
    features = keys & (NUM_FEATURES - 1)
    values = np.sqrt(counts / np.bincount(rows, counts)[rows])
    row_starts = np.flatnonzero(features == INTERCEPT_INDEX)
    values[row_starts] = 1
    return _SparseRows(
        features.astype(np.int32),
        values.astype(np.float32),
        np.append(row_starts, len(keys)),
    )


def _word_shapes(words: Words) -> np.ndarray:
    """Encode each word's shape as an integer, so that n-grams of unseen words still carry signal.

    The shape covers the word's case and bucketed length, whether it ends in letters or digits,
    and whether it repeats the previous word.
    """
    vocabulary = words.vocabulary
    flags = [
        pc.utf8_is_upper(vocabulary),
        pc.utf8_is_lower(vocabulary),
        pc.utf8_is_title(vocabulary),
        pc.utf8_is_alnum(pc.utf8_slice_codeunits(vocabulary, -1)),
        pc.utf8_is_alpha(pc.utf8_slice_codeunits(vocabulary, -2, -1)),
    ]
    shapes = np.minimum(pc.utf8_length(vocabulary).to_numpy() // 4, 4).astype(np.uint64)
    for flag in flags:
        shapes = 2 * shapes + flag.to_numpy(zero_copy_only=False)

    is_repeat = np.diff(words.codes, prepend=-1) == 0
    is_repeat[words.bounds[words.bounds < len(is_repeat)]] = False
    return (2 * shapes[words.codes] + is_repeat + 1) << np.uint64(8)


def _train_shard(
    training: TrainingConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run FTRL-Proximal on one shard of examples and yield the non-zero weights."""
    examples = []
    for batch in batches:
        rows = _extract_features(batch["text"])
        offsets = rows.bounds[1:-1]
        labels = batch["label"].to_pylist()
        examples += zip(
            np.split(rows.features, offsets), np.split(rows.values, offsets), labels
        )

    # Per-feature state, in the paper's notation: z sums adjusted gradients, n squared gradients.
    z = np.zeros(NUM_FEATURES)
    sqrt_n = np.zeros(NUM_FEATURES)

    def compute_weights(z_i: np.ndarray, sqrt_n_i: np.ndarray) -> np.ndarray:
        denominator = (
            training.rate_smoothing + sqrt_n_i
        ) / training.learning_rate + training.l2
        return (np.clip(z_i, -training.l1, training.l1) - z_i) / denominator

    for epoch in range(training.epochs):
        for index in np.random.default_rng(epoch).permutation(len(examples)):
            features, values, label = examples[index]
            z_i, sqrt_n_i = z[features], sqrt_n[features]
            weights = compute_weights(z_i, sqrt_n_i)
            gradient = (_sigmoid(weights @ values) - label) * values
            sqrt_n[features] = new_sqrt_n_i = np.sqrt(sqrt_n_i**2 + gradient**2)
            z[features] = (
                z_i
                + gradient
                - (new_sqrt_n_i - sqrt_n_i) / training.learning_rate * weights
            )

    weights = compute_weights(z, sqrt_n)
    nonzero_features = np.flatnonzero(weights)
    yield pa.record_batch(
        {"feature": nonzero_features, "weight": weights[nonzero_features]}
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
