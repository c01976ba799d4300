"""Shingle sets (hashed word n-grams) and exact prefix filters for pruning a similarity join."""

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foregauge.llm.batches import to_list_array, lengths_to_offsets, map_slices
from foregauge.llm.words import ngram_hashes, split_words
from foregauge.session import get_parallelism

# Extra signature length beyond the shingles a matching set may lack, as a percentage of set size.
SIGNATURE_MARGIN = 5


@dataclass(frozen=True)
class Similarity:
    """Documents match if their ``words``-gram sets have Jaccard similarity of at least ``percent``.

    Texts are split on ASCII whitespace, with A to Z lowercased. A text with too few words has a
    single shingle containing all of them. A text with no words has no shingles and never matches.
    Shingles are compared by 64-bit hashes.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not SIGNATURE_MARGIN <= self.percent <= 100:
            raise ValueError(
                f"Shingles need a word, and the percentage is {SIGNATURE_MARGIN} to 100."
            )

    @property
    def signature_percent(self) -> int:
        return 100 - self.percent + SIGNATURE_MARGIN

    def required_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        return -(-self.percent * (size + other_sizes) // (100 + self.percent))

    def largest_partner(self, size: Column, shared_count: Column) -> Column:
        """Return the maximum size of a matching set, given at most ``shared_count`` shared shingles."""
        return F.floor(shared_count * (100 + self.percent) / self.percent) - size


def shingle_sets(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the ``doc_id``, set ``size`` and distinct ``shingles`` of each document."""

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = _sorted_shingle_sets(batch["text"], similarity)
        sizes = np.array([len(shingles) for shingles in sets])
        shingle_lists = to_list_array(np.concatenate(sets), lengths_to_offsets(sizes))
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "size": sizes, "shingles": shingle_lists}
        )

    return map_slices(
        docs,
        functools.partial(map, shingle_batch),
        "doc_id long, size long, shingles array<long>",
    )


def find_isolated_documents(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``doc_id`` and ``size`` of documents that provably have no match (usually most).

    A document's signature is its smallest hashes: as many as a matching set may lack, plus the
    margin. The signatures of two matching documents therefore share their smallest common hashes,
    at least as many as the margin, so only signatures need to be shuffled.
    """
    postings = map_slices(
        docs,
        functools.partial(signatures, similarity),
        "shingle long, doc_id long, size long",
    )
    with_counts = postings.withColumn(
        "batches", F.count("*").over(Window.partitionBy("shingle"))
    )
    unshared = with_counts.filter((F.col("batches") == 1) & F.col("doc_id").isNotNull())
    shared_count = F.ceil(F.col("size") * similarity.signature_percent / 100) - F.col(
        "count"
    )
    is_isolated = 100 * shared_count < SIGNATURE_MARGIN * F.col("size")
    return unshared.groupBy("doc_id", "size").count().filter(is_isolated).drop("count")


def signatures(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each distinct signature ``shingle`` per batch, with its ``doc_id`` and set ``size``.

    A shingle shared within a batch gets one row with null ``doc_id`` and ``size``, and is not
    emitted again while it appears in consecutive batches. A task therefore emits the signature of
    a duplicate cluster once, regardless of cluster size.
    """
    shared_shingles = np.empty(0, np.int64)
    for batch in batches:
        sets = _sorted_shingle_sets(batch["text"], similarity)
        sizes = np.array([len(shingles) for shingles in sets])
        lengths = -(-sizes * similarity.signature_percent // 100)
        prefixes = np.concatenate(
            [shingles[:length] for shingles, length in zip(sets, lengths)]
        )
        distinct, first_indices, counts = np.unique(
            prefixes, return_index=True, return_counts=True
        )
        doc_indices = pa.array(
            np.repeat(np.arange(len(batch)), lengths)[first_indices], mask=counts > 1
        )
        already_emitted = np.isin(
            distinct, shared_shingles, assume_unique=True, kind="sort"
        )
        shared_shingles = distinct[already_emitted | (counts > 1)]
        yield pa.record_batch(
            {
                "shingle": distinct,
                "doc_id": batch["doc_id"].take(doc_indices),
                "size": pa.array(sizes).take(doc_indices),
            }
        ).filter(~already_emitted)


def rarest_shingles(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return ``doc_id``, ``size``, an upper bound on ``shared`` shingles, and the ``rarest`` of them.

    Prefix filtering: with shingles ordered by document frequency, the prefixes of two matching
    sets must overlap, where a prefix has one more shingle than a matching set may lack. Sets with
    no shared shingle in their prefix are dropped. The most frequent shingles sort last anyway, so
    they skip the exact count, which would skew a single task.
    """
    postings = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    support = max(1e-4, 0.5 / get_parallelism(sets.sparkSession))
    is_frequent = F.col("shingle").isin(
        postings.freqItems(["shingle"], support).first()[0] or []
    )
    doc_freq = F.count("*").over(
        Window.partitionBy("shingle", F.when(is_frequent, F.col("doc_id")))
    )
    with_counts = postings.withColumn(
        "holders", F.when(is_frequent, 2**62).otherwise(doc_freq)
    )

    rarest_first = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ]
    shared_shingles = (
        with_counts.filter(F.col("holders") > 1)
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.count("*").alias("shared"), rarest_first.alias("rarest"))
    )
    prefix_length = (
        F.col("shared") - F.ceil(F.col("size") * similarity.percent / 100) + 1
    )
    with_sizes = shared_shingles.join(
        sets.select("doc_id", "size").hint("shuffle_hash"), "doc_id"
    )
    return with_sizes.filter(prefix_length > 0).select(
        "doc_id",
        "size",
        "shared",
        F.slice("rarest", 1, prefix_length.cast("int")).alias("rarest"),
    )


def _sorted_shingle_sets(texts: pa.Array, similarity: Similarity) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    ngrams, offsets = ngram_hashes(words.hashes(), words.bounds, similarity.words)
    sets = []
    for shingles in np.split(ngrams.view(np.int64), offsets[1:-1]):
        shingles.sort()
        sets.append(
            np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])
        )
    return sets
