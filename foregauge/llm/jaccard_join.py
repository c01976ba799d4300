"""Exact Jaccard self-join on word n-grams, and grouping of the resulting near-duplicates.

1. Deduplicate identical texts and filter out documents that cannot have a match.
2. Assign each remaining document to a leader: the most central document that shares one of its
   rarest shingles. Partition each leader's followers into blocks of bounded size.
3. Build an inverted index for each block in a single task and query it with DivideSkip. A document
   only queries the blocks where its rarest shingles indicate a possible match.

To compute groups, each leader first queries its own followers. Those it matches are marked
``settled`` and need not be compared with each other, so a large cluster of near-duplicates costs
one query per block rather than one per pair. If the unsettled followers span several blocks, for
example when the leader is only an excerpt of them, one is sampled as an anchor to repeat the step.
"""

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foregauge.llm.batches import flatten_lists, search_blocks
from foregauge.llm.corpus import (
    filter_by_id,
    select_unique_documents,
    deduplicate_by_id,
)
from foregauge.llm.divide_skip import InvertedIndex
from foregauge.llm.expressions import fingerprint
from foregauge.llm.grouping import with_group_totals
from foregauge.llm.shingles import (
    Similarity,
    find_isolated_documents,
    rarest_shingles,
    shingle_sets,
)
from foregauge.operators.components import connected_components
from foregauge.session import checkpoint_to_parquet

SHINGLES_PER_BLOCK = 500_000
# An anchor is the only query against its blocks, so they can be much smaller at little cost.
CONVERGENCE_PARTITIONS = 32
# Iterate while each pass removes at least this fraction of rows in unsettled multi-block clusters.
MIN_PROGRESS = 0.1
FOLLOWER_COLUMNS = ["doc_id", "size", "shared", "rarest"]


class JaccardJoin:
    """A Jaccard similarity self-join. The constructor eagerly runs the shared preprocessing.

    Null text is treated as empty. Rows with a null id are dropped, and duplicate ids keep the
    maximum text. ``copies`` maps each ``doc_id`` to its ``original``, the smallest id with the
    same text.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        shingles_per_block: int = SHINGLES_PER_BLOCK,
    ):
        self._similarity = similarity
        self._shingles_per_block = shingles_per_block
        texts = select_unique_documents(docs)
        hashed = checkpoint_to_parquet(
            texts.select("doc_id", *fingerprint(F.col("text")))
        )
        copies = with_group_totals(
            hashed, ["high", "low"], {"original": (F.min("doc_id"), F.min)}
        )
        self.copies = checkpoint_to_parquet(copies.select("doc_id", "original"))
        self._loners = checkpoint_to_parquet(find_isolated_documents(texts, similarity))

        original_ids = self.copies.filter(F.col("doc_id") == F.col("original")).select(
            "doc_id"
        )
        candidate_ids = checkpoint_to_parquet(
            original_ids.join(self._loners, "doc_id", "anti")
        )
        self._sets = checkpoint_to_parquet(
            shingle_sets(filter_by_id(texts, candidate_ids), similarity)
        )
        followers = checkpoint_to_parquet(
            _with_leaders(
                checkpoint_to_parquet(rarest_shingles(self._sets, similarity))
            )
        )
        self._teams = self._in_blocks(followers.withColumn("settled", F.lit(False)))

    def pairs(self) -> DataFrame:
        """Return matching pairs of originals: ``doc_id``, a larger ``other_id`` and ``jaccard``."""
        edges = self._search(self._teams, self._visits(self._teams), every_link=True)
        id_cols = "doc_id", "other_id"
        return edges.select(F.least(*id_cols), F.greatest(*id_cols), "jaccard").toDF(
            *id_cols, "jaccard"
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the group."""
        sizes = self._loners.unionByName(self._sets.select("doc_id", "size"))
        roots = connected_components(self._spanning_links()).toDF("doc_id", "root")
        joined = self.copies.join(sizes, "doc_id", "left").join(roots, "doc_id", "left")
        propagated = with_group_totals(
            checkpoint_to_parquet(joined),
            ["original"],
            {"n_shingles": (F.max("size"), F.max), "reached": (F.min("root"), F.min)},
        )
        component_id = F.when(
            F.col("n_shingles") > 0, F.coalesce("reached", "original")
        )
        return propagated.select(
            "doc_id",
            "n_shingles",
            F.coalesce(component_id, "doc_id").alias("component_id"),
        )

    def _spanning_links(self) -> DataFrame:
        """Return enough edges to preserve the connected components of the similarity graph."""
        clusters = self._settle(
            self._teams, self._teams.withColumn("anchor", F.col("leader"))
        )
        needs_anchor = ~F.col("settled") & (F.col("team.blocks") > 1)
        sample_key = F.struct(F.xxhash64("doc_id"), "doc_id")
        prev_count = math.inf
        while (
            0
            < (count := clusters.filter(needs_anchor).count())
            <= (1 - MIN_PROGRESS) * prev_count
        ):
            pending = with_group_totals(
                clusters.filter(needs_anchor),
                ["leader"],
                {"lot": (F.min(sample_key), F.min)},
            )
            clusters = self._settle(
                clusters, pending.withColumn("anchor", F.col("lot.doc_id"))
            )
            prev_count = count
        edges = self._search(clusters, self._visits(clusters))
        return clusters.select("doc_id", "group").union(
            edges.select("doc_id", "other_id")
        )

    def _settle(self, clusters: DataFrame, candidates: DataFrame) -> DataFrame:
        """Reassign the candidates that match their ``anchor`` to it, and mark them settled."""
        anchor = F.col("anchor")
        fill_ratio = F.col("team.weight") / (
            F.col("team.blocks") * self._shingles_per_block
        )
        sub_block = F.pmod(
            F.xxhash64("doc_id"), F.ceil(fill_ratio * CONVERGENCE_PARTITIONS)
        )
        members = candidates.filter(F.col("doc_id") != anchor)
        members = members.withColumn("block", _block_id(F.col("block"), sub_block))
        queries = members.select(
            anchor.alias("doc_id"), anchor.alias("group"), "block"
        ).distinct()
        matches = self._search(members, queries).select("other_id", "doc_id")
        settled = (
            candidates.filter(F.col("doc_id") == anchor)
            .select("doc_id", "anchor")
            .union(matches)
        )
        reassigned = clusters.join(settled, "doc_id", "left").select(
            *FOLLOWER_COLUMNS,
            F.coalesce(anchor, "leader").alias("leader"),
            (F.col("settled") | anchor.isNotNull()).alias("settled"),
        )
        return self._in_blocks(checkpoint_to_parquet(reassigned))

    def _in_blocks(self, followers: DataFrame) -> DataFrame:
        """Hash-partition each cluster of followers into blocks.

        A cluster (the ``team`` column) holds either the settled or the unsettled followers of one
        leader. ``group`` is the id of a document already known to be connected to the follower.
        """
        aggs = {"weight": (F.sum("size"), F.sum)}
        weighted = with_group_totals(followers, ["leader", "settled"], aggs)
        block_count = F.ceil(F.col("weight") / self._shingles_per_block)
        partitioned = weighted.withColumns(
            {
                "team": F.struct(
                    "weight", "leader", "settled", block_count.alias("blocks")
                ),
                "slice": F.pmod(F.hash("doc_id"), block_count),
                "group": F.when(F.col("settled"), F.col("leader")).otherwise(
                    F.col("doc_id")
                ),
            }
        )
        return checkpoint_to_parquet(
            partitioned.withColumn("block", _block_id(F.col("team"), F.col("slice")))
        )

    def _visits(self, clusters: DataFrame) -> DataFrame:
        """Return the blocks each document must query so that each candidate pair is checked once.

        The join on rarest shingles is between blocks and clusters rather than documents, so a
        shingle shared by many documents produces few rows. The cluster with the lower ``weight``
        queries the other.
        """
        clusters = clusters.withColumn(
            "reach", self._similarity.largest_partner(F.col("size"), F.col("shared"))
        )
        postings = clusters.withColumn("shingle", F.explode("rarest"))
        sources = postings.select("shingle", "block", "team").distinct()
        size_bounds = [F.min("size").alias("size"), F.max("reach").alias("reach")]
        targets = postings.groupBy("shingle", F.col("team").alias("host")).agg(
            *size_bounds
        )
        same_cluster = F.col("team") == F.col("host")
        block_targets = (
            sources.join(targets, "shingle")
            .filter(
                (F.col("team") < F.col("host"))
                | (same_cluster & ~F.col("host.settled"))
            )
            .groupBy("block", "host")
            .agg(F.min("size").alias("host_size"), F.max("reach").alias("host_reach"))
        )

        size_filter = (F.col("host_size") <= F.col("reach")) & (
            F.col("size") <= F.col("host_reach")
        )
        last_slice = F.when(same_cluster, F.col("slice")).otherwise(
            F.col("host.blocks") - 1
        )
        queries = (
            clusters.join(block_targets, "block")
            .filter(size_filter)
            .withColumn(
                "stop", F.explode(F.sequence(F.lit(0).cast("long"), last_slice))
            )
        )
        target_block = _block_id(F.col("host"), F.col("stop")).alias("block")
        return checkpoint_to_parquet(
            queries.select("doc_id", "group", "shared", target_block)
        )

    def _search(
        self, members: DataFrame, queries: DataFrame, every_link: bool = False
    ) -> DataFrame:
        """Return the matches between query (``doc_id``) and indexed (``other_id``) documents."""
        queried_members = members.join(
            queries.select("block").distinct(), "block", "semi"
        )
        indexed = queried_members.select(
            "doc_id", "group", "shared", "block", F.lit(False).alias("is_query")
        )
        rows = indexed.unionByName(
            queries.withColumn("is_query", F.lit(True)), allowMissingColumns=True
        )
        rows = checkpoint_to_parquet(rows)
        with_sets = rows.hint("shuffle_hash").join(
            filter_by_id(self._sets, rows), "doc_id"
        )
        build_index = functools.partial(_BlockSearch, self._similarity, every_link)
        search_rows = with_sets.withColumn("shared", F.coalesce("shared", "size"))
        return search_blocks(
            search_rows, build_index, "doc_id long, other_id long, jaccard double"
        )


def remove_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    docs = deduplicate_by_id(docs)
    groups = JaccardJoin(docs, similarity).groups()
    duplicate_ids = groups.filter(F.col("doc_id") != F.col("component_id")).select(
        "doc_id"
    )
    return filter_by_id(docs, checkpoint_to_parquet(duplicate_ids), keep=False)


def _with_leaders(candidates: DataFrame) -> DataFrame:
    """Add a ``leader`` column with the id of each document's leader.

    Among the documents that share one of its rarest shingles, the leader has the fewest unshared
    shingles. A document that shares none of its rarest shingles cannot match and is dropped.
    """
    rank_key = F.struct((F.col("size") - F.col("shared")).alias("own"), "doc_id")
    postings = candidates.select(
        "doc_id", rank_key.alias("standing"), F.explode("rarest").alias("shingle")
    )
    shared_postings = with_group_totals(
        postings,
        ["shingle"],
        {"best": (F.min("standing"), F.min), "holders": (F.count("*"), F.sum)},
        having=F.col("holders") > 1,
    )
    leaders = shared_postings.groupBy("doc_id").agg(
        F.min("best")["doc_id"].alias("leader")
    )
    return candidates.join(leaders, "doc_id")


def _block_id(parent_key: Column, index: Column) -> Column:
    return F.xxhash64(parent_key, index)


class _BlockSearch:
    """Searches the inverted index of one block for each query document.

    Unless ``every_link`` is set, the groups that a query matches are merged into the query's
    group, and the search skips a group once it has found a match in it.
    """

    def __init__(
        self, similarity: Similarity, every_link: bool, members: pa.RecordBatch
    ):
        self._similarity = similarity
        self._every_link = every_link
        # Members with the fewest unshared shingles are the most likely to match, so try them first.
        unshared_counts = members["size"].to_numpy() - members["shared"].to_numpy()
        members = members.take(
            np.lexsort((members["doc_id"].to_numpy(), unshared_counts))
        )
        self._ids, self._sizes, self._shared, self._groups = (
            members[name].to_numpy().copy()
            for name in ("doc_id", "size", "shared", "group")
        )
        self._index = InvertedIndex(*flatten_lists(members["shingles"]))

    def __call__(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        shingles, offsets = flatten_lists(queries["shingles"])
        columns = [queries[name].to_pylist() for name in ("doc_id", "group", "shared")]
        for doc_id, group, shared_count, query in zip(
            *columns, np.split(shingles, offsets[1:-1])
        ):
            for matches, overlaps in self._partners(doc_id, group, shared_count, query):
                yield pa.record_batch(
                    {
                        "doc_id": np.full(len(matches), doc_id),
                        "other_id": self._ids[matches],
                        "jaccard": overlaps
                        / (len(query) + self._sizes[matches] - overlaps),
                    }
                )

    def _partners(
        self, doc_id: int, group: int, shared_count: int, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        min_overlaps = self._similarity.required_overlap(len(query), self._sizes)
        active = (min_overlaps <= np.minimum(shared_count, self._shared)) & (
            self._groups != group
        )
        if doc_id in self._ids:
            active &= self._ids < doc_id
        for matches, overlaps in self._index.search(query, min_overlaps, active):
            if self._every_link:
                yield matches, overlaps
                continue
            matched_groups, first_indices = np.unique(
                self._groups[matches], return_index=True
            )
            self._groups[np.isin(self._groups, matched_groups)] = group
            active &= self._groups != group
            yield matches[first_indices], overlaps[first_indices]
