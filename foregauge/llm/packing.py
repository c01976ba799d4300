"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

Packing is planned globally, from a histogram of piece lengths, which is all the driver collects.
The plan maps the n-th piece of each length to a position, and Spark numbers the pieces.
"""

import functools
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foregauge.llm.batches import to_list_array, lengths_to_offsets, map_slices
from foregauge.llm.corpus import select_unique_documents
from foregauge.llm.packing_plan import Pattern, plan_sequences
from foregauge.llm.tokenizing import Tokenizer, id_checksums
from foregauge.session import get_parallelism, checkpoint_to_parquet

PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
)
SLOT_COLUMNS = [
    "size",
    "first_number",
    "end_number",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and assign its pieces to sequences.

    A document longer than ``capacity`` is split into full pieces and a remainder. Returns one row
    per piece: ``doc_id``, ``piece`` (zero-based), its ``start`` in the document, ``length``,
    ``ids``, their checksum ``ids_crc32``, ``sequence_id`` and the ``offset`` in that sequence.
    Sequences are numbered from 0 and have no gaps. The assignment is deterministic for the same
    rows on the same cluster.

    A null or empty text encodes to just the end id. Rows with a null id are dropped, and
    duplicate ids keep the greatest text.
    """
    split_fn = functools.partial(_tokenize_and_split, tokenizer, end_id, capacity)
    return assign_pieces_to_sequences(
        checkpoint_to_parquet(
            map_slices(select_unique_documents(docs), split_fn, PIECE_SCHEMA)
        ),
        capacity,
    )


def assign_pieces_to_sequences(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece.

    The input must be materialized and have ``doc_id``, ``piece`` and ``length`` columns.
    """
    counts = dict(pieces_df.groupBy("length").count().collect())
    slots_df = pieces_df.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(counts, capacity))
    )
    join_condition = F.expr(
        "length = size AND first_number <= number AND number < end_number"
    )
    return (
        _number_within_length(pieces_df, counts)
        .join(F.broadcast(slots_df), join_condition)
        .withColumn("place", F.col("number") - F.col("first_number"))
        .select(
            *pieces_df.columns,
            F.expr("first_sequence + place div per_sequence").alias("sequence_id"),
            F.expr("first_offset + place % per_sequence * length").alias("offset"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` per ``sequence_id``, with the pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _tokenize_and_split(
    tokenizer: Tokenizer, end_id: int, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, doc_offsets = tokenizer.encode(batch["text"], end_id)
        pieces_per_doc = -(-np.diff(doc_offsets) // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), pieces_per_doc)
        piece_idx = (
            np.arange(len(doc_idx)) - lengths_to_offsets(pieces_per_doc)[doc_idx]
        )
        piece_offsets = np.append(doc_offsets[doc_idx] + piece_idx * capacity, len(ids))
        token_lists = to_list_array(ids, piece_offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": np.diff(piece_offsets),
                "ids_crc32": id_checksums(token_lists),
                "ids": token_lists,
            }
        )


def _build_slot_table(patterns: Sequence[Pattern]) -> pa.Table:
    """Build one row per pattern run, mapping a range of same-length pieces to their positions.

    Each planning step exhausts one length, so the row count is bounded by the capacity.
    """
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, num_pieces in pattern.runs:
            end = assigned_counts[length] + num_pieces * pattern.sequences
            rows.append(
                (length, assigned_counts[length], end, num_pieces, sequence_id, offset)
            )
            assigned_counts[length] = end
            offset += num_pieces * length
        sequence_id += pattern.sequences
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(SLOT_COLUMNS)).T), SLOT_COLUMNS
    )


def _number_within_length(pieces_df: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add ``number``, a zero-based row number within each length.

    To avoid skew, a length with more than one task's share of the pieces or tokens is salted into
    slices. The total is at most one slice per length plus two per task.
    """
    spark = pieces_df.sparkSession
    lengths, sizes = (
        np.array(list(view), np.int64) for view in (counts.keys(), counts.values())
    )
    token_counts = lengths * sizes
    fractions = np.maximum(
        sizes / max(1, sizes.sum()), token_counts / max(1, token_counts.sum())
    )
    num_slices = np.ceil(fractions * get_parallelism(spark)).astype(np.int64)
    slice_counts_df = spark.createDataFrame(
        pa.table({"length": lengths, "slices": num_slices})
    )
    salted_df = pieces_df.join(F.broadcast(slice_counts_df), "length").withColumn(
        "slice", F.pmod(F.xxhash64("doc_id", "piece"), F.col("slices"))
    )

    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    slice_offsets_df = (
        salted_df.groupBy("length", "slice")
        .count()
        .select("length", "slice", (running_count - F.col("count")).alias("before"))
    )
    row_num = F.row_number().over(
        Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    )
    joined_df = salted_df.join(F.broadcast(slice_offsets_df), ["length", "slice"])
    return joined_df.withColumn("number", F.col("before") + row_num - 1)
