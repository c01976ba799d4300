"""Deduplicate lines across documents to remove boilerplate such as menus, notices and licences.

Only line hashes are shuffled to find duplicates. The full text is shuffled once, for the join with
the line positions to drop.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foregauge.llm.corpus import deduplicate_by_id, text_or_empty, refresh_char_count
from foregauge.llm.expressions import WHITE_SPACE, ascii_lower, fingerprint, let
from foregauge.llm.grouping import with_group_totals
from foregauge.session import checkpoint_to_parquet


def dedup_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Drop each duplicate line from all documents except the one with the smallest id.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A normalized line is a
    duplicate if it has at least ``min_length`` code points and appears in at least
    ``min_documents`` documents. Repeats within a single document do not count, and the document
    that retains a line keeps every occurrence of it.

    Returns ``doc_id``, ``n_lines`` (before dropping), ``n_dropped`` and ``document``: the input
    row with the remaining text, which may be empty. Null or empty text counts as one empty line.
    Rows with a null id are dropped, and duplicate ids keep the maximum text.
    """
    docs = deduplicate_by_id(docs)
    dropped_positions = _dropped_positions(docs, min_documents, min_length)
    joined = docs.select("doc_id", F.struct("*").alias("document")).join(
        dropped_positions.hint("shuffle_hash"), "doc_id", "left"
    )
    with_lines = joined.select(
        "doc_id",
        "document",
        F.split(F.coalesce("document.text", F.lit("")), "\n").alias("lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    kept_lines = let(
        F.col("lines"), lambda lines: F.transform(kept_positions, lambda i: lines[i])
    )
    return with_lines.select(
        "doc_id",
        F.size("lines").cast("long").alias("n_lines"),
        F.size("dropped").cast("long").alias("n_dropped"),
        F.col("document")
        .withField("text", F.array_join(kept_lines, "\n"))
        .alias("document"),
    )


def remove_duplicate_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Apply :func:`dedup_lines` and return the documents with their original columns."""
    return refresh_char_count(
        dedup_lines(docs, min_documents, min_length).select("document.*")
    )


def _dropped_positions(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return ``doc_id`` and the ``dropped`` line positions for documents with lines to remove."""
    trimmed_line = F.btrim("line", F.lit(WHITE_SPACE))
    lines = docs.select(
        "doc_id", F.posexplode(F.split(text_or_empty(), "\n")).alias("position", "line")
    )
    line_keys = lines.select("doc_id", "position", trimmed_line.alias("key"))
    line_hashes = line_keys.filter(F.length("key") >= min_length).select(
        "doc_id", "position", *fingerprint(ascii_lower(F.col("key")))
    )
    duplicate_lines = with_group_totals(
        checkpoint_to_parquet(line_hashes),
        ["high", "low"],
        {
            "holders": (F.count_distinct("doc_id"), F.sum),
            "keeper": (F.min("doc_id"), F.min),
        },
        having=F.col("holders") >= min_documents,
    )
    lines_to_drop = duplicate_lines.filter(F.col("doc_id") != F.col("keeper"))
    return lines_to_drop.groupBy("doc_id").agg(
        F.collect_list("position").alias("dropped")
    )
