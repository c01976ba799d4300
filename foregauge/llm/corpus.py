"""Utilities for reading, deduplicating, filtering and sampling a corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MOST_BROADCAST_IDS = 2_000_000
FOLDS = 5


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the maximum ``content`` per key.

    Checks the keys for duplicates first, to avoid shuffling the content when they are unique.
    """
    rows = rows.filter(F.col(key).isNotNull())
    if rows.groupBy(key).count().filter(F.col("count") > 1).count() == 0:
        return rows
    row = F.struct("*")
    packed = rows.select(
        key, row.alias("row"), F.struct(content, F.to_json(row)).alias("order")
    )
    return (
        packed.groupBy(key).agg(F.max_by("row", "order").alias("row")).select("row.*")
    )


def select_unique_documents(docs: DataFrame) -> DataFrame:
    """Return non-null ``doc_id`` and ``text`` columns, deduplicated by id."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return deduplicate_by_id(docs.select(doc_id, text_or_empty().alias("text")))


def filter_by_id(docs: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Keep the documents whose ``doc_id`` is in ``ids``, or drop them if ``keep=False``.

    ``ids`` is counted to choose a join strategy, so it should be materialized. Small id sets are
    broadcast to avoid shuffling the text.
    """
    ids = ids.select("doc_id")
    join_hint = "broadcast" if ids.count() <= MOST_BROADCAST_IDS else "shuffle_hash"
    packed = docs.select("doc_id", F.struct("*").alias("row"))
    return packed.join(
        ids.hint(join_hint), "doc_id", "semi" if keep else "anti"
    ).select("row.*")


def refresh_char_count(docs: DataFrame) -> DataFrame:
    """Recompute the ``n_chars`` column from ``text``, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def sample_for_training(rows: DataFrame, key: str, most: int) -> DataFrame:
    """Return a deterministic training sample of up to ``most`` rows, chosen by hashing ``key``."""
    hash_bucket = F.pmod(F.xxhash64(key), F.lit(max(1, rows.count())))
    return rows.filter(hash_bucket < 2 * most).orderBy(hash_bucket, key).limit(most)


def is_held_out(doc_id: Column) -> Column:
    """Check whether a document is in the 20% holdout set, whose labels must not be trained on."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def training_labels(labels: DataFrame, label_col: str = "quality") -> DataFrame:
    """Return ``doc_id`` and ``label`` for the documents outside the holdout set."""
    return labels.filter(~is_held_out(F.col("doc_id"))).select(
        "doc_id", F.col(label_col).alias("label")
    )


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """Return a sample of up to ``most`` rows with ``doc_id``, ``text`` and ``label``.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to 0. Documents are
    deduplicated by id, keeping the maximum text, so duplicates neither add weight nor push the
    sample over the limit.
    """
    valid_labels = labels.filter(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    resolved_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label")
    )
    sample = sample_for_training(resolved_labels, "doc_id", most)
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return deduplicate_by_id(texts.join(F.broadcast(sample), "doc_id"))
