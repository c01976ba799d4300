"""Queries that run each operator on the tables in a data directory, with production parameters.

The directory holds ``documents``, ``labels`` and ``embeddings`` as ``<table>.parquet``. Texts and
token ids are returned as digests so that runs are easy to compare; the operators themselves
return the full values. Vocabulary files are read from ``tokenizer_dir``, which defaults to
``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foregauge.llm.byte_bpe import ByteBpe
from foregauge.llm.corpus import is_held_out, read_corpus_table, training_labels
from foregauge.llm.jaccard_join import JaccardJoin
from foregauge.llm.line_dedup import dedup_lines
from foregauge.llm.neighbours import nearest_neighbours
from foregauge.llm.packing import pack_documents
from foregauge.llm.quality_classifier import score_quality, train_quality_model
from foregauge.llm.quality_rules import apply_quality_rules, learn_quality_rules
from foregauge.llm.randomness import generate_training_samples, train_randomness_model
from foregauge.llm.secret_scan import scan_secrets
from foregauge.llm.shingles import Similarity
from foregauge.llm.token_files import read_token_files, write_token_files
from foregauge.llm.token_ledger import TokenLedger
from foregauge.llm.tokenizing import Tokenizer, vocabulary_path
from foregauge.session import resolve_output_dir

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per known pattern, and all detected spans as a string.

    Spans are formatted as ``kind:start:end``. ``base_sha256`` hashes only the spans of known
    patterns, so it is stable when the model changes.
    """
    docs = read_corpus_table(spark, data_dir)
    findings_df = scan_secrets(
        docs, train_randomness_model(generate_training_samples(docs))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(span_strings, ",")

    known_kinds = ["assign", "access", "hex"]
    return findings_df.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ],
        F.sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of the remaining text.

    Dropped lines are duplicates of lines in an earlier document.
    """
    deduplicated_df = dedup_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    digest = F.sha2("document.text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_lines", "n_dropped", digest)


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards, with end-of-document id 1, and list their contents."""
    shard_dir = resolve_output_dir(spark, output_dir)
    tokenizer = Tokenizer(spark, vocabulary_path(WORD_VOCABULARY, tokenizer_dir))
    write_token_files(
        read_corpus_table(spark, data_dir), shard_dir, tokenizer, end_id=1
    )
    n_tokens = F.size("ids").cast("long").alias("n_tokens")
    return read_token_files(spark, shard_dir).select(
        "doc_id", "start", n_tokens, "ids_crc32"
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn rules from the quality labels, and apply them after the fixed rules."""
    docs = read_corpus_table(spark, data_dir)
    labels = training_labels(read_corpus_table(spark, data_dir, "labels"))
    return apply_quality_rules(docs, learn_quality_rules(docs, labels))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each one with an id divisible by 20."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on the labels that are not ``held_out``, and score every document."""
    docs = read_corpus_table(spark, data_dir)
    model = train_quality_model(
        docs, training_labels(read_corpus_table(spark, data_dir, "labels"))
    )
    held_out = is_held_out(F.col("doc_id")).alias("held_out")
    return score_quality(docs, model).select("doc_id", held_out, "score", "predicted")


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    bpe = ByteBpe(spark, vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    ids = F.col("ids")
    return bpe.encode_documents(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(ids), 256).alias("decoded_sha256"),
    )


def token_totals(
    spark: SparkSession,
    data_dir: str,
    ledger_dir: str | None = None,
    batch_id: str = "first load",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Sync a token ledger with the corpus, and return its totals by source and language.

    For incremental updates, pass the same ``ledger_dir`` and a new ``batch_id`` on each run.
    """
    ledger = TokenLedger(spark, resolve_output_dir(spark, ledger_dir))
    tokenizer = Tokenizer(spark, vocabulary_path(WORD_VOCABULARY, tokenizer_dir))
    ledger.synchronise(batch_id, tokenizer, read_corpus_table(spark, data_dir))
    return ledger.totals()


def sequence_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in packed 2,048-token sequences, with end-of-document id 0."""
    tokenizer = Tokenizer(spark, vocabulary_path(WORD_VOCABULARY, tokenizer_dir))
    return pack_documents(read_corpus_table(spark, data_dir), tokenizer, end_id=0).drop(
        "ids"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster.

    Documents are linked when their 4-word shingles have a Jaccard similarity of at least 85%.
    """
    return JaccardJoin(
        read_corpus_table(spark, data_dir), Similarity(words=4, percent=85)
    ).groups()
