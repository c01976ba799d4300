"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory.
Its result is checkpointed as Parquet on shared storage, so losing an executor never
recomputes more than one stage. All stages but the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from foregauge.llm.corpus import read_corpus_table, training_labels
from foregauge.llm.jaccard_join import remove_near_duplicates
from foregauge.llm.line_dedup import remove_duplicate_lines
from foregauge.llm.packing import pack_documents
from foregauge.llm.quality_classifier import filter_by_quality, train_quality_model
from foregauge.llm.queries import WORD_VOCABULARY
from foregauge.llm.randomness import generate_training_samples, train_randomness_model
from foregauge.llm.secret_scan import redact_secrets
from foregauge.llm.shingles import Similarity
from foregauge.llm.tokenizing import Tokenizer, vocabulary_path
from foregauge.session import checkpoint_to_parquet


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    """
    labels = training_labels(read_corpus_table(spark, sf_dir, "labels"))
    return filter_by_quality(
        docs, train_quality_model(read_corpus_table(spark, sf_dir), labels)
    )


def drop_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping each only in the first document that contains it.

    The output has one row per id and no null text. Documents that end up empty are kept.
    """
    return remove_duplicate_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster. Texts without words never match."""
    return remove_near_duplicates(docs, Similarity(words=5, percent=80))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder, preserving all rows and all other text."""
    return redact_secrets(docs, train_randomness_model(generate_training_samples(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ids and position. Empty text yields only EOS id 0."""
    return pack_documents(
        docs, Tokenizer(spark, vocabulary_path(WORD_VOCABULARY)), end_id=0
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_recurring_lines),
    ("jaccard_join", drop_near_copies),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table of a data directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs
