import zlib

import numpy as np
import pytest

from foregauge.llm import queries
from foregauge.llm.corpus import labelled_texts, training_labels
from foregauge.llm.quality_classifier import (
    TrainingConfig,
    filter_by_quality,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    index_by_id,
    documents,
    create_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def word_order(spark):
    """Return documents separable only by the order of two words, and labels for the first 300."""
    texts = [
        f"{generate_text(seed, 8)} {'red fox' if seed % 2 else 'fox red'} end"
        for seed in range(400)
    ]
    labels = spark.createDataFrame(
        [(seed, seed % 2) for seed in range(300)], ["doc_id", "label"]
    )
    return documents(spark, texts), labels


def test_sharded_training_learns_bigrams_independently_of_partitioning(word_order):
    docs, labels = word_order
    config = TrainingConfig(examples_per_shard=100, epochs=20)
    model = train_quality_model(docs, labels, config)
    assert (
        model.weights
        == train_quality_model(docs.repartition(5), labels, config).weights
    ).all()
    rows = index_by_id(score_quality(docs, model, threshold=0.5))
    assert (
        np.mean([rows[seed].predicted == seed % 2 for seed in range(300, 400)]) >= 0.97
    )


def test_l1_penalty_makes_weights_sparse(word_order):
    unregularized, regularized = (
        train_quality_model(*word_order, TrainingConfig(l1=l1)).weights for l1 in (0, 1)
    )
    assert 0 < np.count_nonzero(regularized) < np.count_nonzero(unregularized) / 10


def test_training_sample_is_bounded(word_order):
    assert labelled_texts(*word_order, most=50).count() == 50
    assert labelled_texts(*word_order, most=300).count() == 300


def test_held_out_labels_are_excluded_from_training(spark):
    labels = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(-20, 80)], ["doc_id", "quality"]
    )
    expected = {doc_id for doc_id in range(-20, 80) if zlib.crc32(b"%d" % doc_id) % 5}
    assert index_by_id(training_labels(labels)).keys() == expected


def test_model_generalizes_to_held_out_labels(
    spark, sample_dir, sample_texts, sample_labels
):
    rows = index_by_id(queries.quality_scores(spark, sample_dir))
    assert rows.keys() == sample_texts.keys()
    for doc_id, row in rows.items():
        assert row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    is_correct = [
        rows[doc_id].predicted == label
        for doc_id, label in sample_labels.items()
        if rows[doc_id].held_out
    ]
    assert np.mean(is_correct) >= 0.97


def test_handles_edge_case_rows_and_labels(spark):
    docs = create_edge_case_documents(spark)
    labels = spark.createDataFrame(
        [(8, 1), (6, 1), (9, 1), (9, 0), (2, None), (None, 1)], ["doc_id", "label"]
    )
    model = train_quality_model(docs, labels, TrainingConfig(epochs=50))
    rows = score_quality(docs, model).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    scores = {row.doc_id: row.score for row in rows}
    assert (
        scores[1] == scores[2] == scores[3]
        and scores[6] == scores[7]
        and scores[9] < 0.3 < scores[8]
    )
    assert filter_by_quality(docs, model).collect() == [
        row for row, scored_row in zip(docs.collect(), rows) if scored_row.predicted
    ]


def test_scores_default_to_one_half_without_labels(spark):
    model = train_quality_model(
        documents(spark, []), spark.createDataFrame([], "doc_id long, label int")
    )
    assert [
        row.score
        for row in score_quality(documents(spark, ["some text", None]), model).collect()
    ] == [0.5, 0.5]
    assert score_quality(documents(spark, []), model).isEmpty()
