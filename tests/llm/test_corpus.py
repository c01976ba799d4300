import pytest

from foregauge.llm import corpus
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    create_edge_case_documents,
)


def test_duplicate_rows_do_not_inflate_training_sample(spark):
    docs = documents(
        spark, [(1, "again")] * 500 + [(1, "greater"), (2, None), (3, "unlabelled")]
    )
    labels = spark.createDataFrame(
        [(1, 1), (2, 1), (2, 0), (3, None)], "doc_id long, label int"
    )
    sample = corpus.labelled_texts(docs, labels, most=2)
    assert sorted(map(tuple, sample.collect())) == [(1, "greater", 1), (2, "", 0)]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        {
            row.id
            for row in corpus.sample_for_training(
                spark.range(0, 5000, 1, num_partitions), "id", 50
            ).collect()
        }
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50


@pytest.mark.parametrize("most_broadcast", [0, 10])
def test_filter_by_id_returns_same_rows_with_and_without_broadcast(
    spark, monkeypatch, most_broadcast
):
    monkeypatch.setattr(corpus, "MOST_BROADCAST_IDS", most_broadcast)
    docs = corpus.deduplicate_by_id(create_edge_case_documents(spark))
    ids = spark.createDataFrame([(1,), (4,), (4,), (99,), (None,)], "doc_id long")
    assert index_by_id(corpus.filter_by_id(docs, ids)).keys() == {1, 4}
    assert index_by_id(
        corpus.filter_by_id(docs, ids, keep=False)
    ).keys() == EDGE_CASE_TEXTS.keys() - {1, 4}
