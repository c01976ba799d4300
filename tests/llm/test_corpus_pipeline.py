import pytest

import corpus_pipeline
from foregauge.llm import queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_edge_case_documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"


def run_corpus_pipeline(spark, data_dir, docs, labels) -> dict[int, list[int]]:
    docs.write.parquet(str(data_dir / "documents.parquet"))
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        str(data_dir / "labels.parquet")
    )
    token_ids_by_doc = {}
    for row in sorted(corpus_pipeline.run(spark, str(data_dir)).collect()):
        token_ids_by_doc.setdefault(row.doc_id, []).extend(row.ids)
    return token_ids_by_doc


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path, plain_ids):
    clean = {
        doc_id: generate_text(doc_id, 120).replace("\n", " ") for doc_id in range(60)
    }
    low_quality = {
        doc_id: generate_text(doc_id, 120).upper().replace(" ", "!! ")
        for doc_id in range(60, 90)
    }
    boilerplate = "\nall rights are reserved here."
    texts = {**clean, **low_quality, 100: "lo " + clean[5], 101: clean[5] + " fin"}
    texts[1], texts[2] = clean[1] + boilerplate, clean[2] + boilerplate
    # Dummy password, used only for this test.
    texts[3] = clean[3] + " password = hunter2hunter2"
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(10, 80)]

    expected = {**clean, 1: texts[1], 3: clean[3] + " password = [REDACTED]"}
    actual = run_corpus_pipeline(spark, tmp_path, documents(spark, texts), labels)
    assert actual == {
        doc_id: plain_ids(text) + [0] for doc_id, text in expected.items()
    }


def test_handles_edge_case_rows_end_to_end(spark, tmp_path, plain_ids):
    expected = {
        doc_id: plain_ids(text) + [0]
        for doc_id, text in {**EDGE_CASE_TEXTS, 7: ""}.items()
    }
    assert (
        run_corpus_pipeline(spark, tmp_path, create_edge_case_documents(spark), [])
        == expected
    )


def test_handles_empty_input(spark, tmp_path):
    assert run_corpus_pipeline(spark, tmp_path, documents(spark, []), []) == {}


@pytest.mark.parametrize("query", [queries.secret_report, queries.quality_rule_report])
def test_report_plans_have_no_python_udf_or_shuffle(spark, sample_dir, query):
    plan = query(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
