from foregauge.llm import queries, queries_sql
from foregauge.llm.line_dedup import dedup_lines, remove_duplicate_lines
from tests.comparing import assert_same_table, run_duckdb_sql
from tests.llm.corpora import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    create_edge_case_documents,
)


def outcome(docs, **options):
    rows = index_by_id(dedup_lines(docs, **options))
    return {
        doc_id: (row.n_lines, row.n_dropped, row.document.text)
        for doc_id, row in rows.items()
    }


def test_duplicate_line_is_kept_only_in_lowest_id_document(spark):
    texts = {
        9: "own line of nine\n\t ACCEPT cookies \r\n123456789\nÄpfel und Birnen\n",
        4: "Accept cookies\n123456789\naccept cookies\näpfel und Birnen",
        7: "twice in here only\ntwice in here only",
        8: "accept cookies\naccept cookies",
    }
    assert outcome(documents(spark, texts)) == {
        4: (4, 0, texts[4]),
        7: (2, 0, texts[7]),
        8: (2, 2, ""),
        9: (5, 1, "own line of nine\n123456789\nÄpfel und Birnen\n"),
    }


def test_thresholds_count_code_points_and_distinct_documents(spark):
    nine_chars = "😀" * 9
    ten_chars = "😀" * 10
    two_doc_line = "in two documents"
    texts = [
        f"{nine_chars}\n{ten_chars}\n{two_doc_line}\n{two_doc_line}",
        f"{nine_chars}\n{ten_chars}\n{two_doc_line}",
        f"{nine_chars}\n{ten_chars}",
    ]
    deduplicated_texts = [
        text
        for _, (_, _, text) in sorted(
            outcome(documents(spark, texts), min_documents=3).items()
        )
    ]
    assert deduplicated_texts == [texts[0], f"{nine_chars}\n{two_doc_line}", nine_chars]


def test_handles_skewed_line_and_long_document(spark):
    texts = [f"all rights reserved\nline number {i}" for i in range(3000)]
    texts.append("all rights reserved\nx\n" * 50_000)
    actual = outcome(documents(spark, texts))
    assert sum(n_dropped for _, n_dropped, _ in actual.values()) == 2999 + 50_000
    assert actual[3000][2] == "x\n" * 50_000


def test_handles_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    deduplicated = remove_duplicate_lines(docs)
    assert deduplicated.dtypes == docs.dtypes
    rows = index_by_id(deduplicated)
    assert {doc_id: row.text for doc_id, row in rows.items()} == {
        **EDGE_CASE_TEXTS,
        1: "",
        7: "",
    }
    assert all(row.n_chars == len(row.text) for row in rows.values())
    assert {rows[6][name] for name in CLASHING_NAMES} == {"mine"}


def test_handles_empty_input(spark):
    assert remove_duplicate_lines(documents(spark, [])).isEmpty()


def test_report_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb_sql(sample_dir, queries_sql.LINE_DEDUP_REPORT)
    assert_same_table(queries.line_dedup_report(spark, sample_dir), expected)
