import json
from collections import Counter
from pathlib import Path

import pytest

from foregauge.llm import queries
from foregauge.llm.corpus import read_corpus_table
from foregauge.llm.token_ledger import TokenLedger
from foregauge.llm.tokenizing import Tokenizer, vocabulary_path
from foregauge.sources.files import Folder
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, create_edge_case_documents

INITIAL_ROWS = [
    (1, "one two", "web", "en"),
    (2, "three", "web", "en"),
    (3, "four five six", "books", None),
]


@pytest.fixture
def ledger(spark, output_dir):
    return TokenLedger(spark, output_dir)


def create_corpus(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string"
    ).coalesce(1)


def sums(totals_df) -> dict:
    return {
        (row.source, row.lang): (row.n_documents, row.n_tokens)
        for row in totals_df.collect()
    }


def test_commit_handles_upserts_deletes_and_replays(spark, ledger, tokenizer):
    assert ledger.commit("a", tokenizer, create_corpus(spark, INITIAL_ROWS))
    assert sums(ledger.totals()) == {("web", "en"): (2, 3), ("books", None): (1, 3)}

    upserts_df = create_corpus(
        spark, [(1, "one two three four", "web", "de"), (4, None, "web", "en")]
    )
    assert ledger.commit(
        "b",
        tokenizer,
        upserts_df,
        spark.createDataFrame([(3,), (3,), (99,)], ["doc_id"]),
    )
    assert not ledger.commit("a", tokenizer, create_corpus(spark, INITIAL_ROWS))
    assert sums(ledger.totals()) == {("web", "en"): (2, 1), ("web", "de"): (1, 4)}

    assert ledger.commit("c", tokenizer, create_corpus(spark, INITIAL_ROWS))
    assert sums(ledger.totals()) == {("web", "en"): (3, 3), ("books", None): (1, 3)}


def test_synchronise_records_only_changed_rows(spark, ledger, output_dir, tokenizer):
    ledger.synchronise("monday", tokenizer, create_corpus(spark, INITIAL_ROWS))
    ledger.synchronise(
        "tuesday",
        tokenizer,
        create_corpus(
            spark, [INITIAL_ROWS[0], (2, "a b", "web", "en"), (5, "c", None, None)]
        ),
    )
    assert sums(ledger.totals()) == {("web", "en"): (2, 4), (None, None): (1, 1)}
    batch_dir = json.loads(Path(output_dir, "commits/0000000001.json").read_text())[
        "tuesday"
    ]
    changes_df = spark.read.parquet(f"{output_dir}/{batch_dir}/changes").select(
        "doc_id", "sign", "n_tokens"
    )
    assert sorted(changes_df.collect()) == [
        (2, -1, 1),
        (2, 1, 2),
        (3, -1, 3),
        (5, 1, 1),
    ]


def test_batch_retried_after_failed_commit_is_counted_once(
    spark, ledger, tokenizer, monkeypatch
):
    def fail_write(*_):
        raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "create_text", fail_write)
        ledger.commit("a", tokenizer, create_corpus(spark, INITIAL_ROWS))
    assert sums(ledger.totals()) == {}
    assert ledger.commit("a", tokenizer, create_corpus(spark, INITIAL_ROWS))
    assert sums(ledger.totals())["web", "en"] == (2, 3)


def test_compaction_preserves_totals_and_batch_ids(
    spark, ledger, output_dir, tokenizer
):
    assert ledger.compact("nothing yet")
    ledger.synchronise("a", tokenizer, create_corpus(spark, INITIAL_ROWS))
    ledger.synchronise(
        "b",
        tokenizer,
        create_corpus(spark, [INITIAL_ROWS[0], (2, "a b c", "web", "en")]),
    )
    assert ledger.compact("tidy") and not ledger.compact("tidy")
    assert not ledger.commit("a", tokenizer, create_corpus(spark, INITIAL_ROWS))
    assert sums(ledger.totals()) == {("web", "en"): (2, 5)}
    (batch_dir,) = set(
        json.loads(Path(output_dir, "commits/0000000003.json").read_text()).values()
    )
    assert spark.read.parquet(f"{output_dir}/{batch_dir}/changes").count() == 2

    ledger.synchronise("c", tokenizer, create_corpus(spark, INITIAL_ROWS))
    assert sums(ledger.totals()) == {("web", "en"): (2, 3), ("books", None): (1, 3)}


def test_totals_are_grouped_by_tokenizer_version(spark, ledger, tokenizer):
    corpus_df = create_corpus(spark, [(1, "one\n\ttwo", "web", "en")])
    byte_tokenizer = Tokenizer(spark, vocabulary_path("byte_bpe_50k.json"))
    ledger.commit("old", tokenizer, corpus_df)
    ledger.commit("new", byte_tokenizer, corpus_df)
    assert dict(ledger.totals().select("tokenizer", "n_tokens").collect()) == {
        tokenizer.version: 2,
        byte_tokenizer.version: 4,
    }


def test_synchronise_handles_edge_cases_then_empty_corpus(
    spark, ledger, tokenizer, plain_ids
):
    ledger.synchronise("odd", tokenizer, create_edge_case_documents(spark))
    n_documents, n_tokens = map(sum, zip(*sums(ledger.totals()).values()))
    assert (n_documents, n_tokens) == (
        len(EDGE_CASE_TEXTS),
        sum(len(plain_ids(text)) for text in EDGE_CASE_TEXTS.values()),
    )
    ledger.synchronise("empty", tokenizer, documents(spark, []))
    assert sums(ledger.totals()) == {}


def test_totals_match_full_recount(spark, sample_dir, plain_ids):
    n_documents, n_tokens = Counter(), Counter()
    for row in read_corpus_table(spark, sample_dir).collect():
        n_documents[row.source, row.lang] += 1
        n_tokens[row.source, row.lang] += len(plain_ids(row.text))
    assert sums(queries.token_totals(spark, sample_dir)) == {
        group: (n_documents[group], n_tokens[group]) for group in n_documents
    }
