import random
import zlib
from collections import Counter

import numpy as np

from foregauge.llm import queries
from foregauge.llm.decision_list import Condition, Rule, learn_rules
from foregauge.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    index_by_id,
    documents,
    create_edge_case_documents,
    generate_text,
    split_words,
)


def plain_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_counts_match_worked_example(spark):
    row = apply_quality_rules(
        documents(spark, ["a b c\n\n \na b c\n<é> a b"]), []
    ).first()
    assert tuple(row) == (0, 9, 11, 2, 1, 6, True, False, None)


def test_counts_match_reference_implementation(spark):
    rng = random.Random(3)
    fragments = ["a", "A", "b", "c", "#|", "😀", " ", " ", " ", "\n", "\r\n", "\u00a0"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 600))) for _ in range(200)]
    half_repeated = " ".join(["x"] * 25 + [f"w{i}" for i in range(25)])
    texts += [
        "a a a",
        "a a a a",
        half_repeated,
        "x " + half_repeated,
        half_repeated[2:],
        "again " * 50_000,
    ]
    rows = index_by_id(apply_quality_rules(documents(spark, texts), []))
    assert [rows[doc_id][1:7] for doc_id in range(len(texts))] == list(
        map(plain_counts, texts)
    )
    assert all(row.kept != row.base_failed for row in rows.values())


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(0)

    def generate_examples(count):
        examples = {name: rng.random(count) for name in ("x", "y", "z", "noise")}
        return examples, (examples["x"] > 0.7) & (examples["y"] <= 0.4) | (
            examples["z"] > 0.9
        )

    examples, is_bad = generate_examples(6000)
    rules = learn_rules(examples, is_bad ^ (rng.random(6000) < 0.02))
    test_examples, test_labels = generate_examples(4000)
    assert (
        np.any([rule.holds(test_examples) for rule in rules], axis=0) == test_labels
    ).mean() > 0.99
    feature_sets = {
        frozenset(condition.statistic for condition in rule.conditions)
        for rule in rules
    }
    assert feature_sets == {frozenset("xy"), frozenset("z")}


def test_reports_first_matching_rule(spark):
    is_long = Condition("word_count", True, 100)
    has_no_symbols = Condition("symbols_per_word", False, 0)
    texts = [generate_text(1, 200), generate_text(2, 200) + " #", generate_text(3, 80)]
    rows = index_by_id(
        apply_quality_rules(
            documents(spark, texts), [Rule((is_long, has_no_symbols)), Rule((is_long,))]
        )
    )
    assert [(rows[doc_id].kept, rows[doc_id].rule) for doc_id in range(3)] == [
        (False, "word_count > 100 and symbols_per_word <= 0"),
        (False, "word_count > 100"),
        (True, None),
    ]


def test_learned_rules_generalize_to_held_out_labels(
    spark, sample_dir, sample_texts, sample_labels
):
    rows = index_by_id(queries.quality_rule_report(spark, sample_dir))
    assert {doc_id: row[1:7] for doc_id, row in rows.items()} == {
        doc_id: plain_counts(text) for doc_id, text in sample_texts.items()
    }
    held_out_ids = [
        doc_id
        for doc_id in sample_labels
        if zlib.crc32(b"%d" % doc_id) % 5 == 0 and not rows[doc_id].base_failed
    ]
    assert {sample_labels[doc_id] for doc_id in held_out_ids} == {0, 1}
    assert (
        np.mean([rows[doc_id].kept == sample_labels[doc_id] for doc_id in held_out_ids])
        >= 0.98
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = create_edge_case_documents(spark)
    labels = spark.createDataFrame(
        [(8, 1), (8, 0), (1, 0), (9, None), (None, 1), (99, 7)], ["doc_id", "label"]
    )
    assert learn_quality_rules(docs, labels) == []
    expected = [(doc_id, *plain_counts(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert [row[:7] for row in apply_quality_rules(docs, []).collect()] == expected


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert apply_quality_rules(docs, learn_quality_rules(docs, labels)).isEmpty()
