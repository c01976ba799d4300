"""Check document quality with interpretable rules over text statistics.

Two fixed rules are applied first, followed by learned rules. Statistics and rules are column
expressions over a single text, so evaluating them requires no shuffle.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foregauge.llm.corpus import labelled_texts, text_or_empty
from foregauge.llm.decision_list import Rule, first_matching_rule, learn_rules
from foregauge.llm.expressions import WORD, map_adjacent_pairs

SYMBOL = "[#*$%&|<>]"
WINDOW = ["first", "second", "third"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> list[Rule]:
    """Learn rules that identify documents with ``label`` 0 among those passing the fixed rules.

    Spark computes statistics for at most ``max_examples`` labelled documents, and only those
    numbers are collected to the driver. Returns no rules unless both classes are present.
    """
    stats_df = compute_text_statistics(
        labelled_texts(docs, labels, max_examples), carry="label"
    )
    failed = _fails_fixed_rules().alias("failed")
    collected_rows = stats_df.select("label", "statistics", failed).collect()
    rows = sorted(
        (row.statistics, row.label) for row in collected_rows if not row.failed
    )
    names = stats_df.schema["statistics"].dataType.names
    features = {
        name: np.array([statistics[name] for statistics, _ in rows]) for name in names
    }
    return learn_rules(features, np.array([label == 0 for _, label in rows], bool))


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, the ``COUNTS`` columns, ``base_failed``, ``kept`` and ``rule`` per row.

    A document fails the fixed rules if it has fewer than 50 words (including null text), or if
    more than half of its words are in repeated trigrams. Otherwise ``rule`` is the first matching
    learned rule, and the document is kept if none matches.
    """
    evaluated_df = compute_text_statistics(docs).select(
        "doc_id",
        *COUNTS,
        _fails_fixed_rules().alias("base_failed"),
        first_matching_rule(rules, F.col("statistics")).alias("rule"),
    )
    passed = ~F.col("base_failed")
    return evaluated_df.select(
        "doc_id",
        *COUNTS,
        "base_failed",
        (passed & F.col("rule").isNull()).alias("kept"),
        F.when(passed, F.col("rule")).alias("rule"),
    )


def compute_text_statistics(docs: DataFrame, carry: str = "doc_id") -> DataFrame:
    """Return the passthrough column ``carry``, the ``COUNTS`` and the ``statistics`` used by rules.

    Words are separated by ASCII whitespace. ``word_chars`` counts their code points,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words in any trigram that occurs more than once in the text.
    """
    text = F.col("text")
    tokenized_df = docs.select(carry, text_or_empty().alias("text")).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD), 0),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_distinct_words": F.size(F.array_distinct("words")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count(text, F.lit("[0-9]")),
        "n_sentence_marks": F.regexp_count(text, F.lit("[.!?]")),
    }
    counts_df = tokenized_df.withColumn(
        "windows", _sorted_trigrams(F.col("words"))
    ).select(
        carry, *[expr.cast("long").alias(name) for name, expr in count_exprs.items()]
    )

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    statistics = F.struct(
        ratio("n_symbols", "n_words").alias("symbols_per_word"),
        ratio("n_repeat_words", "n_words").alias("repeated_word_share"),
        ratio("n_distinct_words", "n_words").alias("distinct_word_share"),
        ratio("n_dup_lines", "n_lines").alias("repeated_line_share"),
        ratio("n_capitals", "word_chars").alias("capital_share"),
        ratio("n_digits", "word_chars").alias("digit_share"),
        ratio("n_sentence_marks", "n_words").alias("sentence_marks_per_word"),
        ratio("word_chars", "n_words").alias("mean_word_length"),
        ratio("n_words", "n_lines").alias("words_per_line"),
        F.col("n_words").cast("double").alias("word_count"),
    )
    return counts_df.select(carry, *COUNTS, statistics.alias("statistics"))


def _fails_fixed_rules() -> Column:
    return (F.col("n_words") < 50) | (2 * F.col("n_repeat_words") > F.col("n_words"))


def _sorted_trigrams(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""
    count = F.size(words) - len(WINDOW) + 1
    shifted = [
        F.slice(words, shift + 1, count).alias(name)
        for shift, name in enumerate(WINDOW)
    ]
    positions = F.sequence(F.lit(1), count).alias("position")
    return F.when(count > 0, F.sort_array(F.arrays_zip(*shifted, positions)))


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def get_duplicate_positions(left: Column, right: Column) -> Column:
        first_equal, second_equal, third_equal = [
            left[name] == right[name] for name in WINDOW
        ]
        positions = [
            trigram["position"] + shift
            for trigram in (left, right)
            for shift in range(len(WINDOW))
        ]
        return F.when(
            third_equal & second_equal & first_equal, F.array(*positions)
        ).otherwise(F.array())

    positions = F.array_distinct(
        F.flatten(map_adjacent_pairs(trigrams, get_duplicate_positions))
    )
    return F.coalesce(F.array_size(positions), F.lit(0))
