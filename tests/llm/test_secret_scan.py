"""All credentials in this file are dummy values for testing."""

import hashlib
import random
import re
import string

import pytest
from pyspark.sql import functions as F

from foregauge.llm import queries
from foregauge.llm.corpus import read_corpus_table
from foregauge.llm.randomness import generate_training_samples, train_randomness_model
from foregauge.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    index_by_id,
    documents,
    create_edge_case_documents,
)

HEX_SECRET = "0f3a9c7e51b2d8460e9af1c3"
AWS_ACCESS_KEY = "AKIA" + "Q7W2E9R4T6Y1U8I3"
FRAGMENTS = [
    *"token Token PASSWORD passwd api_key APIKEY ſecret abcde abcdef AKIA 😀 é = : \" ' .".split(),
    *[
        " ",
        " ",
        "\n",
        " = ",
        HEX_SECRET,
        HEX_SECRET[1:],
        AWS_ACCESS_KEY,
        AWS_ACCESS_KEY[:-1],
    ],
]
IDENTIFIERS = (
    """getUserAccountByIdentifier MAXIMUM_CONNECTION_POOL_SIZE internationalization
    assert_called_once_with AbstractSingletonProxyFactoryBean org/apache/spark/sql/functions
    weather-forecast-archive-2026 Donaudampfschifffahrtsgesellschaft ThreadPoolExecutorWorker2
    ------------------------------ ______________________________""".split()
)


def find_expected_spans(text: str | None) -> list[tuple[str, int, int, int]]:
    keyword_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        keyword_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    secret_patterns = [
        ("assign", "(?ai)" + assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span(), match.start(group))
        for kind, pattern, group, min_length in secret_patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_randomness_model(
        generate_training_samples(read_corpus_table(spark, sample_dir))
    )


@pytest.fixture(scope="module")
def jumbles() -> list[str]:
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(400)
    ]
    return [
        *random_texts,
        HEX_SECRET,
        "token: token: abcdefgh",
        f"😀 token={HEX_SECRET} " * 600,
    ]


def test_known_secret_formats_match_reference_regexes(spark, model, jumbles):
    scanned = index_by_id(scan_secrets(documents(spark, jumbles), model))
    for doc_id, text in enumerate(jumbles):
        assert [
            tuple(span) for span in scanned[doc_id].spans if span.kind != "random"
        ] == find_expected_spans(text)


def test_redaction_masks_exactly_the_secret_values(spark, model, jumbles):
    docs = documents(spark, jumbles)
    scanned = index_by_id(scan_secrets(docs, model))
    redacted = index_by_id(redact_secrets(docs, model, "█"))
    for doc_id, text in enumerate(jumbles):
        spans = scanned[doc_id].spans
        secret_offsets = {
            offset for span in spans for offset in range(span.value_start, span.end)
        }
        masked = "".join(
            "█" if offset in secret_offsets else char
            for offset, char in enumerate(text)
        )
        assert redacted[doc_id].text == re.sub("█+", "█", masked)
        assert redacted[doc_id].n_chars == len(redacted[doc_id].text)


def test_assignment_span_includes_name_but_only_value_is_redacted(spark, model):
    docs = documents(spark, ["😀 Token: 'abcdef'"])
    assert [tuple(span) for span in scan_secrets(docs, model).first().spans] == [
        ("assign", 2, 16, 10)
    ]
    assert redact_secrets(docs, model).first().text == "😀 Token: '[REDACTED]'"


def test_model_flags_random_keys_but_not_identifiers(spark, model):
    rng = random.Random(2)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    alphabets += ["0123456789ABCDEF", string.ascii_uppercase + string.digits]
    keys = [
        "".join(rng.choices(alphabet, k=32))
        for alphabet in alphabets
        for _ in range(60)
    ]
    scanned = index_by_id(
        scan_secrets(
            documents(spark, [f"see {candidate}." for candidate in keys + IDENTIFIERS]),
            model,
        )
    )
    flagged = {
        candidate
        for doc_id, candidate in enumerate(keys + IDENTIFIERS)
        if scanned[doc_id].spans
    }
    assert not flagged & set(IDENTIFIERS)
    assert len(flagged) >= 0.97 * len(keys)
    assert [tuple(span) for span in scanned[0].spans] == [("random", 4, 36, 4)]


def test_randomness_model_learns_from_labels(spark):
    samples = spark.createDataFrame(
        [("abababab", True), ("01010101", False), (None, True)], ["value", "is_random"]
    )
    log_likelihood_ratio = train_randomness_model(samples).log_likelihood_ratio
    letters_score, digits_score, single_char_score = (
        spark.range(1)
        .select(
            *[log_likelihood_ratio(F.lit(value)) for value in ("baba", "1010", "a")]
        )
        .first()
    )
    assert letters_score > single_char_score == 0 > digits_score


def test_report_matches_reference_regexes_and_does_not_flag_prose(
    spark, sample_dir, sample_texts
):
    report = index_by_id(queries.secret_report(spark, sample_dir))
    assert report.keys() == sample_texts.keys() and any(
        row.n_hex for row in report.values()
    )
    for doc_id, text in sample_texts.items():
        spans, row = find_expected_spans(text), report[doc_id]
        serialized_spans = [":".join(map(str, span[:3])) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert set(serialized_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)


def test_edge_case_rows_pass_through_unchanged(spark):
    docs = create_edge_case_documents(spark)
    model = train_randomness_model(generate_training_samples(docs))
    assert [row.spans for row in scan_secrets(docs, model).collect()] == [[]] * len(
        EDGE_CASE_ROWS
    )
    assert redact_secrets(docs, model).collect() == docs.collect()


def test_empty_corpus_yields_zero_log_likelihood_ratios(spark):
    docs = documents(spark, [])
    model = train_randomness_model(generate_training_samples(docs))
    assert set(model.ratios) == {0} and scan_secrets(docs, model).isEmpty()
