import base64
import hashlib
import random
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql import functions as F

from foregauge.llm import queries
from foregauge.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from foregauge.llm.tokenizing import vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    create_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def bpe(spark):
    return ByteBpe(spark, vocabulary_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def in_one_go():
    lines = Path(vocabulary_path(queries.BYTE_VOCABULARY)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("chunk_length, overlap", [(1, 1), (7, 3), (12, 12), (40, 24)])
def test_token_ids_are_independent_of_chunk_boundaries(
    spark, bpe, in_one_go, chunk_length, overlap
):
    rng = random.Random(chunk_length)
    fragments = [
        *"' ' 's 're 'll r e l s word 12 ! 😀 é 漢".split(),
        " ",
        " ",
        "  ",
        "\n",
        "\x1c",
        "\u00a0",
        "\u088f",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 3 * chunk_length)))
        for _ in range(1500)
    ]
    texts += [generate_text(1, 2000), "x" + " " * 500 + "y", "'s" * 200]
    rows = index_by_id(
        bpe.encode_documents(documents(spark, texts), chunk_length, overlap)
    )
    assert [rows[doc_id].ids for doc_id in range(len(texts))] == list(
        map(in_one_go, texts)
    )


def test_edge_case_rows_round_trip(spark, bpe, in_one_go):
    rows = index_by_id(
        bpe.encode_documents(create_edge_case_documents(spark)).withColumn(
            "decoded", bpe.decode(F.col("ids"))
        )
    )
    assert {
        doc_id: (row.ids, row.decoded.decode()) for doc_id, row in rows.items()
    } == {
        doc_id: (in_one_go(text or ""), text or "")
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }


def test_partial_character_decodes_to_raw_bytes(spark, bpe, in_one_go):
    first_token_id, *_ = in_one_go("\U0001fae8")
    decoded = spark.range(1).select(bpe.decode(F.lit([first_token_id]))).first()[0]
    assert 0 < len(decoded) < 4 and "\U0001fae8".encode().startswith(decoded)


def test_handles_empty_input(spark, bpe):
    assert bpe.encode_documents(documents(spark, [])).count() == 0


def test_digests_match_reference_encoding(spark, sample_dir, sample_texts, in_one_go):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (doc_id, text, in_one_go(text)) for doc_id, text in sorted(sample_texts.items())
    ]
    assert sorted(queries.byte_bpe_round_trip(spark, sample_dir).collect()) == [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    ]
