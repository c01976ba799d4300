import io
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from pyspark import TaskContext

from foregauge.llm import queries, tokenizing
from foregauge.llm.token_files import (
    read_document,
    read_manifest,
    read_token_files,
    write_token_files,
)
from foregauge.llm.token_shard import (
    BLOCK_IDS,
    ShardReader,
    ShardWriter,
    pack_bits,
    unpack_bits,
)
from foregauge.llm.tokenizing import Tokenizer, vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    create_edge_case_documents,
    generate_text,
)


def test_packs_least_significant_bit_first():
    assert pack_bits(np.array([1, 2, 7]), 3) == bytes([0b11_010_001, 0b1])
    with pytest.raises(ValueError):
        pack_bits(np.array([8]), 3)


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31, 32])
def test_unpacks_full_and_partial_ranges_at_any_bit_width(bits):
    ids = np.random.default_rng(bits).integers(2**bits, size=1001)
    packed = pack_bits(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (unpack_bits(packed, bits, 0, 1001) == ids).all()
    assert (unpack_bits(packed, bits, 333, 340) == ids[333:340]).all()


def test_shard_reader_reads_only_required_blocks_and_detects_corruption():
    ids = np.random.default_rng(0).integers(2**11, size=3 * BLOCK_IDS + 5)
    stream = io.BytesIO()
    writer = ShardWriter(stream, 11)
    writer.add(np.array([3, 5]), ids[:20_000], np.array([0, 17_000, 20_000]))
    writer.add(np.array([9]), ids[20_000:], np.array([0, len(ids) - 20_000]))
    writer.finish()
    assert (ShardReader(stream).ids(0, len(ids)) == ids).all()

    stream.getbuffer()[0] ^= 1
    corrupted_shard = ShardReader(stream)
    assert (corrupted_shard.document(9) == ids[20_000:]).all()
    with pytest.raises(ValueError, match="Block 0"):
        corrupted_shard.document(3)
    with pytest.raises(KeyError):
        corrupted_shard.document(4)
    with pytest.raises(ValueError, match="not a complete"):
        ShardReader(io.BytesIO(stream.getvalue()[:-3]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_matches_reference_tokenizer_when_cache_overflows(
    spark, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "WORD_CACHE_BYTES", 5_000)
    tokenizer = Tokenizer(spark, vocabulary_path(name))
    reference = tokenizers.Tokenizer.from_file(vocabulary_path(name))
    for texts in [
        [""],
        *[[generate_text(seed, 90), " x  y\n"] for seed in range(6)],
        list(EDGE_CASE_TEXTS.values()),
    ]:
        ids, offsets = tokenizer.encode(pa.array(texts))
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected


def test_edge_case_rows_round_trip_in_id_order(spark, tmp_path, tokenizer, plain_ids):
    output_path = str(tmp_path / "with space")
    write_token_files(
        create_edge_case_documents(spark), output_path, tokenizer, end_id=1
    )
    rows = index_by_id(read_token_files(spark, output_path))
    start = 0
    assert rows.keys() == EDGE_CASE_TEXTS.keys()
    for doc_id in sorted(EDGE_CASE_TEXTS):
        assert (rows[doc_id].start, rows[doc_id].ids) == (
            start,
            plain_ids(EDGE_CASE_TEXTS[doc_id]) + [1],
        )
        start += len(rows[doc_id].ids)
    assert read_document(spark, output_path, 8).tolist() == rows[8].ids
    with pytest.raises(KeyError):
        read_document(spark, output_path, 11)


def test_ignores_shards_from_failed_task_attempts(spark, output_dir):
    class FlakyTokenizer(Tokenizer):
        def encode(self, texts, end_id=None):
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            return Tokenizer.encode(self, texts, end_id)

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        flaky_tokenizer = FlakyTokenizer(
            spark, vocabulary_path(queries.WORD_VOCABULARY)
        )
        write_token_files(
            documents(spark, ["one two"] * 40), output_dir, flaky_tokenizer, end_id=1
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        1
        < read_manifest(spark, output_dir).count()
        < len(list(Path(output_dir).glob("shards/*")))
    )
    start_offsets = {
        doc_id: row.start
        for doc_id, row in index_by_id(read_token_files(spark, output_dir)).items()
    }
    assert start_offsets == {doc_id: 3 * doc_id for doc_id in range(40)}


def test_handles_empty_input(spark, output_dir, tokenizer):
    write_token_files(documents(spark, []), output_dir, tokenizer, end_id=1)
    assert read_token_files(spark, output_dir).isEmpty()


def test_export_lists_every_document(spark, sample_dir, sample_texts, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array(plain_ids(text) + [1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.export_token_ids(spark, sample_dir).collect()) == expected
