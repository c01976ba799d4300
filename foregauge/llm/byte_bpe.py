"""Byte-level BPE tokenizer that uses a merge-rank file and encodes long texts in overlapping chunks.

Long texts are split into chunks that are pre-tokenized in parallel. A scan that starts mid-word is
initially misaligned, but once it shares a boundary with the full-text scan, the two agree from
there on. Each chunk therefore starts at the last safe boundary in its overlap with the previous
chunk. The previous chunk sees the same overlap, stops at the same position, and verifies that it
also has a boundary there. If it does not, for example inside a word longer than the overlap, the
whole text is re-encoded without chunking, so token ids never depend on the chunking.
"""

import base64
import functools
import itertools
import sys
from array import array
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foregauge.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    make_arrow_udf,
    flatten_lists,
    map_slices,
)
from foregauge.llm.corpus import select_unique_documents
from foregauge.session import get_parallelism

# Standard pre-tokenization into contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Truncating a text can change its last two pre-tokens: "'re" becomes "'" and "r".
UNSAFE_PIECES = 2
PIECE_CACHE_SIZE = 2**18
NONCHARACTER = "\uffff"


class ByteBpe:
    """BPE tokenizer without special tokens. The driver reads and broadcasts a tiktoken rank file."""

    def __init__(self, spark: SparkSession, path: str):
        self._ranks = spark.sparkContext.broadcast(Path(path).read_bytes())

    def encode_documents(
        self, docs: DataFrame, chunk_length: int = 16_384, overlap: int = 256
    ) -> DataFrame:
        """Return ``doc_id`` and the token ``ids`` of each full text. Lengths are in code points.

        Only multi-chunk texts are shuffled. Null or empty text yields no token ids. Rows with a
        null ``doc_id`` are dropped, and duplicates keep the lexicographically greatest text.
        """
        if not 0 < overlap <= chunk_length:
            raise ValueError("The overlap must be positive and no longer than a chunk.")
        unique_docs = select_unique_documents(docs)
        is_long = F.length("text") > chunk_length + overlap
        split = functools.partial(_split_into_chunks, chunk_length, overlap)
        encode = functools.partial(self._encode_chunks, chunk_length, overlap)
        encoded_schema = "doc_id long, chunk long, in_step boolean, ids array<int>"

        short_encoded = map_slices(
            unique_docs.filter(~is_long),
            lambda batches: encode(split(batches)),
            encoded_schema,
        )
        chunks = map_slices(
            unique_docs.filter(is_long),
            split,
            "doc_id long, chunk long, is_last boolean, text string",
        )
        repartitioned = chunks.repartition(
            get_parallelism(docs.sparkSession), "doc_id", "chunk"
        )
        reassembled = (
            map_slices(repartitioned, encode, encoded_schema)
            .groupBy("doc_id")
            .agg(
                F.every("in_step").alias("in_step"),
                F.flatten(
                    F.sort_array(F.collect_list(F.struct("chunk", "ids")))["ids"]
                ).alias("ids"),
            )
        )
        long_encoded = map_slices(
            reassembled, self._mend_seams, "doc_id long, ids array<int>"
        )
        return short_encoded.select("doc_id", "ids").union(long_encoded)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Valid UTF-8 is only guaranteed for the ids of a full text."""
        return make_arrow_udf(
            lambda id_lists: self._codec().decode(id_lists), "binary"
        )(ids)

    def _codec(self) -> "_Codec":
        return _get_codec(self._ranks.value)

    def _encode_chunks(
        self, chunk_length: int, overlap: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        codec = self._codec()
        for batch in batches:
            is_aligned, encoded = [], []
            for row in batch.to_pylist():
                text = row["text"]
                start = codec.seam(text[:overlap]) if row["chunk"] else 0
                end = len(text)
                if not row["is_last"]:
                    end = chunk_length + codec.seam(text[chunk_length:])
                pieces = codec.pieces_up_to(text[start:], end - start)
                is_aligned.append(pieces is not None)
                encoded.append(
                    codec.encode([text[start:end]] if pieces is None else pieces)
                )
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    batch["chunk"],
                    pa.array(is_aligned),
                    _to_id_lists(encoded),
                ],
                ["doc_id", "chunk", "in_step", "ids"],
            )

    def _mend_seams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Re-encode documents with misaligned chunks, whose ids still decode to the source text."""
        codec = self._codec()
        for batch in batches:
            yield batch.filter(batch["in_step"]).select(["doc_id", "ids"])
            misaligned = batch.filter(pc.invert(batch["in_step"]))
            texts = codec.decode(misaligned["ids"]).cast(pa.string()).to_pylist()
            ids = _to_id_lists(
                [codec.encode(codec.pre_tokenize(text)) for text in texts]
            )
            yield pa.record_batch({"doc_id": misaligned["doc_id"], "ids": ids})


class _Codec:
    """Pre-tokenization, BPE merging and decoding within one worker process."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._too_new = _unknown_to_tiktoken()
        merge = _tiktoken_encoding("(?s).+", ranks).encode_ordinary
        self._merged = functools.lru_cache(PIECE_CACHE_SIZE)(
            lambda piece: array("i", merge(piece)).tobytes()
        )

    def pre_tokenize(self, text: str) -> list[str]:
        if text.isascii() or self._too_new.isdisjoint(text):
            return self._split(text)
        masked = "".join(
            NONCHARACTER if char in self._too_new else char for char in text
        )
        offsets = itertools.accumulate(map(len, self._split(masked)), initial=0)
        return [text[start:end] for start, end in itertools.pairwise(offsets)]

    def seam(self, overlap: str) -> int:
        """Return the last pre-token boundary in the overlap that subsequent text cannot change."""
        return sum(map(len, self.pre_tokenize(overlap)[:-UNSAFE_PIECES]))

    def pieces_up_to(self, text: str, end: int) -> list[str] | None:
        """Return the pre-tokens before position ``end``, or None if it is not a safe boundary."""
        pieces = self.pre_tokenize(text)
        if end == len(text):
            return pieces
        offsets = list(
            itertools.accumulate(map(len, pieces[:-UNSAFE_PIECES]), initial=0)
        )
        return pieces[: offsets.index(end)] if end in offsets else None

    def encode(self, pieces: Iterable[str]) -> bytes:
        """Encode pre-tokens into token ids, packed as 32-bit integers."""
        return b"".join(map(self._merged, pieces))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        return pc.binary_join(
            to_list_array(self._tokens.take(ids), offsets), pa.scalar(b"")
        )


@functools.lru_cache(maxsize=1)
def _get_codec(rank_file: bytes) -> _Codec:
    return _Codec(rank_file)


def _tiktoken_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "pieces", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _unknown_to_tiktoken() -> frozenset[str]:
    """Return alphanumerics newer than tiktoken's Unicode tables, which it treats as punctuation."""
    alnum_pattern = r"[\p{L}\p{N}]{1,16}"
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnum_chars = "".join(regex.findall(alnum_pattern, all_chars))
    byte_encoding = _tiktoken_encoding(
        alnum_pattern, {bytes([byte]): byte for byte in range(256)}
    )
    return frozenset(alnum_chars).difference(
        byte_encoding.decode(byte_encoding.encode_ordinary(alnum_chars))
    )


def _split_into_chunks(
    chunk_length: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = []
        for row in batch.to_pylist():
            starts = range(0, max(1, len(row["text"]) - overlap), chunk_length)
            chunks += [
                {
                    "doc_id": row["doc_id"],
                    "chunk": chunk_index,
                    "is_last": start == starts[-1],
                    "text": row["text"][start : start + chunk_length + overlap],
                }
                for chunk_index, start in enumerate(starts)
            ]
        yield pa.RecordBatch.from_pylist(chunks)


def _to_id_lists(encoded: list[bytes]) -> pa.ListArray:
    ids = np.frombuffer(b"".join(encoded), np.int32)
    return to_list_array(
        ids,
        lengths_to_offsets(np.fromiter(map(len, encoded), np.int64)) // ids.itemsize,
    )
