"""Tokenize texts on executors using a vocabulary from the ``tokenizers`` library."""

import functools
import hashlib
import itertools
import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, SparkSession

from foregauge.llm.batches import to_list_array, make_arrow_udf, flatten_lists
from foregauge.llm.words import Words, split_words

ID_LISTS = pa.list_(pa.int32())
WORD_CACHE_BYTES = 32 * 2**20
TEXTS_PER_CALL = 1024
# A tokenizer is treated as whitespace-insensitive if it encodes this the same whole or word by word.
SPACING_PROBE = " One  two,\tthree.\n\nIt's 45\r\n(six)\x0bseven\x0c- eight "
# Latin-1 letters with an optional trailing period or comma. No combining character can affect them.
PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
# If normalizing these leaves their ids unchanged, the tokenizer ignores case and splits punctuation.
SPELLING_PROBE = ["One", "TWO,", "three.", "etc.", "A.", "Éléphant,", "Straße.", "ÀÑØÞ"]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def id_checksums(id_lists: pa.ListArray) -> pa.Array:
    """Compute the CRC-32 of each list of token ids, encoded as little-endian 32-bit integers."""
    ids, offsets = flatten_lists(id_lists)
    ids = ids.astype("<u4")
    return pa.array(
        [zlib.crc32(ids[start:end]) for start, end in itertools.pairwise(offsets)],
        pa.int64(),
    )


class Tokenizer:
    """A tokenizer loaded on the driver and broadcast, so executors do not need a local file.

    Texts are encoded without truncation, padding or added special tokens. Null is treated as empty.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_bytes()
        self.version = (
            f"{Path(path).stem}@{hashlib.sha256(definition).hexdigest()[:12]}"
        )
        self.largest_id = max(
            tokenizers.Tokenizer.from_buffer(definition).get_vocab().values()
        )
        self._definition = spark.sparkContext.broadcast(definition)

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, appending ``end_id`` to each text if given."""
        ids, offsets = _get_encoder(self._definition.value).encode(texts)
        if end_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def ids(self, text: Column) -> Column:
        return make_arrow_udf(
            lambda texts: to_list_array(*self.encode(texts)), "array<int>"
        )(text)

    def count(self, text: Column) -> Column:
        return make_arrow_udf(
            lambda texts: pa.array(np.diff(self.encode(texts)[1])), "long"
        )(text)


class _CachingEncoder:
    """Caches token ids per distinct word when the tokenizer uses whitespace only as a separator."""

    def __init__(self, definition: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.schema({"word": pa.string(), "ids": ID_LISTS}).empty_table()
        probe_text = pa.array([SPACING_PROBE])
        probe_words = pa.array(SPACING_PROBE.split())
        self._by_word = (
            self._encode_each(probe_text).flatten()
            == self._encode_each(probe_words).flatten()
        )
        raw_words = pa.array(SPELLING_PROBE)
        self._by_stem = self._encode_each(raw_words) == self._encode_each(
            _normalize_words(raw_words)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = texts.cast(pa.string()).fill_null("")
        if not self._by_word:
            return flatten_lists(self._encode_each(texts))
        words = split_words(texts)
        if not self._by_stem:
            return _assemble_token_ids(words, self._look_up(words.vocabulary))
        normalized = split_words(_normalize_words(words.vocabulary))
        return _assemble_token_ids(
            words,
            to_list_array(
                *_assemble_token_ids(normalized, self._look_up(normalized.vocabulary))
            ),
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct ``words``. If the cache is full, evict all other words."""
        hit_indices = pc.index_in(self._known["word"], value_set=words)
        cache_hits = self._known.filter(hit_indices.is_valid())
        hit_indices = hit_indices.drop_null().to_numpy()
        miss_indices = np.setdiff1d(
            np.arange(len(words)), hit_indices, assume_unique=True
        )
        uncached_words = words.take(miss_indices)
        new_entries = pa.table(
            {"word": uncached_words, "ids": self._encode_each(uncached_words)}
        )
        working_set = pa.concat_tables([cache_hits, new_entries]).combine_chunks()
        if self._known.nbytes > WORD_CACHE_BYTES:
            self._known = working_set
        else:
            self._known = pa.concat_tables([self._known, new_entries])
        return (
            working_set["ids"]
            .combine_chunks()
            .take(np.argsort(np.concatenate([hit_indices, miss_indices])))
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        batches = itertools.batched(
            texts.to_numpy(zero_copy_only=False), TEXTS_PER_CALL
        )
        encode = functools.partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        chunks = [
            pa.array([encoding.ids for encoding in encode(batch)], ID_LISTS)
            for batch in batches
        ]
        return pa.chunked_array(chunks, ID_LISTS).combine_chunks()


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase plain words and split off trailing punctuation so variants share a cache entry."""
    separated = pc.replace_substring(pc.replace_substring(words, ".", " ."), ",", " ,")
    return pc.if_else(
        pc.match_substring_regex(words, PLAIN_WORD), pc.utf8_lower(separated), words
    )


def _assemble_token_ids(
    words: Words, encoded_vocab: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat token ids and per-text offsets by looking up each word in ``encoded_vocab``."""
    ids, word_offsets = flatten_lists(encoded_vocab.take(words.codes))
    return ids, word_offsets[words.bounds]


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> _CachingEncoder:
    """Return the encoder for this worker process, so its word cache is reused across tasks."""
    return _CachingEncoder(definition)
