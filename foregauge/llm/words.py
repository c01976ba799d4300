"""Split batches of texts into words and hashed word n-grams, stored as flat arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from foregauge.llm.batches import lengths_to_offsets

# 2^64 divided by the golden ratio: an odd multiplier that mixes bits well.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word in each text. Every distinct word is hashed once."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null texts produce no words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    flat_parts = parts.flatten()
    is_word = pc.binary_length(flat_parts).to_numpy() > 0
    encoded = flat_parts.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(parts.value_lengths().to_numpy())
    ]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word n-gram hashes of all texts as a flat array, with per-text offsets.

    A text with fewer than ``n`` words has one n-gram of all its words, or none if it has no words.
    """
    lengths = np.diff(offsets)
    counts = np.maximum(lengths - n + 1, np.minimum(lengths, 1))
    ngram_offsets = lengths_to_offsets(counts)
    starts = np.arange(ngram_offsets[-1]) + np.repeat(
        offsets[:-1] - ngram_offsets[:-1], counts
    )
    text_ends = np.repeat(offsets[1:], counts)

    ngrams = np.full(len(starts), n, np.uint64)
    for i in range(n):
        ngrams += hashes.take(starts + i, mode="clip") * (starts + i < text_ends)
        ngrams *= HASH_MULTIPLIER
        ngrams ^= ngrams >> np.uint64(32)
    return ngrams, ngram_offsets
