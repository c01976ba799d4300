"""Distinguish random strings from ordinary identifiers with two character-level Markov models.

Each model gives the probability of a character given the previous one. Spark counts transitions
in labelled samples. Both models are reduced to one small lookup table of log-likelihood ratios,
which a column expression sums over a string.
"""

import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foregauge.llm.corpus import sample_for_training, text_or_empty
from foregauge.llm.expressions import array_total, let, map_adjacent_pairs

# Characters used in keys and identifiers, grouped by class.
CHARACTER_CLASSES = [
    string.ascii_uppercase,
    string.ascii_lowercase,
    string.digits,
    "+/_-",
]
ALPHABET = "".join(CHARACTER_CLASSES)
CHARACTER = "[A-Za-z0-9+/_-]"
PLAIN_WORD = f"(?<!{CHARACTER})[A-Za-z][a-z]{{1,23}}(?!{CHARACTER})"

# Characters commonly repeated in separator lines and placeholders.
FILLERS = "-_/+xX0"

# Interpolation weight for class-level transitions. It lets a model trained on one language
# generalize to the character bigrams of another.
CLASS_WEIGHT = 0.5
STEPS_PER_NAT = 100


@dataclass(frozen=True)
class RandomnessModel:
    """Random vs. ordinary log-likelihood ratios for each ``ALPHABET`` bigram, in 1/100 nats."""

    ratios: tuple[int, ...]

    def log_likelihood_ratio(self, value: Column) -> Column:
        """Score ``value`` in nats (higher is more random), skipping characters not in ``ALPHABET``."""
        ratio_table = F.split(F.lit(",".join(map(str, self.ratios))), ",").cast(
            "array<int>"
        )
        scores = F.transform(
            _transition_indices(value), lambda transition: ratio_table[transition]
        )
        return array_total(scores) / STEPS_PER_NAT


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Train on ``value`` and ``is_random``. If either label has no samples, every ratio is 0."""
    transitions = samples.dropna(subset=["value", "is_random"]).select(
        "is_random", F.explode(_transition_indices(F.col("value"))).alias("transition")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions.groupBy(transitions.columns).count().collect()
    ):
        prev_idx, next_idx = divmod(transition, len(ALPHABET))
        counts[is_random][ALPHABET[prev_idx], ALPHABET[next_idx]] = count
    if not all(counts.values()):
        return RandomnessModel((0,) * len(ALPHABET) ** 2)
    probs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
    )
    return RandomnessModel(
        tuple(
            round(STEPS_PER_NAT * math.log(p_random / p_ordinary))
            for p_random, p_ordinary in probs
        )
    )


def generate_training_samples(
    docs: DataFrame, max_documents: int = 1_000, max_per_label: int = 20_000
) -> DataFrame:
    """Generate labelled samples from at most ``max_documents`` texts of an unlabelled corpus.

    Negative samples are three consecutive words in a common identifier style, or a separator
    line. Positive (random) samples are digests of those words in a common key encoding.
    """
    sampled_docs = sample_for_training(
        docs.select("doc_id", "text"), "doc_id", max_documents
    )
    words = sampled_docs.select(
        F.regexp_extract_all(text_or_empty(), F.lit(PLAIN_WORD), 0).alias("words")
    )
    starts = F.sequence(F.lit(1), F.size("words"), F.lit(3))
    trigrams = F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, 3), " ")
    )
    phrases = words.filter(F.size("words") > 0).select(
        F.explode(trigrams).alias("phrase")
    )
    phrase = F.col("phrase")
    sample_pair = F.array(
        F.struct(
            _synthetic_identifier(phrase).alias("value"),
            F.lit(False).alias("is_random"),
        ),
        F.struct(_synthetic_key(phrase).alias("value"), F.lit(True).alias("is_random")),
    )
    shuffled = phrases.distinct().orderBy(F.hash(phrase), phrase)
    return shuffled.limit(max_per_label).select(F.inline(sample_pair))


def _synthetic_identifier(phrase: Column) -> Column:
    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    numbered = F.concat_ws(" ", phrase, F.crc32(phrase) % 3000)
    return _choose_by_hash(
        phrase,
        join_words(phrase, ""),
        join_words(F.upper(phrase), ""),
        join_words(F.initcap(phrase), ""),
        join_words(F.initcap(numbered), ""),
        join_words(F.upper(phrase), "_"),
        join_words(phrase, "_"),
        join_words(numbered, "-"),
        join_words(phrase, "/"),
        _choose_by_hash(numbered, *[F.lit(filler * 8) for filler in FILLERS]),
    )


def _synthetic_key(phrase: Column) -> Column:
    hex_digest = F.sha2(phrase, 256)
    base64 = F.base64(F.unhex(hex_digest))
    base62 = F.translate(base64, "+/", "")
    return _choose_by_hash(
        phrase,
        F.left(hex_digest, F.lit(32)),
        F.upper(F.left(hex_digest, F.lit(32))),
        base64,
        F.translate(base64, "+/", "-_"),
        base62,
        F.upper(base62),
        F.lower(base62),
    )


def _choose_by_hash(seed: Column, *choices: Column) -> Column:
    return F.array(*choices)[F.pmod(F.xxhash64(seed), F.lit(len(choices)))]


def _transition_indices(value: Column) -> Column:
    """Return the index of each character bigram in the flattened ``ALPHABET`` transition matrix."""
    char_indices = F.transform(
        F.regexp_extract_all(value, F.lit(CHARACTER), 0),
        lambda char: F.position(char, F.lit(ALPHABET)) - 1,
    )
    return let(
        char_indices,
        lambda indices: map_adjacent_pairs(indices, lambda i, j: i * len(ALPHABET) + j),
    )


def _transition_probabilities(counts: Mapping[tuple[str, str], int]) -> list[float]:
    """Return smoothed character transition probabilities, interpolated with class-level ones."""
    char_to_class = {
        char: char_class for char_class in CHARACTER_CLASSES for char in char_class
    }
    char_totals = Counter()
    class_totals = Counter()
    class_transitions = Counter()
    for (prev_char, next_char), count in counts.items():
        char_totals[prev_char] += count
        class_totals[char_to_class[prev_char]] += count
        class_transitions[char_to_class[prev_char], char_to_class[next_char]] += count

    def estimate_probability(prev_char: str, next_char: str) -> float:
        source = char_to_class[prev_char]
        target = char_to_class[next_char]
        class_prob = (class_transitions[source, target] + 1) / (
            class_totals[source] + len(CHARACTER_CLASSES)
        )
        prior = class_prob / len(target)
        smoothed_count = counts[prev_char, next_char] + len(ALPHABET) * prior
        char_prob = smoothed_count / (char_totals[prev_char] + len(ALPHABET))
        return CLASS_WEIGHT * prior + (1 - CLASS_WEIGHT) * char_prob

    return [
        estimate_probability(prev_char, next_char)
        for prev_char in ALPHABET
        for next_char in ALPHABET
    ]
