import itertools
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from foregauge.llm import queries
from foregauge.llm.packing import assemble_sequences, pack_documents
from foregauge.llm.packing_plan import best_fit_decreasing, plan_sequences
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, create_edge_case_documents

LENGTHS_STRATEGY = st.lists(st.integers(1, 30), max_size=14)


def expand_patterns(patterns) -> list[list[int]]:
    return [
        [length for length, num_pieces in pattern.runs for _ in range(num_pieces)]
        for pattern in patterns
        for _ in range(pattern.sequences)
    ]


def validate_and_count_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


def test_exact_fit_uses_fewer_sequences_than_best_fit_alone():
    counts = Counter([5, 4, 4, 3, 2, 2] * 1000)
    assert len(expand_patterns(plan_sequences(counts, 10))) == 2000
    assert len(expand_patterns(best_fit_decreasing(counts, 10))) > 2000


@settings(max_examples=300)
@given(LENGTHS_STRATEGY)
def test_plan_packs_all_pieces_and_finds_exact_fit_for_longest(lengths):
    sequences = expand_patterns(plan_sequences(Counter(lengths), 30))
    assert sorted(itertools.chain(*sequences)) == sorted(lengths)
    assert all(0 < sum(sequence) <= 30 for sequence in sequences)
    longest, *remaining = sorted(lengths, reverse=True) or [0]
    if any(
        longest + sum(subset) == 30
        for size in range(4)
        for subset in itertools.combinations(remaining, size)
    ):
        assert sequences[0][0] == longest and sum(sequences[0]) == 30


@settings(max_examples=300)
@given(LENGTHS_STRATEGY)
def test_histogram_best_fit_matches_per_piece_best_fit(lengths):
    loads = [0] * len(lengths)
    for length in sorted(lengths, reverse=True):
        loads[loads.index(max(load for load in loads if load + length <= 30))] += length
    assert sorted(
        map(sum, expand_patterns(best_fit_decreasing(Counter(lengths), 30)))
    ) == sorted(filter(None, loads))


def test_plan_for_billions_of_pieces_has_few_patterns_and_little_padding():
    counts = {length: int(1e8 * math.exp(-length / 700)) for length in range(1, 2049)}
    patterns = plan_sequences(counts, 2048)
    assert len(patterns) < 3 * 2048
    total_tokens = sum(length * count for length, count in counts.items())
    assert sum(pattern.sequences for pattern in patterns) < 1.001 * total_tokens / 2048


def test_edge_case_rows_are_recoverable_from_packed_sequences(
    spark, tokenizer, plain_ids
):
    packed = pack_documents(
        create_edge_case_documents(spark), tokenizer, end_id=0, capacity=64
    )
    rows = sorted(packed.collect())
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert validate_and_count_sequences(rows, 64) == len(sequences)
    recovered = defaultdict(list)
    for row in rows:
        assert row.start == 64 * row.piece == len(recovered[row.doc_id])
        recovered[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert recovered == {
        doc_id: plain_ids(text) + [0] for doc_id, text in EDGE_CASE_TEXTS.items()
    }


def test_handles_skewed_lengths_and_does_not_split_documents_at_capacity(
    spark, tokenizer
):
    texts = ["a " * 7, "a " * 8, *["a"] * 1999]
    rows = sorted(
        pack_documents(
            documents(spark, texts), tokenizer, end_id=0, capacity=8
        ).collect()
    )
    assert [(row.doc_id, row.length) for row in rows[:4]] == [
        (0, 8),
        (1, 8),
        (1, 1),
        (2, 2),
    ]
    assert validate_and_count_sequences(rows, 8) == 502


def test_handles_empty_input(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer, end_id=0).isEmpty()


def test_sequence_layout_is_near_optimal(spark, sample_dir, sample_texts, plain_ids):
    expected = []
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array(plain_ids(text) + [0], "<u4")
        pieces = np.split(ids, range(2048, len(ids), 2048))
        expected += [
            (doc_id, index, 2048 * index, len(piece), zlib.crc32(piece))
            for index, piece in enumerate(pieces)
        ]
    rows = sorted(queries.sequence_layout(spark, sample_dir).collect())
    assert [row[:5] for row in rows] == expected
    assert (
        validate_and_count_sequences(rows, 2048)
        <= 1.01 * sum(row.length for row in rows) / 2048
    )
