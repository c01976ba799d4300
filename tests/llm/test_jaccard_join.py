import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foregauge.llm import queries, queries_sql
from foregauge.llm.batches import lengths_to_offsets
from foregauge.llm.divide_skip import InvertedIndex, merge_skip
from foregauge.llm.jaccard_join import JaccardJoin, remove_near_duplicates
from foregauge.llm.shingles import Similarity
from tests.comparing import assert_same_table, run_duckdb_sql
from tests.llm.corpora import (
    LOWER,
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    create_edge_case_documents,
    generate_text,
    split_words,
)

SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 40), min_size=1), min_size=1, max_size=60
)


def build_shingle_set(text: str | None, size: int) -> set[tuple]:
    words = split_words((text or "").translate(LOWER))
    return {
        tuple(words[i : i + size])
        for i in range(max(1, len(words) - size + 1))
        if words
    }


def brute_force_similar_pairs(
    texts: list, similarity: Similarity
) -> dict[tuple[int, int], float]:
    shingle_sets = [build_shingle_set(text, similarity.words) for text in texts]
    return {
        (left_id, right_id): len(left & right) / len(left | right)
        for (left_id, left), (right_id, right) in itertools.combinations(
            enumerate(shingle_sets), 2
        )
        if left and 100 * len(left & right) >= similarity.percent * len(left | right)
    }


def generate_overlapping_texts(seed: int) -> list:
    """Generate a near-duplicate cluster, an edit chain, excerpts, templated texts and short texts.

    Many pairs fall close to any given similarity threshold.
    """
    rng = random.Random(seed)

    def apply_random_edits(words: list[str], num_edits: int) -> list[str]:
        words = list(words)
        for _ in range(num_edits):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 1)] = rng.choices(
                ["x", "y", str(rng.random())], k=rng.randint(0, 1)
            )
        return words

    cluster_base, chain_base, excerpt_base, template = (
        split_words(generate_text(10 * seed + i, 100)) for i in range(4)
    )
    word_lists = [
        apply_random_edits(cluster_base, rng.randint(0, 5)) for _ in range(150)
    ]
    word_lists += itertools.accumulate([2] * 60, apply_random_edits, initial=chain_base)
    word_lists += [
        excerpt_base[rng.randint(0, 40) : rng.randint(60, 100)] for _ in range(50)
    ]
    word_lists += [
        template + split_words(generate_text(1000 + i, rng.randint(5, 25)))
        for i in range(60)
    ]
    word_lists += [rng.choices("ab", k=rng.randint(0, 9)) for _ in range(60)]
    texts = [" ".join(words) for words in word_lists] + [
        None,
        "\n".join(cluster_base).upper(),
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return texts


@settings(max_examples=200)
@given(
    st.lists(st.sets(st.integers(0, 300), min_size=1), max_size=12), st.integers(1, 4)
)
def test_merge_skip_matches_brute_force_counts(sets, threshold):
    merged = merge_skip([np.array(sorted(values)) for values in sets], threshold)
    counts = sorted(Counter(itertools.chain(*sets)).items())
    assert [pair for batch in merged for pair in zip(*batch)] == [
        pair for pair in counts if pair[1] >= threshold
    ]


@settings(max_examples=200)
@given(SETS_STRATEGY, st.sets(st.integers(-2, 45), min_size=1), st.integers(1, 6))
def test_index_search_matches_set_intersection(sets, query, min_overlap):
    index = InvertedIndex(
        np.array(list(itertools.chain(*sets))), lengths_to_offsets(list(map(len, sets)))
    )
    required_overlaps = min_overlap + np.arange(len(sets)) % 2
    is_candidate = np.arange(len(sets)) % 7 != 3
    actual = [
        pair
        for batch in index.search(
            np.array(list(query)), required_overlaps, is_candidate
        )
        for pair in zip(*batch)
    ]
    overlaps = enumerate(len(query & values) for values in sets)
    assert actual == [
        (set_id, overlap)
        for set_id, overlap in overlaps
        if is_candidate[set_id] and overlap >= required_overlaps[set_id]
    ]


@pytest.mark.parametrize(
    "similarity, block",
    [(Similarity(4, 85), 1500), (Similarity(5, 80), 10**6), (Similarity(2, 50), 4000)],
)
def test_pairs_and_groups_match_brute_force(spark, similarity, block):
    texts = generate_overlapping_texts(similarity.words)
    similar_pairs = brute_force_similar_pairs(texts, similarity)
    roots = list(range(len(texts)))
    for left_id, right_id in similar_pairs:
        min_root, max_root = sorted([roots[left_id], roots[right_id]])
        roots = [min_root if root == max_root else root for root in roots]

    join = JaccardJoin(documents(spark, texts), similarity, block)
    shingle_counts = [len(build_shingle_set(text, similarity.words)) for text in texts]
    assert sorted(join.groups().collect()) == list(
        zip(itertools.count(), shingle_counts, roots)
    )
    first_occurrence_ids = {texts.index(text) for text in texts}
    assert sorted(join.pairs().collect()) == [
        (*pair, jaccard)
        for pair, jaccard in similar_pairs.items()
        if first_occurrence_ids.issuperset(pair)
    ]


def test_cluster_with_lower_id_excerpt_avoids_all_pairs_search(spark, monkeypatch):
    words = split_words(generate_text(1, 120))
    near_duplicates = [
        [*words[: i % 120], f"own{i}", *words[i % 120 :]] for i in range(300)
    ]
    texts = [" ".join(doc_words) for doc_words in [words[:90], *near_duplicates]]
    original_visits = JaccardJoin._visits
    recorded_visits = []

    def record_visits(join, clusters):
        recorded_visits.append(original_visits(join, clusters))
        return recorded_visits[-1]

    monkeypatch.setattr(JaccardJoin, "_visits", record_visits)
    groups = JaccardJoin(documents(spark, texts), Similarity(4, 85), 1500).groups()
    assert Counter(row.component_id for row in groups.collect()) == {0: 1, 1: 300}
    assert recorded_visits[0].count() < 50


def test_similarity_threshold_is_inclusive(spark):
    def build_text(prefix: str, num_shingles: int) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 3))

    texts = [
        build_text("a", 20),
        build_text("a", 17),
        build_text("b", 100),
        build_text("b", 84),
    ]
    groups = JaccardJoin(documents(spark, texts), Similarity(4, 85)).groups()
    assert sorted(groups.collect()) == [(0, 20, 0), (1, 17, 0), (2, 100, 2), (3, 84, 3)]


def test_deduplicates_edge_case_rows(spark):
    docs = create_edge_case_documents(spark)
    deduplicated = remove_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    expected = {doc_id: text for doc_id, text in EDGE_CASE_TEXTS.items() if doc_id != 7}
    assert {
        doc_id: row.text for doc_id, row in index_by_id(deduplicated).items()
    } == expected


def test_handles_empty_input(spark):
    assert remove_near_duplicates(documents(spark, [])).isEmpty()


def test_groups_match_reference_sql(spark, sample_dir):
    expected = run_duckdb_sql(sample_dir, queries_sql.NEAR_COPY_GROUPS)
    assert_same_table(queries.near_copy_groups(spark, sample_dir), expected)
