from collections import Counter

import pyarrow as pa

from foregauge.llm.shingles import Similarity, signatures
from tests.llm.corpora import generate_text


def count_doc_signatures_per_batch(*batches: dict[int, str]) -> list[Counter]:
    record_batches = (
        pa.record_batch({"doc_id": list(texts), "text": list(texts.values())})
        for texts in batches
    )
    return [
        Counter(batch["doc_id"].to_pylist())
        for batch in signatures(Similarity(), record_batches)
    ]


def test_shingles_shared_within_a_batch_are_emitted_once_per_task():
    shared_text = generate_text(0, 104)
    assert count_doc_signatures_per_batch(
        {1: shared_text, 2: shared_text, 3: generate_text(3, 104)},
        {4: shared_text, 5: generate_text(5, 104)},
        {6: shared_text, 7: shared_text},
    ) == [{None: 25, 3: 25}, {5: 25}, {}]


def test_shingles_shared_only_across_batches_are_emitted_per_document():
    text = generate_text(0, 104)
    assert count_doc_signatures_per_batch({1: text}, {2: text}, {3: ""}) == [
        {1: 25},
        {2: 25},
        {},
    ]
