import pytest
import tokenizers

from foregauge.llm.corpus import read_corpus_table
from foregauge.llm.queries import WORD_VOCABULARY
from foregauge.llm.tokenizing import Tokenizer, vocabulary_path


@pytest.fixture(scope="session")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer(spark, vocabulary_path(WORD_VOCABULARY))


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that tokenizes a whole text directly with ``tokenizers``."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        vocabulary_path(WORD_VOCABULARY)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir) -> dict[int, str]:
    return dict(read_corpus_table(spark, sample_dir).select("doc_id", "text").collect())


@pytest.fixture(scope="session")
def sample_labels(spark, sample_dir) -> dict[int, int]:
    return dict(
        read_corpus_table(spark, sample_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
