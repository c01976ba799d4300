import itertools
import random

import pyarrow as pa
import pytest
import tokenizers

from foregauge.llm.tokenizing import Tokenizer, vocabulary_path

# Synthetic fragments whose tokenization depends on case, combining marks or the previous character.
FRAGMENTS = [
    *"Word word É ß J İ Σ 's 'S 7 . , ! \u030c \u0301 <|endoftext|> <|ENDOFTEXT|>".split(),
    *" \n \u00a0 ",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_encoding(spark, name):
    rng = random.Random(0)
    random_texts = ["".join(rng.choices(FRAGMENTS, k=12)) for _ in range(3000)]
    char_texts = [f"{char} a{char}. {char}{char}b," for char in map(chr, range(0x180))]
    reference = tokenizers.Tokenizer.from_file(vocabulary_path(name))
    tokenizer = Tokenizer(spark, vocabulary_path(name))
    for texts in (random_texts, char_texts, [None, "", " "]):
        ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        ] == [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
