"""Small synthetic corpora for the tests."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CLASHING_NAMES = """count row order salt document lines dropped position key spans score label words
    statistics kept size shingles block group ids length piece sign revision high""".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pronounceable words, in lines of about a dozen words."""
    rng = random.Random(seed)
    syllables = [
        consonant + suffix
        for consonant in "bcdfghlmnprstvw"
        for suffix in ("a", "e", "i", "o", "er", "an")
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(word + rng.choice([" "] * 11 + [".\n"]) for word in words).strip()


def documents(spark: SparkSession, texts) -> DataFrame:
    """Create a DataFrame from a list of texts, an id-to-text mapping, or a list of (id, text)."""
    rows = list(texts.items()) if isinstance(texts, dict) else list(texts)
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    ids = [row[0] for row in rows]
    contents = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(contents, pa.string())}
    )
    return (
        spark.createDataFrame(table)
        .coalesce(3)
        .withColumns(
            {
                "lang": F.when(F.col("doc_id") % 2 == 0, "en"),
                "source": F.when(F.col("doc_id") % 3 != 0, "web"),
                "n_chars": F.length("text").cast("long"),
            }
        )
    )


EDGE_CASE_TEXTS = {
    -(2**62): "A negative id.",
    1: None,
    2: "",
    3: " \t\r\n\x0b\x0c\n",
    4: "one",
    5: "İSTANBUL Straße ΟΔΟΣ e\u0301 J\u030c 😀😀 漢字\u00a0x\u2028y\x1cz\x00 <|endoftext|> it's 1234",
    6: "The same text twice.\nWith a second line.",
    7: "The same text twice.\nWith a second line.",
    8: generate_text(8, 30_000),
    9: "z" * 40_000,
    10: "Of two rows with one id, the greater text stands.",
    2**62: "A huge id.\n",
}
# EDGE_CASE_TEXTS plus a duplicate row, a duplicate id whose text sorts lower, and a null id.
EDGE_CASE_ROWS = [
    *EDGE_CASE_TEXTS.items(),
    (4, "one"),
    (10, "A lesser text."),
    (None, "No id at all here."),
]


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    clashing_columns = {name: F.lit("mine") for name in CLASHING_NAMES}
    unorderable_column = F.create_map(F.lit("a"), F.lit(1))
    return documents(spark, EDGE_CASE_ROWS).withColumns(
        {**clashing_columns, "tags": unorderable_column}
    )


def index_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows), "an id has several rows"
    return rows_by_id
