"""Synthetic edge-case documents: nulls, empty and very long texts, ties and duplicate rows."""

import random
import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_WORDS = "the a river stone Runs under old bridge, and light. falls on water naïve 42".split()
LONG_TEXT = " ".join(random.Random(1).choices(_WORDS, k=60_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "Two Words",
    "the river runs under the old bridge",
    "THE  river\truns\nunder the old bridge ",
    "Ünïcode ÉTÉ 日本語のテキスト 😀 no break\x00nul ▁mark",
    "123 456 !!!",
    "it's <s> and  <|endoftext|> here",
    "x" * 20_000,
    LONG_TEXT,
]
EDGE_CASE_DOCUMENTS = [
    *[
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ],
    (5, EDGE_CASE_TEXTS[5], "en", "web", len(EDGE_CASE_TEXTS[5])),
    (5, "another text under a repeated id", "en", "web", 32),
    (-7, "word", None, None, None),
    (None, "a text without an id", "en", None, 20),
    (None, "Two Words", None, "web", 9),
    (None, None, None, None, None),
]

# Output and intermediate column names used by the operators.
_CONFLICTING_COLUMNS = (
    "score ids decoded language threshold flagged row identity fingerprint content digest salt"
    " members winner place payload label rank word count start length document least sums a.b"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"own {name}") for name in _CONFLICTING_COLUMNS})


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds
