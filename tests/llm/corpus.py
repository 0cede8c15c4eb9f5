"""Helpers for building small test corpora with edge-case rows. All text is synthetic."""

import re
import string
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "id row key digest content size block place length lot fold score a.b".split()
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\v\f"),
    (9004, "Alone"),
    (9005, "ÉTÉ été no\u00a0break 漢字 🙂 nul\0byte"),
    (9006, "the very same row twice over again"),
    (9006, "the very same row twice over again"),
    (None, "a row that has lost its id"),
    (9007, "x" * 70 + " " + "x" * 69 + "y " + "x" * 64 + " " + "x" * 9),
]

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER_ASCII)


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def prose(rng: Random, num_words: int, vocab_size: int = 2000) -> str:
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", rows).coalesce(partitions)
    )
