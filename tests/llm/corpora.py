"""Builders for small test corpora. All texts, including the malformed ones, are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# The operators' output and intermediate column names, plus one that looks like a struct field and one with a backtick.
CLASHING_NAMES = (
    "row size kept Score label rate target copies draw weight salt key_hash n_salts text_sha256 fingerprint identity "
    "n_words n_tokens token_ids decoded variant start shard lang_pred col pos c0 segment messages row.text "
    "odd`name node digest words runs"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_random_text(
    seed: object, n_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate random words so that texts with different seeds share no passage."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame with three partitions from ``(doc_id, text[, lang, source, n_chars])`` tuples."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES})


EDGE_CASE_ROWS = [
    (1, make_random_text(1, 120), "xx", "web", 1),
    (1, make_random_text(1, 120), "xx", "web", 1),
    (1, make_random_text("same id, other text", 70), "xx", "web", None),
    (2, make_random_text(1, 120).replace(" ", " \t\r\n"), None, "books", -5),
    (3, None, "xx", None, None),
    (4, "", "yy", "blank", 0),
    (5, " \n\x0b\x0c ", None, "blank", 5),
    (6, "one", "yy", "web", 3),
    (7, "Two WORDS", "yy", "Ünicode", 9),
    (8, "12 345 !?", "xx", "books", 9),
    (
        9,
        "no\xa0break em\x1cfile\x00nul \U0001f600 é ΟΔΟΣ İ " + make_random_text(9, 30),
        "xx",
        "web",
        7,
    ),
    (10, make_random_text("very long", 30_000), "xx", "books", 2**40),
    (11, "x" * 100_000, "yy", "web", 100_000),
    (12, "la " * 5_000, "yy", None, 15_000),
    (None, make_random_text(1, 120), "xx", "web", 1),
    (None, make_random_text("no id", 60), None, None, None),
    (None, None, None, None, None),
    (-(2**63), make_random_text("lowest", 55), "xx", "books", 1),
    (
        2**63 - 1,
        make_random_text("highest", 10) + "\n" + make_random_text("lowest", 55),
        "xx",
        "books",
        1,
    ),
]
