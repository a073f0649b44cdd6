"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only ASCII whitespace separates words, matching ``bytes.split``.
WORD_REGEX = r"[^\x20\x09-\x0D]+"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return F.col(f"`{name.replace('`', '``')}`")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def decodable_text() -> Column:
    """Return :func:`text_or_empty` with invalid UTF-8 replaced by U+FFFD.

    Spark tolerates invalid UTF-8, but Python fails to decode it.
    """
    return F.make_valid_utf8(text_or_empty())


def split_words(text: Column) -> Column:
    """Split text into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD_REGEX), 0)


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with one space. The regex skips single spaces, which are the common case."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    The optimizer may otherwise inline a projected column into a lambda, where it is recomputed for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def lowest_id_first(*tie_breakers: Column | str) -> Column:
    """Build a sort key that orders by ``doc_id`` ascending with nulls last, then by ``tie_breakers``."""
    return F.struct(F.isnull("doc_id"), "doc_id", *tie_breakers)


def row_key() -> Column:
    """Build a non-null join key from ``doc_id`` and a text hash, to distinguish rows with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def content_hash(row: Column) -> Column:
    """Hash all fields of a struct, regardless of their types.

    The JSON form distinguishes nulls from strings, and the string cast preserves microsecond precision.
    """
    return F.xxhash64(F.to_json(row), row.cast("string"))


def assign_fold(n_folds: int) -> Column:
    """Assign a holdout fold: the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``. Null ids get a null fold."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
