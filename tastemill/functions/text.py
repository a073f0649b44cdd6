"""Strict parsing of text fields. Malformed fields become null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field formats. Characters U+0000 through U+0020 are trimmed; non-breaking spaces are not.
TRIM_CHARS = "".join(map(chr, range(0x21)))
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?[0-9]++(?:[.][0-9]++)?"
EPOCH_SECONDS_PATTERN = r"[0-9]{1,10}"
# A CSV field is either fully quoted, with inner quotes doubled, or contains no quotes. The
# quantifiers are possessive so that fields of any length match without backtracking.
CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def _extract_or_null(field: Column, pattern: str) -> Column:
    extracted = F.regexp_extract(
        field, rf"\A[\x00-\x20]*+({pattern})[\x00-\x20]*+\z", 1
    )
    return F.nullif(extracted, F.lit(""))


def as_id(field: Column) -> Column:
    """Parse a 64-bit integer id."""
    return _extract_or_null(field, INTEGER_PATTERN).try_cast("long")


def as_decimal(field: Column) -> Column:
    """Parse a double in plain decimal notation, rejecting exponents, NaN and infinity."""
    return _extract_or_null(field, DECIMAL_PATTERN).try_cast("double")


def as_epoch_time(field: Column) -> Column:
    """Parse Unix epoch seconds as a timestamp."""
    return F.timestamp_seconds(
        _extract_or_null(field, EPOCH_SECONDS_PATTERN).try_cast("long")
    )


def trim_field(field: Column) -> Column:
    """Strip leading and trailing ``TRIM_CHARS``."""
    return F.btrim(field, F.lit(TRIM_CHARS))


class RegexSeparator(str):
    r"""A separator interpreted as a regular expression, such as ``RegexSeparator(r"\s+")``."""


def split_fields(line: Column, separator: str | Column, n_fields: int) -> Column:
    """Split a line into its first ``n_fields`` fields, with any remainder as one extra element.

    The separator is literal unless it is a :class:`RegexSeparator`. An empty literal leaves the line unsplit.
    """
    if isinstance(separator, RegexSeparator):
        return F.split(line, str(separator), n_fields + 1)
    separator = F.lit(separator)
    escaped = F.regexp_replace(separator, r"[\\.\[\]{}()*+?^$|]", r"\\$0")
    return F.when(separator == "", F.array(line)).otherwise(
        F.split(line, escaped, n_fields + 1)
    )


def is_csv_record(line: Column) -> Column:
    """Check whether the line has valid CSV quoting."""
    return line.rlike(rf"\A{CSV_FIELD_PATTERN}(?:,{CSV_FIELD_PATTERN})*+\z")


def csv_field(line: Column, index: int) -> Column:
    """Extract and unquote the field at zero-based ``index`` of a well-formed CSV record. Empty if missing."""
    field = F.regexp_extract(
        line, rf"\A(?:{CSV_FIELD_PATTERN},){{{index}}}({CSV_FIELD_PATTERN})", 1
    )
    return F.replace(F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"'))
