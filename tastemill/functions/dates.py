"""Date arithmetic in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    micros = f"unix_micros({timestamp_col})"
    days = f"({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY}"
    return F.expr(f"date_from_unix_date(CAST({days} AS INT))")


def is_within_days_after(end_col: str, start_col: str, days: int) -> Column:
    """Check whether timestamp ``end_col`` is at most ``days`` 24-hour periods after ``start_col``."""
    return F.expr(
        f"unix_micros({end_col}) - unix_micros({start_col}) <= {days * MICROS_PER_DAY}"
    )
