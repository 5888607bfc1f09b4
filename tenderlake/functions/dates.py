"""Date helpers for publication timestamps, which are stored as local-time strings.

Only the date prefix is parsed, since applying the UTC offset could shift the date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, substring, when

from tenderlake.functions.text import is_full_match


def date_prefix(text: Column | str) -> Column:
    """Return the first ten characters without parsing them."""
    return substring(text, 1, 10)


def parse_date(text: Column | str) -> Column:
    """Parse the date prefix, returning null if it is not a valid ``YYYY-MM-DD`` date."""
    prefix = date_prefix(text)
    return when(
        is_full_match(prefix, r"(?!0000)\d{4}-\d{2}-\d{2}"), prefix.try_cast("date")
    )


def format_month(date_col: Column | str) -> Column:
    """Format a date as ``YYYY-MM``."""
    date_col = col(date_col) if isinstance(date_col, str) else date_col
    return substring(date_col.cast("string"), 1, 7)


def to_iso_date(date_str: str) -> str:
    """Convert ``YYYYMMDD`` to ``YYYY-MM-DD``. Raises ValueError if it is not a valid date."""
    if len(date_str) != 8 or not (date_str.isascii() and date_str.isdigit()):
        raise ValueError(f"expected a date as YYYYMMDD, got {date_str!r}")
    return date(int(date_str[:4]), int(date_str[4:6]), int(date_str[6:])).isoformat()


def date_prefix_between(text: Column, start_date: str, end_date: str) -> Column:
    """Check whether the date prefix is in an inclusive range, using string comparison.

    Compares the column itself rather than its prefix, so that predicate pushdown can skip Parquet
    row groups.
    """
    exclusive_end = end_date[:-1] + chr(ord(end_date[-1]) + 1)
    return (text >= start_date) & (text < exclusive_end)


def ntz_to_micros(column: str) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` to epoch microseconds, independent of the session time zone."""
    return expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', {column})")
