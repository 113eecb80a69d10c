"""Date helpers that never shift a value through a time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_day(value: Column | str, fmt: str | None = None) -> Column:
    """Wall-clock calendar date of a time value.

    Timestamps are read as zone-less (``timestamp_ntz``), so
    ``2022-05-09T23:30:00-05:00`` stays on May 9 whatever the session zone.
    With ``fmt`` the text is parsed with that pattern first.
    """
    c = _as_col(value)
    if fmt is not None:
        return F.to_timestamp_ntz(c, F.lit(fmt)).cast("date")
    return c.cast("timestamp_ntz").cast("date")


def leading_date(text: Column | str) -> Column:
    """Calendar date in the first ten characters (YYYY-MM-DD) of a text.

    Any time or zone part after them is ignored. Unreadable text is an error
    whatever the session's ANSI setting; null stays null.
    """
    c = _as_col(text)
    head = F.substring(c, 1, 10)
    parsed = F.to_date(head, "yyyy-MM-dd")
    return F.when(c.isNull(), F.lit(None).cast("date")).when(
        parsed.isNull(), F.raise_error(F.concat(F.lit("unreadable date: "), c))
    ).otherwise(parsed)


def soft_leading_date(text: Column | str) -> Column:
    """Like :func:`leading_date` but an unreadable date gives null."""
    c = _as_col(text)
    return F.substring(c, 1, 10).try_cast("date")


def day_number(day: Column | str) -> Column:
    """Days since 1970-01-01, for calendar range frames and offsets."""
    return F.unix_date(_as_col(day))
