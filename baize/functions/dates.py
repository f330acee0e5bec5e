"""Strict parsing of extract times and calendar keys.

The extract carries times as text.  A time is accepted only in the form
``yyyy-MM-dd`` + space or ``T`` + ``HH:mm:ss`` + optional fraction, and only when it names a real
calendar time (no 30 February, no hour 24).  A payment date may also be the date alone, read as
midnight.  Empty text and any other form do not parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text forms: a date-time with a space or T and an optional fraction, or a bare date.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str) -> Column:
    """Text → ``timestamp_ntz``; null when the text is not a valid date-time of the accepted form.

    The shape is checked by pattern; ``try_cast`` then rejects impossible calendar values.
    """
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def parse_date_or_time(c: Column | str) -> Column:
    """Like :func:`parse_time`, but a bare ``yyyy-MM-dd`` is also accepted (as midnight)."""
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN) | c.rlike(DATE_PATTERN), c.try_cast("timestamp_ntz"))


def date_key(c: Column | str) -> Column:
    """``yyyymmdd`` integer key of a date or timestamp column; null stays null."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_parts(c: Column | str) -> list[Column]:
    """Year, month (1-12) and day of month of a date column, as ``int`` columns."""
    d = _col(c)
    return [
        F.year(d).cast("int").alias("cal_year"),
        F.month(d).cast("int").alias("cal_month"),
        F.dayofmonth(d).cast("int").alias("cal_day"),
    ]
