"""Time helpers.

All of them work on epoch microseconds, so hour and day keys are UTC whatever
the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T' or one space, time, optional 1-6 digit fraction.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_HOUR = 3_600 * _MICROS_PER_SECOND
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: str | Column) -> Column:
    """Strict parse of an event time read as UTC; anything else becomes NULL.

    The text must match ``EVENT_TIME_PATTERN`` and name a real calendar date and
    time (``2025-02-30`` or hour 25 give NULL). Parsing never raises.
    """
    t = col(text)
    as_utc = F.concat(F.regexp_replace(t, " ", "T"), F.lit("Z")).try_cast("timestamp")
    return F.when(t.rlike(EVENT_TIME_PATTERN), as_utc)


def parse_time(text: str | Column) -> Column:
    """Lenient parse of a timestamp text (any form Spark casts); bad text is NULL."""
    return col(text).try_cast("timestamp")


def epoch_seconds(ts: str | Column) -> Column:
    """Whole epoch seconds, floored, as a long."""
    return F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER_SECOND))


def utc_hour(ts: str | Column) -> Column:
    """Truncate a timestamp to its UTC hour (the ``time`` key of the model)."""
    micros = F.unix_micros(col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def hours_between(start: str | Column, end: str | Column) -> Column:
    """Difference of whole epoch seconds, in hours."""
    return (epoch_seconds(end) - epoch_seconds(start)) / F.lit(3600.0)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Exact difference in seconds (double), microseconds kept."""
    return (F.unix_micros(col(end)) - F.unix_micros(col(start))) / F.lit(float(_MICROS_PER_SECOND))
