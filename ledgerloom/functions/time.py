"""Time helpers that give the same answer whatever the session time zone is.

Exports carry wall-clock text in UTC unless a value names its own offset, and
the reports bucket by UTC calendar days and months.  These expressions work on
epoch microseconds so that a session configured for another zone cannot shift
a value across a day boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# A time of day followed by a zone designator: 'Z', 'UTC' or a numeric offset.
_ZONED_RE = r"(?i)[T ]\d{1,2}:\d{2}(:\d{2}(\.\d*)?)?\s*(Z|UTC|[+-]\d{1,2}(:?\d{2})?)$"


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(ts)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def utc_midnight(d: Column) -> Column:
    """The instant at which a date starts in UTC."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * F.lit(_MICROS_PER_DAY))


def utc_timestamp_literal(value: str) -> Column:
    """A timestamp literal read as UTC wall-clock time, e.g. ``'2026-07-01 00:00:00'``."""
    return parse_timestamp(F.lit(value))


def parse_timestamp(text: Column) -> Column:
    """Parse ISO date or date-time text to a timestamp; NULL when it does not parse.

    Text without an offset is UTC wall-clock time and a bare date is midnight
    UTC; text with an offset is converted to UTC.  Spaces around the value are
    ignored.
    """
    s = F.trim(text)
    zoned = s.try_cast("timestamp")
    wall = s.try_cast("timestamp_ntz")
    as_utc = F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), wall))
    return F.when(s.rlike(_ZONED_RE), zoned).otherwise(as_utc)


def plus_days(ts: Column, days: int) -> Column:
    """``ts`` moved by a whole number of 24-hour days, whatever the session zone's clock changes."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(days * _MICROS_PER_DAY))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int")
