"""Weekday arithmetic and time parsing.

A trading day is Monday to Friday; holidays are not known. Weekday counts use
a closed form instead of exploding calendars: with ``n`` the days since
1900-01-01 (a Monday), ``B(d) = 5 * (n div 7) + least(n mod 7 + 1, 5)`` counts the
weekdays in ``[1900-01-01, d]``, so the weekdays in ``[a, b]`` are ``B(b) - B(a - 1)``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from equisieve.functions.text import strip

_EPOCH_MONDAY = "1900-01-01"

# ISO date or date-time, optional fraction, optional zone (Z or +hh:mm).
ISO_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_HAS_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)$"
_TIME_PART = r"^\d{4}-\d{2}-\d{2}[T ]"


def weekday_ordinal(day: Column) -> Column:
    """B(d): number of weekdays from 1900-01-01 up to and including ``day``."""
    n = F.datediff(day, F.lit(_EPOCH_MONDAY).cast("date"))
    weeks = F.floor(n / 7)
    rest = n - weeks * 7
    return (weeks * 5 + F.least(rest + 1, F.lit(5))).cast("long")


def weekdays_between(start: Column, end: Column) -> Column:
    """Weekdays in the inclusive range ``[start, end]``; 0 when ``start > end``."""
    count = weekday_ordinal(end) - weekday_ordinal(F.date_sub(start, 1))
    return F.greatest(count, F.lit(0)).cast("long")


def is_weekday(day: Column) -> Column:
    return F.weekday(day) < 5


def parse_iso_utc(text: Column) -> Column:
    """Parse an ISO date or date-time; no zone means UTC. Anything else is null.

    The session zone must be UTC (see ``session.ensure_utc``).
    """
    s = strip(text)
    return F.when(s.rlike(ISO_TIME_PATTERN), s.try_cast("timestamp"))


def parse_exchange_time(text: Column, exchange_offset: str = "+08:00") -> Column:
    """Parse a snapshot time: a zone-less ``YYYY-MM-DD HH:MM:SS`` is exchange time.

    A value with an explicit zone keeps it; a zone-less value with a ``T``
    separator is UTC.
    """
    s = strip(text)
    local = s.rlike(r"^\d{4}-\d{2}-\d{2} ") & ~s.rlike(_HAS_ZONE)
    with_zone = F.when(local, F.concat(s, F.lit(exchange_offset))).otherwise(s)
    return F.when(s.rlike(ISO_TIME_PATTERN), with_zone.try_cast("timestamp"))
