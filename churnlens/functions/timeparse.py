"""Parsing of the exported event-time text.

A valid time is exactly ``YYYY-MM-DD HH:MM:SS``, optionally followed by
`` UTC``, and must name a real calendar instant. The text is read as UTC
whatever the session time zone is, by parsing it with an explicit offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout of event_time: date, space, time, optional " UTC" suffix.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}( UTC)?\z"

MICROS_PER_DAY = 86_400_000_000.0
MICROS_PER_MINUTE = 60_000_000.0
SECONDS_PER_DAY = 86_400


def read_valid_time(text: Column) -> Column:
    """UTC instant named by ``text``, whose layout is known to be valid."""
    # A cast reads this layout faster than a date pattern does.
    return F.concat(F.substring(text, 1, 19), F.lit("Z")).try_cast("timestamp")


def parse_event_time(text: Column) -> Column:
    """UTC instant named by ``text``; NULL unless the text is a valid time."""
    return F.when(text.rlike(EVENT_TIME_PATTERN), read_valid_time(text))


def bad_time_reason(text: Column) -> Column:
    """'null_time', 'bad_time' or NULL for a valid time."""
    return (
        F.when(text.isNull(), F.lit("null_time"))
        .when(parse_event_time(text).isNull(), F.lit("bad_time"))
    )


def days_between(later: Column, earlier: Column) -> Column:
    """Fractional days of 86,400 seconds from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_DAY)


def minutes_between(later: Column, earlier: Column) -> Column:
    """Fractional minutes from ``earlier`` to ``later``."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_MINUTE)


def utc_day(ts: Column) -> Column:
    """UTC calendar day of an instant as an integer day number (time-zone free)."""
    return F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY))
