"""Event-time expressions.

Epoch values are UTC. Business days are calendar days in a fixed offset from UTC (UTC+8 by
default). Everything is integer arithmetic on epoch milliseconds, so results do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60 * MS_PER_SECOND
MS_PER_HOUR = 60 * MS_PER_MINUTE
MS_PER_DAY = 24 * MS_PER_HOUR

# The business time zone of the chat and click data: UTC+8, no daylight saving.
BUSINESS_OFFSET_MS = 8 * MS_PER_HOUR
BUSINESS_OFFSET_TEXT = "+08:00"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_day_index(ms, offset_ms: int = BUSINESS_OFFSET_MS) -> Column:
    """Days since 1970-01-01 of the local calendar date of an epoch-ms value; null beyond the calendar."""
    return F.floor(F.try_add(_col(ms), F.lit(offset_ms)) / F.lit(MS_PER_DAY)).try_cast("int")


def local_date(ms, offset_ms: int = BUSINESS_OFFSET_MS) -> Column:
    """Local calendar date (DateType) of an epoch-ms value."""
    return F.date_from_unix_date(local_day_index(ms, offset_ms))


def local_day_start_ms(ms, offset_ms: int = BUSINESS_OFFSET_MS) -> Column:
    """Epoch ms of local midnight starting the day that holds ``ms``."""
    return local_day_index(ms, offset_ms).cast("long") * F.lit(MS_PER_DAY) - F.lit(offset_ms)


def date_start_ms(date_col, offset_ms: int = BUSINESS_OFFSET_MS) -> Column:
    """Epoch ms of local midnight of a DateType value."""
    return F.unix_date(_col(date_col)).cast("long") * F.lit(MS_PER_DAY) - F.lit(offset_ms)


def floor_to(ms, step_ms: int) -> Column:
    """Largest multiple of ``step_ms`` not above ``ms`` (epoch-aligned slot start)."""
    return F.floor(_col(ms) / F.lit(step_ms)).cast("long") * F.lit(step_ms)


def millis_ts(ms) -> Column:
    """TimestampType from epoch milliseconds."""
    return F.timestamp_millis(_col(ms))


def seconds_ts(s) -> Column:
    """TimestampType from epoch seconds."""
    return F.timestamp_seconds(_col(s))


def ts_millis(ts) -> Column:
    """Epoch milliseconds of a TimestampType value."""
    return F.unix_millis(_col(ts))


_LOCAL_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def parse_local_time(text, offset_text: str = BUSINESS_OFFSET_TEXT) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text written in a fixed UTC offset; null unless it is a real time.

    The offset is appended to the text, so the parsed instant does not depend on the session zone.
    Impossible fields (hour 25, second 60) and any other shape give null.
    """
    t = _col(text)
    parsed = F.try_to_timestamp(F.concat(t, F.lit(" " + offset_text)), F.lit("yyyy-MM-dd HH:mm:ss XXX"))
    return F.when(t.rlike(_LOCAL_TIME_SHAPE), parsed)


def integer_text(text) -> Column:
    """Long value of text that is an optionally signed decimal integer, else null."""
    t = _col(text)
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("long"))


# Epoch milliseconds from the year 1653 to 5138: further ones are no times of events, and the furthest have no date.
_EVENT_MILLIS = r"^(\+?0*\d{1,14}|-0*\d{1,13})$"


def event_millis(text) -> Column:
    """Epoch milliseconds of text that is an integer and a possible time of an event, else null."""
    t = _col(text)
    return F.when(t.rlike(_EVENT_MILLIS), t.try_cast("long"))
