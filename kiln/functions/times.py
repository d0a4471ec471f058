"""Column expressions for the raw time formats of the event logs.

Everything is computed from the text with integer arithmetic, so results do not depend on the
session time zone and never raise under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"
CLOCK_PATTERN = r"\A[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_date(c) -> Column:
    """The date of a 'yyyy-MM-dd HH:mm' text, or null when the text is not exactly a real date and time."""
    s = _as_col(c)
    shaped = s.rlike(MINUTE_PATTERN)
    hour = F.substring(s, 12, 2).cast("int")
    minute = F.substring(s, 15, 2).cast("int")
    day = F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")
    ok = shaped & (hour <= 23) & (minute <= 59)
    return F.when(ok, day)


def minute_of_day(c) -> Column:
    """Minutes since midnight of a 'yyyy-MM-dd HH:mm' text (only meaningful where minute_date is not null)."""
    s = _as_col(c)
    return F.substring(s, 12, 2).cast("int") * 60 + F.substring(s, 15, 2).cast("int")


def minute_timestamp(c) -> Column:
    """Zone-less timestamp of a 'yyyy-MM-dd HH:mm' text; null when it does not parse."""
    s = _as_col(c)
    d = minute_date(s)
    return F.when(
        d.isNotNull(),
        F.make_timestamp_ntz(
            F.year(d), F.month(d), F.dayofmonth(d),
            F.substring(s, 12, 2).cast("int"), F.substring(s, 15, 2).cast("int"), F.lit(0),
        ),
    )


def minute_epoch_seconds(c) -> Column:
    """Seconds since 1970-01-01 00:00 of a 'yyyy-MM-dd HH:mm' text, read as UTC wall clock; null if invalid."""
    s = _as_col(c)
    d = minute_date(s)
    return F.when(d.isNotNull(), F.unix_date(d).cast("bigint") * 86400 + minute_of_day(s).cast("bigint") * 60)


def clock_parts(c) -> tuple[Column, Column, Column]:
    """(hour, minute, second) of an 'HH:MM:SS' text with hour 0-23, minute 0-59, second 0-59; nulls otherwise."""
    s = _as_col(c)
    h = F.substring(s, 1, 2).cast("int")
    m = F.substring(s, 4, 2).cast("int")
    sec = F.substring(s, 7, 2).cast("int")
    ok = s.rlike(CLOCK_PATTERN) & (h <= 23) & (m <= 59) & (sec <= 59)
    return F.when(ok, h), F.when(ok, m), F.when(ok, sec)


def clock_seconds(c) -> Column:
    """Second of day of a valid 'HH:MM:SS' text, else null."""
    h, m, s = clock_parts(c)
    return h * 3600 + m * 60 + s


def weekday_monday0(c) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_as_col(c))
