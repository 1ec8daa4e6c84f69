"""Date helpers: calendar months, OLE automation dates and horizon text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of OLE automation dates, the simulator's date number.
OLE_EPOCH = dt.date(1899, 12, 30)
SECONDS_PER_DAY = 86400

# Month/day/two-digit-year, month and day with one or two digits, nothing else.
HORIZON_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2})\z"
# Two-digit years from this value up belong to the 1900s, below it to the 2000s.
CENTURY_PIVOT = 69


def month_start(ts: Column) -> Column:
    """The first instant of the calendar month of ``ts``, as ``timestamp_ntz``.

    Goes through ``date`` so the result never depends on the session time zone.
    """
    return F.trunc(ts, "month").cast("timestamp_ntz")


def ole_date(ts: Column) -> Column:
    """Days since 1899-12-30 plus whole seconds of the day over 86400.

    Fractions of a second are dropped.  Before the epoch the whole days are
    negative while the time of day still adds, so 1899-12-29 06:00 is -0.75.
    """
    days = F.datediff(F.to_date(ts), F.lit(OLE_EPOCH))
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return days.cast("double") + seconds.cast("double") / SECONDS_PER_DAY


def parse_horizon_date(text: Column, now: Column) -> Column:
    """The requested model start: ``TODAY`` is ``now``; otherwise strict M/D/YY text.

    Returns NULL for anything else: empty or padded text, ISO dates, impossible
    months or days.
    """
    month = F.regexp_extract(text, HORIZON_PATTERN, 1).try_cast("int")
    day = F.regexp_extract(text, HORIZON_PATTERN, 2).try_cast("int")
    yy = F.regexp_extract(text, HORIZON_PATTERN, 3).try_cast("int")
    year = F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)
    parsed = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return (F.when(text == "TODAY", now)
            .when(text.rlike(HORIZON_PATTERN), parsed)
            .otherwise(F.lit(None).cast("timestamp_ntz")))


def ntz_literal(value: dt.datetime | str | None) -> Column:
    """A ``timestamp_ntz`` literal from a datetime or ``yyyy-MM-dd HH:mm:ss`` text."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
