"""Calendar columns derived from dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def add_months_snapped(day: Column | str, months: int, snap_month_end: bool = True) -> Column:
    """``day`` plus ``months`` calendar months.

    A day missing from the target month becomes its last day.  With
    ``snap_month_end`` a month's last day maps to the target month's last day
    (2011-02-28 + 2 months = 2011-04-30), the month-end convention of older
    Spark releases; without it the day number is kept (2011-04-28).
    """
    d = _col(day)
    shifted = F.add_months(d, months)
    if not snap_month_end:
        return shifted
    return F.when(d == F.last_day(d), F.last_day(shifted)).otherwise(shifted)


def date_shift(day: Column | str, days: int) -> Column:
    """``day`` moved by ``days`` (negative moves back)."""
    return F.date_add(_col(day), days)


def days_since(day: Column | str, as_of: dt.date | Column | None = None) -> Column:
    """Calendar days from ``day`` to ``as_of`` (today when omitted); positive when as_of is later."""
    ref = F.current_date() if as_of is None else (as_of if isinstance(as_of, Column) else F.lit(as_of))
    return F.datediff(ref, _col(day))


def epoch_seconds(day: Column | str) -> Column:
    """Seconds from 1970-01-01 00:00 UTC to the day's midnight UTC.

    Computed from the day number, so it does not depend on the session time
    zone.
    """
    return F.unix_date(_col(day)).cast("bigint") * F.lit(86400)


def format_day_month_year(day: Column | str) -> Column:
    """The date as ``dd/MM/yyyy`` text."""
    return F.date_format(_col(day), "dd/MM/yyyy")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(text: Column | str) -> Column:
    """ISO text (``yyyy-MM-dd``) to a date; text that is not a date gives NULL."""
    c = _col(text)
    return F.when(c.rlike(r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"), c.try_cast("date"))


def parse_time(text: Column | str) -> Column:
    """ISO text to a zone-less timestamp; text that is not a time gives NULL."""
    c = _col(text)
    return F.when(c.rlike(r"^\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"), c.try_cast("timestamp_ntz"))


def clock_micros(time: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp without zone, whatever the session's zone."""
    c = F.col(time) if isinstance(time, str) else time
    seconds = F.unix_date(c.cast("date")).cast("long") * 86_400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long")
