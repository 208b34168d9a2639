"""Business days and date helpers for course snapshots.

A crawl made at 08:00:00 or later belongs to the next calendar date: the
business day of a timestamp is the calendar date of ``ts + 16 hours``.
Timestamps are wall-clock times without a zone (``timestamp_ntz``), so no
session time zone enters any of these expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Hours added to a crawl time before taking its calendar date.
BUSINESS_DAY_SHIFT_HOURS = 16
# A course is new while its publish date plus this many days is on or after the reference date.
NEW_COURSE_DAYS = 60
# Hour of the day at which a report row's record_datetime is stamped.
REPORT_STAMP_HOUR = 8


def to_date(value: dt.date | str) -> dt.date:
    """Accept a ``date``, a ``datetime`` or a ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast(T.TimestampNTZType())


def is_date_column(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.DateType)


def business_day(df: DataFrame, ts_col: str = "recordDate",
                 shift_hours: int = BUSINESS_DAY_SHIFT_HOURS) -> Column:
    """Business day of each row: date of ``ts + shift_hours``; a date column is taken as it is."""
    if is_date_column(df, ts_col):
        return F.col(ts_col)
    return F.to_date(F.col(ts_col) + F.make_dt_interval(F.lit(0), F.lit(shift_hours)))


def business_day_start(day: dt.date, shift_hours: int = BUSINESS_DAY_SHIFT_HOURS) -> dt.datetime:
    """First instant belonging to business day ``day``."""
    return dt.datetime.combine(day, dt.time()) - dt.timedelta(hours=shift_hours)


def on_business_days(df: DataFrame, days, ts_col: str = "recordDate",
                     shift_hours: int = BUSINESS_DAY_SHIFT_HOURS) -> Column:
    """Predicate: the row's business day is one of ``days``.

    Written as half-open ranges on the bare timestamp column so that the
    source (Parquet statistics, JDBC) can skip everything else.
    """
    days = sorted({to_date(d) for d in days})
    if is_date_column(df, ts_col):
        return F.col(ts_col).isin(days)
    pred = None
    for d in days:
        start = business_day_start(d, shift_hours)
        end = start + dt.timedelta(days=1)
        term = (F.col(ts_col) >= ntz_literal(start)) & (F.col(ts_col) < ntz_literal(end))
        pred = term if pred is None else (pred | term)
    return pred


def is_new_course(publish_col: str, as_of: dt.date | str, days: int = NEW_COURSE_DAYS) -> Column:
    """``date(publishTime) + days >= as_of``: inclusive, no hour shift, null publish time fails."""
    return F.coalesce(F.date_add(F.to_date(F.col(publish_col)), days) >= F.lit(to_date(as_of)),
                      F.lit(False))


def format_day(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def stamp_day(day: Column, hour: int = REPORT_STAMP_HOUR) -> Column:
    """The day at ``hour``:00:00 as ``timestamp_ntz``."""
    return F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd")) + F.make_dt_interval(F.lit(0), F.lit(hour))


def period_name(days: int) -> str:
    """Report period for a comparison distance: day, week, otherwise month."""
    if days == 1:
        return "day"
    if days == 7:
        return "week"
    return "month"


def check_period(days: int) -> int:
    if not isinstance(days, int) or isinstance(days, bool) or days < 1:
        raise ValueError(f"period T must be an integer of 1 or more, got {days!r}")
    return days


def utc_instant(df: DataFrame, ts_col: str, shift_hours: int = 0) -> Column:
    """A ``timestamp`` whose UTC reading equals the wall-clock time ``ts + shift_hours``.

    Event-time features (watermarks, windows) need ``timestamp``; building
    it from the wall-clock parts keeps the session time zone out of it.
    """
    dtype = df.schema[ts_col].dataType
    c = F.col(ts_col) + F.make_dt_interval(F.lit(0), F.lit(shift_hours))
    if isinstance(dtype, T.TimestampType):
        return c
    micros = (F.unix_date(F.to_date(c)).cast("long") * F.lit(86_400_000_000)
              + F.hour(c).cast("long") * F.lit(3_600_000_000)
              + F.minute(c).cast("long") * F.lit(60_000_000)
              + (F.date_part(F.lit("SECOND"), c) * F.lit(1_000_000)).cast("long"))
    return F.timestamp_micros(micros)


def utc_day(instant: Column) -> Column:
    """The UTC calendar date of a ``timestamp``, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))
