"""Calendar arithmetic in UTC.

All calculations use Unix epoch time, so a day always has 24 hours and
no result depends on the session time zone.
"""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from morrowatt.functions import ColumnOrName, as_column

TimestampLike = str | date | datetime

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168
HOURS_PER_YEAR = 8766
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_HOUR = 3_600_000_000


def to_datetime(value: TimestampLike) -> datetime:
    """Convert an ISO string, date or datetime to a UTC datetime. Naive values are UTC; dates map to midnight."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    elif not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return (
        value.astimezone(timezone.utc)
        if value.tzinfo
        else value.replace(tzinfo=timezone.utc)
    )


def timestamp_literal(value: TimestampLike) -> Column:
    """Return a timestamp literal, which allows predicate pushdown and data skipping."""
    return F.lit(to_datetime(value))


def is_whole_hour(col: ColumnOrName = "ds") -> Column:
    return F.unix_micros(col) % MICROS_PER_HOUR == 0


def epoch_hour(col: ColumnOrName = "ds") -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(col) / SECONDS_PER_HOUR)


def from_epoch_hour(hours: ColumnOrName) -> Column:
    return F.timestamp_seconds(as_column(hours) * SECONDS_PER_HOUR)


def shift_hours(col: ColumnOrName, hours: int) -> Column:
    return F.timestamp_micros(F.unix_micros(col) + hours * MICROS_PER_HOUR)


def shift_days(col: ColumnOrName, days: int) -> Column:
    return shift_hours(col, days * HOURS_PER_DAY)


def utc_date(col: ColumnOrName = "ds") -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(col) / SECONDS_PER_DAY).cast("int")
    )


def start_of_day(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC at the start of the given date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def round_to_day(col: ColumnOrName = "ds") -> Column:
    """Round to the nearest midnight. Noon rounds to the even epoch day (round half to even)."""
    days = F.rint(F.unix_micros(col) / (HOURS_PER_DAY * MICROS_PER_HOUR)).cast("long")
    return F.timestamp_seconds(days * SECONDS_PER_DAY)


def format_day(col: ColumnOrName = "ds", fmt: str = "yyyy-MM-dd") -> Column:
    return F.date_format(utc_date(col), fmt)


def month_start(col: ColumnOrName = "ds") -> Column:
    return F.trunc(utc_date(col), "month")


def year_of(col: ColumnOrName = "ds") -> Column:
    return F.year(utc_date(col))


def month_of(col: ColumnOrName = "ds") -> Column:
    return F.month(utc_date(col))


def day_of_year(col: ColumnOrName = "ds") -> Column:
    return F.dayofyear(utc_date(col))


def weekday_of(col: ColumnOrName = "ds") -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(utc_date(col))


def hour_of(col: ColumnOrName = "ds") -> Column:
    return F.pmod(epoch_hour(col), F.lit(HOURS_PER_DAY)).cast("int")


def workday_flag(col: ColumnOrName = "ds") -> Column:
    """Return 1 for Monday to Friday, including holidays, and 0 otherwise."""
    return (weekday_of(col) < 5).cast("int")


def season_code(col: ColumnOrName = "ds") -> Column:
    """Return 1 for December to February, 2 for March to May, 3 for June to August, 4 for September to November."""
    return (F.floor(month_of(col) % 12 / 3) + 1).cast("int")
