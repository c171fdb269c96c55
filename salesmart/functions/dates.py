"""Calendar expressions on timestamp-without-zone columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c) -> Column:
    """The calendar day as a yyyymmdd integer; NULL stays NULL."""
    c = _col(c)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_name(c) -> Column:
    """The full English month name, e.g. 'February'."""
    return F.date_format(_col(c), "MMMM")


def day_name(c) -> Column:
    """The full English day name, e.g. 'Monday'."""
    return F.date_format(_col(c), "EEEE")


def iso_day_of_week(c) -> Column:
    """ISO day of week: 1 = Monday to 7 = Sunday."""
    return (F.weekday(_col(c)) + 1).cast("int")


def month_start(c) -> Column:
    """The first day of the calendar month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def day(c) -> Column:
    """The calendar day of a timestamp, as a date."""
    return F.to_date(_col(c))
