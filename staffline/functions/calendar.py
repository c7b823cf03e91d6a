"""Clock and calendar columns of a check."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def clock_hour(ts) -> Column:
    """24-hour clock hour (0-23) of a timestamp; the date part is ignored."""
    return F.hour(ts)


def iso_week(d) -> Column:
    """ISO 8601 week number, 1-53."""
    return F.weekofyear(d)


def weekday_name(d) -> Column:
    """English weekday name, Monday to Sunday."""
    return F.date_format(d, "EEEE")


def week_dates(year: int, week: int) -> list[dt.date]:
    """The dates of calendar year ``year`` whose ISO week is ``week``, at most nine.

    The calendar year and the ISO week are paired as given, so days of that ISO
    week lying in another calendar year are not part of it. Listed one by one, they
    let the Parquet scan skip everything else even when week 1 holds days of both
    January and December.
    """
    days = (dt.date(year, 1, 1) + dt.timedelta(n) for n in range(366))
    return [d for d in days if d.year == year and d.isocalendar()[1] == week]
