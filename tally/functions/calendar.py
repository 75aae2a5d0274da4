"""Calendar helpers: month labels, month names and trailing windows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tally.functions.text import _col
from tally.schema import MONTH_NAMES_PT


def month_label(c) -> Column:
    """Year and month of a date as 'yyyy-MM'."""
    return F.date_format(_col(c), "yyyy-MM")


def month_name_pt(month_number) -> Column:
    """Portuguese lower-case name of a month number 1-12."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES_PT])
    return F.element_at(names, _col(month_number).cast("int"))


def window_start(anchor, months: int) -> Column:
    """First day of a trailing window of ``months`` months ending on ``anchor``.

    The same day of month ``months`` months earlier, or that month's last day when the day
    does not exist (31 May minus 3 months is 28 February).
    """
    return F.add_months(_col(anchor), -int(months))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))


def utc_day_start(ts) -> Column:
    """Start of the UTC day holding a timestamp, as a timestamp (midnight UTC), whatever
    the session time zone."""
    return F.timestamp_seconds(F.unix_date(utc_date(ts)).cast("long") * F.lit(86400))
