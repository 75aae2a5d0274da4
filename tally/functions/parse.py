"""Strict parsers for the string fields of the feeds.  Values that do not parse become
null instead of failing the job, whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tally.functions.text import _col, trim_unicode

# ISO year-month-day with one- or two-digit month and day; a time part after a space or
# 'T' is ignored.
ISO_DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T](?s:.*))?\z"

# A decimal number with optional sign, fraction and exponent, or Infinity.  Type
# suffixes ('1d'), decimal commas, NaN and text are rejected.
NUMBER_PATTERN = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)\z"


def parse_iso_date(c) -> Column:
    """Parse an ISO date; impossible dates (2023-02-30) and other shapes give null."""
    c = _col(c)
    # Once the shape is checked, the date is the text before any space or 'T'.  A cast reads it
    # much faster than a date format does.
    day = F.substring_index(F.substring_index(c, " ", 1), "T", 1)
    return F.when(c.rlike(ISO_DATE_PATTERN), day.try_cast("date"))


def parse_number(c) -> Column:
    """Parse a decimal number after trimming white space; sign and zero are kept."""
    t = trim_unicode(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
