"""Named row filters and projections of the cleaning and the views.

Each is a ``DataFrame -> DataFrame`` function over built-in predicates, for use with
``df.transform``; the cleaning job combines the same predicates in one filter.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions import parse_iso_date, window_start
from tally.schema import CLEAN_COLUMNS, STATUSES, TRADE_TYPES

REQUIRED_FIELDS = ("transaction_id", "customer_id", "transaction_date", "transaction_amount",
                   "transaction_status", "transaction_type", "qtty", "price")
MEASURES = ("transaction_amount", "qtty", "price")


def _date(value) -> Column:
    return F.lit(value).cast("date") if isinstance(value, (str, _dt.date)) else value


def require_fields(df: DataFrame, cols: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Drop rows missing any of ``cols`` (a NaN counts as missing)."""
    return df.dropna(subset=list(cols))


def filter_status_domain(df: DataFrame, allowed: Sequence[str] = STATUSES) -> DataFrame:
    """Keep known statuses; case and padding count."""
    return df.where(F.col("transaction_status").isin(*allowed))


def filter_type_domain(df: DataFrame, allowed: Sequence[str] = TRADE_TYPES) -> DataFrame:
    """Keep known trade types; case and padding count."""
    return df.where(F.col("transaction_type").isin(*allowed))


def filter_positive(df: DataFrame, cols: Sequence[str] = MEASURES) -> DataFrame:
    """Keep rows whose measures are all strictly positive."""
    cond = None
    for c in cols:
        p = F.col(c) > 0
        cond = p if cond is None else cond & p
    return df.where(cond)


def conform_types(df: DataFrame) -> DataFrame:
    """Dates without time of day and double measures, in the ten clean columns."""
    return df.select(*[F.col(c).cast("date").alias(c) if c == "transaction_date"
                       else F.col(c).cast("double").alias(c) if c in MEASURES else F.col(c)
                       for c in CLEAN_COLUMNS])


def derive_total_value(df: DataFrame) -> DataFrame:
    """The ten clean columns plus unrounded ``total_value = qtty * price``."""
    return df.select(*CLEAN_COLUMNS, (F.col("qtty") * F.col("price")).alias("total_value"))


def filter_status(df: DataFrame, status: str) -> DataFrame:
    return df.where(F.col("transaction_status") == status)


def trailing_window(df: DataFrame, months: int, anchor=None) -> DataFrame:
    """Rows dated on or after ``anchor`` minus ``months`` months (month end when the day
    does not exist) and not after ``anchor``; the default anchor is the latest date of
    the table, as a scalar subquery."""
    d = F.col("transaction_date")
    if anchor is None:
        return df.where(d >= window_start(df.select(F.max("transaction_date")).scalar(), months))
    a = _date(anchor)
    return df.where((d >= window_start(a, months)) & (d <= a))


def date_range_filter(df: DataFrame, start=None, end=None, column: str = "transaction_date") -> DataFrame:
    """Inclusive date range; a missing bound is open."""
    if start is not None:
        df = df.where(F.col(column) >= _date(start))
    if end is not None:
        df = df.where(F.col(column) <= _date(end))
    return df


def coerce_date(df: DataFrame, column: str = "transaction_date", fmt: str | None = None) -> DataFrame:
    """Parse a text date: ISO by default, or strictly by the pattern ``fmt``."""
    value = parse_iso_date(column) if fmt is None else F.try_to_date(F.col(column), fmt)
    return df.withColumn(column, value)


def top_k(df: DataFrame, measure: str, k: int, tiebreak: Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest ``measure``, ties broken by ``tiebreak`` ascending;
    planned as a per-partition top-k merged once."""
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in tiebreak]).limit(k)
