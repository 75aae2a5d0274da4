"""Business views over the curated table: monthly approvals, trailing customer volume
and average monthly rejections.

The trailing windows are anchored on the latest ``transaction_date`` of any status (not
today), computed as a scalar subquery so no cross join is planned.  A window of N months
starts on the same day of month N months earlier (month end when that day does not
exist) and includes both ends.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions import month_label, window_start


def latest_date(tx: DataFrame) -> Column:
    """Latest transaction date over all rows, as a scalar subquery."""
    return tx.select(F.max("transaction_date")).scalar()


def approved_by_month(tx: DataFrame) -> DataFrame:
    """``month`` ('yyyy-MM'), ``approved_count`` and unrounded ``total_amount`` of approved
    transactions; months without approvals have no row."""
    return (tx.where(F.col("transaction_status") == "approved")
            .groupBy(month_label("transaction_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("approved_count"), F.sum("transaction_amount").alias("total_amount")))


def _volume(rows: DataFrame) -> DataFrame:
    return (rows.where(F.col("transaction_status") == "approved").groupBy("customer_id", "customer_name")
            .agg(F.count(F.lit(1)).alias("transaction_count"), F.sum("transaction_amount").alias("total_volume")))


def customer_volume_between(tx: DataFrame, anchor, months: int = 3) -> DataFrame:
    """Approved count and volume per (customer_id, customer_name) in the ``months``
    months up to ``anchor`` (a date or a date string); a null name is its own group."""
    anchor = F.lit(anchor).cast("date")
    d = F.col("transaction_date")
    return _volume(tx.where((d >= window_start(anchor, months)) & (d <= anchor)))


def customer_volume_since(tx: DataFrame, start) -> DataFrame:
    """Approved count and volume per customer from the date ``start`` on."""
    return _volume(tx.where(F.col("transaction_date") >= F.lit(start)))


def customer_volume(tx: DataFrame, months: int = 3) -> DataFrame:
    """Every customer active (approved) in the trailing window up to the latest date.

    No row is later than the anchor (the table's own latest date), so only the lower
    bound is tested, with one scalar subquery."""
    return _volume(tx.where(F.col("transaction_date") >= window_start(latest_date(tx), months)))


def avg_monthly_rejections(tx: DataFrame, months: int = 12) -> DataFrame:
    """Mean count of rejections per calendar month with any, over the trailing window,
    rounded to 2 decimals (halves away from zero).  One row; null when none."""
    d = F.col("transaction_date")
    # The anchor is the table's own latest date, so only the lower bound can exclude rows.
    per_month = (tx.where((F.col("transaction_status") == "rejected") & (d >= window_start(latest_date(tx), months)))
                 .groupBy(month_label(d).alias("month")).agg(F.count(F.lit(1)).alias("rejections")))
    return per_month.agg(F.round(F.avg(F.col("rejections").cast("double")), 2).alias("avg_rejections_per_month"))


# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over a ``curated`` relation (see CURATED_TRANSACTIONS_SQL).

APPROVED_BY_MONTH_SQL = """
SELECT strftime(transaction_date, '%Y-%m') AS month, count(*) AS approved_count, sum(transaction_amount) AS total_amount
FROM curated WHERE transaction_status = 'approved' GROUP BY 1
"""


def customer_volume_sql(anchor_sql: str = "(SELECT max(transaction_date) FROM curated)", months: int = 3) -> str:
    return f"""
SELECT customer_id, customer_name, count(*) AS transaction_count, sum(transaction_amount) AS total_volume
FROM curated
WHERE transaction_status = 'approved'
  AND transaction_date >= CAST({anchor_sql} - INTERVAL {months} MONTH AS DATE)
  AND transaction_date <= {anchor_sql}
GROUP BY customer_id, customer_name
"""


CUSTOMER_VOLUME_SQL = customer_volume_sql()

AVG_MONTHLY_REJECTIONS_SQL = """
WITH a AS (SELECT max(transaction_date) AS anchor FROM curated),
m AS (
  SELECT strftime(transaction_date, '%Y-%m') AS month, count(*) AS n FROM curated, a
  WHERE transaction_status = 'rejected' AND transaction_date >= CAST(a.anchor - INTERVAL 12 MONTH AS DATE)
    AND transaction_date <= a.anchor
  GROUP BY 1)
SELECT round(avg(n), 2) AS avg_rejections_per_month FROM m
"""
