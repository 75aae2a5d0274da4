"""Datasets behind the reporting dashboard: four KPI tiles, four charts and a table.

Tiles that show plain transactions take an optional inclusive date range; the average
rejections, top customer and customer ranking tiles ignore it, since their windows are
anchored on the latest date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import month_label, month_name_pt, window_start
from tally.operators.ranking import number_rows
from tally.plans.inventory import in_date_range, monthly_cost_position
from tally.plans.views import avg_monthly_rejections, customer_volume, latest_date
from tally.schema import STATUSES

# Order of customers by volume: largest first, then smaller id, null name, smaller name.
def customer_order() -> list:
    return [F.col("total_volume").desc(), F.col("customer_id").asc(), F.col("customer_name").asc_nulls_first()]


def kpi_total(tx: DataFrame, start=None, end=None) -> DataFrame:
    return in_date_range(tx, start, end).agg(F.count(F.lit(1)).alias("total_transactions"))


def kpi_approved(tx: DataFrame, start=None, end=None) -> DataFrame:
    return in_date_range(tx, start, end).agg(
        F.count_if(F.col("transaction_status") == "approved").alias("approved_transactions"))


def kpi_avg_rejections(tx: DataFrame) -> DataFrame:
    return avg_monthly_rejections(tx)


def kpi_top_customer(tx: DataFrame) -> DataFrame:
    """The customer with the largest approved volume in the trailing three months."""
    return customer_volume(tx).orderBy(*customer_order()).limit(1).select("customer_id", "customer_name", "total_volume")


def monthly_status_counts(tx: DataFrame, start=None, end=None) -> DataFrame:
    """Counts by month of year (1-12, years merged) and status, with Portuguese names."""
    rows = in_date_range(tx, start, end)
    return (rows.groupBy(F.month("transaction_date").alias("month"), "transaction_status")
            .agg(F.count(F.lit(1)).alias("transaction_count"))
            .select("month", month_name_pt("month").alias("month_name"), "transaction_status", "transaction_count"))


def monthly_status_pivot(tx: DataFrame, start=None, end=None) -> DataFrame:
    """Wide form: one row per month of year with a count column per status (0 if none)."""
    rows = in_date_range(tx, start, end)
    wide = rows.groupBy(F.month("transaction_date").alias("month")).pivot("transaction_status", list(STATUSES)).count()
    return wide.select("month", month_name_pt("month").alias("month_name"),
                       *[F.coalesce(F.col(s), F.lit(0)).cast("long").alias(s) for s in STATUSES])


def top_transactions(tx: DataFrame, start=None, end=None, k: int = 5) -> DataFrame:
    """The ``k`` largest transactions by amount (ties to the smaller id), ranked from 1."""
    order = [F.col("transaction_amount").desc(), F.col("transaction_id").asc()]
    top = in_date_range(tx, start, end).orderBy(*order).limit(k)
    # At most k rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "transaction_id", "customer_id",
                      "transaction_date", "transaction_amount", "transaction_status")


def status_share(tx: DataFrame, start=None, end=None) -> DataFrame:
    """Count and percentage of transactions per status."""
    counts = in_date_range(tx, start, end).groupBy("transaction_status").agg(F.count(F.lit(1)).alias("transaction_count"))
    # The window runs over one row per status.
    total = F.sum("transaction_count").over(Window.partitionBy())
    return counts.withColumn("percentage", F.lit(100.0) * F.col("transaction_count") / total)


def customer_ranking(tx: DataFrame) -> DataFrame:
    """Every active customer of the trailing three months, ranked by volume."""
    return ranked_customers(customer_volume(tx))


def ranked_customers(volume: DataFrame) -> DataFrame:
    ranked = number_rows(volume, customer_order(), name="rank")
    return ranked.select("rank", "customer_id", "customer_name", "transaction_count", "total_volume")


def dashboard_tiles(tx: DataFrame, ledger: DataFrame, start=None, end=None) -> dict[str, DataFrame]:
    """All nine tile datasets under one date range."""
    return {
        "kpi_total": kpi_total(tx, start, end),
        "kpi_approved": kpi_approved(tx, start, end),
        "kpi_avg_rejections": kpi_avg_rejections(tx),
        "kpi_top_customer": kpi_top_customer(tx),
        "monthly_status_counts": monthly_status_counts(tx, start, end),
        "monthly_cost_position": monthly_cost_position(ledger, start, end),
        "top_transactions": top_transactions(tx, start, end),
        "status_share": status_share(tx, start, end),
        "customer_ranking": customer_ranking(tx),
    }


TILE_SCHEMA = (
    "tile string, rank int, month string, month_name string, transaction_status string, total_transactions bigint, "
    "approved_transactions bigint, avg_rejections_per_month double, transaction_id string, customer_id string, customer_name string, "
    "transaction_date date, transaction_amount double, transaction_count bigint, total_volume double, percentage double, "
    "position double, avg_cost double")


def daily_count_tiles(daily: DataFrame) -> dict[str, DataFrame]:
    """The tiles that only count transactions, from counts per ``transaction_date`` and
    ``transaction_status`` (column ``transactions``); equal to those over the transactions."""
    n = F.sum("transactions")
    rejected = (daily.where((F.col("transaction_status") == "rejected")
                            & (F.col("transaction_date") >= window_start(latest_date(daily), 12)))
                .groupBy(month_label("transaction_date").alias("month")).agg(n.cast("double").alias("rejections")))
    by_status = daily.groupBy("transaction_status").agg(n.alias("transaction_count"))
    return {
        "kpi_total": daily.agg(F.coalesce(n, F.lit(0)).alias("total_transactions")),
        "kpi_approved": daily.where("transaction_status = 'approved'").agg(F.coalesce(n, F.lit(0)).alias("approved_transactions")),
        "kpi_avg_rejections": rejected.agg(F.round(F.avg("rejections"), 2).alias("avg_rejections_per_month")),
        "monthly_status_counts": (daily.groupBy(F.month("transaction_date").alias("month"), "transaction_status")
                                  .agg(n.alias("transaction_count")).withColumn("month_name", month_name_pt("month"))),
        "status_share": by_status.withColumn("percentage", F.lit(100.0) * F.col("transaction_count")
                                             / F.sum("transaction_count").over(Window.partitionBy())),  # one row per status
    }


def tile_table(tiles: dict[str, DataFrame]) -> DataFrame:
    """All tile datasets as one table: ``tile`` names each row's dataset, and columns that it lacks are null."""
    table = None
    for name, df in tiles.items():
        columns = [c.rsplit(" ", 1) for c in TILE_SCHEMA.split(", ")]
        rows = df.withColumn("tile", F.lit(name)).select(
            *((F.col(c) if c == "tile" or c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in columns))
        table = rows if table is None else table.unionByName(rows)
    return table


def dashboard_refresh(tx: DataFrame, ledger: DataFrame, start=None, end=None, out_dir: str | None = None) -> DataFrame:
    """Refresh every tile dataset; returns ``tile, rows``.  With ``out_dir`` each dataset
    is also written as Parquet under ``out_dir/<tile>``.  The curated table should be
    persisted by the caller, since every tile reads it."""
    tiles = dashboard_tiles(tx, ledger, start, end)
    spark = tx.sparkSession
    rows = []
    for name, df in tiles.items():
        if out_dir:
            df.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}")
            df = spark.read.parquet(f"{out_dir.rstrip('/')}/{name}")
        rows.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("tile"), "rows"))
    result = rows[0]
    for r in rows[1:]:
        result = result.unionByName(r)
    return result


# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over ``curated``.

KPI_TOTAL_SQL = "SELECT count(*) AS total_transactions FROM curated"
KPI_APPROVED_SQL = ("SELECT count(*) FILTER (WHERE transaction_status = 'approved') AS approved_transactions "
                    "FROM curated")
MONTHLY_STATUS_COUNTS_SQL = """
SELECT CAST(month(transaction_date) AS INTEGER) AS month,
       ['janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho', 'julho', 'agosto', 'setembro', 'outubro',
        'novembro', 'dezembro'][month(transaction_date)] AS month_name,
       transaction_status, count(*) AS transaction_count
FROM curated GROUP BY 1, 2, 3
"""
MONTHLY_STATUS_PIVOT_SQL = """
SELECT CAST(month(transaction_date) AS INTEGER) AS month,
       ['janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho', 'julho', 'agosto', 'setembro', 'outubro',
        'novembro', 'dezembro'][month(transaction_date)] AS month_name,
       count(*) FILTER (WHERE transaction_status = 'approved') AS approved,
       count(*) FILTER (WHERE transaction_status = 'rejected') AS rejected,
       count(*) FILTER (WHERE transaction_status = 'pending') AS pending
FROM curated GROUP BY 1, 2
"""
TOP_TRANSACTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY transaction_amount DESC, transaction_id) AS INTEGER) AS rank,
       transaction_id, customer_id, transaction_date, transaction_amount, transaction_status
FROM curated ORDER BY transaction_amount DESC, transaction_id LIMIT 5
"""
STATUS_SHARE_SQL = """
SELECT transaction_status, count(*) AS transaction_count, 100.0 * count(*) / sum(count(*)) OVER () AS percentage
FROM curated GROUP BY 1
"""
KPI_TOP_CUSTOMER_TEMPLATE = """
SELECT customer_id, customer_name, total_volume FROM ({volume})
ORDER BY total_volume DESC, customer_id, customer_name NULLS FIRST LIMIT 1
"""
CUSTOMER_RANKING_TEMPLATE = """
SELECT CAST(row_number() OVER (ORDER BY total_volume DESC, customer_id, customer_name NULLS FIRST) AS INTEGER) AS rank,
       customer_id, customer_name, transaction_count, total_volume
FROM ({volume})
"""
MONTHLY_COST_POSITION_TEMPLATE = """
SELECT strftime(transaction_date, '%Y-%m') AS month,
       arg_max(position, (transaction_date, transaction_id)) AS position,
       arg_max(avg_cost, (transaction_date, transaction_id)) AS avg_cost
FROM ({ledger}) GROUP BY 1
"""
