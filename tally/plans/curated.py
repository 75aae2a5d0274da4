"""The curated layer: one row per transaction across every run snapshot.

Each run rewrites its whole clean result, so the same transaction appears in many
snapshots.  Across runs the row with the **earliest** ``transaction_date`` wins (a rerun
that moves a date later does not replace it); equal dates go to the newest ``run_id``.
Rows removed at source in later runs stay.  The result does not depend on run order on
disk or on reading a run twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.schema import CLEAN_COLUMNS
from tally.sources.snapshots import snapshots_up_to


def latest_row_order():
    """Window order choosing the surviving copy of a transaction: earliest date, then
    newest run.  Rows of one run with the same id are identical copies, so no further
    tie-break is needed, and views that read a few columns only scan those columns."""
    return [F.col("transaction_date").asc(), F.col("run_id").desc()]


def winning_rows(snapshots: DataFrame) -> DataFrame:
    """One snapshot row per ``transaction_id`` (with its ``run_id``): one shuffle by id."""
    w = Window.partitionBy("transaction_id").orderBy(*latest_row_order())
    return (snapshots.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank"))


def with_total_value(df: DataFrame) -> DataFrame:
    return df.withColumn("total_value", F.col("qtty") * F.col("price"))


def curated_transactions(snapshots: DataFrame) -> DataFrame:
    """Ten clean columns plus ``total_value = qtty * price`` (unrounded), one row per id."""
    return with_total_value(winning_rows(snapshots).select(*CLEAN_COLUMNS))


def snapshot_as_of(snapshots: DataFrame, as_of_run: str) -> DataFrame:
    """The curated table as it stood after run ``as_of_run``; later runs are ignored."""
    return curated_transactions(snapshots_up_to(snapshots, as_of_run))


CURATED_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, transaction_date, transaction_amount, transaction_status, transaction_type,
       qtty, price, customer_name, customer_email, qtty * price AS total_value
FROM tx_snapshots
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date, run_id DESC) = 1
"""


def snapshot_as_of_sql(as_of_run: str) -> str:
    return f"""
SELECT transaction_id, customer_id, transaction_date, transaction_amount, transaction_status, transaction_type,
       qtty, price, customer_name, customer_email, qtty * price AS total_value
FROM tx_snapshots WHERE run_id <= '{as_of_run}'
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date, run_id DESC) = 1
"""


def over_curated(sql: str) -> str:
    """Prefix a DuckDB query over ``curated`` with the curated relation as a CTE."""
    cte = f"curated AS ({CURATED_TRANSACTIONS_SQL})"
    stripped = sql.lstrip()
    if stripped.upper().startswith("WITH RECURSIVE "):
        return "WITH RECURSIVE " + cte + ", " + stripped[len("WITH RECURSIVE "):]
    if stripped.upper().startswith("WITH "):
        return "WITH " + cte + ", " + stripped[len("WITH "):]
    return "WITH " + cte + " " + stripped
