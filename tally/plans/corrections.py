"""Corrections of the stored history: roll back a faulty run, rebuild all runs after a change
of the cleaning rules, and remove the personal data of inactive customers."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions.calendar import window_start
from tally.operators.joins import join_dimension
from tally.plans.cleaning import FILE_ORDER, typed, valid_rows
from tally.schema import CLEAN_COLUMNS, HEADER_COLUMNS, RUN_ID_FORMAT
from tally.session import checkpoint_dir
from tally.sources.snapshots import SnapshotStore


def rollback_run(spark: SparkSession, root: str, run_id: str) -> DataFrame:
    """Withdraw a run from the store and list the curated transactions that vanish or change.

    Readers lose the run in one step, and ``SnapshotStore.restore`` brings it back.  Returns
    ``transaction_id``, ``change`` (``removed`` or ``replaced``) and date, amount and status
    before and after."""
    store = SnapshotStore(spark, root)
    rows = store.scan()
    store.withdraw(run_id)
    return changes_without_run(rows, run_id)


def changes_without_run(snapshots: DataFrame, run_id: str) -> DataFrame:
    """How the curated table differs once ``run_id`` is left out: one aggregate by transaction.

    Only transactions whose curated row comes from that run can differ."""
    version = F.struct(*[c for c in CLEAN_COLUMNS if c != "transaction_id"])
    # The greatest of these is the curated row: earliest date, then newest run.
    rank = F.struct(-F.unix_date("transaction_date"), "run_id")
    remains = F.col("run_id") != run_id
    best = snapshots.groupBy("transaction_id").agg(
        F.max_by(F.struct(version.alias("row"), remains.alias("remains")), rank).alias("_best"),
        F.max_by(version, F.when(remains, rank)).alias("_after"))
    changed = best.where(~F.col("_best.remains") & ~F.col("_best.row").eqNullSafe(F.col("_after")))
    fields = (("date", "transaction_date"), ("amount", "transaction_amount"), ("status", "transaction_status"))
    return changed.select(
        "transaction_id", F.when(F.col("_after").isNull(), "removed").otherwise("replaced").alias("change"),
        *[F.col(f"{source}.{column}").alias(f"{name}_{when}") for name, column in fields
          for when, source in (("before", "_best.row"), ("after", "_after"))])


CHANGES_WITHOUT_RUN_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date, run_id DESC) AS k FROM tx_snapshots),
others AS (
  SELECT * FROM tx_snapshots WHERE run_id <> '{run_id}'
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date, run_id DESC) = 1)
SELECT b.transaction_id, CASE WHEN a.transaction_id IS NULL THEN 'removed' ELSE 'replaced' END AS change,
       b.transaction_date AS date_before, a.transaction_date AS date_after, b.transaction_amount AS amount_before,
       a.transaction_amount AS amount_after, b.transaction_status AS status_before, a.transaction_status AS status_after
FROM ranked b LEFT JOIN others a USING (transaction_id)
WHERE b.k = 1 AND b.run_id = '{run_id}' AND (a.transaction_id IS NULL OR (
  b.customer_id, b.transaction_date, b.transaction_amount, b.transaction_status, b.transaction_type, b.qtty, b.price,
  coalesce('=' || b.customer_name, ''), coalesce('=' || b.customer_email, '')) <> (
  a.customer_id, a.transaction_date, a.transaction_amount, a.transaction_status, a.transaction_type, a.qtty, a.price,
  coalesce('=' || a.customer_name, ''), coalesce('=' || a.customer_email, '')))
"""


def expire_customer_details(spark: SparkSession, root: str, new_root: str, months: int = 24) -> DataFrame:
    """Write a successor of the store without names and emails of long inactive customers.

    A customer has expired if their latest transaction over all stored runs lies more than
    ``months`` months before the latest of all.  The new store under ``new_root`` appears in
    one step and holds every run with all its rows, so all figures stay the same, and none of
    its files holds a cleared name or email.  The old store is left as it is: switch the
    readers to the new one, then delete it, with its quarantine.  Returns ``customer_id``, ``last_date`` and
    ``rows_cleared`` of each expired customer that had a name or an email."""
    checkpoint_dir(spark)
    store = SnapshotStore(spark, root)
    rows = store.scan(withdrawn=True)
    cutoff = rows.agg(window_start(F.max("transaction_date"), months)).first()[0]
    named = F.col("customer_name").isNotNull() | F.col("customer_email").isNotNull()
    expired = (rows.groupBy("customer_id").agg(F.max("transaction_date").alias("last_date"), F.count_if(named).alias("rows_cleared"))
               .where((F.col("last_date") < F.lit(cutoff)) & (F.col("rows_cleared") > 0) & F.col("customer_id").isNotNull())
               .checkpoint())
    marked = join_dimension(rows, expired.select("customer_id", F.lit(True).alias("_expired")), "customer_id", "left")
    for column in ("customer_name", "customer_email"):
        marked = marked.withColumn(column, F.when(F.col("_expired").isNull(), F.col(column)))
    store.write_successor(marked, new_root)
    return expired


EXPIRED_CUSTOMERS_SQL = """
SELECT customer_id, max(transaction_date) AS last_date,
       count(*) FILTER (WHERE customer_name IS NOT NULL OR customer_email IS NOT NULL) AS rows_cleared
FROM tx_snapshots GROUP BY 1
HAVING rows_cleared > 0 AND last_date < (SELECT max(transaction_date) - INTERVAL 24 MONTH FROM tx_snapshots)
"""


def _landed_by(run_times: dict[str, int]) -> Column:
    """The runs as an array of (run_id, at), in order of time; one entry per run."""
    return F.array(*[F.struct(F.lit(run).alias("run_id"), F.lit(at).alias("at")) for run, at in sorted(run_times.items())])


def _first_copies(feed: DataFrame, columns: tuple[str, ...], side: str) -> DataFrame:
    """Every row that was its id's first delivered copy at some time, with that stretch of time.

    A row is first from its landing until a row before it in file order lands."""
    earlier = Window.partitionBy("transaction_id").orderBy(*FILE_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    landed = F.unix_micros("landed_at")
    return (feed.where(F.col("transaction_id").isNotNull()).withColumn(f"_from_{side}", landed)
            .withColumn(f"_until_{side}", F.min(landed).over(earlier))
            .where(f"_until_{side} IS NULL OR _from_{side} < _until_{side}").select(*columns, f"_from_{side}", f"_until_{side}"))


def rows_by_run(headers: DataFrame, details: DataFrame, customers: DataFrame, run_times: dict[str, int]) -> DataFrame:
    """The clean transactions with the runs that hold them (array ``run_id``), judged by the files landed by each run's time.

    ``run_times`` maps run ids to microseconds since 1970.  The feeds are joined and cleaned once
    for all runs: each first copy carries the stretch of time in which it was first, and a clean
    row belongs to every run within the stretches of its header and detail."""
    joined = _first_copies(typed(headers), HEADER_COLUMNS, "h").join(
        _first_copies(typed(details), ("transaction_id", "transaction_type", "qtty", "price"), "d"), "transaction_id")
    joined = (joined.withColumn("_from", F.greatest("_from_h", "_from_d")).withColumn("_until", F.least("_until_h", "_until_d"))
              .where("_until IS NULL OR _from < _until"))
    within = F.filter(_landed_by(run_times), lambda r: (r["at"] >= F.col("_from")) & (F.col("_until").isNull() | (r["at"] < F.col("_until"))))
    # Rows of no run go before the customers are joined.
    joined = joined.withColumn("run_id", within["run_id"]).where(F.size("run_id") > 0).drop("_from", "_until")
    return valid_rows(joined, customers).select(*CLEAN_COLUMNS, "run_id")


def reprocess_runs(spark: SparkSession, root: str, headers: DataFrame, details: DataFrame, customers: DataFrame) -> DataFrame:
    """Rebuild the snapshot of every run in the store from the raw files that had landed by then.

    The feeds are bound ones with ``landed_at``; the customer feed is used whole.  All runs are
    switched in one step.  Returns per run ``raw_records`` (header rows landed by then),
    ``clean_records`` and ``removed_records``.  A run id is the run's UTC time."""
    store = SnapshotStore(spark, root)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    times = {run: int((datetime.strptime(run, RUN_ID_FORMAT).replace(tzinfo=timezone.utc) - epoch).total_seconds()) * 1_000_000
             for run in store.published_runs()}
    if times:
        store.replace_runs(list(times), rows_by_run(headers, details, customers, times), retired=False)
    clean = {r["run_id"]: r["count"] for r in store.scan().groupBy("run_id").count().collect()}  # one row per run
    first_run = F.filter(_landed_by(times), lambda r: r["at"] >= F.unix_micros("landed_at"))["run_id"] if times else F.array()
    landed = {r["run_id"]: r["count"] for r in headers.select(F.try_element_at(first_run, F.lit(1)).alias("run_id"))
              .where("run_id IS NOT NULL").groupBy("run_id").count().collect()}  # one row per run
    report, raw = [], 0
    for run in sorted(times):
        raw += landed.get(run, 0)
        report.append((run, raw, clean.get(run, 0), raw - clean.get(run, 0)))
    return spark.createDataFrame(report, "run_id string, raw_records long, clean_records long, removed_records long")
