"""Jobs over the history of run snapshots: change capture between runs, compaction,
the incrementally maintained curated table and the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tally.functions import normalize_customer_id
from tally.operators.dedup import keep_first
from tally.plans.curated import latest_row_order, winning_rows, with_total_value
from tally.schema import CLEAN_COLUMNS
from tally.sources.files import HadoopFiles
from tally.sources.snapshots import SnapshotStore


def snapshot_run_diff(snapshots: DataFrame) -> DataFrame:
    """Per run (in run_id order): ids added, removed, changed and unchanged against the
    previous run's distinct rows, and rows the run stored more than once.

    Each run's distinct rows are keyed by (next run, id) on the previous side and (run,
    id) on the current side, so one full outer join compares every consecutive pair.
    Rows of one run with the same id are identical copies, so a run's distinct rows are
    its distinct (run, id) pairs: de-duplicating on those two columns partitions the rows
    the way the join needs them."""
    distinct = snapshots.select(*CLEAN_COLUMNS, "run_id").dropDuplicates(["run_id", "transaction_id"])
    runs = snapshots.groupBy("run_id").agg(F.count(F.lit(1)).alias("_rows"))
    runs = runs.withColumn("_next", F.lead("run_id").over(Window.orderBy("run_id")))  # one row per run
    row = F.struct(*[c for c in CLEAN_COLUMNS if c != "transaction_id"])
    cur = distinct.select("run_id", "transaction_id", row.alias("_cur"))
    prev = (distinct.join(F.broadcast(runs.select("run_id", "_next")), "run_id")
            .where(F.col("_next").isNotNull())
            .select(F.col("_next").alias("run_id"), "transaction_id", row.alias("_prev")))
    both = cur.join(prev, ["run_id", "transaction_id"], "full_outer")
    counts = both.groupBy("run_id").agg(
        F.count_if(F.col("_prev").isNull()).alias("added"),
        F.count_if(F.col("_cur").isNull()).alias("removed"),
        F.count_if(F.col("_cur").isNotNull() & F.col("_prev").isNotNull() & ~F.col("_cur").eqNullSafe(F.col("_prev"))).alias("changed"),
        F.count_if(F.col("_cur").isNotNull() & F.col("_prev").isNotNull() & F.col("_cur").eqNullSafe(F.col("_prev"))).alias("unchanged"))
    distinct_rows = distinct.groupBy("run_id").agg(F.count(F.lit(1)).alias("_distinct"))
    return (runs.join(distinct_rows, "run_id").join(counts, "run_id", "left")
            .select("run_id", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("added", "removed", "changed", "unchanged")],
                    (F.col("_rows") - F.col("_distinct")).alias("repeated_rows")))


def import_snapshots(spark: SparkSession, snapshots: DataFrame, root: str) -> SnapshotStore:
    """Load a flat export of snapshots (with ``run_id``) into a store, one folder per run."""
    store = SnapshotStore(spark, root)
    snapshots.select(*CLEAN_COLUMNS, "run_id").write.mode("errorifexists").partitionBy("run_id").parquet(store.root)
    return store


def compact_snapshot_history(spark: SparkSession, root: str, rows_per_file: int = 5_000_000) -> DataFrame:
    """Rewrite the runs of the store into date-ordered files of at most ``rows_per_file``
    rows, with rows identical in every column kept once; returns ``run_id, rows_before,
    rows_after``.

    All runs are switched in one step, so a reader sees the old or the new files.  Runs that
    were rewritten before and repeat no row are left alone, so a second compaction changes nothing."""
    store = SnapshotStore(spark, root)
    rows = store.scan()
    distinct = rows.distinct()
    counts = (rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_before"))
              .join(distinct.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_after")), "run_id")).collect()  # one row per run
    rewritten = store.rewritten_runs()
    todo = sorted(c["run_id"] for c in counts if c["rows_before"] > c["rows_after"] or c["run_id"] not in rewritten)
    if todo:
        store.replace_runs(todo, distinct.where(F.col("run_id").isin(todo)), rows_per_file)
    return spark.createDataFrame(counts, "run_id string, rows_before long, rows_after long")


def retire_old_runs(spark: SparkSession, root: str, keep_runs: int = 2) -> DataFrame:
    """Reduce all runs but the newest ``keep_runs`` to the rows that the curated table can
    still need: per transaction the one with the earliest date, then from the newest run.

    The curated table stays the same, also as of the newest retired run and every later one.
    Returns per run ``run_id``, ``retired``, ``rows_before`` and ``rows_after``.  All runs are
    switched in one step; retiring again removes nothing more."""
    store = SnapshotStore(spark, root)
    before = {r["run_id"]: r["count"] for r in store.scan().groupBy("run_id").count().collect()}  # one row per run
    old = sorted(before)[:max(0, len(before) - keep_runs)]
    if old:
        store.replace_runs(old, winning_rows(store.scan().where(F.col("run_id").isin(old))), retired=True)
    after = {r["run_id"]: r["count"] for r in store.scan().groupBy("run_id").count().collect()}
    return spark.createDataFrame([(run, run in old, n, after.get(run, 0)) for run, n in sorted(before.items())],
                                 "run_id string, retired boolean, rows_before long, rows_after long")


def transaction_version_history(snapshots: DataFrame) -> DataFrame:
    """Each version of a transaction with the runs in which it held.

    One row per id and unbroken stretch of successive runs with the same ten clean columns:
    these, ``first_run``, ``last_run`` and ``is_current`` (the stretch reaches the newest run).
    The rows with ``first_run <= run <= last_run`` are exactly those of a run.  Rows that a
    run repeats count once.  One shuffle by id; a window holds one id's few versions."""
    runs = snapshots.select("run_id").distinct().withColumn("_run", F.row_number().over(Window.orderBy("run_id")))  # one row per run
    runs = runs.withColumn("_newest", F.max("_run").over(Window.partitionBy()))
    version = F.struct(*[c for c in CLEAN_COLUMNS if c != "transaction_id"])
    by_id = Window.partitionBy("transaction_id").orderBy("_run")
    rows = (snapshots.select("transaction_id", "run_id", version.alias("_version")).join(F.broadcast(runs), "run_id")
            .withColumn("_same", F.col("_version").eqNullSafe(F.lag("_version").over(by_id))
                        & (F.col("_run") - F.lag("_run").over(by_id) <= 1))
            .withColumn("_stretch", F.count_if(~F.coalesce("_same", F.lit(False))).over(by_id.rowsBetween(Window.unboundedPreceding, 0))))
    return (rows.groupBy("transaction_id", "_stretch")
            .agg(F.first("_version").alias("_v"), F.min("run_id").alias("first_run"), F.max("run_id").alias("last_run"),
                 F.max(F.col("_run") == F.col("_newest")).alias("is_current"))
            .select("transaction_id", "_v.*", "first_run", "last_run", "is_current"))


TRANSACTION_VERSION_HISTORY_SQL = """
WITH runs AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS run FROM (SELECT DISTINCT run_id FROM tx_snapshots)),
d AS (SELECT DISTINCT s.*, run FROM tx_snapshots s JOIN runs USING (run_id)),
islands AS (
  SELECT *, run - row_number() OVER (
    PARTITION BY transaction_id, customer_id, transaction_date, transaction_amount, transaction_status, transaction_type,
                 qtty, price, customer_name, customer_email ORDER BY run) AS island FROM d)
SELECT transaction_id, customer_id, transaction_date, transaction_amount, transaction_status, transaction_type, qtty, price,
       customer_name, customer_email, min(run_id) AS first_run, max(run_id) AS last_run,
       max(run) = (SELECT max(run) FROM runs) AS is_current
FROM islands GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, island
"""


def merge_run(stored: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge one run's snapshot rows into the stored curated table (with ``run_id``): new
    ids are inserted; a stored row is replaced by an earlier date, or an equal date from
    a greater run id.  Merging the same run again changes nothing."""
    rows = incoming.select(*CLEAN_COLUMNS, "run_id")
    if stored is not None:
        rows = stored.select(*CLEAN_COLUMNS, "run_id").unionByName(rows)
    w = Window.partitionBy("transaction_id").orderBy(*latest_row_order())
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def _complete_versions(fs: HadoopFiles) -> tuple[list[int], int]:
    """Versions of a stored table that were written to the end, and the highest number in use.

    A write that was stopped leaves a folder without the ``_SUCCESS`` file; it is passed over
    and its number is not used again."""
    numbers = sorted(int(n.split("=", 1)[1]) for n in fs.list_names() if n.startswith("v="))
    return [n for n in numbers if fs.exists(f"v={n}", "_SUCCESS")], numbers[-1] if numbers else 0


def upsert_curated_runs(spark: SparkSession, snapshots: DataFrame, table_root: str) -> DataFrame:
    """Merge the runs of ``snapshots`` one at a time, in run id order, into a curated table
    persisted under ``table_root``.

    Each merge writes a new table version ``v=<n>`` and records the merged run in
    ``_merged/<run_id>``; runs already recorded are skipped, so re-running is idempotent.
    Returns the final table with ``total_value`` and the kept row's ``run_id``."""
    fs = HadoopFiles(spark, table_root)
    runs = [r["run_id"] for r in snapshots.select("run_id").distinct().orderBy("run_id").collect()]
    versions, newest = _complete_versions(fs)
    merged = set(fs.list_names("_merged"))
    version = newest
    stored = spark.read.parquet(f"{table_root}/v={versions[-1]}") if versions else None
    for run_id in runs:
        if run_id in merged:
            continue
        table = merge_run(stored, snapshots.where(F.col("run_id") == run_id))
        version += 1
        table.write.mode("errorifexists").parquet(f"{table_root}/v={version}")
        fs.mkdirs("_merged")
        fs.write_text(str(version), "_merged", run_id)
        stored = spark.read.parquet(f"{table_root}/v={version}")
    if stored is None:
        stored = spark.createDataFrame([], snapshots.select(*CLEAN_COLUMNS, "run_id").schema)
    return with_total_value(stored.select(*CLEAN_COLUMNS, "run_id")).select(*CLEAN_COLUMNS, "total_value", "run_id")


def customer_dimension_rows(customers: DataFrame) -> DataFrame:
    """One entry per normalized customer id: the first listing's raw name, email, file
    and line, and how many listings the id has."""
    normalized = customers.withColumn("customer_id", normalize_customer_id("customer_id")).where(
        F.col("customer_id").isNotNull())
    listings = normalized.groupBy("customer_id").agg(F.count(F.lit(1)).alias("listings"))
    first = keep_first(normalized, ["customer_id"], ["src_file", "src_line"]).select(
        "customer_id", "customer_name", "customer_email", "src_file", "src_line")
    return first.join(listings, "customer_id")


def upsert_customer_dimension(existing: DataFrame | None, customers: DataFrame) -> DataFrame:
    """Upsert later feed files into the dimension: new ids are inserted, existing entries
    keep their name, email and source, and listings add up."""
    incoming = customer_dimension_rows(customers)
    if existing is None:
        return incoming
    add = incoming.select("customer_id", F.col("listings").alias("_more"))
    kept = (existing.join(add, "customer_id", "left")
            .withColumn("listings", F.col("listings") + F.coalesce(F.col("_more"), F.lit(0))).drop("_more"))
    new = incoming.join(existing.select("customer_id"), "customer_id", "left_anti")
    return kept.unionByName(new)


def maintain_customer_dimension(spark: SparkSession, customers: DataFrame, table_root: str) -> DataFrame:
    """Upsert ``customers`` into the dimension persisted under ``table_root`` (a new
    version per upsert) and return the stored result."""
    fs = HadoopFiles(spark, table_root)
    versions, newest = _complete_versions(fs)
    existing = spark.read.parquet(f"{table_root}/v={versions[-1]}") if versions else None
    version = newest + 1
    upsert_customer_dimension(existing, customers).write.mode("errorifexists").parquet(f"{table_root}/v={version}")
    return spark.read.parquet(f"{table_root}/v={version}").select(
        "customer_id", "customer_name", "customer_email", "src_file", "src_line", "listings")


def snapshot_run_summary(snapshots: DataFrame) -> DataFrame:
    """Per run: stored rows, distinct transactions, first and last date and total amount
    of its distinct rows, to audit each run against its report."""
    distinct = snapshots.select(*CLEAN_COLUMNS, "run_id").distinct()
    stored = snapshots.groupBy("run_id").agg(F.count(F.lit(1)).alias("stored_rows"))
    per_run = distinct.groupBy("run_id").agg(
        F.count_distinct("transaction_id").alias("transactions"), F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"), F.sum("transaction_amount").alias("total_amount"))
    return stored.join(per_run, "run_id")


SNAPSHOT_RUN_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM tx_snapshots),
s AS (SELECT run_id, count(*) AS stored_rows FROM tx_snapshots GROUP BY 1)
SELECT s.run_id, s.stored_rows, count(DISTINCT d.transaction_id) AS transactions, min(d.transaction_date) AS first_date,
       max(d.transaction_date) AS last_date, sum(d.transaction_amount) AS total_amount
FROM s JOIN d USING (run_id) GROUP BY 1, 2
"""


SNAPSHOT_RUN_DIFF_SQL = """
WITH d AS (SELECT DISTINCT * FROM tx_snapshots),
runs AS (SELECT run_id, count(*) AS n, lag(run_id) OVER (ORDER BY run_id) AS prev FROM tx_snapshots GROUP BY run_id),
cur AS (SELECT r.run_id, d.* EXCLUDE (run_id) FROM runs r JOIN d ON d.run_id = r.run_id),
old AS (SELECT r.run_id, d.* EXCLUDE (run_id) FROM runs r JOIN d ON d.run_id = r.prev),
j AS (
  SELECT coalesce(c.run_id, o.run_id) AS run_id, c.transaction_id AS cid, o.transaction_id AS oid,
         (c.customer_id IS NOT DISTINCT FROM o.customer_id AND c.transaction_date IS NOT DISTINCT FROM o.transaction_date
          AND c.transaction_amount IS NOT DISTINCT FROM o.transaction_amount
          AND c.transaction_status IS NOT DISTINCT FROM o.transaction_status
          AND c.transaction_type IS NOT DISTINCT FROM o.transaction_type AND c.qtty IS NOT DISTINCT FROM o.qtty
          AND c.price IS NOT DISTINCT FROM o.price AND c.customer_name IS NOT DISTINCT FROM o.customer_name
          AND c.customer_email IS NOT DISTINCT FROM o.customer_email) AS same
  FROM cur c FULL OUTER JOIN old o ON c.run_id = o.run_id AND c.transaction_id = o.transaction_id)
SELECT r.run_id,
       count(*) FILTER (WHERE j.oid IS NULL AND j.cid IS NOT NULL) AS added,
       count(*) FILTER (WHERE j.cid IS NULL AND j.oid IS NOT NULL) AS removed,
       count(*) FILTER (WHERE j.cid IS NOT NULL AND j.oid IS NOT NULL AND NOT j.same) AS changed,
       count(*) FILTER (WHERE j.cid IS NOT NULL AND j.oid IS NOT NULL AND j.same) AS unchanged,
       r.n - (SELECT count(*) FROM d WHERE d.run_id = r.run_id) AS repeated_rows
FROM runs r LEFT JOIN j ON j.run_id = r.run_id
GROUP BY r.run_id, r.n
"""
