"""One ETL run: read the three feeds, clean them, write a new run snapshot, report.

A run is a single Spark write of the cleaning plan.  The report counts the header rows
(every delivered row, repeats and bad rows included) and the rows of the published
snapshot; removed rows are the difference (orphan details are not counted).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tally.plans.cleaning import classify_header_rows, clean_transactions
from tally.plans.publish import publish_views
from tally.schema import CLEAN_COLUMNS
from tally.sources.feeds import bind_feed, missing_columns, read_csv_feeds
from tally.sources.snapshots import SnapshotExistsError, SnapshotStore, new_run_id

REPORT_SCHEMA = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("raw_records", T.LongType()),
    T.StructField("clean_records", T.LongType()),
    T.StructField("removed_records", T.LongType()),
    T.StructField("output_path", T.StringType()),
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("message", T.StringType()),
])


def _report(spark: SparkSession, **values) -> DataFrame:
    row = {f.name: values.get(f.name) for f in REPORT_SCHEMA.fields}
    return spark.createDataFrame([row], REPORT_SCHEMA)


def _error(spark: SparkSession, message: str) -> DataFrame:
    return _report(spark, status="error", message=message)


def _check_feeds(raw_feeds: dict[str, DataFrame]) -> str | None:
    problems = [f"{feed} feed lacks required column(s): {', '.join(m)}"
                for feed, df in raw_feeds.items() if (m := missing_columns(df, feed))]
    return "; ".join(problems) or None


def run_etl(spark: SparkSession, raw_feeds: dict[str, DataFrame], root: str, run_id: str | None = None,
            write_quarantine: bool = False, **orders) -> DataFrame:
    """Run the ETL once and return the one-row report.

    ``raw_feeds`` maps headers/details/customers to raw feed tables (any column order,
    extra columns allowed).  A missing column or a reused ``run_id`` gives an error
    report and writes nothing.  With ``write_quarantine`` the removed header rows and
    their reasons are written next to the snapshot under ``root/_quarantine``.
    """
    run_id = run_id or new_run_id()
    problem = _check_feeds(raw_feeds)
    if problem:
        return _error(spark, problem)
    store = SnapshotStore(spark, root)
    if store.is_published(run_id):
        return _error(spark, f"run {run_id} was already written")
    headers, details, customers = (bind_feed(raw_feeds[f], f) for f in ("headers", "details", "customers"))
    if write_quarantine:
        rows = classify_header_rows(headers, details, customers, **orders).persist()
        clean = rows.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
        quarantine = rows.where(F.col("reason").isNotNull()).select("src_file", "src_line", "transaction_id", "reason")
    else:
        clean = clean_transactions(headers, details, customers, sort=False, **orders)
    if write_quarantine:
        # Before publishing: a run that stops in between is simply run again.
        store.write_quarantine(quarantine, run_id)
    try:
        path = store.write(clean, run_id)
    except SnapshotExistsError as exc:
        return _error(spark, str(exc))
    if write_quarantine:
        rows.unpersist()
    raw_records = headers.count()
    clean_records = spark.read.parquet(path).count()
    report = dict(status="success", raw_records=raw_records, clean_records=clean_records,
                  removed_records=raw_records - clean_records, output_path=path, columns=list(CLEAN_COLUMNS))
    store.record(run_id, report)
    return _report(spark, **report)


def resume_etl_run(spark: SparkSession, raw_feeds: dict[str, DataFrame], root: str, run_id: str, **orders) -> DataFrame:
    """Finish a run whose earlier attempt stopped before publishing.

    Output of stopped attempts sits in private attempt folders that are never published
    or read, so it is discarded by construction; the run is written again from the feeds
    and published once complete.  Resuming a run that already completed is an error."""
    store = SnapshotStore(spark, root)
    if store.is_published(run_id):
        return _error(spark, f"run {run_id} already completed")
    return run_etl(spark, raw_feeds, root, run_id, **orders)


def daily_run(spark: SparkSession, landing_dir: str, root: str, run_id: str | None = None, tables_root: str | None = None,
              database: str = "tally") -> tuple[DataFrame, DataFrame]:
    """The whole daily run: clean the CSV files of ``landing_dir``, add them to the store under
    ``root`` as run ``run_id`` and publish the views over all runs.

    Returns the run report and the curated view.  Fields may hold line breaks, so each file is
    read by one task.  A missing column or a run id already stored raises ``RuntimeError``
    and leaves the store unchanged."""
    report = run_etl(spark, read_csv_feeds(spark, landing_dir, multi_line=True), root, run_id)
    outcome = report.first()
    if outcome["status"] != "success":
        raise RuntimeError(outcome["message"])
    publish_views(spark, root, tables_root or f"{root.rstrip('/')}/_views", database)
    return report, spark.table(f"{database}.v_transactions")
