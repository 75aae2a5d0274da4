"""Stored tables after stopped writes, views over a growing store, and values at the edges of the feeds."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tally.functions.parse import parse_iso_date
from tally.plans import models
from tally.plans.history import upsert_curated_runs
from tally.plans.publish import publish_views
from tally.sources import adapter
from tally.sources.snapshots import SnapshotStore

ROW = "transaction_id string, customer_id string, transaction_date date, transaction_amount double, transaction_status string, " \
      "transaction_type string, qtty double, price double, customer_name string, customer_email string, run_id string"


def _rows(spark, *ids, run="20240101_000000"):
    return spark.createDataFrame([(i, "C1", dt.date(2024, 1, 5), 10.0, "approved", "buy", 1.0, 2.0, "Ana", None, run) for i in ids], ROW)


def test_views_show_runs_written_after_publishing(spark, scratch):
    store = SnapshotStore(spark, f"{scratch}/store")
    store.write(_rows(spark, "T1", "T2"), "20240101_000000")
    first = {r.view_name: r.row_count for r in publish_views(spark, store.root, scratch, "tally_growing").collect()}
    assert first["v_transactions"] == 2 and first["v_aprovadas_por_mes"] == 1
    store.write(_rows(spark, "T2", "T3"), "20240201_000000")
    assert spark.table("tally_growing.v_transactions").count() == 3
    assert spark.table("tally_growing.v_aprovadas_por_mes").first().approved_count == 3


def test_curated_table_passes_over_a_stopped_write(spark, scratch):
    assert upsert_curated_runs(spark, _rows(spark, "T1", "T2"), scratch).count() == 2
    # A version whose write was stopped: some files, no success marker.
    _rows(spark, "T9").write.parquet(f"{scratch}/v=2")
    os.rename(f"{scratch}/v=2/_SUCCESS", f"{scratch}/stopped")
    both = _rows(spark, "T1", "T2").unionByName(_rows(spark, "T3", run="20240201_000000"))
    assert {r.transaction_id for r in upsert_curated_runs(spark, both, scratch).collect()} == {"T1", "T2", "T3"}


def test_quarantine_survives_a_stop_before_publishing(spark, scratch):
    store = SnapshotStore(spark, scratch)
    rows = spark.createDataFrame([("f", 1, "T1", "amount")], "src_file string, src_line long, transaction_id string, reason string")
    store.write_quarantine(rows, "20240101_000000")
    store.write_quarantine(rows, "20240101_000000")
    assert not store.is_published("20240101_000000")
    assert spark.read.parquet(f"{scratch}/_quarantine/run_id=20240101_000000").count() == 1


def test_order_keys_of_ten_digits_stay_apart(spark):
    lines = spark.createDataFrame([(1234567890, 1, 0.0, 5.0), (1234567891, 1, 2.0, 5.0), (7, 1, 1.0, 5.0)],
                                  "l_orderkey long, l_linenumber int, l_quantity double, l_extendedprice double").withColumns(
        {"l_partkey": F.lit(1), "l_suppkey": F.lit(1), "l_linestatus": F.lit("O")})
    found = {r.transaction_id: r.price for r in adapter.details_from_lineitem(lines).collect()}
    assert found == {"T1234567890": None, "T1234567891": 2.5, "T000000007": 5.0}


def test_a_date_with_a_line_break_is_no_date(spark):
    texts = spark.createDataFrame([("2024-01-05",), ("2024-01-05\n",), ("2024-01-05 10:00",)], "t string")
    assert [r[0] for r in texts.select(parse_iso_date("t")).collect()] == [dt.date(2024, 1, 5), None, dt.date(2024, 1, 5)]


def test_segments_carry_exact_counts(spark):
    tx = spark.range(400).select(
        F.concat(F.lit("C"), F.floor(F.sqrt("id"))).alias("customer_id"), (F.col("id") + 0.1).alias("transaction_amount"),
        F.when(F.col("id") % 3 == 0, "rejected").otherwise("approved").alias("transaction_status"),
        F.when(F.col("id") % 2 == 0, "buy").otherwise("sell").alias("transaction_type"))
    want = {r.customer_id: r["count"] for r in tx.groupBy("customer_id").count().collect()}
    assert {r.customer_id: r.transactions for r in models.customer_segments(tx).collect()} == want
