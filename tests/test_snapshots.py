"""ETL runs, the snapshot store and the history jobs, on tables built here."""

# Every transaction, customer, name and e-mail address in these tests is made up.

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tally.plans.curated import curated_transactions
from tally.plans.etl import resume_etl_run, run_etl
from tally.plans.history import (compact_snapshot_history, customer_dimension_rows, import_snapshots,
                                 snapshot_run_diff, upsert_curated_runs, upsert_customer_dimension)
from tally.schema import SNAPSHOT_SCHEMA
from tally.sources.snapshots import scan_snapshots

H = "transaction_status string, transaction_id string, customer_id string, transaction_date string, transaction_amount string, src_file string, src_line long, extra string"
D = "transaction_id string, transaction_type string, qtty string, price string, src_file string, src_line long"
C = "customer_id string, customer_name string, customer_email string, src_file string, src_line long"


def _raw(spark, details=None):
    headers = spark.createDataFrame([("approved", "T1", "C1", "2023-01-01", "10", "f", 2, "x"),
                                     ("pending", "T2", "C2", "2023-01-02", "5", "f", 3, "x"),
                                     ("approved", "T3", "C1", "2023-01-03", "7", "f", 4, "x")], H)
    if details is None:
        details = [("T1", "buy", "1", "2", "d", 2), ("T2", "sell", "1", "2", "d", 3), ("T9", "buy", "1", "2", "d", 4)]
    return {"headers": headers, "details": spark.createDataFrame(details, D),
            "customers": spark.createDataFrame([("C01", "Ana", "ana@example.com", "c", 2)], C)}


def test_run_report_counts_and_snapshot_round_trip(spark, scratch):
    report = run_etl(spark, _raw(spark), scratch, "20240101_000000").first()
    assert (report["status"], report["raw_records"], report["clean_records"], report["removed_records"]) == (
        "success", 3, 2, 1)
    assert report["columns"][0] == "transaction_id" and report["message"] is None
    rows = scan_snapshots(spark, scratch).collect()
    assert sorted(r["transaction_id"] for r in rows) == ["T1", "T2"] and {r["run_id"] for r in rows} == {"20240101_000000"}


def test_empty_details_remove_every_header(spark, scratch):
    report = run_etl(spark, _raw(spark, details=[]), scratch, "20240101_000000").first()
    assert (report["raw_records"], report["clean_records"], report["removed_records"]) == (3, 0, 3)


def test_reused_run_id_and_missing_column_are_errors(spark, scratch):
    assert run_etl(spark, _raw(spark), scratch, "20240101_000000").first()["status"] == "success"
    again = run_etl(spark, _raw(spark), scratch, "20240101_000000").first()
    assert again["status"] == "error" and "already" in again["message"] and again["raw_records"] is None
    raw = _raw(spark)
    raw["details"] = raw["details"].drop("price")
    bad = run_etl(spark, raw, scratch, "20240102_000000").first()
    assert bad["status"] == "error" and "price" in bad["message"]
    assert scan_snapshots(spark, scratch).select("run_id").distinct().count() == 1


def test_resume_ignores_partial_output_and_refuses_completed_runs(spark, scratch):
    raw = _raw(spark)
    # A stopped attempt leaves partial files in its private folder.
    spark.createDataFrame([("T1",)], "transaction_id string").write.parquet(f"{scratch}/_attempts/20240101_000000/dead")
    first = resume_etl_run(spark, raw, scratch, "20240101_000000").first()
    assert first["status"] == "success" and first["clean_records"] == 2
    assert scan_snapshots(spark, scratch).count() == 2
    assert resume_etl_run(spark, raw, scratch, "20240101_000000").first()["status"] == "error"


def _snapshots(spark):
    rows = [
        ("T1", "C1", dt.date(2024, 1, 5), 10.0, "approved", "buy", 1.0, 2.0, "Ana", None, "r1"),
        ("T1", "C1", dt.date(2024, 1, 9), 10.0, "approved", "buy", 1.0, 2.0, "Ana", None, "r2"),
        ("T2", "C2", dt.date(2024, 1, 5), 11.0, "pending", "sell", 1.0, 2.0, None, None, "r1"),
        ("T2", "C2", dt.date(2024, 1, 5), 12.0, "pending", "sell", 1.0, 2.0, None, None, "r2"),
        ("T3", "C3", dt.date(2024, 1, 6), 13.0, "rejected", "sell", 1.0, 2.0, None, None, "r1"),
        ("T4", "C4", dt.date(2024, 1, 7), 14.0, "approved", "buy", 1.0, 2.0, None, None, "r2"),
        ("T4", "C4", dt.date(2024, 1, 7), 14.0, "approved", "buy", 1.0, 2.0, None, None, "r2"),
    ]
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def test_curated_keeps_earliest_date_then_newest_run(spark):
    got = {r["transaction_id"]: r for r in curated_transactions(_snapshots(spark)).collect()}
    assert got["T1"]["transaction_date"] == dt.date(2024, 1, 5)
    assert got["T2"]["transaction_amount"] == 12.0
    assert set(got) == {"T1", "T2", "T3", "T4"} and got["T4"]["total_value"] == 2.0


def test_run_diff(spark):
    got = {r["run_id"]: r.asDict() for r in snapshot_run_diff(_snapshots(spark)).collect()}
    assert got["r1"] == {"run_id": "r1", "added": 3, "removed": 0, "changed": 0, "unchanged": 0, "repeated_rows": 0}
    assert got["r2"] == {"run_id": "r2", "added": 1, "removed": 1, "changed": 2, "unchanged": 0, "repeated_rows": 1}


def test_compaction_is_idempotent_and_keeps_the_curated_table(spark, scratch):
    snaps = _snapshots(spark)
    store = f"{scratch}/store"
    import_snapshots(spark, snaps, store)
    before = sorted(map(tuple, curated_transactions(scan_snapshots(spark, store)).collect()))
    first = {r["run_id"]: (r["rows_before"], r["rows_after"]) for r in compact_snapshot_history(spark, store).collect()}
    assert first == {"r1": (3, 3), "r2": (4, 3)}
    second = {r["run_id"]: (r["rows_before"], r["rows_after"]) for r in compact_snapshot_history(spark, store).collect()}
    assert second == {"r1": (3, 3), "r2": (3, 3)}
    assert sorted(map(tuple, curated_transactions(scan_snapshots(spark, store)).collect())) == before


def test_incremental_upsert_equals_the_curated_table(spark, scratch):
    snaps = _snapshots(spark)
    got = upsert_curated_runs(spark, snaps, f"{scratch}/curated")
    want = curated_transactions(snaps)
    assert sorted(map(tuple, got.drop("run_id").collect())) == sorted(map(tuple, want.collect()))
    again = upsert_curated_runs(spark, snaps, f"{scratch}/curated")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))


def test_customer_upserts_by_file_equal_one_pass(spark):
    rows = [("C01", "Ana", "a@example.com", "f1", 2), ("C2", "Bia", None, "f1", 3),
            ("C1", "Other", "o@example.com", "f2", 2), ("C3", "Caio", "c@example.com", "f2", 3), (None, "x", "y", "f2", 4)]
    feed = spark.createDataFrame(rows, C)
    once = sorted(map(tuple, customer_dimension_rows(feed).collect()))
    step = upsert_customer_dimension(None, feed.where(F.col("src_file") == "f1"))
    step = upsert_customer_dimension(step, feed.where(F.col("src_file") == "f2"))
    assert sorted(map(tuple, step.select(*customer_dimension_rows(feed).columns).collect())) == once
    assert [r for r in once if r[0] == "C1"][0][1:] == ("Ana", "a@example.com", "f1", 2, 2)


def _write(path, header, rows):
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")


def test_etl_from_csv_files(spark, scratch):
    from tally.plans.cleaning import clean_transactions
    from tally.sources.feeds import bind_feed, read_csv_feeds

    raw_dir = f"{scratch}/raw"
    import os
    os.makedirs(raw_dir)
    # Invented rows: a later file repeats T2 with another amount, T4 has a bad date,
    # customer C01 is listed zero-padded, C7 is unknown.
    _write(f"{raw_dir}/transactions_file1_20240101_000.csv",
           "transaction_id,customer_id,transaction_date,transaction_amount,transaction_status",
           [("T1", "C1", "2024-01-01", "10.50", "approved"), ("T2", "C7", "2024-01-01", "5", "pending"),
            ("T4", "C1", "2024-02-30", "1", "approved")])
    _write(f"{raw_dir}/transactions_file1_20240102_000.csv",
           "transaction_status,transaction_amount,transaction_date,customer_id,transaction_id",
           [("approved", "99", "2024-01-02", "C1", "T2"), ("rejected", "7", "2024-01-02", " C0001 ", "T3")])
    _write(f"{raw_dir}/transactions_file2_20240102_000.csv", "transaction_id,transaction_type,qtty,price",
           [("T1", "buy", "2", "5.25"), ("T2", "sell", "1", "5"), ("T3", "buy", "1", "7"), ("T4", "buy", "1", "1")])
    _write(f"{raw_dir}/customers_file3_000.csv", "customer_id,customer_name,customer_email",
           [("C01", "Ana", "ana@example.com")])
    feeds = read_csv_feeds(spark, raw_dir)
    lines = {(r["src_file"], r["src_line"]): r["transaction_id"] for r in feeds["headers"].collect()}
    assert lines[("transactions_file1_20240102_000.csv", 3)] == "T3"
    report = run_etl(spark, feeds, f"{scratch}/store", "20240103_000000").first()
    assert (report["raw_records"], report["clean_records"], report["removed_records"]) == (5, 3, 2)
    got = {r["transaction_id"]: r for r in scan_snapshots(spark, f"{scratch}/store").collect()}
    assert got["T2"]["transaction_amount"] == 5.0 and got["T2"]["customer_name"] is None
    assert got["T3"]["customer_id"] == "C1" and got["T3"]["customer_name"] == "Ana"
    bound = [bind_feed(feeds[f], f) for f in ("headers", "details", "customers")]
    assert sorted(map(tuple, clean_transactions(*bound).collect())) == sorted(
        tuple(r[:-1]) for r in scan_snapshots(spark, f"{scratch}/store").collect())


def test_publish_views_by_name(spark, scratch, sf001):
    import os

    from tally import jobs
    from tally.plans.publish import publish_views

    path = os.path.join(sf001, "tx_snapshots.parquet")
    first = {r["view_name"]: r["row_count"] for r in publish_views(spark, path, scratch, "tally_test").collect()}
    assert first == {"v_transactions": jobs.curated_transactions(spark, sf001).count(),
                     "v_aprovadas_por_mes": jobs.approved_by_month(spark, sf001).count(),
                     "v_top_cliente_3m": jobs.customer_volume(spark, sf001).count(),
                     "v_media_rejeicoes_mes": 1,
                     "v_preco_medio_estoque": jobs.inventory_avg_cost(spark, sf001).count()}
    again = {r["view_name"]: r["row_count"] for r in publish_views(spark, path, scratch, "tally_test").collect()}
    assert again == first
    got = spark.sql("SELECT avg_rejections_per_month FROM tally_test.v_media_rejeicoes_mes").first()[0]
    assert got == jobs.avg_monthly_rejections(spark, sf001).first()[0]


def test_time_travel_over_a_store(spark, scratch):
    from tally.plans.curated import snapshot_as_of

    store = f"{scratch}/store"
    assert run_etl(spark, _raw(spark), store, "20240101_000000").first()["status"] == "success"
    later = _raw(spark, details=[("T1", "buy", "1", "2", "d", 2), ("T3", "sell", "3", "4", "d", 3)])
    assert run_etl(spark, later, store, "20240201_000000").first()["status"] == "success"
    snaps = scan_snapshots(spark, store)
    first = sorted(r["transaction_id"] for r in snapshot_as_of(snaps, "20240101_000000").collect())
    both = sorted(r["transaction_id"] for r in snapshot_as_of(snaps, "20241231_000000").collect())
    assert first == ["T1", "T2"] and both == ["T1", "T2", "T3"]
    assert snapshot_as_of(snaps, "20231231_000000").count() == 0


def test_csv_file_missing_a_column_gives_an_error_report(spark, scratch):
    import os

    from tally.sources.feeds import read_csv_feeds

    raw_dir = f"{scratch}/raw"
    os.makedirs(raw_dir)
    _write(f"{raw_dir}/transactions_file1_20240101_000.csv",
           "transaction_id,customer_id,transaction_date,transaction_amount,transaction_status",
           [("T1", "C1", "2024-01-01", "10", "approved")])
    # The second header file lacks the status column.
    _write(f"{raw_dir}/transactions_file1_20240102_000.csv", "transaction_id,customer_id,transaction_date,transaction_amount",
           [("T2", "C1", "2024-01-02", "5")])
    _write(f"{raw_dir}/transactions_file2_20240102_000.csv", "transaction_id,transaction_type,qtty,price",
           [("T1", "buy", "1", "2")])
    _write(f"{raw_dir}/customers_file3_000.csv", "customer_id,customer_name,customer_email", [("C1", "Ana", "a@example.com")])
    report = run_etl(spark, read_csv_feeds(spark, raw_dir), f"{scratch}/store", "20240103_000000").first()
    assert report["status"] == "error" and "transaction_status" in report["message"]
    assert not os.path.exists(f"{scratch}/store/run_id=20240103_000000")


def test_quarantine_is_written_next_to_the_snapshot(spark, scratch):
    report = run_etl(spark, _raw(spark), f"{scratch}/store", "20240101_000000", write_quarantine=True).first()
    quarantine = spark.read.parquet(f"{scratch}/store/_quarantine/run_id=20240101_000000")
    assert quarantine.count() == report["removed_records"] == 1
    assert quarantine.first()["reason"] == "no_detail"
    # Readers of the store do not see the quarantine.
    assert scan_snapshots(spark, f"{scratch}/store").count() == report["clean_records"]
