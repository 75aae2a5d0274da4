"""Cleaning rules on rows built here, plus the expected-result SQL on the shared tables."""

# Every transaction, customer, name and e-mail address in these tests is made up.

import os
import re

import duckdb
import pytest

from tally.plans.cleaning import (CLEAN_TRANSACTIONS_SQL, classify_header_rows, clean_transactions, quarantine_invalid_rows,
                                  removal_reason_counts)
from tally.sources.feeds import FeedSchemaError, bind_feed, load_feeds, read_csv_feed

H = "transaction_id string, customer_id string, transaction_date string, transaction_amount string, transaction_status string, src_file string, src_line long"
D = "transaction_id string, transaction_type string, qtty string, price string, src_file string, src_line long"
C = "customer_id string, customer_name string, customer_email string, src_file string, src_line long"


def _feeds(spark, headers, details, customers):
    return (bind_feed(spark.createDataFrame(headers, H), "headers"),
            bind_feed(spark.createDataFrame(details, D), "details"),
            bind_feed(spark.createDataFrame(customers, C), "customers"))


def _clean(spark, headers, details, customers):
    return {r["transaction_id"]: r.asDict() for r in clean_transactions(*_feeds(spark, headers, details, customers)).collect()}


def test_dedup_runs_before_validation(spark):
    # The first copy is invalid (negative amount): the transaction is removed.
    rows = _clean(spark, [("T1", "C1", "2023-01-01", "-1", "approved", "f1", 2),
                          ("T1", "C1", "2023-01-01", "10", "approved", "f1", 3)],
                  [("T1", "buy", "1", "2", "d1", 2)], [])
    assert rows == {}


def test_null_and_untrimmed_ids_match_nothing(spark):
    rows = _clean(spark, [(None, "C1", "2023-01-01", "10", "approved", "f", 2),
                          ("T1", "C1", "2023-01-01", "10", "approved", "f", 3)],
                  [(None, "buy", "1", "2", "d", 2), ("T1 ", "buy", "1", "2", "d", 3)], [])
    assert rows == {}


def test_first_customer_listing_wins_and_unknown_customers_stay(spark):
    rows = _clean(spark, [("T1", "C01", "2023-01-01", "10", "approved", "f", 2),
                          ("T2", "X9", "2023-01-02", "5", "pending", "f", 3),
                          ("T3", "NA", "2023-01-02", "5", "pending", "f", 4)],
                  [("T1", "buy", "1", "2", "d", 2), ("T2", "sell", "1", "2", "d", 3), ("T3", "sell", "1", "2", "d", 4)],
                  [("C0000000001", "First", "a@example.com", "c", 2), ("C1", "Second", "b@example.com", "c", 3)])
    assert rows["T1"]["customer_name"] == "First" and rows["T1"]["customer_id"] == "C1"
    assert rows["T2"]["customer_name"] is None and rows["T2"]["customer_id"] == "X9"
    assert "T3" not in rows


def test_domains_are_exact(spark):
    rows = _clean(spark, [("T1", "C1", "2023-01-01", "10", "Approved", "f", 2),
                          ("T2", "C1", "2023-01-01", "10", "approved", "f", 3),
                          ("T3", "C1", "2023-01-01", "10", "approved", "f", 4)],
                  [("T1", "buy", "1", "2", "d", 2), ("T2", "hold", "1", "2", "d", 3), ("T3", " buy", "1", "2", "d", 4)], [])
    assert rows == {}


def test_quarantine_reasons_and_law(spark):
    headers = [(None, "C1", "2023-01-01", "1", "approved", "f", 2),
               ("T1", "C1", "2023-01-01", "1", "approved", "f", 3),
               ("T1", "C1", "2023-01-01", "1", "approved", "f", 4),
               ("T2", "C1", "2023-01-01", "1", "approved", "f", 5),
               ("T3", None, "2023-01-01", "1", "approved", "f", 6),
               ("T4", "C1", "2023-01-01", "1", "done", "f", 7),
               ("T5", "C1", "2023-01-01", "1", "approved", "f", 8),
               ("T6", "C1", "2023-01-01", "0", "approved", "f", 9)]
    details = [("T1", "buy", "1", "2", "d", 2), ("T3", "buy", "1", "2", "d", 3), ("T4", "buy", "1", "2", "d", 4),
               ("T5", "hold", "1", "2", "d", 5), ("T6", "buy", "1", "2", "d", 6)]
    h, d, c = _feeds(spark, headers, details, [])
    got = {r["src_line"]: r["reason"] for r in quarantine_invalid_rows(h, d, c).collect()}
    assert got == {2: "null_id", 4: "duplicate", 5: "no_detail", 6: "missing_field", 7: "bad_status",
                   8: "bad_type", 9: "not_positive"}
    assert clean_transactions(h, d, c).count() + len(got) == len(headers)


def test_missing_column_fails_with_its_name(spark):
    df = spark.createDataFrame([("T1", "C1")], "transaction_id string, customer_id string")
    with pytest.raises(FeedSchemaError, match="transaction_date"):
        bind_feed(df, "headers")


def test_csv_scan_binds_by_name_and_numbers_lines(spark, scratch):
    # Columns in another order plus an extra column; duplicate ids across the file.
    path = os.path.join(scratch, "transactions_file1.csv")
    with open(path, "w") as f:
        f.write("transaction_status,extra,transaction_id,customer_id,transaction_date,transaction_amount\n")
        for i in range(1, 501):
            f.write(f"approved,x,T{i % 400},C{i},2023-01-01,{i}.5\n")
    df = read_csv_feed(spark, path, "headers")
    rows = df.orderBy("src_line").collect()
    assert len(rows) == 500 and [r["src_line"] for r in rows] == list(range(2, 502))
    assert rows[0]["transaction_id"] == "T1" and rows[0]["transaction_amount"] == "1.5"


def _duck(tables_dir):
    con = duckdb.connect()
    for n in ("tx_headers", "tx_details", "customer_feed", "tx_snapshots"):
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables_dir}/{n}.parquet')")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_transactions_matches_expected_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = clean_transactions(*load_feeds(spark, tables)).toPandas()
    want = _duck(tables).execute(CLEAN_TRANSACTIONS_SQL).df()
    assert len(got) == len(want)
    got = got.sort_values("transaction_id").reset_index(drop=True)
    want = want.sort_values("transaction_id").reset_index(drop=True)
    for col in ("transaction_id", "customer_id", "transaction_status", "transaction_type", "customer_name"):
        assert got[col].fillna("<null>").tolist() == want[col].fillna("<null>").tolist(), col
    for col in ("transaction_amount", "qtty", "price"):
        assert (got[col] == want[col]).all(), col


def test_removed_rows_add_up(spark, sf001):
    h, d, c = load_feeds(spark, sf001)
    removed = sum(r["removed_rows"] for r in removal_reason_counts(quarantine_invalid_rows(h, d, c)).collect())
    assert h.count() - clean_transactions(h, d, c).count() == removed


def test_salted_dimension_join_gives_the_same_rows(spark, sf001):
    from tally.operators.joins import join_dimension, salted_join

    h, d, c = load_feeds(spark, sf001)
    want = sorted(map(tuple, clean_transactions(h, d, c, sort=False).collect()))
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert sorted(map(tuple, clean_transactions(h, d, c, sort=False).collect())) == want
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    fact = spark.createDataFrame([("C1", i) for i in range(50)] + [("C2", 1), (None, 2)], "k string, v int")
    dim = spark.createDataFrame([("C1", "a")], "k string, name string")
    for how in ("left", "inner", "left_anti", "left_semi"):
        assert sorted(map(tuple, salted_join(fact, dim, "k", how, 4).collect()), key=str) == sorted(
            map(tuple, fact.join(dim, "k", how).collect()), key=str)
    assert join_dimension(fact, dim, "k", "left", max_broadcast_bytes=1 << 20).count() == 52


def test_csv_line_numbers_are_exact_across_many_splits(spark, scratch):
    path = os.path.join(scratch, "transactions_file1_big.csv")
    with open(path, "w") as f:
        f.write("transaction_id,customer_id,transaction_date,transaction_amount,transaction_status\n")
        for i in range(1, 3001):
            f.write(f"T{i:06d},C{i % 17},2023-01-01,{i}.25,approved\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_csv_feed(spark, path, "headers")
        assert df.rdd.getNumPartitions() > 10
        rows = df.select("transaction_id", "src_line").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == 3000
    assert all(r["src_line"] == int(r["transaction_id"][1:]) + 1 for r in rows)


def test_feeds_are_shuffled_and_parsed_once(spark, scratch):
    feeds = []
    for feed, schema in (("headers", H), ("details", D), ("customers", C)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{feed}")
        feeds.append(bind_feed(spark.read.parquet(f"{scratch}/{feed}"), feed))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [df._jdf.queryExecution().executedPlan().toString()
                 for df in (classify_header_rows(*feeds), clean_transactions(*feeds, sort=False))]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    # Headers without an id take a way of their own past the window, so their amounts are parsed there.
    for plan, numbers in zip(plans, (4, 3)):
        assert len(re.findall(r"Exchange hashpartitioning\(transaction_id", plan)) == 2
        assert plan.lower().count("as double)") == numbers
