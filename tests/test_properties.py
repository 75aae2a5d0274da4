"""Properties checked against plain-Python implementations and plan checks."""

import contextlib
import datetime as dt
import io
import random
import re

import pytest
from pyspark.sql import functions as F

from tally import jobs
from tally.functions import normalize_customer_id, parse_iso_date, parse_number
from tally.operators import filters
from tally.plans.curated import curated_transactions
from tally.schema import SNAPSHOT_SCHEMA
from tally.sources.feeds import load_table

WS = "\t\n\x0b\x0c\r \x85\xa0                　"


def ref_trim(s):
    return s.strip(WS)


def ref_normalize(s):
    if s is None:
        return None
    t = ref_trim(s)
    m = re.fullmatch(r"C([0-9]+)", t)
    return "C" + str(int(m.group(1))) if m else t


def ref_number(s):
    if s is None:
        return None
    t = ref_trim(s)
    if not re.fullmatch(r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)", t):
        return None
    return float(t.replace("Infinity", "inf"))


def ref_date(s):
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T].*)?", s, flags=re.S)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def _random_strings(seed, alphabet, n=400, size=8):
    rng = random.Random(seed)
    return [None] + ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, size))) for _ in range(n)]


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r["x"] for r in df.select("i", fn(F.col("v")).alias("x")).orderBy("i").collect()]


def test_normalize_matches_python_and_is_idempotent(spark):
    values = _random_strings(1, ["C", "c", "0", "1", "7", "A", "X", " ", "\t", "\xa0", "　", "​"])
    got = _apply(spark, values, normalize_customer_id)
    assert got == [ref_normalize(v) for v in values]
    assert _apply(spark, got, normalize_customer_id) == got


def test_number_parser_matches_python(spark):
    values = _random_strings(2, list("0123456789") + [".", "e", "E", "-", "+", " ", "d", ",", "\xa0"], size=7)
    values += ["Infinity", "-Infinity", " 1e3 ", "NaN", "1_000", "0x10"]
    assert _apply(spark, values, parse_number) == [ref_number(v) for v in values]


def test_date_parser_matches_python(spark):
    rng = random.Random(3)
    values = [f"{rng.randint(1999, 2025)}-{rng.randint(0, 13)}-{rng.randint(0, 32)}" for _ in range(300)]
    values += ["2024-02-29", "2023-02-29", "2024-1-5T10:00", "2024-01-05 x", "2024-01-05x", "24-01-05", "2024/01/05"]
    values += [v.replace("-", "-0", 1) for v in values[:50]]
    assert _apply(spark, values, parse_iso_date) == [ref_date(v) for v in values]


def test_named_filters(spark):
    rows = [("T1", "C1", dt.date(2024, 3, 1), 5.0, "approved", "buy", 1.0, 2.0, None, None),
            ("T2", None, dt.date(2024, 3, 2), 5.0, "Approved", "buy", 1.0, 2.0, None, None),
            ("T3", "C1", dt.date(2024, 3, 3), 0.0, "pending", "hold", 1.0, 2.0, None, None)]
    df = spark.createDataFrame(rows, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SNAPSHOT_SCHEMA.fields[:-1]))
    ids = lambda d: sorted(r["transaction_id"] for r in d.collect())
    assert ids(df.transform(filters.require_fields)) == ["T1", "T3"]
    assert ids(df.transform(filters.filter_status_domain)) == ["T1", "T3"]
    assert ids(df.transform(filters.filter_type_domain)) == ["T1", "T2"]
    assert ids(df.transform(filters.filter_positive)) == ["T1", "T2"]
    assert ids(filters.trailing_window(df, 1, "2024-03-02")) == ["T1", "T2"]
    assert ids(filters.trailing_window(df, 1)) == ["T1", "T2", "T3"]
    assert ids(filters.top_k(df, "transaction_amount", 1, ["transaction_id"])) == ["T1"]


def test_curated_ignores_reading_a_run_twice(spark, sf001):
    snaps = load_table(spark, sf001, "tx_snapshots")
    last = snaps.where(F.col("run_id") == "20241231_021459")
    once = sorted(map(tuple, curated_transactions(snaps).collect()))
    assert sorted(map(tuple, curated_transactions(snaps.unionByName(last)).collect())) == once


def test_results_ignore_partition_count(spark, sf001):
    want = sorted(map(tuple, jobs.inventory_avg_cost(spark, sf001).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        assert sorted(map(tuple, jobs.inventory_avg_cost(spark, sf001).collect())) == want
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window operators printed with only an order list (``Window [fns], [order]``)."""
    return [line for line in plan.splitlines() if "Window [" in line and line.count("], [") < 2]


def test_plan_check_sees_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    df = spark.range(5).withColumn("s", F.sum("id").over(Window.orderBy("id")))
    assert _unpartitioned_windows(_plan(df))


# customer_ranking is left out: its one unpartitioned window runs over one row per partition.
@pytest.mark.parametrize("name", ["clean_transactions", "curated_transactions", "approved_by_month", "customer_volume",
                                  "avg_monthly_rejections", "inventory_avg_cost",
                                  "quarantine_invalid_rows", "amount_outlier_flags", "unnest_fold_states",
                                  "monthly_active_customers", "feed_null_profile"])
def test_plans_avoid_row_udfs_and_unpartitioned_windows(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "BatchEvalPython" not in plan
    # A window without partition columns would move every row into one task.
    assert not _unpartitioned_windows(plan)
    assert "collect_list" not in plan
