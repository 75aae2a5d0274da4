"""Approximate statistics stay within their stated error bounds."""

import math

from pyspark.sql import functions as F

from tally.plans import analytics
from tally.plans.curated import curated_transactions
from tally.sources.feeds import load_table


def test_sketches_and_samples_are_within_bounds(spark, sf001):
    tx = curated_transactions(load_table(spark, sf001, "tx_snapshots")).persist()
    exact = {r["month"]: r["active_customers"] for r in analytics.monthly_active_customers(tx).collect()}
    for r in analytics.approx_distinct_customers_by_month(tx).collect():
        e = exact[r["month"]]
        assert r["approx_customers"] == e if e < 100 else abs(r["approx_customers"] - e) <= 0.05 * e

    approved = tx.where(F.col("transaction_status") == "approved")
    n = approved.count()
    counts = {r["customer_id"]: r["count"] for r in approved.groupBy("customer_id").count().collect()}
    top = {r["customer_id"]: r["approx_transactions"] for r in analytics.approx_top_customers(tx).collect()}
    for c, k in counts.items():
        if k > 0.01 * n:
            assert c in top
    for c, est in top.items():
        assert counts[c] >= 0.009 * n and counts[c] - 0.001 * n <= est <= counts[c] + 0.001 * n

    amounts = {s: sorted(r["transaction_amount"] for r in tx.where(F.col("transaction_status") == s).collect())
               for s in ("approved", "rejected", "pending")}
    for r in analytics.approx_amount_quantiles_by_status(tx).collect():
        vals = amounts[r["transaction_status"]]
        m = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[col]]
            target = math.ceil(q * m)
            assert min(abs(k - target) for k in ranks) <= 0.01 * m

    total = tx.count()
    share = {r["transaction_status"]: r["transaction_count"] / total for r in tx.groupBy("transaction_status")
             .agg(F.count(F.lit(1)).alias("transaction_count")).collect()}
    sample = analytics.sampled_status_share(tx).collect()
    m = sum(r["sampled_rows"] for r in sample)
    assert abs(m - 0.1 * total) <= 4 * math.sqrt(0.1 * total)
    for r in sample:
        p = share[r["transaction_status"]]
        assert abs(r["percentage"] - 100 * p) <= 100 * 4 * math.sqrt(p * (1 - p) / m)
    assert sorted(map(tuple, analytics.sampled_status_share(tx).collect())) == sorted(map(tuple, sample))
    tx.unpersist()
