"""Analytics over the curated table: monthly breakdowns, customer summaries, outliers
and fast approximate statistics (sketches and sampling)."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import month_label
from tally.operators.joins import join_dimension
from tally.session import ship_package


def status_share_by_month(tx: DataFrame) -> DataFrame:
    """Count and percentage of each status within every 'yyyy-MM' month."""
    counts = (tx.groupBy(month_label("transaction_date").alias("month"), "transaction_status")
              .agg(F.count(F.lit(1)).alias("transaction_count")))
    # The window runs over the aggregated rows: at most three per month.
    month_total = F.sum("transaction_count").over(Window.partitionBy("month"))
    return counts.withColumn("percentage", F.lit(100.0) * F.col("transaction_count") / month_total)


def monthly_trade_value_by_type(tx: DataFrame) -> DataFrame:
    """Approved trades, quantity and traded value (qtty x price) per month and type."""
    return (tx.where(F.col("transaction_status") == "approved")
            .groupBy(month_label("transaction_date").alias("month"), "transaction_type")
            .agg(F.count(F.lit(1)).alias("trades"), F.sum("qtty").alias("total_qtty"),
                 F.sum(F.col("qtty") * F.col("price")).alias("total_value")))


def customer_activity_span(tx: DataFrame) -> DataFrame:
    """First and last date, counts per status and total amount per customer."""
    s = F.col("transaction_status")
    return tx.groupBy("customer_id").agg(
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"),
        F.count(F.lit(1)).alias("transactions"), F.count_if(s == "approved").alias("approved"),
        F.count_if(s == "rejected").alias("rejected"), F.count_if(s == "pending").alias("pending"),
        F.sum("transaction_amount").alias("total_amount"))


def monthly_active_customers(tx: DataFrame) -> DataFrame:
    """Exact distinct customers and row count per month."""
    return tx.groupBy(month_label("transaction_date").alias("month")).agg(
        F.count_distinct("customer_id").alias("active_customers"), F.count(F.lit(1)).alias("transactions"))


def amount_outlier_flags(tx: DataFrame, z: float = 3.0, min_count: int = 10) -> DataFrame:
    """Approved transactions whose amount lies more than ``z`` population standard
    deviations above their customer's mean (customers with at least ``min_count``).

    Per-customer statistics are one aggregate (combined map-side); the statistics table
    is joined back under a checked broadcast bound, so a hot customer is no hot task."""
    approved = tx.where(F.col("transaction_status") == "approved").select(
        "transaction_id", "customer_id", "transaction_amount")
    stats = (approved.groupBy("customer_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("transaction_amount").alias("customer_mean"),
                  F.stddev_pop("transaction_amount").alias("customer_stddev"))
             .where((F.col("_n") >= min_count) & (F.col("customer_stddev") > 0)).drop("_n"))
    joined = join_dimension(approved, stats, "customer_id", "inner")
    scored = joined.withColumn("z_score", (F.col("transaction_amount") - F.col("customer_mean")) / F.col("customer_stddev"))
    return scored.where(F.col("z_score") > z).select(
        "transaction_id", "customer_id", "transaction_amount", "customer_mean", "customer_stddev", "z_score")


def approx_distinct_customers_by_month(tx: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct customers per month.

    Sketches merge across partitions, so the aggregate never gathers a month's customers
    in one place.  With ``lg_config_k = 14`` the relative standard error is about 0.8%;
    small months are counted in the sketch's exact coupon mode.  Ids enter the sketch as
    64-bit hashes, so an empty-string id counts as a customer like any other value."""
    ids = F.when(F.col("customer_id").isNotNull(), F.xxhash64("customer_id"))
    sk = tx.groupBy(month_label("transaction_date").alias("month")).agg(
        F.hll_sketch_agg(ids, lg_config_k).alias("_sketch"))
    est = F.hll_sketch_estimate("_sketch").cast("double")
    return sk.select("month", F.when(est < 1000, F.round(est)).otherwise(est).alias("approx_customers"))


def approx_amount_quantiles_by_status(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of amount per status (rank error at most
    n / accuracy); the values are actual amounts."""
    q = F.percentile_approx("transaction_amount", [0.5, 0.9, 0.99], accuracy)
    return (tx.groupBy("transaction_status").agg(q.alias("_q"))
            .select("transaction_status", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def _misra_gries(k: int):
    """Per-partition Misra-Gries summary with at most ``k`` counters.

    Each Arrow batch is counted exactly and merged into the running summary, which is
    then cut back to ``k`` counters by subtracting the (k+1)-th largest count.  Counts
    are never over-estimated and are under-estimated by at most n_partition / (k + 1)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        for pdf in batches:
            batch = pdf["key"].value_counts(dropna=False)
            summary = summary.add(batch, fill_value=0).astype("int64")
            if len(summary) > k:
                cut = summary.nlargest(k + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        if len(summary):
            yield pd.DataFrame({"key": summary.index.astype(object), "count": summary.to_numpy()})
    return run


def approx_top_customers(tx: DataFrame, share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Heavy hitters among approved transactions: customers holding at least ``share`` of
    them, with approximate counts.

    Partitions produce Misra-Gries summaries of ``counters`` entries; summing them
    under-counts any customer by at most n / (counters + 1), so the estimate is within
    that bound and never above the true count."""
    spark = tx.sparkSession
    ship_package(spark)
    approved = tx.where(F.col("transaction_status") == "approved").select(F.col("customer_id").alias("key"))
    n = approved.agg(F.count(F.lit(1))).scalar()
    summaries = approved.mapInPandas(_misra_gries(counters), "key string, count long")
    merged = summaries.groupBy("key").agg(F.sum("count").alias("approx_transactions"))
    slack = 1.0 / (counters + 1)
    return (merged.where(F.col("approx_transactions") >= F.lit(share - slack) * n)
            .select(F.col("key").alias("customer_id"), F.col("approx_transactions").cast("double")))


def sampled_status_share(tx: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Status shares estimated from a Bernoulli sample of the curated table.

    A row is kept when a seeded 64-bit hash of its transaction id falls below
    ``fraction``: each row independently with that probability, and the same seed and
    input give the same sample however the table is partitioned."""
    u = F.xxhash64(F.col("transaction_id"), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(2.0 ** 63)
    counts = tx.where(u < F.lit(fraction)).groupBy("transaction_status").agg(F.count(F.lit(1)).alias("sampled_rows"))
    # The window runs over one row per status.
    total = F.sum("sampled_rows").over(Window.partitionBy())
    return counts.withColumn("percentage", F.lit(100.0) * F.col("sampled_rows") / total)


# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) over ``curated``.

STATUS_SHARE_BY_MONTH_SQL = """
SELECT strftime(transaction_date, '%Y-%m') AS month, transaction_status, count(*) AS transaction_count,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY strftime(transaction_date, '%Y-%m')) AS percentage
FROM curated GROUP BY 1, 2
"""
MONTHLY_TRADE_VALUE_BY_TYPE_SQL = """
SELECT strftime(transaction_date, '%Y-%m') AS month, transaction_type, count(*) AS trades, sum(qtty) AS total_qtty,
       sum(qtty * price) AS total_value
FROM curated WHERE transaction_status = 'approved' GROUP BY 1, 2
"""
CUSTOMER_ACTIVITY_SPAN_SQL = """
SELECT customer_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date, count(*) AS transactions,
       count(*) FILTER (WHERE transaction_status = 'approved') AS approved,
       count(*) FILTER (WHERE transaction_status = 'rejected') AS rejected,
       count(*) FILTER (WHERE transaction_status = 'pending') AS pending,
       sum(transaction_amount) AS total_amount
FROM curated GROUP BY 1
"""
MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT strftime(transaction_date, '%Y-%m') AS month, count(DISTINCT customer_id) AS active_customers,
       count(*) AS transactions
FROM curated GROUP BY 1
"""
AMOUNT_OUTLIER_FLAGS_SQL = """
WITH a AS (SELECT transaction_id, customer_id, transaction_amount FROM curated WHERE transaction_status = 'approved'),
s AS (SELECT customer_id, count(*) AS n, avg(transaction_amount) AS customer_mean,
             stddev_pop(transaction_amount) AS customer_stddev FROM a GROUP BY 1)
SELECT a.transaction_id, a.customer_id, a.transaction_amount, s.customer_mean, s.customer_stddev,
       (a.transaction_amount - s.customer_mean) / s.customer_stddev AS z_score
FROM a JOIN s USING (customer_id)
WHERE s.n >= 10 AND s.customer_stddev > 0 AND (a.transaction_amount - s.customer_mean) / s.customer_stddev > 3
"""


def rejection_rate_by_amount_band(tx: DataFrame) -> DataFrame:
    """Share of rejected transactions per amount band, bands being powers of ten
    (band 2 holds amounts from 100 to under 1,000): ``band, lower_bound, transactions,
    rejected, rejected_share``.  Checks how rejection grows with the amount before the
    amount is used as a risk feature."""
    amount = F.col("transaction_amount")
    band = F.when(amount.isNotNull() & (amount > 0) & (amount < F.lit(float("inf"))),
                  F.floor(F.log10(amount))).cast("int")
    return (tx.where(band.isNotNull()).groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_if(F.col("transaction_status") == "rejected").alias("rejected"))
            .select("band", F.pow(F.lit(10.0), F.col("band")).alias("lower_bound"), "transactions", "rejected",
                    (F.col("rejected") / F.col("transactions")).alias("rejected_share")))


REJECTION_RATE_BY_AMOUNT_BAND_SQL = """
SELECT CAST(floor(log10(transaction_amount)) AS INTEGER) AS band, pow(10.0, floor(log10(transaction_amount))) AS lower_bound,
       count(*) AS transactions, count(*) FILTER (WHERE transaction_status = 'rejected') AS rejected,
       count(*) FILTER (WHERE transaction_status = 'rejected') / count(*) AS rejected_share
FROM curated WHERE transaction_amount > 0 AND NOT isinf(transaction_amount) GROUP BY 1, 2
"""
