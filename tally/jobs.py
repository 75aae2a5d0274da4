"""Entry points: one function per job, each taking ``(spark, tables_dir)``.

``tables_dir`` is a folder of Parquet tables named after the feeds and the snapshot
store (``tx_headers``, ``tx_details``, ``customer_feed``, ``tx_snapshots``) and, for the
adapter jobs, TPC-H style ``orders``, ``lineitem`` and ``customer``.  Jobs return lazy
DataFrames unless they must write (ETL runs, compaction, published views, stored tables),
in which case they write under the session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tally.operators import fold
from tally.plans import analytics, cleaning, corrections, dashboard, history, inventory, lots, models, quality, views
from tally.plans.curated import curated_transactions as _curate, snapshot_as_of as _as_of
from tally.plans.etl import run_etl as _run_etl
from tally.plans.publish import customer_month_states, publish_avg_cost_function as _publish_function, publish_views as _publish
from tally.session import scratch_dir
from tally.sources import adapter
from tally.sources.feeds import bind_feed, feed_column_report, load_feeds, load_table
from tally.sources.snapshots import new_run_id
from tally.schema import CLEAN_COLUMNS, FEED_TABLES


def _curated(spark: SparkSession, d: str) -> DataFrame:
    return _curate(load_table(spark, d, "tx_snapshots"))


def _feeds(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return dict(zip(("headers", "details", "customers"), load_feeds(spark, d)))


def _raw_feeds(spark: SparkSession, d: str) -> dict[str, DataFrame]:
    return {feed: load_table(spark, d, table) for feed, table in FEED_TABLES.items()}


# --- cleaning -----------------------------------------------------------------------------

def clean_transactions(spark, d):
    """Clean transactions from the three feeds, ordered by date."""
    h, de, c = load_feeds(spark, d)
    return cleaning.clean_transactions(h, de, c)


def _adapter_feeds(spark, d):
    h = bind_feed(adapter.headers_from_orders(load_table(spark, d, "orders")), "headers")
    de = bind_feed(adapter.details_from_lineitem(load_table(spark, d, "lineitem")), "details",
                   keep=("src_file", "src_line", "_line_order"))
    c = bind_feed(adapter.customers_from_customer(load_table(spark, d, "customer")), "customers")
    return h, de, c


def adapter_clean_transactions(spark, d):
    """Clean transactions built from the orders, lineitem and customer tables."""
    h, de, c = _adapter_feeds(spark, d)
    return cleaning.clean_transactions(h, de, c, detail_order=("src_file", "src_line", "_line_order"))


def adapter_inventory_avg_cost(spark, d):
    """The average-cost ledger over the transactions built from the order tables."""
    h, de, c = _adapter_feeds(spark, d)
    tx = cleaning.clean_transactions(h, de, c, detail_order=("src_file", "src_line", "_line_order"), sort=False)
    return inventory.inventory_avg_cost(tx)


def csv_feed_scan(spark, d):
    """The header feed bound by column name, null tokens nulled, with file and line."""
    return bind_feed(load_table(spark, d, "tx_headers"), "headers", keep=("src_file", "src_line"))


def validate_feed_columns(spark, d):
    """Which required columns each feed carries."""
    return feed_column_report(spark, _raw_feeds(spark, d))


def normalize_customer_id(spark, d):
    """Every raw customer id of the header and customer feeds with its join key."""
    f = _feeds(spark, d)
    return cleaning.customer_id_map(f["headers"], f["customers"])


def dedup_feed_keep_first(spark, d):
    """The first delivered header row of every transaction id."""
    return cleaning.dedup_feed_keep_first(_feeds(spark, d)["headers"])


def parse_feed_types(spark, d):
    """Every header row with its id normalized and its date and amount parsed."""
    return cleaning.parse_feed_types(_feeds(spark, d)["headers"])


def quarantine_invalid_rows(spark, d):
    """Header rows the cleaning removes, each with the first rule it fails."""
    h, de, c = load_feeds(spark, d)
    return cleaning.quarantine_invalid_rows(h, de, c)


def recover_dropped_transactions(spark, d):
    """Dropped transactions whose first copy was bad and a later one good."""
    return cleaning.recover_dropped_transactions(*load_feeds(spark, d))


def removal_reason_counts(spark, d):
    """Removed header rows per cleaning rule."""
    return cleaning.removal_reason_counts(quarantine_invalid_rows(spark, d))


def run_etl(spark, d):
    """One ETL run into a fresh snapshot store; returns the run report."""
    return _run_etl(spark, _raw_feeds(spark, d), scratch_dir(spark, "etl-store"), new_run_id(), write_quarantine=True)


# --- data quality ---------------------------------------------------------------------------

def feed_file_inventory(spark, d):
    """Rows, last line, landing time and blank ids per landed feed file."""
    return quality.feed_file_inventory(_feeds(spark, d))


def feed_null_profile(spark, d):
    """Missing and distinct values per feed column."""
    return quality.feed_null_profile(_feeds(spark, d))


def duplicate_transaction_ids(spark, d):
    """Ids delivered more than once per transaction feed, and whether the copies differ."""
    f = _feeds(spark, d)
    return quality.duplicate_transaction_ids(f["headers"], f["details"])


def orphan_details(spark, d):
    """Detail rows whose id matches no header."""
    f = _feeds(spark, d)
    return quality.orphan_details(f["headers"], f["details"])


def headers_without_details(spark, d):
    """Header ids with no detail row."""
    f = _feeds(spark, d)
    return quality.headers_without_details(f["headers"], f["details"])


def unmatched_customers(spark, d):
    """Customers of clean transactions missing from the customer feed."""
    h, de, c = load_feeds(spark, d)
    return quality.unmatched_customers(cleaning.clean_transactions(h, de, c, sort=False), c)


def late_arrivals(spark, d):
    """Header rows that landed more than a week after their date."""
    return quality.late_arrivals(_feeds(spark, d)["headers"])


# --- snapshots and curated layer --------------------------------------------------------------

def snapshot_scan(spark, d):
    """Every stored snapshot row with its run."""
    return load_table(spark, d, "tx_snapshots").select(*CLEAN_COLUMNS, "run_id")


def curated_transactions(spark, d):
    """One row per transaction across all runs, earliest date winning."""
    return _curated(spark, d)


def snapshot_as_of(spark, d, as_of_run: str = "20241130_021512"):
    """The curated table as it stood after an earlier run."""
    return _as_of(load_table(spark, d, "tx_snapshots"), as_of_run)


def snapshot_run_diff(spark, d):
    """Transactions added, removed, changed and unchanged by each run."""
    return history.snapshot_run_diff(load_table(spark, d, "tx_snapshots"))


def compact_snapshot_history(spark, d):
    """Rewrite each run of a snapshot store without repeated rows."""
    root = scratch_dir(spark, "snapshot-store")
    history.import_snapshots(spark, load_table(spark, d, "tx_snapshots"), root)
    return history.compact_snapshot_history(spark, root)


def retire_old_runs(spark, d, keep_runs: int = 2):
    """Reduce the old runs of a snapshot store to what the curated table can still need."""
    root = scratch_dir(spark, "snapshot-store")
    history.import_snapshots(spark, load_table(spark, d, "tx_snapshots"), root)
    return history.retire_old_runs(spark, root, keep_runs)


def _snapshot_store(spark, d) -> str:
    root = scratch_dir(spark, "snapshot-store")
    history.import_snapshots(spark, load_table(spark, d, "tx_snapshots"), root)
    return root


def rollback_run(spark, d, run_id: str = "20241231_021459"):
    """Withdraw a faulty run from a snapshot store; returns the curated transactions that vanish or change."""
    return corrections.rollback_run(spark, _snapshot_store(spark, d), run_id)


def expire_customer_details(spark, d, months: int = 24):
    """Remove names and emails of long inactive customers from every stored run."""
    return corrections.expire_customer_details(spark, _snapshot_store(spark, d), scratch_dir(spark, "expired-store"), months)


def reprocess_runs(spark, d):
    """Rebuild every stored run from the raw files that had landed by then."""
    return corrections.reprocess_runs(spark, _snapshot_store(spark, d), *load_feeds(spark, d))


def transaction_version_history(spark, d):
    """Each version of a transaction with the runs in which it held."""
    return history.transaction_version_history(load_table(spark, d, "tx_snapshots"))


def upsert_curated_run(spark, d):
    """The curated table maintained run by run in a stored table."""
    return history.upsert_curated_runs(spark, load_table(spark, d, "tx_snapshots"), scratch_dir(spark, "curated"))


def customer_dimension_upsert(spark, d):
    """The customer dimension maintained from the customer feed."""
    return history.maintain_customer_dimension(spark, _feeds(spark, d)["customers"], scratch_dir(spark, "customers"))


def publish_views(spark, d):
    """Publish the curated and business views by name."""
    return _publish(spark, os.path.join(d, "tx_snapshots.parquet"), scratch_dir(spark, "warehouse"))


def publish_avg_cost_function(spark, d):
    """Publish the average-cost function for SQL and apply it to each customer's trading months."""
    _publish_function(spark, scratch_dir(spark, "warehouse"))
    return customer_month_states(_curated(spark, d))


# --- business views ---------------------------------------------------------------------------

def approved_by_month(spark, d):
    """Approved count and amount per month."""
    return views.approved_by_month(_curated(spark, d))


def approved_by_month_as_of(spark, d, as_of_run: str = "20241031_021447"):
    """Approved count and amount per month as of an earlier run."""
    return views.approved_by_month(_as_of(load_table(spark, d, "tx_snapshots"), as_of_run))


def customer_volume(spark, d):
    """Approved count and volume per customer over the last three months."""
    return views.customer_volume(_curated(spark, d))


def customer_volume_as_of(spark, d, anchor_date: str = "2024-06-30", months: int = 3):
    """Approved count and volume per customer over three months up to a chosen date."""
    return views.customer_volume_between(_curated(spark, d), anchor_date, months)


def avg_monthly_rejections(spark, d):
    """Average rejections per month over the last twelve months."""
    return views.avg_monthly_rejections(_curated(spark, d))


# --- ledger -----------------------------------------------------------------------------------

def inventory_avg_cost(spark, d):
    """Running position and moving weighted-average cost of the approved trade ledger."""
    return inventory.inventory_avg_cost(_curated(spark, d))


def inventory_avg_cost_in_range(spark, d, start: str = "2024-01-01", end: str = "2024-06-30"):
    """Ledger rows within a date range, with whole-ledger values."""
    return inventory.inventory_avg_cost_in_range(inventory_avg_cost(spark, d), start, end)


def daily_cost_position(spark, d):
    """Ledger position and cost at the end of each trading day."""
    return inventory.daily_cost_position(inventory_avg_cost(spark, d))


def monthly_cost_position(spark, d, start=None, end=None):
    """Ledger position and cost at the end of each month."""
    return inventory.monthly_cost_position(inventory_avg_cost(spark, d), start, end)


def position_zero_episodes(spark, d):
    """Holding episodes of the ledger, split where the position returns to zero."""
    return inventory.position_zero_episodes(inventory.ledger_states(_curated(spark, d)))


def match_trade_lots(spark, d):
    """Which purchases each sale of the ledger used up, first in, first out."""
    return lots.match_trade_lots(inventory.ledger_trades(_curated(spark, d)))


def realized_gain_by_month(spark, d):
    """Gain or loss of each month's sales against the average cost."""
    return inventory.realized_gain_by_month(inventory.ledger_states(_curated(spark, d)))


def unnest_fold_states(spark, d):
    """Each customer's own average-cost states, one row per approved trade."""
    return fold.fold_per_key(inventory.approved_trades(_curated(spark, d)))


# --- dashboard --------------------------------------------------------------------------------

def kpi_total(spark, d, start=None, end=None):
    """Dashboard tile: number of transactions."""
    return dashboard.kpi_total(_curated(spark, d), start, end)


def kpi_approved(spark, d, start=None, end=None):
    """Dashboard tile: number of approved transactions."""
    return dashboard.kpi_approved(_curated(spark, d), start, end)


def kpi_avg_rejections(spark, d):
    """Dashboard tile: average monthly rejections."""
    return dashboard.kpi_avg_rejections(_curated(spark, d))


def kpi_top_customer(spark, d):
    """Dashboard tile: the customer with the largest recent approved volume."""
    return dashboard.kpi_top_customer(_curated(spark, d))


def monthly_status_counts(spark, d, start=None, end=None):
    """Dashboard chart: transactions per month of year and status."""
    return dashboard.monthly_status_counts(_curated(spark, d), start, end)


def monthly_status_pivot(spark, d, start=None, end=None):
    """Dashboard chart, wide form: one count column per status."""
    return dashboard.monthly_status_pivot(_curated(spark, d), start, end)


def top_transactions(spark, d, start=None, end=None):
    """Dashboard chart: the five largest transactions."""
    return dashboard.top_transactions(_curated(spark, d), start, end)


def status_share(spark, d, start=None, end=None):
    """Dashboard chart: count and share of each status."""
    return dashboard.status_share(_curated(spark, d), start, end)


def customer_ranking(spark, d):
    """Dashboard table: customers ranked by recent approved volume."""
    return dashboard.customer_ranking(_curated(spark, d))


def dashboard_refresh(spark, d, start=None, end=None):
    """Refresh every dashboard dataset in one run; returns rows per tile."""
    tx = _curated(spark, d).persist()
    ledger = inventory.inventory_avg_cost(tx)
    return dashboard.dashboard_refresh(tx, ledger, start, end, out_dir=scratch_dir(spark, "dashboard"))


# --- analytics --------------------------------------------------------------------------------

def status_share_by_month(spark, d):
    """Share of each status within every month."""
    return analytics.status_share_by_month(_curated(spark, d))


def monthly_trade_value_by_type(spark, d):
    """Approved trades, quantity and value per month and trade type."""
    return analytics.monthly_trade_value_by_type(_curated(spark, d))


def customer_activity_span(spark, d):
    """First and last date, counts by status and amount per customer."""
    return analytics.customer_activity_span(_curated(spark, d))


def monthly_active_customers(spark, d):
    """Distinct customers and transactions per month."""
    return analytics.monthly_active_customers(_curated(spark, d))


def amount_outlier_flags(spark, d):
    """Approved transactions far above their customer's usual amount."""
    return analytics.amount_outlier_flags(_curated(spark, d))


def approx_distinct_customers_by_month(spark, d):
    """Sketch estimate of distinct customers per month."""
    return analytics.approx_distinct_customers_by_month(_curated(spark, d))


def approx_amount_quantiles_by_status(spark, d):
    """Approximate amount percentiles per status."""
    return analytics.approx_amount_quantiles_by_status(_curated(spark, d))


def approx_top_customers(spark, d):
    """Customers holding at least one percent of approved transactions."""
    return analytics.approx_top_customers(_curated(spark, d))


def sampled_status_share(spark, d):
    """Status shares estimated from a seeded sample."""
    return analytics.sampled_status_share(_curated(spark, d))


def rejection_risk_model(spark, d):
    """Train a rejection model on older transactions and score recent ones."""
    scores, _ = models.rejection_risk_model(_curated(spark, d), scratch_dir(spark, "rejection-model"))
    return scores


def monthly_approved_forecast(spark, d):
    """Forecast of the next months' approved count and amount."""
    return models.monthly_approved_forecast(_curated(spark, d))


def customer_segments(spark, d):
    """Activity segments of customers by k-means."""
    return models.customer_segments(_curated(spark, d))


def feed_landing_volume(spark, d):
    """Rows landed per feed and day, and how many are late."""
    f = _feeds(spark, d)
    return quality.landing_volume(f["headers"], f["details"])


def rejection_rate_by_amount_band(spark, d):
    """Rejected share per amount band."""
    return analytics.rejection_rate_by_amount_band(_curated(spark, d))


def snapshot_run_summary(spark, d):
    """Rows, transactions, date span and amount of each run."""
    return history.snapshot_run_summary(load_table(spark, d, "tx_snapshots"))
