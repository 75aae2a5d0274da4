"""Expected-result SQL (DuckDB) for the jobs whose result SQL can state, keyed by job name.

Each query runs over the job's input tables registered as views under their table
names (``tx_headers``, ``tx_details``, ``customer_feed``, ``tx_snapshots``, and
``orders``, ``lineitem``, ``customer`` for the adapter jobs).  The test
suite compares every job with its query."""

from __future__ import annotations

from tally.plans import analytics, cleaning, corrections, dashboard, history, inventory, views
from tally.plans.curated import CURATED_TRANSACTIONS_SQL, over_curated, snapshot_as_of_sql
from tally.sources.adapter import ADAPTER_CLEAN_TRANSACTIONS_SQL


LANDING_VOLUME_SQL = """
WITH h AS ({headers}),
first AS (SELECT transaction_id, {date} AS d FROM h WHERE transaction_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY src_file, src_line) = 1),
rows AS (
  SELECT 'headers' AS feed, landed_at, {date} AS d FROM h
  UNION ALL
  SELECT 'details', x.landed_at, first.d FROM ({details}) x LEFT JOIN first ON x.transaction_id = first.transaction_id)
SELECT feed, CAST(CAST(timezone('UTC', landed_at) AS DATE) AS TIMESTAMP) AS window_start, count(*) AS rows,
       count(*) FILTER (WHERE d IS NOT NULL AND date_diff('day', d, CAST(timezone('UTC', landed_at) AS DATE)) > 7)
         AS late_rows
FROM rows GROUP BY 1, 2
"""


def expected_sql() -> dict[str, str]:
    volume = "SELECT * FROM (" + views.CUSTOMER_VOLUME_SQL + ")"
    raw_h, raw_d = cleaning.RAW_HEADERS_SQL, cleaning.RAW_DETAILS_SQL
    clean = cleaning.CLEAN_TRANSACTIONS_SQL

    def over_clean(sql: str) -> str:
        return "WITH curated AS (" + clean + ") " + sql

    landing = LANDING_VOLUME_SQL.format(headers=raw_h, details=raw_d, date=cleaning._date_sql("transaction_date"))
    batch = {
        "clean_transactions": cleaning.CLEAN_TRANSACTIONS_SQL,
        "adapter_clean_transactions": ADAPTER_CLEAN_TRANSACTIONS_SQL,
        "adapter_inventory_avg_cost": ("WITH curated AS (" + ADAPTER_CLEAN_TRANSACTIONS_SQL + "), "
                                       + inventory.INVENTORY_AVG_COST_SQL.lstrip()[len("WITH RECURSIVE "):]).replace(
            "WITH curated AS", "WITH RECURSIVE curated AS", 1),
        "dedup_feed_keep_first": (
            "SELECT transaction_id, customer_id, transaction_date, transaction_amount, transaction_status, src_file, "
            f"src_line FROM ({raw_h}) WHERE transaction_id IS NOT NULL "
            "QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY src_file, src_line) = 1"),
        "snapshot_scan": ("SELECT transaction_id, customer_id, transaction_date, transaction_amount, transaction_status, "
                          "transaction_type, qtty, price, customer_name, customer_email, run_id FROM tx_snapshots"),
        "curated_transactions": CURATED_TRANSACTIONS_SQL,
        "snapshot_as_of": snapshot_as_of_sql("20241130_021512"),
        "approved_by_month": over_curated(views.APPROVED_BY_MONTH_SQL),
        "approved_by_month_as_of": ("WITH curated AS (" + snapshot_as_of_sql("20241031_021447") + ") "
                                    + views.APPROVED_BY_MONTH_SQL),
        "customer_volume": over_curated(views.CUSTOMER_VOLUME_SQL),
        "customer_volume_as_of": over_curated(views.customer_volume_sql("DATE '2024-06-30'", 3)),
        "avg_monthly_rejections": over_curated(views.AVG_MONTHLY_REJECTIONS_SQL),
        "kpi_avg_rejections": over_curated(views.AVG_MONTHLY_REJECTIONS_SQL),
        "inventory_avg_cost": over_curated(inventory.INVENTORY_AVG_COST_SQL),
        **{name: over_curated(sql) for name, sql in inventory.ledger_report_sql().items()},
        "kpi_total": over_curated(dashboard.KPI_TOTAL_SQL),
        "kpi_approved": over_curated(dashboard.KPI_APPROVED_SQL),
        "kpi_top_customer": over_curated(dashboard.KPI_TOP_CUSTOMER_TEMPLATE.format(volume=volume)),
        "customer_ranking": over_curated(dashboard.CUSTOMER_RANKING_TEMPLATE.format(volume=volume)),
        "monthly_status_counts": over_curated(dashboard.MONTHLY_STATUS_COUNTS_SQL),
        "monthly_status_pivot": over_curated(dashboard.MONTHLY_STATUS_PIVOT_SQL),
        "top_transactions": over_curated(dashboard.TOP_TRANSACTIONS_SQL),
        "status_share": over_curated(dashboard.STATUS_SHARE_SQL),
        "monthly_cost_position": over_curated(dashboard.MONTHLY_COST_POSITION_TEMPLATE.format(
            ledger="SELECT * FROM (" + inventory.INVENTORY_AVG_COST_SQL + ")")),
        "status_share_by_month": over_curated(analytics.STATUS_SHARE_BY_MONTH_SQL),
        "monthly_trade_value_by_type": over_curated(analytics.MONTHLY_TRADE_VALUE_BY_TYPE_SQL),
        "customer_activity_span": over_curated(analytics.CUSTOMER_ACTIVITY_SPAN_SQL),
        "monthly_active_customers": over_curated(analytics.MONTHLY_ACTIVE_CUSTOMERS_SQL),
        "amount_outlier_flags": over_curated(analytics.AMOUNT_OUTLIER_FLAGS_SQL),
        "rejection_rate_by_amount_band": over_curated(analytics.REJECTION_RATE_BY_AMOUNT_BAND_SQL),
        "feed_landing_volume": landing,
        "upsert_curated_run": ("SELECT transaction_id, customer_id, transaction_date, transaction_amount, transaction_status, "
                               "transaction_type, qtty, price, customer_name, customer_email, qtty * price AS total_value, "
                               "run_id FROM tx_snapshots QUALIFY row_number() OVER (PARTITION BY transaction_id "
                               "ORDER BY transaction_date, run_id DESC) = 1"),
        "snapshot_run_summary": history.SNAPSHOT_RUN_SUMMARY_SQL,
        "snapshot_run_diff": history.SNAPSHOT_RUN_DIFF_SQL,
        "rollback_run": corrections.CHANGES_WITHOUT_RUN_SQL.format(run_id="20241231_021459"),
        "expire_customer_details": corrections.EXPIRED_CUSTOMERS_SQL,
        "transaction_version_history": history.TRANSACTION_VERSION_HISTORY_SQL,
        "recover_dropped_transactions": cleaning.RECOVER_DROPPED_SQL,
    }
    # Once every landed file is processed, each stream holds its batch job's result.
    stream = {
    }
    return {**batch, **stream}
