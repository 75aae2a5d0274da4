"""Publish the curated and business views by name for SQL users and the dashboard.

The curated view and the three aggregate views are persistent SQL views over the files of
the snapshot store, so they reflect snapshots written later.  The average-cost ledger is computed by a Spark job, so its view points at a
table written at publishing time and is refreshed by publishing again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tally.plans.inventory import inventory_avg_cost
from tally.schema import CLEAN_COLUMNS
from tally.sources.snapshots import snapshot_parts

CURATED_VIEW_SQL = """
SELECT transaction_id, customer_id, transaction_date, transaction_amount, transaction_status, transaction_type,
       qtty, price, customer_name, customer_email, qtty * price AS total_value
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_date, run_id DESC) AS _rank
      FROM {db}.transactions_raw)
WHERE _rank = 1
"""
APPROVED_BY_MONTH_VIEW_SQL = """
SELECT date_format(transaction_date, 'yyyy-MM') AS month, count(*) AS approved_count,
       sum(transaction_amount) AS total_amount
FROM {db}.v_transactions WHERE transaction_status = 'approved' GROUP BY 1
"""
CUSTOMER_VOLUME_VIEW_SQL = """
SELECT customer_id, customer_name, count(*) AS transaction_count, sum(transaction_amount) AS total_volume
FROM {db}.v_transactions
WHERE transaction_status = 'approved'
  AND transaction_date >= add_months((SELECT max(transaction_date) FROM {db}.v_transactions), -3)
  AND transaction_date <= (SELECT max(transaction_date) FROM {db}.v_transactions)
GROUP BY customer_id, customer_name
"""
AVG_MONTHLY_REJECTIONS_VIEW_SQL = """
SELECT round(avg(n), 2) AS avg_rejections_per_month FROM (
  SELECT date_format(transaction_date, 'yyyy-MM') AS month, CAST(count(*) AS DOUBLE) AS n
  FROM {db}.v_transactions
  WHERE transaction_status = 'rejected'
    AND transaction_date >= add_months((SELECT max(transaction_date) FROM {db}.v_transactions), -12)
    AND transaction_date <= (SELECT max(transaction_date) FROM {db}.v_transactions)
  GROUP BY 1)
"""

# The moving weighted-average cost as a SQL function of aligned arrays of trades.  It suits
# bounded arrays, such as a customer's trading month: the array of states is copied as it grows.
AVG_COST_FUNCTION_SQL = """
CREATE OR REPLACE FUNCTION {db}.fn_preco_medio(types ARRAY<STRING>, qtds ARRAY<DOUBLE>, prices ARRAY<DOUBLE>)
RETURNS ARRAY<STRUCT<estoque: DOUBLE, pm: DOUBLE>>
COMMENT 'Stock and average cost after each trade, rounded to cents'
RETURN aggregate(
  arrays_zip(types, qtds, prices),
  named_struct('stock', 0D, 'cost', 0D, 'states', CAST(array() AS ARRAY<STRUCT<estoque: DOUBLE, pm: DOUBLE>>)),
  (s, t) -> aggregate(
    array(CASE WHEN t.types = 'buy' AND s.stock + t.qtds > 0
               THEN named_struct('stock', s.stock + t.qtds,
                                 'cost', (s.stock * s.cost + t.qtds * t.prices) / (s.stock + t.qtds))
               WHEN t.types = 'buy' THEN named_struct('stock', s.stock + t.qtds, 'cost', 0D)
               WHEN s.stock - t.qtds > 0 THEN named_struct('stock', s.stock - t.qtds, 'cost', s.cost)
               ELSE named_struct('stock', 0D, 'cost', 0D) END),
    s,
    (old, new) -> named_struct('stock', new.stock, 'cost', new.cost, 'states', concat(old.states, array(
      named_struct('estoque', round(new.stock * 100) / 100, 'pm', round(new.cost * 100) / 100))))),
  s -> s.states)
"""
CUSTOMER_MONTH_STATES_SQL = """
SELECT customer_id, month, trades.transaction_id AS transaction_ids,
       {db}.fn_preco_medio(trades.transaction_type, trades.qtty, trades.price) AS states
FROM (SELECT customer_id, date_format(transaction_date, 'yyyy-MM') AS month,
             array_sort(collect_list(struct(transaction_date, transaction_id, transaction_type, qtty, price))) AS trades
      FROM {{transactions}} WHERE transaction_status = 'approved' GROUP BY 1, 2)
"""

VIEW_NAMES = ("v_transactions", "v_aprovadas_por_mes", "v_top_cliente_3m", "v_media_rejeicoes_mes",
              "v_preco_medio_estoque")


def create_database(spark: SparkSession, tables_root: str, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{tables_root.rstrip('/')}/{database}.db'")


def publish_avg_cost_function(spark: SparkSession, tables_root: str, database: str = "tally") -> None:
    """Create or replace the SQL function ``fn_preco_medio(types, qtds, prices)`` in ``database``."""
    create_database(spark, tables_root, database)
    spark.sql(AVG_COST_FUNCTION_SQL.format(db=database))


def customer_month_states(tx: DataFrame, database: str = "tally") -> DataFrame:
    """The published function called from SQL on each customer's approved trades of a month."""
    return tx.sparkSession.sql(CUSTOMER_MONTH_STATES_SQL.format(db=database), transactions=tx)


def publish_views(spark: SparkSession, snapshots_path: str, tables_root: str, database: str = "tally") -> DataFrame:
    """Create ``database`` (stored under ``tables_root``) if missing, register the
    snapshots at ``snapshots_path`` and replace the five views and the average-cost function.
    Publish again after a maintenance job has rewritten runs of the store.  Returns ``view_name,
    row_count`` as queried right after publishing."""
    db = database
    publish_avg_cost_function(spark, tables_root, db)
    # A view over the path lists the files whenever it is queried, so the run folders of later
    # ETL runs show without registering partitions.  Earlier versions left a table here.
    if any(t.name == "transactions_raw" and t.tableType != "VIEW" for t in spark.catalog.listTables(db)):
        spark.sql(f"DROP TABLE {db}.transactions_raw")
    definitions = {
        "transactions_raw": " UNION ALL ".join(
            f"SELECT {', '.join(CLEAN_COLUMNS)}, CAST(run_id AS STRING) AS run_id FROM parquet.`{folder}` WHERE {condition}"
            for folder, condition in snapshot_parts(spark, snapshots_path)),
        "v_transactions": CURATED_VIEW_SQL,
        "v_aprovadas_por_mes": APPROVED_BY_MONTH_VIEW_SQL,
        "v_top_cliente_3m": CUSTOMER_VOLUME_VIEW_SQL,
        "v_media_rejeicoes_mes": AVG_MONTHLY_REJECTIONS_VIEW_SQL,
    }
    for name, sql in definitions.items():
        spark.sql(f"CREATE OR REPLACE VIEW {db}.{name} AS {sql.format(db=db)}")
    ledger_path = f"{tables_root.rstrip('/')}/ledger/{uuid.uuid4().hex}"
    inventory_avg_cost(spark.table(f"{db}.v_transactions")).write.mode("errorifexists").parquet(ledger_path)
    spark.sql(f"CREATE OR REPLACE VIEW {db}.v_preco_medio_estoque AS SELECT * FROM parquet.`{ledger_path}`")
    counts = [(name, spark.table(f"{db}.{name}").count()) for name in VIEW_NAMES]
    return spark.createDataFrame(counts, "view_name string, row_count long")
