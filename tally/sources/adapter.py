"""Derive the three transaction feeds from TPC-H style order tables.

This gives the cleaning job large, realistic inputs: one header per order, one detail
per line item and one customer per customer row.  Ids and codes are text as in the
feeds; dates and numbers stay typed, which the cleaning accepts without a text round
trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _padded(prefix: str, key: str) -> F.Column:
    """``prefix`` and the key, zero-padded to nine digits; longer keys stay whole."""
    digits = F.col(key).cast("string")
    return F.concat(F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(9)), F.lit("0")))


def _tid(key: str) -> F.Column:
    return _padded("T", key)


def headers_from_orders(orders: DataFrame) -> DataFrame:
    status = (F.when(F.col("o_orderstatus") == "F", "approved").when(F.col("o_orderstatus") == "O", "rejected")
              .when(F.col("o_orderstatus") == "P", "pending"))
    return orders.select(
        _tid("o_orderkey").alias("transaction_id"),
        F.concat(F.lit("C"), F.col("o_custkey").cast("string")).alias("customer_id"),
        F.col("o_orderdate").cast("date").alias("transaction_date"),
        F.col("o_totalprice").cast("double").alias("transaction_amount"),
        status.alias("transaction_status"),
        F.lit("orders").alias("src_file"),
        F.col("o_orderkey").cast("long").alias("src_line"),
    )


def details_from_lineitem(lineitem: DataFrame) -> DataFrame:
    ttype = F.when(F.col("l_linestatus") == "O", "buy").when(F.col("l_linestatus") == "F", "sell")
    # File order within an order: line number, part, supplier, quantity, price, status;
    # a missing value sorts first.
    order = F.struct("l_linenumber", "l_partkey", "l_suppkey", "l_quantity", "l_extendedprice", "l_linestatus")
    return lineitem.select(
        _tid("l_orderkey").alias("transaction_id"),
        ttype.alias("transaction_type"),
        F.col("l_quantity").cast("double").alias("qtty"),
        F.try_divide(F.col("l_extendedprice").cast("double"), F.col("l_quantity").cast("double")).alias("price"),
        F.lit("lineitem").alias("src_file"),
        F.col("l_orderkey").cast("long").alias("src_line"),
        order.alias("_line_order"),
    )


def customers_from_customer(customer: DataFrame) -> DataFrame:
    return customer.select(
        _padded("C", "c_custkey").alias("customer_id"),
        F.col("c_name").cast("string").alias("customer_name"),
        F.concat(F.lit("customer"), F.col("c_custkey").cast("string"), F.lit("@example.com")).alias("customer_email"),
        F.lit("customer").alias("src_file"),
        F.col("c_custkey").cast("long").alias("src_line"),
    )


# Expected-result SQL (DuckDB) of the cleaned adapter feeds over orders, lineitem and customer:
# the cleaning rules reduce to first detail per order, the joins and the domain checks.
ADAPTER_CLEAN_TRANSACTIONS_SQL = """
WITH h AS (
  SELECT 'T' || lpad(CAST(o_orderkey AS VARCHAR), CAST(greatest(9, length(CAST(o_orderkey AS VARCHAR))) AS INTEGER), '0') AS transaction_id, 'C' || CAST(o_custkey AS VARCHAR) AS customer_id,
         CAST(o_orderdate AS DATE) AS transaction_date, CAST(o_totalprice AS DOUBLE) AS transaction_amount,
         CASE o_orderstatus WHEN 'F' THEN 'approved' WHEN 'O' THEN 'rejected' WHEN 'P' THEN 'pending' END AS transaction_status
  FROM orders
), d AS (
  SELECT 'T' || lpad(CAST(l_orderkey AS VARCHAR), CAST(greatest(9, length(CAST(l_orderkey AS VARCHAR))) AS INTEGER), '0') AS transaction_id,
         CASE l_linestatus WHEN 'O' THEN 'buy' WHEN 'F' THEN 'sell' END AS transaction_type,
         CAST(l_quantity AS DOUBLE) AS qtty, CAST(l_extendedprice AS DOUBLE) / CAST(l_quantity AS DOUBLE) AS price
  FROM lineitem
  QUALIFY row_number() OVER (PARTITION BY l_orderkey
                             ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, l_suppkey NULLS FIRST,
                                      l_quantity NULLS FIRST, l_extendedprice NULLS FIRST, l_linestatus NULLS FIRST) = 1
), c AS (
  SELECT 'C' || CAST(c_custkey AS VARCHAR) AS customer_id, c_name AS customer_name,
         'customer' || CAST(c_custkey AS VARCHAR) || '@example.com' AS customer_email
  FROM customer
)
SELECT h.transaction_id, h.customer_id, h.transaction_date, h.transaction_amount, h.transaction_status,
       d.transaction_type, d.qtty, d.price, c.customer_name, c.customer_email
FROM h JOIN d USING (transaction_id) LEFT JOIN c USING (customer_id)
WHERE h.customer_id IS NOT NULL AND h.transaction_date IS NOT NULL AND h.transaction_status IS NOT NULL
  AND d.transaction_type IS NOT NULL
  AND h.transaction_amount > 0 AND d.qtty > 0 AND d.price > 0
"""
