"""Column names, required columns and value domains of the transaction feeds."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw field values that mean "missing" in the feeds (compared exactly, no trimming).
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

# Required business columns of each feed, bound by header name.
HEADER_COLUMNS = ("transaction_id", "customer_id", "transaction_date", "transaction_amount", "transaction_status")
DETAIL_COLUMNS = ("transaction_id", "transaction_type", "qtty", "price")
CUSTOMER_COLUMNS = ("customer_id", "customer_name", "customer_email")

FEED_COLUMNS = {
    "headers": HEADER_COLUMNS,
    "details": DETAIL_COLUMNS,
    "customers": CUSTOMER_COLUMNS,
}

# Table name of each feed in a tables folder.
FEED_TABLES = {"headers": "tx_headers", "details": "tx_details", "customers": "customer_feed"}

# Columns that give a row's place in its feed: file name, then line within the file.
ORDER_COLUMNS = ("src_file", "src_line")

STATUSES = ("approved", "rejected", "pending")
TRADE_TYPES = ("buy", "sell")

# The ten columns of a clean transaction, in output order.
CLEAN_COLUMNS = (
    "transaction_id", "customer_id", "transaction_date", "transaction_amount", "transaction_status",
    "transaction_type", "qtty", "price", "customer_name", "customer_email",
)

CLEAN_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("transaction_date", T.DateType()),
    T.StructField("transaction_amount", T.DoubleType()),
    T.StructField("transaction_status", T.StringType()),
    T.StructField("transaction_type", T.StringType()),
    T.StructField("qtty", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_email", T.StringType()),
])

SNAPSHOT_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("run_id", T.StringType())])

# Portuguese lower-case month names, January first (dashboard labels).
MONTH_NAMES_PT = (
    "janeiro", "fevereiro", "março", "abril", "maio", "junho",
    "julho", "agosto", "setembro", "outubro", "novembro", "dezembro",
)

# Run ids are UTC start times in this format.
RUN_ID_FORMAT = "%Y%m%d_%H%M%S"
