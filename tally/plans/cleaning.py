"""The cleaning job: join the header, detail and customer feeds into clean transactions.

Order of steps (each matters for the result):

1. keep the first header and the first detail per ``transaction_id`` in file order --
   before any validation, so an invalid first copy removes the transaction even when a
   later copy is valid;
2. inner-join them on the exact, untrimmed id (null ids match nothing);
3. normalize ``customer_id`` and left-join the first customer listing per normalized id;
4. parse date, amount, quantity and price; keep rows whose required fields parse, whose
   status and type are in their domains (case and padding count) and whose measures are
   strictly positive;
5. order by date.

Plan shape: the two keep-first windows hash-partition both feeds by ``transaction_id``,
so their join needs no further shuffle; the customer dimension (one row per customer) is
joined with :func:`tally.operators.joins.join_dimension`: adaptive execution broadcasts it
once its measured size is under the threshold, so a hot customer never concentrates in one
task, and splits skewed partitions when it is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.functions import normalize_customer_id, parse_iso_date, parse_number
from tally.operators.dedup import keep_first
from tally.operators.joins import join_dimension
from tally.schema import CLEAN_COLUMNS, HEADER_COLUMNS, ORDER_COLUMNS, STATUSES, TRADE_TYPES

FILE_ORDER = ORDER_COLUMNS

# Reasons a header row is removed, in the order they are checked.
REMOVAL_REASONS = ("null_id", "duplicate", "no_detail", "missing_field", "bad_status", "bad_type", "not_positive")


def customer_dimension(customers: DataFrame, order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """First customer listing per normalized id: ``customer_id, customer_name, customer_email``."""
    normalized = customers.withColumn("customer_id", normalize_customer_id("customer_id"))
    return keep_first(normalized, ["customer_id"], list(order)).select("customer_id", "customer_name", "customer_email")


def _as_number(df: DataFrame, c: str) -> Column:
    if dict(df.dtypes)[c] == "string":
        return parse_number(c)
    value = F.col(c).cast("double")
    return F.when(~F.isnan(value), value)


def _as_date(df: DataFrame, c: str) -> Column:
    return parse_iso_date(c) if dict(df.dtypes)[c] == "string" else F.col(c).cast("date")


def typed(df: DataFrame) -> DataFrame:
    """Replace the fields of feed rows by their parsed values: customer ids are normalized, text is
    parsed strictly, already typed numbers and dates are cast (NaN counts as missing).

    Works on either feed.  Done ahead of the shuffles, it parses every value once: a filter on
    parsed values would otherwise be moved below the parsing and repeat it."""
    parsers = {"customer_id": lambda df, c: normalize_customer_id(c), "transaction_date": _as_date,
               "transaction_amount": _as_number, "qtty": _as_number, "price": _as_number}
    return df.withColumns({c: parse(df, c) for c, parse in parsers.items() if c in df.columns})


def _missing_field() -> Column:
    return (F.col("customer_id").isNull() | F.col("transaction_date").isNull()
            | F.col("transaction_amount").isNull() | F.col("qtty").isNull() | F.col("price").isNull()
            | F.col("transaction_status").isNull() | F.col("transaction_type").isNull())


def _bad_status() -> Column:
    return ~F.col("transaction_status").isin(*STATUSES)


def _bad_type() -> Column:
    return ~F.col("transaction_type").isin(*TRADE_TYPES)


def _not_positive() -> Column:
    return ~((F.col("transaction_amount") > 0) & (F.col("qtty") > 0) & (F.col("price") > 0))


def validation_reason() -> Column:
    """First failed validation rule of a typed, joined row, or null when it is valid."""
    return (F.when(_missing_field(), "missing_field").when(_bad_status(), "bad_status")
            .when(_bad_type(), "bad_type").when(_not_positive(), "not_positive"))


def is_valid() -> Column:
    return ~_missing_field() & ~_bad_status() & ~_bad_type() & ~_not_positive()


def clean_transactions(headers: DataFrame, details: DataFrame, customers: DataFrame,
                       header_order: Sequence[str] = FILE_ORDER, detail_order: Sequence[str] = FILE_ORDER,
                       customer_order: Sequence[str] = FILE_ORDER, sort: bool = True,
                       max_broadcast_bytes: int | None = None) -> DataFrame:
    """Clean transactions from bound feeds (see :mod:`tally.sources.feeds`).

    Returns the ten clean columns, one row per kept ``transaction_id``, ordered by
    ``transaction_date`` (then id) when ``sort`` is true.
    """
    first_headers = keep_first(typed(headers), ["transaction_id"], list(header_order)).select(*HEADER_COLUMNS)
    first_details = keep_first(typed(details), ["transaction_id"], list(detail_order)).select(
        "transaction_id", "transaction_type", "qtty", "price")
    clean = valid_rows(first_headers.join(first_details, "transaction_id", "inner"), customers, customer_order,
                       max_broadcast_bytes).select(*CLEAN_COLUMNS)
    if sort:
        clean = clean.orderBy("transaction_date", "transaction_id")
    return clean


def valid_rows(joined: DataFrame, customers: DataFrame, customer_order: Sequence[str] = FILE_ORDER,
               max_broadcast_bytes: int | None = None) -> DataFrame:
    """The valid ones of parsed headers joined with their details (see :func:`typed`), with customer fields added; further columns stay."""
    return join_dimension(joined.where(is_valid()), customer_dimension(customers, customer_order), "customer_id", "left",
                          max_broadcast_bytes=max_broadcast_bytes)


def classify_header_rows(headers: DataFrame, details: DataFrame, customers: DataFrame,
                         header_order: Sequence[str] = FILE_ORDER, detail_order: Sequence[str] = FILE_ORDER,
                         customer_order: Sequence[str] = FILE_ORDER,
                         max_broadcast_bytes: int | None = None) -> DataFrame:
    """Every header row with the first cleaning rule it fails (``reason``), or null if it
    becomes a clean row.  Carries ``src_file``, ``src_line``, the raw id and the clean
    columns.  Clean rows plus quarantined rows always equal the header row count."""
    raw_id = F.col("transaction_id")
    w = Window.partitionBy("transaction_id").orderBy(*header_order)
    rows = typed(headers.select(*HEADER_COLUMNS, *[c for c in header_order if c not in HEADER_COLUMNS]))
    first_details = keep_first(typed(details), ["transaction_id"], list(detail_order)).select(
        "transaction_id", "transaction_type", "qtty", "price", F.lit(True).alias("_has_detail"))
    # Rows with a null id skip the window, so they never gather in one window partition.  They come
    # back after the join with the details, which thus needs no further shuffle of the headers.
    joined = (rows.where(raw_id.isNotNull()).withColumn("_copy", F.row_number().over(w)).join(first_details, "transaction_id", "left")
              .unionByName(rows.where(raw_id.isNull()), allowMissingColumns=True))
    rows = join_dimension(joined, customer_dimension(customers, customer_order), "customer_id", "left",
                          max_broadcast_bytes=max_broadcast_bytes)
    reason = (F.when(raw_id.isNull(), "null_id").when(F.col("_copy") > 1, "duplicate")
              .when(F.col("_has_detail").isNull(), "no_detail").otherwise(validation_reason()))
    return rows.withColumn("reason", reason).drop("_copy", "_has_detail")


def _first_and_first_valid(feed: DataFrame, fields: Sequence[str], valid: Column, order: Sequence[str]) -> DataFrame:
    """Per non-null id: the place of its first row, and place and fields of its first valid row."""
    place = F.struct(*order)
    return feed.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.min(place).alias("first"), F.min(F.when(valid, F.struct(place.alias("place"), *fields))).alias("valid"))


def recover_dropped_transactions(headers: DataFrame, details: DataFrame, customers: DataFrame,
                                 customer_order: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Transactions that the cleaning drops although they arrived in good order later.

    The cleaning keeps the first header and detail row of an id, good or bad.  For every id it
    drops, this takes the first valid header row and the first valid detail row, if there are
    both, and builds the clean row from them; values of several rows are never mixed.  Adds the
    file and line of both rows, so that they can be replayed.  Both feeds are aggregated by
    id before they meet, so repeated ids shrink ahead of the shuffle."""
    h = headers.select("transaction_id", normalize_customer_id("customer_id").alias("customer_id"),
                       _as_date(headers, "transaction_date").alias("transaction_date"),
                       _as_number(headers, "transaction_amount").alias("transaction_amount"), "transaction_status", *FILE_ORDER)
    d = details.select("transaction_id", "transaction_type", _as_number(details, "qtty").alias("qtty"),
                       _as_number(details, "price").alias("price"), *FILE_ORDER)
    good_header = (F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull() & (F.col("transaction_amount") > 0)
                   & F.col("transaction_status").isin(*STATUSES))
    good_detail = F.col("transaction_type").isin(*TRADE_TYPES) & (F.col("qtty") > 0) & (F.col("price") > 0)
    h = _first_and_first_valid(h, HEADER_COLUMNS[1:], good_header, FILE_ORDER)
    d = _first_and_first_valid(d, ("transaction_type", "qtty", "price"), good_detail, FILE_ORDER)
    both = (h.join(d.toDF("transaction_id", "first_detail", "detail"), "transaction_id")
            .where("valid IS NOT NULL AND detail IS NOT NULL AND NOT (valid.place = first AND detail.place = first_detail)"))
    rows = both.select("transaction_id", *(f"valid.{c}" for c in HEADER_COLUMNS[1:]), "detail.transaction_type", "detail.qtty",
                       "detail.price", F.col("valid.place.src_file").alias("header_file"), F.col("valid.place.src_line").alias("header_line"),
                       F.col("detail.place.src_file").alias("detail_file"), F.col("detail.place.src_line").alias("detail_line"))
    named = join_dimension(rows, customer_dimension(customers, customer_order), "customer_id", "left")
    return named.select(*CLEAN_COLUMNS, "header_file", "header_line", "detail_file", "detail_line")


def quarantine_invalid_rows(headers: DataFrame, details: DataFrame, customers: DataFrame, **orders) -> DataFrame:
    """Header rows removed by the cleaning, with the first reason: ``src_file, src_line,
    transaction_id, reason``."""
    rows = classify_header_rows(headers, details, customers, **orders)
    return rows.where(F.col("reason").isNotNull()).select("src_file", "src_line", "transaction_id", "reason")


def removal_reason_counts(quarantine: DataFrame) -> DataFrame:
    """Rows removed per reason (reasons with no rows are absent)."""
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("removed_rows"))


def dedup_feed_keep_first(headers: DataFrame) -> DataFrame:
    """First delivered header row per non-null ``transaction_id``, raw text kept."""
    return keep_first(headers, ["transaction_id"], list(FILE_ORDER)).select(*HEADER_COLUMNS, "src_file", "src_line")


def parse_feed_types(headers: DataFrame) -> DataFrame:
    """Typed view of the header feed: normalized id, parsed date and amount (null where a
    value does not parse), one row per header row."""
    return headers.select(
        "src_file", "src_line", "transaction_id",
        normalize_customer_id("customer_id").alias("customer_id"),
        parse_iso_date("transaction_date").alias("transaction_date"),
        parse_number("transaction_amount").alias("transaction_amount"),
        "transaction_status",
    )


def customer_id_map(headers: DataFrame, customers: DataFrame) -> DataFrame:
    """Every distinct raw customer id of the header and customer feeds with its join key.

    ``distinct`` aggregates map-side first, so a hot customer id is reduced to one row per
    input partition before the shuffle."""
    raw = headers.select(F.col("customer_id").alias("raw_customer_id")).unionByName(
        customers.select(F.col("customer_id").alias("raw_customer_id")))
    return (raw.where(F.col("raw_customer_id").isNotNull()).distinct()
            .withColumn("customer_id", normalize_customer_id("raw_customer_id")))


# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what the cleaning job returns, over the feed tables
# tx_headers, tx_details and customer_feed.  Tests compare the Spark plans with it.

_TOKENS_SQL = "('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None')"
_WS_SQL = r"[\p{Z}\t\n\x0B\f\r\x{85}]"


def _null_sql(c: str) -> str:
    return f"CASE WHEN {c} IN {_TOKENS_SQL} THEN NULL ELSE {c} END"


def _norm_sql(c: str) -> str:
    trimmed = f"regexp_replace({c}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"
    return f"regexp_replace({trimmed}, '^C0*([0-9]+)$', 'C\\1')"


def _date_sql(c: str) -> str:
    pat = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T](?s:.*))?$"
    text = (f"regexp_extract({c}, '{pat}', 1) || '-' || lpad(regexp_extract({c}, '{pat}', 2), 2, '0') || '-' "
            f"|| lpad(regexp_extract({c}, '{pat}', 3), 2, '0')")
    return f"CASE WHEN regexp_matches({c}, '{pat}') THEN CAST(try_strptime({text}, '%Y-%m-%d') AS DATE) END"


def _num_sql(c: str) -> str:
    pat = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|Infinity)$"
    t = f"regexp_replace({c}, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')"
    return f"CASE WHEN regexp_matches({t}, '{pat}') THEN TRY_CAST({t} AS DOUBLE) END"


RAW_HEADERS_SQL = f"""
SELECT {_null_sql('transaction_id')} AS transaction_id, {_null_sql('customer_id')} AS customer_id,
       {_null_sql('transaction_date')} AS transaction_date, {_null_sql('transaction_amount')} AS transaction_amount,
       {_null_sql('transaction_status')} AS transaction_status, src_file, src_line, landed_at
FROM tx_headers"""

RAW_DETAILS_SQL = f"""
SELECT {_null_sql('transaction_id')} AS transaction_id, {_null_sql('transaction_type')} AS transaction_type,
       {_null_sql('qtty')} AS qtty, {_null_sql('price')} AS price, src_file, src_line, landed_at
FROM tx_details"""

RAW_CUSTOMERS_SQL = f"""
SELECT {_null_sql('customer_id')} AS customer_id, {_null_sql('customer_name')} AS customer_name,
       {_null_sql('customer_email')} AS customer_email, src_file, src_line
FROM customer_feed"""

CLEAN_TRANSACTIONS_SQL = f"""
WITH h AS (
  SELECT * FROM ({RAW_HEADERS_SQL}) WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY src_file, src_line) = 1
), d AS (
  SELECT * FROM ({RAW_DETAILS_SQL}) WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY src_file, src_line) = 1
), c AS (
  SELECT * FROM (SELECT {_norm_sql('customer_id')} AS customer_id, customer_name, customer_email, src_file, src_line
                 FROM ({RAW_CUSTOMERS_SQL}))
  WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_file, src_line) = 1
), j AS (
  SELECT h.transaction_id, {_norm_sql('h.customer_id')} AS customer_id,
         {_date_sql('h.transaction_date')} AS transaction_date, {_num_sql('h.transaction_amount')} AS transaction_amount,
         h.transaction_status, d.transaction_type, {_num_sql('d.qtty')} AS qtty, {_num_sql('d.price')} AS price
  FROM h JOIN d ON h.transaction_id = d.transaction_id
)
SELECT j.transaction_id, j.customer_id, j.transaction_date, j.transaction_amount, j.transaction_status,
       j.transaction_type, j.qtty, j.price, c.customer_name, c.customer_email
FROM j LEFT JOIN c ON j.customer_id = c.customer_id
WHERE j.customer_id IS NOT NULL AND j.transaction_date IS NOT NULL AND j.transaction_amount > 0 AND j.qtty > 0
  AND j.price > 0 AND j.transaction_status IN ('approved', 'rejected', 'pending') AND j.transaction_type IN ('buy', 'sell')
"""

# The first valid header and detail row of every id that the cleaning drops.
RECOVER_DROPPED_SQL = f"""
WITH h AS (
  SELECT transaction_id, {_norm_sql('customer_id')} AS customer_id, {_date_sql('transaction_date')} AS transaction_date,
         {_num_sql('transaction_amount')} AS transaction_amount, transaction_status, src_file, src_line FROM ({RAW_HEADERS_SQL})
), gh AS (
  SELECT * FROM h WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND transaction_amount > 0
    AND transaction_status IN ('approved', 'rejected', 'pending') AND transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY src_file, src_line) = 1
), d AS (
  SELECT transaction_id, transaction_type, {_num_sql('qtty')} AS qtty, {_num_sql('price')} AS price, src_file, src_line
  FROM ({RAW_DETAILS_SQL})
), gd AS (
  SELECT * FROM d WHERE transaction_type IN ('buy', 'sell') AND qtty > 0 AND price > 0 AND transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY src_file, src_line) = 1
), c AS (
  SELECT * FROM (SELECT {_norm_sql('customer_id')} AS customer_id, customer_name, customer_email, src_file, src_line
                 FROM ({RAW_CUSTOMERS_SQL}))
  WHERE customer_id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY src_file, src_line) = 1
)
SELECT gh.transaction_id, gh.customer_id, gh.transaction_date, gh.transaction_amount, gh.transaction_status, gd.transaction_type,
       gd.qtty, gd.price, c.customer_name, c.customer_email, gh.src_file AS header_file, gh.src_line AS header_line,
       gd.src_file AS detail_file, gd.src_line AS detail_line
FROM gh JOIN gd USING (transaction_id) LEFT JOIN c ON gh.customer_id = c.customer_id
WHERE gh.transaction_id NOT IN (SELECT transaction_id FROM ({CLEAN_TRANSACTIONS_SQL}))
"""
