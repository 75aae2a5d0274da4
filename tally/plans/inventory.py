"""The average-cost ledger over approved trades and the reports derived from it.

Each customer's opening trade (first approved by date, then id) is skipped; all other
approved trades of all customers are folded together in (date, id) order by
:func:`tally.operators.ledger.fold_ledger`.  Outputs are rounded for display only
(``round(x * 100) / 100``); the carried state is not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions import month_label, round_cents
from tally.operators.filters import date_range_filter
from tally.operators.ledger import fold_ledger

LEDGER_COLUMNS = ("transaction_id", "transaction_date", "transaction_type", "qtty", "price", "position", "avg_cost")


def approved_trades(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("transaction_status") == "approved").select(
        "customer_id", "transaction_id", "transaction_date", "transaction_type", "qtty", "price")


def drop_opening_trades(trades: DataFrame) -> DataFrame:
    """Drop each customer's first trade by (transaction_date, transaction_id).

    The openings are found with an aggregate (partial aggregation map-side, so a customer
    holding a large share of trades is reduced before the shuffle) and removed with an
    anti-join on the transaction id, not with a window partitioned by customer.
    """
    openings = (trades.groupBy("customer_id")
                .agg(F.min(F.struct("transaction_date", "transaction_id")).alias("_first"))
                .select(F.col("_first.transaction_id").alias("transaction_id")))
    return trades.join(openings, "transaction_id", "left_anti")


def ledger_trades(tx: DataFrame) -> DataFrame:
    """The trades of the curated table ``tx`` that enter the ledger."""
    return drop_opening_trades(approved_trades(tx)).drop("customer_id")


def ledger_states(tx: DataFrame, blocks: int | None = None) -> DataFrame:
    """Unrounded ledger states, before and after each trade, of the curated table ``tx``."""
    return fold_ledger(ledger_trades(tx), blocks=blocks)


def rounded(states: DataFrame) -> DataFrame:
    return states.select("transaction_id", "transaction_date", "transaction_type", "qtty", "price",
                         round_cents("position").alias("position"), round_cents("avg_cost").alias("avg_cost"))


def inventory_avg_cost(tx: DataFrame, blocks: int | None = None) -> DataFrame:
    """One row per folded trade: id, date, type, qtty, price, position and avg_cost."""
    return rounded(ledger_states(tx, blocks))


def in_date_range(df: DataFrame, start=None, end=None, column: str = "transaction_date") -> DataFrame:
    """Inclusive date-range filter; a missing bound is open."""
    return date_range_filter(df, start, end, column)


def inventory_avg_cost_in_range(ledger: DataFrame, start="2024-01-01", end="2024-06-30") -> DataFrame:
    """Ledger rows dated in the range, with values of the full ledger (the fold always
    runs over every trade first)."""
    return in_date_range(ledger, start, end)


def daily_cost_position(ledger: DataFrame) -> DataFrame:
    """End-of-day position and cost (the day's last row by id) and trade count per day."""
    return (ledger.groupBy("transaction_date")
            .agg(F.count(F.lit(1)).alias("trades"),
                 F.max_by(F.struct("position", "avg_cost"), F.col("transaction_id")).alias("_last"))
            .select("transaction_date", "trades", "_last.position", "_last.avg_cost"))


def monthly_cost_position(ledger: DataFrame, start=None, end=None) -> DataFrame:
    """Position and cost of each 'yyyy-MM' month's last ledger row; the optional range
    filters ledger output rows, never the fold's input."""
    rows = in_date_range(ledger, start, end)
    return (rows.groupBy(month_label("transaction_date").alias("month"))
            .agg(F.max_by(F.struct("position", "avg_cost"), F.struct("transaction_date", "transaction_id")).alias("_l"))
            .select("month", "_l.position", "_l.avg_cost"))


def position_zero_episodes(states: DataFrame) -> DataFrame:
    """Holding episodes of the ledger, each ending when the position returns to exactly 0.

    ``states`` are unrounded ledger states with their ``episode`` number."""
    key = F.struct("transaction_date", "transaction_id")
    return (states.groupBy("episode")
            .agg(F.min(key).alias("_first"), F.max(key).alias("_last"), F.count(F.lit(1)).alias("trades"),
                 F.max("position").alias("_max"),
                 F.max_by(F.col("position") == 0, key).alias("closed"))
            .select(F.col("episode").cast("long"), F.col("_first.transaction_id").alias("first_transaction_id"),
                    F.col("_last.transaction_id").alias("last_transaction_id"),
                    F.col("_first.transaction_date").alias("start_date"), F.col("_last.transaction_date").alias("end_date"),
                    "trades", round_cents("_max").alias("max_position"), "closed"))


def realized_gain_by_month(states: DataFrame) -> DataFrame:
    """What each month's sales brought in against the average cost of the units sold.

    ``states`` are unrounded ledger states.  A sale realises the units that the stock covers;
    the rest is forgotten, as in the ledger.  Over the whole ledger the value of all buys
    equals the cost of all sales plus the value of the final stock."""
    units = F.least("qtty", "position_before")
    sells = states.where(F.col("transaction_type") == "sell").select(
        month_label("transaction_date").alias("month"), units.alias("units"), (units * F.col("price")).alias("proceeds"),
        (units * F.col("cost_before")).alias("cost"))
    return (sells.groupBy("month").agg(F.count(F.lit(1)).alias("sells"), F.sum("units").alias("sold_qtty"),
                                       F.sum("proceeds").alias("proceeds"), F.sum("cost").alias("cost"))
            .withColumn("gain", F.col("proceeds") - F.col("cost")))


# ---------------------------------------------------------------------------------------
# Expected-result SQL (DuckDB): the sequential fold as a recursive query over ``curated``.

def _fold_sql(partition: str, exact: bool) -> str:
    """Recursive fold over ``ledger`` rows numbered ``rn`` within ``partition``."""
    num = "CAST({} AS DECIMAL(38, 6))" if exact else "CAST({} AS DOUBLE)"
    zero = num.format(0)
    q = num.format("l.qtty")
    dbl = "CAST({} AS DOUBLE)"
    key_cols = f"{partition}, " if partition else ""
    join_key = f"l.{partition} = f.{partition} AND " if partition else ""
    return f"""
fold({key_cols}rn, transaction_id, pos, cost) AS (
  SELECT {key_cols}rn, transaction_id,
         CASE WHEN transaction_type = 'buy' THEN {num.format('qtty')} ELSE {zero} END,
         CASE WHEN transaction_type = 'buy' THEN (qtty * price) / {dbl.format(num.format('qtty'))} ELSE 0.0 END
  FROM ledger l WHERE rn = 1
  UNION ALL
  SELECT {', '.join('l.' + c for c in ([partition] if partition else []) + ['rn', 'transaction_id'])},
         CASE WHEN l.transaction_type = 'buy' THEN f.pos + {q}
              WHEN f.pos - {q} > 0 THEN f.pos - {q} ELSE {zero} END,
         CASE WHEN l.transaction_type = 'buy'
              THEN ({dbl.format('f.pos')} * f.cost + l.qtty * l.price) / {dbl.format('f.pos + ' + q)}
              WHEN f.pos - {q} > 0 THEN f.cost ELSE 0.0 END
  FROM fold f JOIN ledger l ON {join_key}l.rn = f.rn + 1
)"""


# Unrounded ledger states: every approved trade but each customer's first, folded in
# (date, id) order with exact decimal positions.
LEDGER_STATES_SQL = """
WITH RECURSIVE ranked AS (
  SELECT transaction_id, transaction_date, transaction_type, qtty, price,
         row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id) AS k
  FROM curated WHERE transaction_status = 'approved'
), ledger AS (
  SELECT *, row_number() OVER (ORDER BY transaction_date, transaction_id) AS rn FROM ranked WHERE k > 1
), """ + _fold_sql("", True).lstrip() + """
SELECT l.rn, l.transaction_id, l.transaction_date, l.transaction_type, l.qtty, l.price, f.pos, f.cost
FROM fold f JOIN ledger l USING (rn)
"""

INVENTORY_AVG_COST_SQL = LEDGER_STATES_SQL.replace(
    "SELECT l.rn, l.transaction_id, l.transaction_date, l.transaction_type, l.qtty, l.price, f.pos, f.cost",
    "SELECT l.transaction_id, l.transaction_date, l.transaction_type, l.qtty, l.price,\n"
    "       round(CAST(f.pos AS DOUBLE) * 100) / 100 AS position, round(f.cost * 100) / 100 AS avg_cost")

# Per-customer fold in double arithmetic over all approved trades (openings included).
CUSTOMER_FOLD_STATES_SQL = """
WITH RECURSIVE ledger AS (
  SELECT customer_id, transaction_id, transaction_date, transaction_type, qtty, price,
         row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date, transaction_id) AS rn
  FROM curated WHERE transaction_status = 'approved'
), """ + _fold_sql("customer_id", False).lstrip() + """
SELECT l.customer_id, CAST(l.rn - 1 AS INTEGER) AS idx, l.transaction_id, l.transaction_date, l.transaction_type,
       l.qtty, l.price, round(f.pos * 100) / 100 AS position, round(f.cost * 100) / 100 AS avg_cost
FROM fold f JOIN ledger l USING (customer_id, rn)
"""


def ledger_report_sql() -> dict[str, str]:
    """Expected-result SQL of the reports derived from the ledger, over ``curated``."""
    rounded_rows = "SELECT * FROM (" + INVENTORY_AVG_COST_SQL + ")"
    states = "SELECT * FROM (" + LEDGER_STATES_SQL + ")"
    return {
        "inventory_avg_cost_in_range": f"SELECT * FROM ({rounded_rows}) "
                                       "WHERE transaction_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'",
        "daily_cost_position": f"""
SELECT transaction_date, count(*) AS trades, arg_max(position, transaction_id) AS position,
       arg_max(avg_cost, transaction_id) AS avg_cost
FROM ({rounded_rows}) GROUP BY 1""",
        "position_zero_episodes": f"""
WITH s AS ({states}),
e AS (SELECT *, 1 + coalesce(sum(CASE WHEN pos = 0 THEN 1 ELSE 0 END)
                   OVER (ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS episode FROM s)
SELECT CAST(episode AS BIGINT) AS episode, arg_min(transaction_id, rn) AS first_transaction_id,
       arg_max(transaction_id, rn) AS last_transaction_id, min(transaction_date) AS start_date,
       max(transaction_date) AS end_date, count(*) AS trades,
       round(CAST(max(pos) AS DOUBLE) * 100) / 100 AS max_position, arg_max(pos = 0, rn) AS closed
FROM e GROUP BY episode""",
        "unnest_fold_states": CUSTOMER_FOLD_STATES_SQL,
        "match_trade_lots": f"""
WITH s AS ({states}),
r AS (SELECT *, CASE WHEN transaction_type = 'buy' THEN CAST(qtty AS DECIMAL(38, 6))
                     ELSE least(CAST(qtty AS DECIMAL(38, 6)), coalesce(lag(pos) OVER (ORDER BY rn), 0)) END AS units FROM s),
e AS (SELECT *, sum(units) OVER (PARTITION BY transaction_type ORDER BY rn) AS hi FROM r),
b AS (SELECT *, hi - units AS lo FROM e WHERE transaction_type = 'buy'),
t AS (SELECT *, hi - units AS lo FROM e WHERE transaction_type = 'sell' AND units > 0),
m AS (SELECT b.transaction_id AS buy_id, t.transaction_id AS sell_id, CAST(least(b.hi, t.hi) - greatest(b.lo, t.lo) AS DOUBLE) AS qtty,
             CAST(t.transaction_date - b.transaction_date AS INTEGER) AS days_held, t.price - b.price AS margin
      FROM b JOIN t ON b.lo < t.hi AND t.lo < b.hi)
SELECT buy_id, sell_id, qtty, days_held, qtty * margin AS gain FROM m
UNION ALL
SELECT transaction_id, NULL, CAST(least(units, hi - used) AS DOUBLE), NULL, NULL
FROM b, (SELECT coalesce(max(hi), 0) AS used FROM t) WHERE hi > used""",
        "realized_gain_by_month": f"""
WITH s AS (SELECT *, coalesce(lag(pos) OVER (ORDER BY rn), 0) AS held, coalesce(lag(cost) OVER (ORDER BY rn), 0) AS paid
           FROM ({states})),
u AS (SELECT strftime(transaction_date, '%Y-%m') AS month, least(qtty, CAST(held AS DOUBLE)) AS units, price, paid
      FROM s WHERE transaction_type = 'sell')
SELECT month, count(*) AS sells, sum(units) AS sold_qtty, sum(units * price) AS proceeds, sum(units * paid) AS cost,
       sum(units * price) - sum(units * paid) AS gain
FROM u GROUP BY 1""",
    }
