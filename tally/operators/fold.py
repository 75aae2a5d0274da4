"""Per-key average-cost fold.

Two forms of the same computation:

* :func:`avg_cost_fold` is a SQL higher-order function over aligned trade arrays
  (types, quantities, prices) that returns the state after every trade.  It suits short,
  bounded histories: appending to the state array copies it, and one row holds the
  whole history.
* :func:`fold_per_key` computes the same states as rows and gathers nothing per key.

Arithmetic is in double, including the test against 0: buying 0.1 and 0.2 and selling
0.3 leaves a tiny positive position and keeps the cost.  Sums of doubles depend on their
order, so they cannot be split at any place.  But a sale that clearly passes the stock leaves
0 whatever came before, and the trades after it can be folded on their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions import round_cents
from tally.operators.joins import join_dimension
from tally.operators.ledger import fold_ledger

STATE_TYPE = "array<struct<position:double,avg_cost:double>>"


def _step(state: Column, trade: Column) -> Column:
    pos, cost = state["pos"], state["cost"]
    qty, price = trade["qtty"].cast("double"), trade["price"].cast("double")
    bought = pos + qty
    buy_cost = F.when(bought > 0, (pos * cost + qty * price) / bought).otherwise(F.lit(0.0))
    left = pos - qty
    new_pos = F.when(trade["ttype"] == "buy", bought).when(left > 0, left).otherwise(F.lit(0.0))
    new_cost = F.when(trade["ttype"] == "buy", buy_cost).when(left > 0, cost).otherwise(F.lit(0.0))
    out = F.struct(round_cents(new_pos).alias("position"), round_cents(new_cost).alias("avg_cost"))
    return F.struct(new_pos.alias("pos"), new_cost.alias("cost"),
                    F.concat(state["states"], F.array(out)).alias("states"))


def avg_cost_fold(types, qtys, prices) -> Column:
    """State (position, avg_cost) after each trade of aligned arrays, from (0, 0); outputs
    rounded as ``round(x * 100) / 100`` while the carried state stays unrounded."""
    trades = F.arrays_zip(F.col(types).alias("ttype") if isinstance(types, str) else types.alias("ttype"),
                          F.col(qtys).alias("qtty") if isinstance(qtys, str) else qtys.alias("qtty"),
                          F.col(prices).alias("price") if isinstance(prices, str) else prices.alias("price"))
    init = F.struct(F.lit(0.0).alias("pos"), F.lit(0.0).alias("cost"),
                    F.array().cast(STATE_TYPE).alias("states"))
    return F.aggregate(trades, init, _step, lambda s: s["states"])


def ordered_trade_arrays(trades: DataFrame, key: str = "customer_id") -> DataFrame:
    """Aligned arrays of each key's trades in (date, id) order: transaction_ids, dates,
    types, qttys, prices.  One row holds a key's whole history, so use it for bounded
    histories (a date range, a sample of customers)."""
    item = F.struct("transaction_date", "transaction_id", "transaction_type", "qtty", "price")
    rows = trades.groupBy(key).agg(F.array_sort(F.collect_list(item)).alias("_t"))
    return rows.select(key,
                       F.col("_t.transaction_id").alias("transaction_ids"), F.col("_t.transaction_date").alias("dates"),
                       F.col("_t.transaction_type").alias("types"), F.col("_t.qtty").alias("qttys"),
                       F.col("_t.price").alias("prices"))


def fold_arrays(arrays: DataFrame, key: str = "customer_id") -> DataFrame:
    """Apply :func:`avg_cost_fold` to each row of :func:`ordered_trade_arrays`."""
    return arrays.select(key, avg_cost_fold("types", "qttys", "prices").alias("states"))


def unnest_fold_states(arrays: DataFrame, states: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per array element: key, 0-based ``idx``, the trade and its state."""
    joined = arrays.join(states, key)
    zipped = F.arrays_zip("transaction_ids", "dates", "types", "qttys", "prices", "states")
    exploded = joined.select(key, F.posexplode(zipped).alias("idx", "_e"))
    return exploded.select(key, F.col("idx").cast("int"), F.col("_e.transaction_ids").alias("transaction_id"),
                           F.col("_e.dates").alias("transaction_date"), F.col("_e.types").alias("transaction_type"),
                           F.col("_e.qttys").alias("qtty"), F.col("_e.prices").alias("price"),
                           F.col("_e.states.position").alias("position"), F.col("_e.states.avg_cost").alias("avg_cost"))


def _fold_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fold as a plain loop over sorted trades, starting afresh at every key and episode."""
    stretch, position, cost = None, 0.0, 0.0
    for batch in batches:
        positions, costs = [], []
        for key, episode, type_, qty, price in zip(*(batch.column(c).to_pylist() for c in
                                                     ("_key", "episode", "transaction_type", "qtty", "price"))):
            if (key, episode) != stretch:
                stretch, position, cost = (key, episode), 0.0, 0.0
            if type_ == "buy":
                bought = position + qty
                position, cost = bought, (position * cost + qty * price) / bought if bought > 0 else 0.0
            elif position - qty > 0:
                position -= qty
            else:
                position, cost = 0.0, 0.0
            positions.append(position)
            costs.append(cost)
        kept = [c for name, c in zip(batch.schema.names, batch.columns) if name != "episode"]
        yield pa.RecordBatch.from_arrays([*kept, pa.array(positions, pa.float64()), pa.array(costs, pa.float64())],
                                         names=[n for n in batch.schema.names if n != "episode"] + ["position", "avg_cost"])


def fold_per_key(trades: DataFrame, key: str = "customer_id", blocks: int | None = None) -> DataFrame:
    """Per-key fold states as rows (same columns as :func:`unnest_fold_states`), equal to a
    loop over each key's trades in double arithmetic.

    The exact ledger scan, which does split anywhere, runs over the trades of all keys one key
    after the other; a sale of more than the next key ever buys stands between them.  It tells
    by how much each sale passes the stock.  Where that is more than all rounding errors of the
    key's sums together, a new stretch begins.  Stretches are spread over the tasks and folded in order,
    row by row, so a customer with a large share of all trades is split at its stock-outs.
    """
    rows = trades.select(F.col(key).alias("_key"), "transaction_id", "transaction_date", "transaction_type",
                         F.col("qtty").cast("double"), F.col("price").cast("double"))
    totals = rows.groupBy("_key").agg(F.sum("qtty").alias("_moved"), F.count(F.lit(1)).alias("_trades"))
    slack = F.col("_moved") * F.col("_trades") * F.lit(2.0 ** -52)
    between = totals.select("_key", F.lit(None).cast("string").alias("transaction_id"),
                            F.lit(None).cast("date").alias("transaction_date"), F.lit("sell").alias("transaction_type"),
                            (F.rint(F.col("_moved") * 2) + 1).alias("qtty"), F.lit(0.0).alias("price"), F.lit(0.0).alias("slack"))
    ledger = join_dimension(rows, totals, "_key").withColumn("slack", slack).select(*between.columns).unionByName(between)
    found = fold_ledger(ledger, blocks=blocks, order=("_key", "transaction_date", "transaction_id")).where(
        F.col("transaction_id").isNotNull())
    stretches = found.select("_key", F.col("place").cast("int").alias("idx"), "transaction_id", "transaction_date", "transaction_type",
                             "qtty", "price", "episode").repartition("_key", "episode").sortWithinPartitions("_key", "episode", "idx")
    folded = stretches.mapInArrow(_fold_in_order, "_key string, idx int, transaction_id string, transaction_date date, "
                                                  "transaction_type string, qtty double, price double, position double, avg_cost double")
    return folded.select(F.col("_key").alias(key), "idx", "transaction_id", "transaction_date", "transaction_type",
                         "qtty", "price", round_cents("position").alias("position"), round_cents("avg_cost").alias("avg_cost"))
