"""Trace sales of the ledger to the purchases they used up, first in, first out.

Put all units ever bought in one line, in the order of purchase.  Each buy covers a stretch of
the line, and sales use the line up from its start, so each sale covers a stretch too.  A buy
and a sale share the units where their stretches overlap.

1. A stretch is known by its end.  For a buy this is the sum bought so far; for a sale it is
   the sum sold so far less the units that exceeded the stock, which are forgotten.  The
   forgotten units so far are the lowest value of the running balance, below zero.
2. All ends are sorted along the line.  The units between two neighbouring ends belong to the
   next buy and the next sale to end, or are still in stock if no sale follows.

Both steps work on range-partitioned blocks, and one summary row per block carries what the
other blocks add, so neither the whole ledger nor a hot day comes together in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.operators.ledger import LEDGER_ORDER, sorted_blocks


def _units(value: Column) -> Column:
    """Exact units: up to 18 decimals and 10^19 units in all.  One addition stays exact, so each is cast back."""
    return value.cast("decimal(37,18)")


def _ends_in_line(trades: DataFrame, blocks: int | None) -> DataFrame:
    """``trades`` with the ``end`` of their stretch of units."""
    zero, is_buy = _units(F.lit(0)), F.col("transaction_type") == "buy"
    so_far = Window.partitionBy("block").orderBy(*LEDGER_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    data = (sorted_blocks(trades, blocks=blocks).withColumn("_units", _units(F.col("qtty")))
            .withColumn("bought", _units(F.sum(F.when(is_buy, F.col("_units")).otherwise(zero)).over(so_far)))
            .withColumn("sold", _units(F.sum(F.when(is_buy, zero).otherwise(F.col("_units"))).over(so_far)))
            .withColumn("low", F.min(_units(F.col("bought") - F.col("sold"))).over(so_far)))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    carried = (data.groupBy("block").agg(F.max("bought").alias("b"), F.max("sold").alias("s"), F.min("low").alias("l"))
               .withColumn("bought_0", F.coalesce(_units(F.sum("b").over(earlier)), zero))
               .withColumn("sold_0", F.coalesce(_units(F.sum("s").over(earlier)), zero))
               .withColumn("balance_0", _units(F.col("bought_0") - F.col("sold_0")))
               .withColumn("low_0", F.coalesce(F.min(_units(F.col("balance_0") + F.col("l"))).over(earlier), zero))
               .drop("b", "s", "l"))
    low = F.least(zero, F.col("low_0"), _units(F.col("balance_0") + F.col("low")))
    return data.join(F.broadcast(carried), "block").select(
        *trades.columns, F.when(is_buy, _units(F.col("bought_0") + F.col("bought")))
        .otherwise(_units(_units(F.col("sold_0") + F.col("sold")) + low)).alias("end"))


def match_trade_lots(ledger: DataFrame, blocks: int | None = None) -> DataFrame:
    """One row per buy and sale that share units: ``buy_id, sell_id, qtty, days_held, gain``.

    ``ledger`` has ``transaction_id, transaction_date, transaction_type, qtty, price`` with ids
    that do not repeat.  Units still in stock have no sale.  Trades of an infinite quantity take no part."""
    trade = F.struct(F.col("transaction_id").alias("id"), F.col("transaction_date").alias("date"), "price")
    order = ("end", *LEDGER_ORDER)
    ends = _ends_in_line(ledger.where(F.col("qtty") < F.lit(float("inf"))), blocks).select(
        *order, *[F.when(F.col("transaction_type") == side, trade).alias(side) for side in ("buy", "sell")])
    data = sorted_blocks(ends, order, blocks)

    # Backwards, the next trade to end is the last one seen.
    backwards = Window.partitionBy("block").orderBy(*[F.col(c).desc() for c in order])
    seen = backwards.rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    later = Window.orderBy(F.col("block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    place = F.struct(*order)
    carried = (data.groupBy("block").agg(F.max("end").alias("last"), *[F.min_by(side, F.when(F.col(side).isNotNull(), place)).alias(f"first_{side}")
                                                                      for side in ("buy", "sell")])
               .select("block", F.max("last").over(earlier).alias("end_0"),
                       *[F.last(f"first_{side}", ignorenulls=True).over(later).alias(f"{side}_0") for side in ("buy", "sell")]))
    shared = (data.withColumn("start", F.lead("end").over(backwards))
              .withColumns({f"next_{side}": F.last(side, ignorenulls=True).over(seen) for side in ("buy", "sell")})
              .join(F.broadcast(carried), "block")
              .select(*[F.coalesce(f"next_{side}", f"{side}_0").alias(side) for side in ("buy", "sell")],
                      (F.col("end") - F.coalesce("start", "end_0", _units(F.lit(0)))).alias("units")).where("units > 0"))
    qtty = F.col("units").cast("double")
    return shared.select(F.col("buy.id").alias("buy_id"), F.col("sell.id").alias("sell_id"), qtty.alias("qtty"),
                         F.date_diff("sell.date", "buy.date").alias("days_held"),
                         (qtty * (F.col("sell.price") - F.col("buy.price"))).alias("gain"))
