"""Sales traced to purchases equal a plain first-in-first-out queue."""

# Every trade in these tests is made up.

import datetime as dt
import random
from collections import defaultdict, deque
from decimal import Decimal

import pytest

from tally.plans.lots import match_trade_lots

SCHEMA = "transaction_id string, transaction_date date, transaction_type string, qtty double, price double"


def _queue(trades):
    stock, found = deque(), []
    for trade_id, day, side, qtty, price in sorted(trades, key=lambda t: (t[1], t[0])):
        left = Decimal(repr(qtty))
        if side == "buy":
            stock.append([trade_id, day, left, price])
            continue
        while left and stock:
            lot = stock[0]
            units = min(left, lot[2])
            found.append((lot[0], trade_id, float(units), (day - lot[1]).days, float(units) * (price - lot[3])))
            left -= units
            lot[2] -= units
            if not lot[2]:
                stock.popleft()
    return found + [(lot[0], None, float(lot[2]), None, None) for lot in stock]


@pytest.mark.parametrize("seed, blocks, sizes", [
    (1, 1, (0.1, 0.2, 0.3)), (2, 4, (0.1, 0.2, 0.3)), (3, 7, (1e-7, 12345678.25, 1e12)), (4, 4, (5.0,)), (5, 3, (0.07, 3.0, 250.5))])
def test_lots_equal_a_plain_queue(spark, seed, blocks, sizes):
    rng = random.Random(seed)
    trades = [(f"T{i:03d}", dt.date(2024, 1, 1 + rng.randrange(20)), rng.choice(("buy", "sell")), rng.choice(sizes),
               float(rng.randrange(1, 9))) for i in range(200)]
    got = match_trade_lots(spark.createDataFrame(trades, SCHEMA), blocks).collect()
    assert sorted(map(tuple, got), key=str) == sorted(_queue(trades), key=str)
    per_buy = defaultdict(Decimal)
    for r in got:
        per_buy[r.buy_id] += Decimal(repr(r.qtty))
    assert {k: float(v) for k, v in per_buy.items()} == {t[0]: t[3] for t in trades if t[2] == "buy"}


@pytest.mark.parametrize("trades", [
    [], [("A", dt.date(2024, 1, 1), "sell", 3.0, 1.0)], [("A", dt.date(2024, 1, 1), "buy", 3.0, 1.0)],
    [("A", dt.date(2024, 1, 1), "sell", 1.0, 1.0), ("B", dt.date(2024, 1, 2), "buy", 2.0, 1.0), ("C", dt.date(2024, 1, 3), "sell", 9.0, 4.0),
     ("D", dt.date(2024, 1, 3), "sell", 9.0, 4.0), ("E", dt.date(2024, 1, 5), "buy", 1.0, 1.0)]])
def test_small_ledgers(spark, trades):
    assert sorted(map(tuple, match_trade_lots(spark.createDataFrame(trades, SCHEMA), 3).collect()), key=str) == sorted(_queue(trades), key=str)
