"""The parallel average-cost ledger against a sequential fold written out here."""

# Every transaction, customer, name and e-mail address in these tests is made up.

import datetime as dt
import decimal
from decimal import Decimal

import numpy as np
import pytest

from tally.operators import fold
from tally.operators.ledger import fold_ledger
from tally.plans.inventory import drop_opening_trades, inventory_avg_cost

# Sums of far apart numbers need many digits.
decimal.getcontext().prec = 100

SCHEMA = "transaction_id string, transaction_date date, transaction_type string, qtty double, price double"


def sequential(trades, exact=True):
    """Sequential fold, one trade at a time."""
    pos, cost, out = (Decimal(0) if exact else 0.0), 0.0, []
    for _, _, t, q, p in trades:
        qv = Decimal(repr(q)) if exact else q
        if t == "buy":
            new = pos + qv
            cost = (float(pos) * cost + q * p) / float(new) if new > 0 else 0.0
            pos = new
        elif pos - qv > 0:
            pos = pos - qv
        else:
            pos, cost = (Decimal(0) if exact else 0.0), 0.0
        out.append((float(pos), cost))
    return out


def _rows(spark, trades):
    return spark.createDataFrame(trades, SCHEMA)


def _fold(spark, trades, blocks):
    got = fold_ledger(_rows(spark, trades), blocks=blocks).orderBy("transaction_date", "transaction_id").collect()
    return [(r["position"], r["avg_cost"]) for r in got]


def _trades(spec, start=dt.date(2024, 1, 1)):
    return [(f"T{i:04d}", start + dt.timedelta(days=i // 3), t, float(q), float(p)) for i, (t, q, p) in enumerate(spec)]


@pytest.mark.parametrize("spec,want", [
    ([("buy", 10, 100), ("buy", 10, 200), ("sell", 5, 1), ("buy", 5, 50)],
     [(10, 100), (20, 150), (15, 150), (20, 125)]),
    ([("buy", 10, 100), ("sell", 15, 1), ("buy", 4, 50)], [(10, 100), (0, 0), (4, 50)]),
    ([("buy", 0.1, 10), ("buy", 0.2, 10), ("sell", 0.3, 10)], [(0.1, 10), (0.3, 10), (0, 0)]),
])
@pytest.mark.parametrize("blocks", [1, 3])
def test_worked_examples(spark, spec, want, blocks):
    got = _fold(spark, _trades(spec), blocks)
    assert [(round(p, 9), round(c, 9)) for p, c in got] == [(float(p), float(c)) for p, c in want]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_ledgers_match_a_sequential_fold_for_any_block_count(spark, seed):
    rng = np.random.default_rng(seed)
    n = 400
    spec = [("buy" if rng.random() < 0.55 else "sell", float(np.round(rng.uniform(0.01, 50), 2)),
             float(np.round(rng.uniform(0.05, 500), 2))) for _ in range(n)]
    trades = _trades(spec)
    want = sequential(trades)
    for blocks in (1, 4, 13):
        got = _fold(spark, trades, blocks)
        assert [p for p, _ in got] == [p for p, _ in want]
        assert np.allclose([c for _, c in got], [c for _, c in want], rtol=1e-9, atol=1e-9)


@pytest.mark.parametrize("blocks", [1, 3])
@pytest.mark.parametrize("spec", [
    [("buy", 1e-7, 1), ("buy", 0.1234567, 2), ("sell", 1e-7, 1), ("sell", 0.1234567, 1), ("buy", 3, 4)],
    [("buy", 4e17, 1), ("buy", 4e17 + 64, 3), ("buy", 0.01, 1), ("sell", 8e17, 1), ("sell", 64.01, 1), ("buy", 1, 9)],
    [("buy", 1e25, 2), ("buy", 1e-20, 2), ("sell", 1e25, 1), ("buy", 1e-20, 4), ("sell", 2e-20, 1), ("buy", 2, 2)],
    [("buy", 5, 10), ("buy", 5, float("inf")), ("sell", 4, 1), ("buy", 2, 3), ("sell", 8, 1), ("buy", 4, 6), ("sell", 1, float("inf"))],
])
def test_fine_huge_and_infinite_values_equal_a_sequential_fold(spark, spec, blocks):
    # With batches of two trades, states are also handed from batch to batch.
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        got, want = _fold(spark, _trades(spec), blocks), sequential(_trades(spec))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    assert [p for p, _ in got] == [p for p, _ in want]
    assert np.allclose([c for _, c in got], [c for _, c in want], rtol=1e-12, atol=0)


def test_an_infinite_quantity_lasts_until_an_infinite_sale(spark):
    inf = float("inf")
    spec = [("buy", 5, 10), ("buy", inf, 7), ("sell", 100, 1), ("buy", 3, 9), ("sell", inf, 1), ("buy", 2, 4)]
    assert _fold(spark, _trades(spec), 2) == [(5, 10), (inf, 7), (inf, 7), (inf, 7), (0, 0), (2, 4)]


def test_openings_are_dropped_per_customer_and_rounding(spark):
    rows = [("T9", "C1", dt.date(2024, 1, 2), "approved", "buy", 1.0, 1.0),
            ("T10", "C1", dt.date(2024, 1, 2), "approved", "buy", 1.0, 1.005),
            ("T11", "C2", dt.date(2024, 1, 1), "rejected", "buy", 1.0, 5.0),
            ("T12", "C2", dt.date(2024, 1, 3), "approved", "buy", 1.0, 7.0),
            ("T13", "C2", dt.date(2024, 1, 4), "approved", "buy", 1.0, 1.004)]
    tx = spark.createDataFrame(rows, "transaction_id string, customer_id string, transaction_date date, "
                                     "transaction_status string, transaction_type string, qtty double, price double")
    got = [(r["transaction_id"], r["position"], r["avg_cost"]) for r in
           inventory_avg_cost(tx).orderBy("transaction_date", "transaction_id").collect()]
    # T10 sorts before T9 and opens C1; T12 opens C2 (T11 is rejected).
    assert got == [("T9", 1.0, 1.0), ("T13", 2.0, 1.0)]


def test_single_trade_customers_give_an_empty_ledger(spark):
    rows = [("T1", "C1", dt.date(2024, 1, 1), "approved", "buy", 1.0, 1.0)]
    tx = spark.createDataFrame(rows, "transaction_id string, customer_id string, transaction_date date, "
                                     "transaction_status string, transaction_type string, qtty double, price double")
    assert inventory_avg_cost(tx).count() == 0
    assert drop_opening_trades(tx).count() == 0


def test_per_key_scan_equals_the_array_function(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        rows.append((f"C{rng.integers(0, 4)}", f"T{i:04d}", dt.date(2024, 1, 1) + dt.timedelta(days=int(rng.integers(0, 40))),
                     "buy" if rng.random() < 0.6 else "sell", float(np.round(rng.uniform(0.1, 9), 1)),
                     float(np.round(rng.uniform(1, 99), 2))))
    trades = spark.createDataFrame(rows, "customer_id string, " + SCHEMA)
    arrays = fold.ordered_trade_arrays(trades)
    a = sorted(map(tuple, fold.unnest_fold_states(arrays, fold.fold_arrays(arrays)).collect()))
    b = sorted(map(tuple, fold.fold_per_key(trades, blocks=5).collect()))
    assert a == b


def test_a_fold_continues_from_a_stored_state(spark):
    rng = np.random.default_rng(9)
    spec = [("buy" if rng.random() < 0.55 else "sell", float(np.round(rng.uniform(0.01, 30), 2)),
             float(np.round(rng.uniform(1, 100), 2))) for _ in range(200)]
    trades = _trades(spec)
    whole = fold_ledger(_rows(spark, trades), blocks=4, exact_position=True).orderBy("transaction_date", "transaction_id").collect()
    cut = 120
    last = whole[cut - 1]
    zeros = sum(1 for r in whole[:cut] if r["position"] == 0)
    rest = fold_ledger(_rows(spark, trades[cut:]), blocks=3,
                       initial=(last["exact_position"], last["avg_cost"], zeros)).orderBy(
        "transaction_date", "transaction_id").collect()
    assert [r["position"] for r in rest] == [r["position"] for r in whole[cut:]]
    assert [r["episode"] for r in rest] == [r["episode"] for r in whole[cut:]]
    assert np.allclose([r["avg_cost"] for r in rest], [r["avg_cost"] for r in whole[cut:]], rtol=1e-9, atol=1e-9)


def test_small_arrow_batches_carry_state_across_batches(spark):
    rng = np.random.default_rng(11)
    spec = [("buy" if rng.random() < 0.55 else "sell", float(np.round(rng.uniform(0.01, 40), 2)),
             float(np.round(rng.uniform(1, 300), 2))) for _ in range(300)]
    trades = _trades(spec)
    keyed_rows = []
    for i in range(240):
        keyed_rows.append((f"C{rng.integers(0, 3)}", f"T{i:04d}", dt.date(2024, 1, 1) + dt.timedelta(days=int(rng.integers(0, 30))),
                           "buy" if rng.random() < 0.6 else "sell", float(np.round(rng.uniform(0.1, 9), 1)),
                           float(np.round(rng.uniform(1, 99), 2))))
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        for blocks in (1, 3):
            got = _fold(spark, trades, blocks)
            want = sequential(trades)
            assert [p for p, _ in got] == [p for p, _ in want]
            assert np.allclose([c for _, c in got], [c for _, c in want], rtol=1e-9, atol=1e-9)
            episodes = [r["episode"] for r in fold_ledger(_rows(spark, trades), blocks=blocks)
                        .orderBy("transaction_date", "transaction_id").collect()]
            zeros = np.cumsum([p == 0 for p, _ in want])
            assert episodes == [1 + int(z) - int(p == 0) for z, (p, _) in zip(zeros, want)]
        keyed = spark.createDataFrame(keyed_rows, "customer_id string, " + SCHEMA)
        arrays = fold.ordered_trade_arrays(keyed)
        a = sorted(map(tuple, fold.unnest_fold_states(arrays, fold.fold_arrays(arrays)).collect()))
        for blocks in (1, 2, 5):
            assert sorted(map(tuple, fold.fold_per_key(keyed, blocks=blocks).collect())) == a
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)


@pytest.mark.parametrize("blocks", [1, 4])
def test_per_key_states_equal_a_loop_after_exact_sell_outs(spark, blocks):
    rng = np.random.default_rng(21)
    rows, want = [], []
    for c in range(60):
        held, pos, cost = Decimal(0), 0.0, 0.0
        for i in range(int(rng.integers(1, 40))):
            q = Decimal(int(rng.integers(1, 6000))) / 100
            if held and rng.random() < 0.3:
                type_, q = "sell", held
            else:
                type_ = "buy" if rng.random() < 0.6 else "sell"
            held = held + q if type_ == "buy" else max(held - q, Decimal(0))
            price = float(rng.integers(1, 9999)) / 100
            rows.append((f"C{c}", f"T{c:03d}{i:03d}", dt.date(2024, 1, 1), type_, float(q), price))
            if type_ == "buy":
                pos, cost = pos + float(q), (pos * cost + float(q) * price) / (pos + float(q))
            elif pos - float(q) > 0:
                pos -= float(q)
            else:
                pos, cost = 0.0, 0.0
            want.append((f"C{c}", i, rows[-1][1], np.floor(pos * 100 + 0.5) / 100, np.floor(cost * 100 + 0.5) / 100))
    got = fold.fold_per_key(spark.createDataFrame(rows, "customer_id string, " + SCHEMA), blocks=blocks).select(
        "customer_id", "idx", "transaction_id", "position", "avg_cost")
    assert sorted(map(tuple, got.collect())) == sorted(want)
