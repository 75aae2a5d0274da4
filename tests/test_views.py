"""Business views and dashboard datasets on rows built here."""

# Every transaction, customer, name and e-mail address in these tests is made up.

import datetime as dt

import pytest

from tally.operators import fold
from tally.plans import dashboard, views
from tally.plans.inventory import inventory_avg_cost, monthly_cost_position

TX = ("transaction_id string, customer_id string, transaction_date date, transaction_amount double, "
      "transaction_status string, transaction_type string, qtty double, price double, customer_name string, "
      "customer_email string")


def _tx(spark, rows):
    full = [(tid, cid, d, amt, st, typ, 1.0, 1.0, name, None) for tid, cid, d, amt, st, typ, name in rows]
    return spark.createDataFrame(full, TX)


def test_trailing_window_is_anchored_on_the_latest_date_of_any_status(spark):
    tx = _tx(spark, [("T1", "C1", dt.date(2023, 2, 27), 5.0, "approved", "buy", "Ana"),
                     ("T2", "C1", dt.date(2023, 2, 28), 7.0, "approved", "buy", "Ana"),
                     ("T3", "C2", dt.date(2023, 5, 31), 9.0, "pending", "buy", None),
                     ("T4", "C9", dt.date(2023, 5, 1), 3.0, "approved", "sell", None)])
    got = {(r["customer_id"], r["customer_name"]): (r["transaction_count"], r["total_volume"])
           for r in views.customer_volume(tx).collect()}
    # 31 May minus three months is 28 February; an unknown customer keeps a null name.
    assert got == {("C1", "Ana"): (1, 7.0), ("C9", None): (1, 3.0)}
    top = dashboard.kpi_top_customer(tx).first()
    assert (top["customer_id"], top["total_volume"]) == ("C1", 7.0)
    ranks = [(r["rank"], r["customer_id"]) for r in dashboard.customer_ranking(tx).orderBy("rank").collect()]
    assert ranks == [(1, "C1"), (2, "C9")]


def test_average_rejections_skip_empty_months_and_can_be_null(spark):
    tx = _tx(spark, [("T1", "C1", dt.date(2023, 3, 14), 1.0, "rejected", "buy", None),
                     ("T2", "C1", dt.date(2023, 3, 15), 1.0, "rejected", "buy", None),
                     ("T3", "C1", dt.date(2024, 3, 1), 1.0, "rejected", "buy", None),
                     ("T4", "C1", dt.date(2024, 3, 1), 1.0, "rejected", "buy", None),
                     ("T5", "C1", dt.date(2024, 3, 15), 1.0, "approved", "buy", None)])
    assert views.avg_monthly_rejections(tx).first()["avg_rejections_per_month"] == 1.5
    none = _tx(spark, [("T1", "C1", dt.date(2024, 3, 15), 1.0, "approved", "buy", None)])
    rows = views.avg_monthly_rejections(none).collect()
    assert len(rows) == 1 and rows[0][0] is None


def test_month_names_merge_years_but_cost_months_do_not(spark):
    rows = [("T1", "C1", dt.date(2023, 1, 5), 1.0, "approved", "buy", None),
            ("T2", "C1", dt.date(2023, 1, 6), 1.0, "approved", "buy", None),
            ("T3", "C1", dt.date(2024, 1, 7), 1.0, "approved", "buy", None),
            ("T4", "C2", dt.date(2024, 2, 7), 1.0, "approved", "buy", None),
            ("T5", "C2", dt.date(2024, 2, 8), 1.0, "rejected", "buy", None)]
    tx = _tx(spark, rows)
    counts = {(r["month"], r["month_name"], r["transaction_status"]): r["transaction_count"]
              for r in dashboard.monthly_status_counts(tx).collect()}
    assert counts == {(1, "janeiro", "approved"): 3, (2, "fevereiro", "approved"): 1, (2, "fevereiro", "rejected"): 1}
    pivot = {r["month"]: (r["approved"], r["rejected"], r["pending"]) for r in dashboard.monthly_status_pivot(tx).collect()}
    assert pivot == {1: (3, 0, 0), 2: (1, 1, 0)}
    ledger = inventory_avg_cost(tx)
    assert sorted(r["month"] for r in monthly_cost_position(ledger).collect()) == ["2023-01", "2024-01"]
    share = {r["transaction_status"]: r["percentage"] for r in dashboard.status_share(tx).collect()}
    assert share == {"approved": 80.0, "rejected": 20.0}


def test_date_range_filters_ledger_output_not_its_input(spark):
    rows = [(f"T{i}", "C1", dt.date(2024, 1, 1) + dt.timedelta(days=i), 1.0, "approved", "buy", None) for i in range(1, 9)]
    tx = _tx(spark, rows)
    full = {r["transaction_id"]: r for r in inventory_avg_cost(tx).collect()}
    ranged = monthly_cost_position(inventory_avg_cost(tx), "2024-01-05", "2024-01-06").collect()
    assert [(r["position"]) for r in ranged] == [full["T5"]["position"]]


def test_top_transactions_break_ties_by_id(spark):
    rows = [(f"T{i}", "C1", dt.date(2024, 1, 1), float(10 - i // 2), "pending", "buy", None) for i in range(8)]
    got = [(r["rank"], r["transaction_id"]) for r in dashboard.top_transactions(_tx(spark, rows)).orderBy("rank").collect()]
    assert got == [(1, "T0"), (2, "T1"), (3, "T2"), (4, "T3"), (5, "T4")]


@pytest.mark.parametrize("trades,want", [
    ([("buy", 10.0, 100.0), ("buy", 10.0, 200.0), ("sell", 5.0, 1.0), ("buy", 5.0, 50.0)],
     [(10.0, 100.0), (20.0, 150.0), (15.0, 150.0), (20.0, 125.0)]),
    ([("buy", 1.0, 1.005)], [(1.0, 1.0)]),
    ([("buy", 1.0, 1.004), ("buy", 1.0, 1.008)], [(1.0, 1.0), (2.0, 1.01)]),
    # Doubles: 0.1 + 0.2 - 0.3 leaves a tiny position, so the cost stays.
    ([("buy", 0.1, 10.0), ("buy", 0.2, 10.0), ("sell", 0.3, 10.0)], [(0.1, 10.0), (0.3, 10.0), (0.0, 10.0)]),
])
def test_array_fold(spark, trades, want):
    df = spark.createDataFrame([([t for t, _, _ in trades], [q for _, q, _ in trades], [p for _, _, p in trades])],
                               "types array<string>, qttys array<double>, prices array<double>")
    got = df.select(fold.avg_cost_fold("types", "qttys", "prices").alias("s")).first()["s"]
    assert [(s["position"], s["avg_cost"]) for s in got] == want
