"""Maintenance of the snapshot store, version history and the published average-cost function."""

# Every transaction, customer and name in these tests is made up.

import datetime as dt
import random

import pytest

from tally.operators.ledger import fold_ledger
from tally.plans.curated import curated_transactions, snapshot_as_of
from tally.plans.history import compact_snapshot_history, import_snapshots, retire_old_runs, transaction_version_history
from tally.plans.inventory import realized_gain_by_month
from tally.plans.publish import customer_month_states, publish_avg_cost_function, publish_views
from tally.schema import CLEAN_COLUMNS, SNAPSHOT_SCHEMA
from tally.sources.snapshots import SnapshotStore, scan_snapshots

RUNS = ["20240101_000000", "20240201_000000", "20240301_000000", "20240401_000000"]


def _all(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def snapshots(spark):
    rng, rows, held = random.Random(8), [], {}
    for run in RUNS:
        for i in range(40):
            if i not in held or rng.random() < 0.3:
                held[i] = (f"T{i}", f"C{i % 5}", dt.date(2023, 1 + rng.randrange(3), 5), 10.0 + rng.randrange(2),
                           "approved" if i % 4 else "pending", rng.choice(("buy", "sell")), float(rng.randrange(1, 9)), 2.5,
                           rng.choice(("Ana", None)), None)
            if rng.random() < 0.8:
                rows += [(*held[i], run)] * (2 if rng.random() < 0.1 else 1)
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA).cache()


@pytest.fixture()
def store(spark, snapshots, scratch):
    import_snapshots(spark, snapshots, f"{scratch}/store")
    return f"{scratch}/store"


def test_retiring_old_runs_keeps_what_the_curated_table_needs(spark, snapshots, store):
    want = {run: _all(snapshot_as_of(snapshots, run)) for run in RUNS[1:]}
    first = retire_old_runs(spark, store).collect()
    assert [(r.run_id, r.retired) for r in first] == list(zip(RUNS, (True, True, False, False)))
    assert sum(r.rows_after for r in first) < sum(r.rows_before for r in first)
    assert all(r.rows_after == r.rows_before for r in first[2:])
    now = scan_snapshots(spark, store)
    assert {run: _all(snapshot_as_of(now, run)) for run in RUNS[1:]} == want
    again = retire_old_runs(spark, store).collect()
    assert all(r.rows_after == r.rows_before for r in again)


@pytest.mark.parametrize("job", [retire_old_runs, compact_snapshot_history])
def test_a_stop_before_the_switch_leaves_the_old_history(spark, store, monkeypatch, job):
    before = _all(scan_snapshots(spark, store))

    def stop(*_):
        raise KeyboardInterrupt

    # All files are written by then; only the manifest is missing.
    with monkeypatch.context() as m:
        m.setattr("tally.sources.files.HadoopFiles.rename", stop)
        with pytest.raises(KeyboardInterrupt):
            job(spark, store)
    assert _all(scan_snapshots(spark, store)) == before
    job(spark, store)
    assert _all(scan_snapshots(spark, store)) != before


def test_runs_added_after_maintenance_are_read_and_published(spark, snapshots, store, scratch):
    compact_snapshot_history(spark, store)
    SnapshotStore(spark, store).write(snapshots.where(f"run_id = '{RUNS[0]}'"), "20240501_000000")
    rows = scan_snapshots(spark, store)
    assert rows.select("run_id").distinct().count() == 5
    publish_views(spark, store, scratch, "maintained")
    assert _all(spark.table("maintained.transactions_raw")) == _all(rows)


def test_versions_give_back_every_run(snapshots):
    versions = transaction_version_history(snapshots)
    assert versions.columns == [*CLEAN_COLUMNS, "first_run", "last_run", "is_current"]
    for run in RUNS:
        held = versions.where(f"first_run <= '{run}' AND last_run >= '{run}'").select(*CLEAN_COLUMNS)
        assert _all(held) == _all(snapshots.where(f"run_id = '{run}'").select(*CLEAN_COLUMNS).distinct())
    found = versions.collect()
    assert all(r.is_current == (r.last_run == RUNS[-1]) for r in found)
    # No stretch continues the one before it with the same values.
    ends = {(r[:10], r.last_run) for r in found}
    assert not any((r[:10], RUNS[RUNS.index(r.first_run) - 1]) in ends for r in found if r.first_run != RUNS[0])


def test_the_published_function_can_be_called_and_replaced(spark, snapshots, scratch):
    for _ in range(2):
        publish_avg_cost_function(spark, scratch, "functions_test")
    call = ("SELECT functions_test.fn_preco_medio(array('buy', 'buy', 'sell', 'hold', 'buy'), array(10D, 10D, 5D, 20D, 2D), "
            "array(1D, 2D, 9D, 9D, 1.005D)) AS s")
    assert [tuple(s) for s in spark.sql(call).first().s] == [(10, 1), (20, 1.5), (15, 1.5), (0, 0), (2, 1)]
    assert spark.sql("SELECT functions_test.fn_preco_medio(array(), array(), array()) AS s").first().s == []
    curated = curated_transactions(snapshots)
    months = customer_month_states(curated, "functions_test").collect()
    approved = curated.where("transaction_status = 'approved'")
    assert sorted(i for r in months for i in r.transaction_ids) == sorted(r.transaction_id for r in approved.collect())
    assert all(len(r.transaction_ids) == len(r.states) for r in months)


def test_gains_account_for_every_purchase(spark):
    rng = random.Random(2)
    rows = [(f"T{i:03d}", dt.date(2024, 1 + i // 60, 1 + i % 28), rng.choice(("buy", "sell")), rng.randrange(1, 900) / 100,
             rng.randrange(1, 9000) / 100) for i in range(300)]
    states = fold_ledger(spark.createDataFrame(rows, "transaction_id string, transaction_date date, transaction_type string, "
                                                     "qtty double, price double"), blocks=3)
    gains = realized_gain_by_month(states).collect()
    last = states.orderBy("transaction_date", "transaction_id").collect()[-1]
    bought = sum(r[3] * r[4] for r in rows if r[2] == "buy")
    assert sum(r.cost for r in gains) + last.position * last.avg_cost == pytest.approx(bought)
    assert sum(r.sells for r in gains) == sum(r[2] == "sell" for r in rows)
    assert all(r.gain == pytest.approx(r.proceeds - r.cost) for r in gains)
