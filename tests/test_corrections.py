"""Rolling back a run, rebuilding the history and removing personal data from it."""

# Every transaction, customer and name in these tests is made up.

import datetime as dt
import random

import pytest

from tally.plans.cleaning import clean_transactions
from tally.plans.corrections import expire_customer_details, reprocess_runs, rollback_run
from tally.plans.curated import curated_transactions
from tally.plans.history import compact_snapshot_history, import_snapshots, retire_old_runs
from tally.schema import CLEAN_COLUMNS, SNAPSHOT_SCHEMA
from tally.sources.snapshots import SnapshotStore, scan_snapshots

RUNS = ["20240101_000000", "20240201_000000", "20240301_000000"]


def _all(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def snapshots(spark):
    rng, rows = random.Random(4), []
    for run in RUNS:
        for i in range(60):
            if rng.random() < 0.7:
                customer = i % 6
                # Customers 0 and 1 stopped trading years before the others.
                day = dt.date(2020 if customer < 2 else 2023, 1 + rng.randrange(2), 5)
                rows.append((f"T{i}", f"C{customer}", day, 10.0 + rng.randrange(2), "approved", "buy", 1.0, 2.5,
                             None if customer == 1 else f"Name {customer}", None, run))
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA).cache()


@pytest.fixture()
def store(spark, snapshots, scratch):
    import_snapshots(spark, snapshots, f"{scratch}/store")
    return f"{scratch}/store"


@pytest.mark.parametrize("run", RUNS)
@pytest.mark.parametrize("compacted", [False, True])
def test_a_withdrawn_run_leaves_no_trace_and_can_be_restored(spark, snapshots, store, run, compacted):
    if compacted:
        compact_snapshot_history(spark, store)
    before = {r.transaction_id: r for r in curated_transactions(scan_snapshots(spark, store)).collect()}
    changes = {r.transaction_id: r for r in rollback_run(spark, store, run).collect()}
    rest = snapshots.where(f"run_id <> '{run}'")
    assert _all(scan_snapshots(spark, store)) == _all(rest)
    after = {r.transaction_id: r for r in curated_transactions(rest).collect()}
    assert set(changes) == {i for i in before if before[i] != after.get(i)}
    for i, change in changes.items():
        assert change.change == ("replaced" if i in after else "removed")
        assert (change.date_before, change.amount_before) == (before[i].transaction_date, before[i].transaction_amount)
        assert change.date_after == (after[i].transaction_date if i in after else None)
    SnapshotStore(spark, store).restore(run)
    assert _all(scan_snapshots(spark, store)) == _all(snapshots)


def test_runs_that_cannot_be_withdrawn_change_nothing(spark, store):
    with pytest.raises(ValueError, match="not in the store"):
        rollback_run(spark, store, "20990101_000000")
    retire_old_runs(spark, store, keep_runs=1)
    rows = _all(scan_snapshots(spark, store))
    with pytest.raises(ValueError, match="retired"):
        rollback_run(spark, store, RUNS[0])
    assert _all(scan_snapshots(spark, store)) == rows


def test_expired_customers_leave_no_personal_data_in_any_file(spark, snapshots, store, scratch):
    rollback_run(spark, store, RUNS[1])
    new = f"{scratch}/successor"
    expired = expire_customer_details(spark, store, new).collect()
    assert [(r.customer_id, r.rows_cleared) for r in expired] == [("C0", snapshots.where("customer_id = 'C0'").count())]
    # Every file under the new store, whether readers see it or not.
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").parquet(new)
    assert files.count() == snapshots.count()
    assert files.where("customer_id = 'C0' AND (customer_name IS NOT NULL OR customer_email IS NOT NULL)").count() == 0
    same = [c for c in CLEAN_COLUMNS if c != "customer_name"]
    assert _all(scan_snapshots(spark, new).select(*same, "run_id")) == _all(scan_snapshots(spark, store).select(*same, "run_id"))
    others = "customer_id <> 'C0'"
    assert _all(scan_snapshots(spark, new).where(others)) == _all(scan_snapshots(spark, store).where(others))
    SnapshotStore(spark, new).restore(RUNS[1])
    assert expire_customer_details(spark, new, f"{scratch}/again").count() == 0


def test_rebuilt_runs_equal_cleaning_what_had_landed(spark, store):
    rng = random.Random(6)
    landings = [dt.datetime(2023, 12, 20, tzinfo=dt.timezone.utc) + dt.timedelta(days=d) for d in range(0, 80, 9)]
    # Files do not land in the order of their names.
    landed = dict(enumerate(rng.sample(landings, len(landings))))

    def rows(make, n):
        for line in range(n):
            file = rng.randrange(len(landings))
            yield (*make(f"T{rng.randrange(n // 2)}"), f"f{file}.csv", line, landed[file])

    place = ", src_file string, src_line long, landed_at timestamp"
    headers = spark.createDataFrame(list(rows(lambda i: (i, "C1", "2023-05-01", rng.choice(("5.00", "7.25", "bad")), "approved"), 200)),
                                    "transaction_id string, customer_id string, transaction_date string, "
                                    "transaction_amount string, transaction_status string" + place)
    details = spark.createDataFrame(list(rows(lambda i: (i, rng.choice(("buy", "sell", "hold")), "1.00", "2.00"), 200)),
                                    "transaction_id string, transaction_type string, qtty string, price string" + place)
    customers = spark.createDataFrame([("C1", "Ana", None, "c.csv", 2)], "customer_id string, customer_name string, "
                                      "customer_email string, src_file string, src_line long")
    report = {r.run_id: r for r in reprocess_runs(spark, store, headers, details, customers).collect()}
    assert sorted(report) == RUNS
    for run in RUNS:
        landed_by = f"landed_at <= to_timestamp('{run} UTC', 'yyyyMMdd_HHmmss VV')"
        want = clean_transactions(headers.where(landed_by), details.where(landed_by), customers)
        got = scan_snapshots(spark, store).where(f"run_id = '{run}'")
        assert _all(got.select(*CLEAN_COLUMNS)) == _all(want)
        raw = headers.where(landed_by).count()
        assert tuple(report[run]) == (run, raw, want.count(), raw - want.count())
    assert {r.run_id: r for r in reprocess_runs(spark, store, headers, details, customers).collect()} == report
