"""Every job with expected-result SQL returns the same rows as DuckDB on the shared tables."""

import datetime
import os

import duckdb
import pandas as pd
import pytest

from tally import jobs
from tally.oracle import expected_sql

# Stream queries are checked against their batch jobs in the streaming tests.
QUERIES = sorted(n for n in expected_sql() if hasattr(jobs, n))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    folder = os.path.join(data_root, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for n in ("tx_headers", "tx_details", "customer_feed", "tx_snapshots", "orders", "lineitem", "customer"):
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{os.path.join(folder, n)}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", QUERIES)
def test_job_matches_expected_sql(spark, tables, name):
    folder, duck = tables
    got = getattr(jobs, name)(spark, folder).toPandas()
    want = duck.execute(expected_sql()[name]).df()[list(got.columns)]
    assert len(got) == len(want)
    for c in got.columns:
        sample = got[c].dropna()
        if c != "landed_at" and len(sample) and isinstance(sample.iloc[0], datetime.date):
            got[c] = pd.to_datetime(got[c]).dt.strftime("%Y-%m-%d")
            want[c] = pd.to_datetime(want[c]).dt.strftime("%Y-%m-%d")
    if "landed_at" in got:
        got["landed_at"] = pd.to_datetime(got["landed_at"], utc=True).dt.strftime("%Y-%m-%d %H:%M:%S")
        want["landed_at"] = pd.to_datetime(want["landed_at"], utc=True).dt.strftime("%Y-%m-%d %H:%M:%S")
    a = got.sort_values(list(got.columns)).reset_index(drop=True)
    b = want.sort_values(list(want.columns)).reset_index(drop=True)
    for c in a.columns:
        if a[c].dtype.kind == "f" or b[c].dtype.kind == "f":
            close = (a[c] == b[c]) | ((a[c] - b[c]).abs() <= 1e-6 * (1 + b[c].abs()))
            assert (close | (a[c].isna() & b[c].isna())).all(), c
        else:
            assert a[c].astype(str).tolist() == b[c].astype(str).tolist(), c
