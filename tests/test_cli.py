import os

import pytest

from tally.__main__ import job_names, main


def test_lists_and_runs_a_job(spark, sf001, scratch, capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert all(f"{name}:" in listed for name in job_names())
    out = os.path.join(scratch, "kpi")
    assert main(["kpi_total", sf001, "--output", out]) == 0
    assert spark.read.parquet(out).first()["total_transactions"] > 0


def test_date_range_limits_a_dashboard_job(spark, sf001, scratch):
    totals = []
    for name, dates in (("all", []), ("year", ["--start", "2023-01-01", "--end", "2023-12-31"])):
        out = os.path.join(scratch, name)
        assert main(["kpi_total", sf001, *dates, "--output", out]) == 0
        totals.append(spark.read.parquet(out).first()["total_transactions"])
    assert 0 < totals[1] < totals[0]
    with pytest.raises(SystemExit):
        main(["kpi_top_customer", sf001, "--start", "2023-01-01"])
