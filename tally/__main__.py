"""Run one job from the command line.

    python -m tally JOB TABLES_DIR [--start DATE] [--end DATE] [--output PATH] [--master URL] [--show N]

    python -m tally daily_run LANDING_DIR --store STORE_DIR [--run-id ID]

The second form is the daily run: it cleans the CSV files of the landing folder, adds them to
the snapshot store as a new run, publishes the views and prints the run report.

``--start`` and ``--end`` (yyyy-MM-dd, both included) limit the jobs that take a date range,
such as the dashboard's.
Without ``--output`` the first rows are printed; with it the result is written as
Parquet (an existing path is an error).  ``python -m tally --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tally import jobs
from tally.plans.etl import daily_run
from tally.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == "tally.jobs")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tally", description="Run one tally job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder of the input Parquet tables")
    parser.add_argument("--store", help="snapshot store of the daily run")
    parser.add_argument("--run-id", help="id of the daily run; default: the UTC time")
    parser.add_argument("--start", help="first date of the range, for jobs that take one")
    parser.add_argument("--end", help="last date of the range")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--master", help="Spark master URL; default: the environment's")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            print(f"{name}: {getattr(jobs, name).__doc__}")
        return 0
    if args.job == "daily_run":
        if not args.tables_dir or not args.store:
            parser.error("the daily run takes a landing folder and --store")
        report, _ = daily_run(build_session(args.master, app_name="tally-daily-run"), args.tables_dir, args.store, args.run_id)
        report.show(truncate=False)
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error("give a job name (see --list) and a tables folder")
    date_range = {k: v for k, v in (("start", args.start), ("end", args.end)) if v}
    if not date_range.keys() <= inspect.signature(getattr(jobs, args.job)).parameters.keys():
        parser.error(f"{args.job} takes no date range")
    spark = build_session(args.master, app_name=f"tally-{args.job}")
    result = getattr(jobs, args.job)(spark, args.tables_dir, **date_range)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
