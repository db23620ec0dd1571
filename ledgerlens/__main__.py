"""Run one job from the command line.

    python -m ledgerlens JOB TABLES_FOLDER [--out FOLDER] [--show N]
    python -m ledgerlens --list

Without ``--out`` the first ``--show`` rows (default 20) are printed; with it
the whole result is written as a new Parquet version under ``FOLDER``.
"""

from __future__ import annotations

import argparse
import sys

from ledgerlens.jobs import available_jobs
from ledgerlens.session import build_session
from ledgerlens.sources.versioned import commit_version


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and print or write its result."""
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="ledgerlens", description="Run a ledgerlens job over a table folder.")
    parser.add_argument("job", nargs="?", choices=sorted(jobs))
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet for each statement table")
    parser.add_argument("--out", help="write the result as a new version under this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if not args.tables:
        parser.error("the tables folder is required")
    spark = build_session("ledgerlens")
    result = jobs[args.job](spark, args.tables)
    if args.out:
        version, n_rows = commit_version(result, args.out)
        print(f"{args.job}: wrote {n_rows} rows as version {version} under {args.out}")
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
