"""Command line: run one reporting job over a folder of raw tables.

    python -m tallyframe list
    python -m tallyframe run income_statement --tables /data/raw --out /data/reports/income_statement
    python -m tallyframe run income_statement --tables /data/raw --as-of 2026-07-15
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from tallyframe.catalog import JOBS
from tallyframe.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyframe")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here as Parquet (else show 20 rows)")
    run.add_argument("--master", default=None)
    run.add_argument("--as-of", type=dt.date.fromisoformat, default=dt.date.today(),
                     help="date the report is made for (default: today)")
    run.add_argument("--since", type=dt.date.fromisoformat, help="first closing date of counted bookings")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(master=args.master)
    job = JOBS[args.job]
    dates = {"as_of": args.as_of, "snapshot_date": args.as_of, "since": args.since}
    taken = {name: day for name, day in dates.items() if day and name in inspect.signature(job).parameters}
    df = job(spark, args.tables, **taken)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
