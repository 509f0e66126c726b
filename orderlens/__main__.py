"""Command line: run one job over a table folder and write or show its result.

    python -m orderlens list
    python -m orderlens run revenue_by_category /data/shop --out /data/reports
    python -m orderlens run report_run /data/shop --out /data/reports

``--out`` is the output folder of jobs that write their results (reports as
headed CSV folders named after them); other jobs' results are written there as
one headed CSV folder. Without it the
first rows are printed. ``--master`` and ``--shuffle-partitions`` size the session.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from orderlens import jobs
from orderlens.session import build_session
from orderlens.sources.csv_files import write_headed_csv


def available_jobs() -> dict:
    skip = {"load_fact", "load_orders"}
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name not in skip
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding order_rows.parquet, shop_customers.parquet, ...")
    run.add_argument("--out", help="output folder")
    run.add_argument("--master")
    run.add_argument("--shuffle-partitions", type=int)
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job}; see 'list'")
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    job = registry[args.job]
    if "out_dir" in inspect.signature(job).parameters:
        result = job(spark, args.tables, out_dir=args.out)
        result.show(args.show, truncate=False)
    else:
        result = job(spark, args.tables)
        if args.out:
            write_headed_csv(result, args.out)
        else:
            result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
