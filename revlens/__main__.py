"""Run one job by name: ``python -m revlens JOB ROOT [--show N] [--out PATH]``.

JOB is a function name from ``revlens.plans`` (for example
``review_stats_monthly`` or ``stage_outcomes``); ROOT is the folder holding
the pipeline tables.  The result is shown, or written as Parquet to PATH.
"""

from __future__ import annotations

import argparse

from revlens.plans import load, monitor, requests, stats, streams
from revlens.session import build_session

MODULES = (monitor, load, requests, stats, streams)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main() -> None:
    parser = argparse.ArgumentParser(prog="revlens", description=__doc__)
    parser.add_argument("job")
    parser.add_argument("root")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--out")
    parser.add_argument("--master")
    args = parser.parse_args()
    spark = build_session(args.master)
    df = find_job(args.job)(spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
