"""Command line: ``python -m traycount <job> <tables_dir> [--show N] [--local CORES]``.

Runs one job from ``traycount.jobs`` and prints the first rows of its result.
Outputs that jobs write go under the session's output root (see README).
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from traycount import jobs
from traycount.session import local_session

JOBS = {
    name: fn
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="traycount", description="Run one traycount job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--local", type=int, default=0, help="run on a local session with this many cores")
    args = parser.parse_args(argv)
    spark = local_session(args.local) if args.local else SparkSession.builder.getOrCreate()
    df = JOBS[args.job](spark, args.tables_dir)
    df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
