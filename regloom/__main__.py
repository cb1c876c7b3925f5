"""Run one register job from the command line.

    spark-submit --py-files regloom.zip -m regloom JOB --data DIR [--out PATH]

or, locally, ``python -m regloom JOB --data DIR``.  Without ``--out`` the
first rows are shown; with it the result is written as Parquet to a new
folder.  ``python -m regloom --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from regloom import jobs
from regloom.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="regloom", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, as in regloom.jobs")
    parser.add_argument("--data", help="folder with the input tables as Parquet")
    parser.add_argument("--out", help="new folder to write the result to as Parquet")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list:
        for name, fn in sorted(known.items()):
            print(f"{name:32s} {(fn.__doc__ or '').splitlines()[0]}")
        return 0
    if args.job not in known or not args.data:
        parser.error("give a job name (see --list) and --data")
    spark = build_session(args.master) if args.master else build_session(
        master=_submitted_master())
    result = known[args.job](spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


def _submitted_master() -> str:
    from pyspark import SparkConf
    return SparkConf().get("spark.master", "local[*]")


if __name__ == "__main__":
    sys.exit(main())
