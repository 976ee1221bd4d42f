"""Run one job from the command line.

    python -m clickvault JOB TABLES_DIR [--target PATH] [--out PATH] [--show N]
    spark-submit --py-files clickvault.zip -m clickvault JOB TABLES_DIR --out PATH

JOB is any job of ``clickvault.plans.jobs`` (see ``--list``).  The result is
written as Parquet to ``--out`` (replacing it) or its first rows are printed.
The session is taken from the environment (``spark-submit`` settings); set
``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clickvault.plans import jobs


def available_jobs() -> dict:
    """Public functions of ``clickvault.plans.jobs`` that need no more than (spark, tables_dir)."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = inspect.signature(fn).parameters
        if [n for n, p in params.items() if p.default is p.empty] == ["spark", "tables_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="clickvault", description="Run one clickvault job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--target", help="table or environment root that the job writes to and finds again")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            doc = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR (use --list)")
    options = {"target": args.target} if args.target else {}
    if options and "target" not in inspect.signature(registry[args.job]).parameters:
        parser.error(f"{args.job} takes no --target")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"clickvault-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
