"""Run one job from the command line.

    python -m trencher list
    python -m trencher run revenue_by_day --root /data/extract --out /reports/daily --format parquet \
        --param first_day=2025-01-01 --param last_day=2025-12-31
    python -m trencher run floor_plan --root /data/extract --show 20 --param at="2026-07-01 19:00"

Jobs are the functions of ``trencher.plans.jobs`` and ``trencher.plans.maintenance``
that take ``(spark, root)`` and otherwise only parameters with defaults
(batches of requests or commands are passed from Python instead).  ``--param name=value`` passes keyword
parameters as text; dates and times are read as ISO text by the jobs, and
whole numbers are passed as integers.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from trencher.plans import jobs, maintenance


def available_jobs() -> dict:
    found = {}
    for module in (jobs, maintenance):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            rest_have_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if [p.name for p in params[:2]] == ["spark", "root"] and rest_have_defaults:
                found[name] = fn
    return found


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m trencher")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding <table>.parquet for each table")
    run.add_argument("--out", help="write the result here")
    run.add_argument("--format", default="parquet", choices=["parquet", "json"])
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--param", action="append", default=[], help="name=value keyword parameter")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    params = {}
    for item in args.param:
        name, _, text = item.partition("=")
        params[name] = _value(text)
    spark = SparkSession.builder.appName(f"trencher-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.root, **params)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "json":
            writer.option("ignoreNullFields", "false").json(args.out)
        else:
            writer.parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
