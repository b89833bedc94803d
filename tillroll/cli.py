"""Run one job from the command line.

    spark-submit tillroll/cli.py daily_sales /data/shop --out /data/reports/daily --format parquet
    python -m tillroll daily_sales_in_range /data/shop --set start=2024-03-01 --set end=2024-05-31
    python -m tillroll list

The job reads the shop's tables from the given folder; its result is shown,
or written with ``--out`` (the folder must not exist yet).
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import customers, ingest, payment, planning, recommend, reports, revenue, segments, training

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every ready-made job by name."""
    found: dict[str, Job] = {}
    for module in (reports, customers, planning, ingest, training, segments, revenue, payment, recommend):
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format (parquet, json, csv)")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE",
        help="a job parameter, e.g. start=2024-03-01 or n=10 (whole numbers become int)",
    )
    args = parser.parse_args(argv)

    available = jobs()
    if args.job == "list":
        print("\n".join(sorted(available)))
        return
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    spark = SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    params = {}
    for item in args.set:
        name, _, value = item.partition("=")
        params[name] = int(value) if value.isdigit() else value
    result = available[args.job](spark, args.tables_dir, **params)
    if args.out:
        result.write.format(args.format).option("header", "true").save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
