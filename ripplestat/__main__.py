"""Command line: ``python -m ripplestat <command> ...``, or on a cluster
``spark-submit --py-files ripplestat.zip ripplestat/__main__.py <command> ...``.

Commands:

- ``init --warehouse ROOT --staging DIR``: start a warehouse from existing
  ``stg_*.parquet`` tables in DIR, read in place.
- ``refresh --warehouse ROOT --feed PATH [--multi-line]``: the daily job over
  feed files; exits with status 2 when a data check fails (after reporting).
- ``ingest --warehouse ROOT --landing DIR --checkpoint DIR [--by-name]``: load
  every feed file that arrived since the last run, each exactly once.
- ``compact --warehouse ROOT``: merge the folders that loads appended to a
  table into one folder per table.
- ``report NAME --data DIR [--out PATH]``: run one report over a folder of
  tables and print it, or write it as Parquet. A report of data checks exits with
  status 2 when a check failed, after reporting all of them.
- ``report NAME --warehouse ROOT [--out PATH]``: the same for a table or mart that the
  daily job stored, or for ``dashboard``, all summary panels over the stored marts.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ripplestat", description="Engagement analytics on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    init = sub.add_parser("init", help="start a warehouse from staging tables")
    init.add_argument("--warehouse", required=True)
    init.add_argument("--staging", required=True)
    refresh = sub.add_parser("refresh", help="load feed files, rebuild marts, run checks")
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--feed", required=True, nargs="+")
    refresh.add_argument("--multi-line", action="store_true", help="files hold one JSON array each")
    ingest = sub.add_parser("ingest", help="load newly arrived feed files once each")
    ingest.add_argument("--warehouse", required=True)
    ingest.add_argument("--landing", required=True)
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--by-name", action="store_true", help="order files by name, not arrival")
    compact = sub.add_parser("compact", help="merge appended folders of each table")
    compact.add_argument("--warehouse", required=True)
    report = sub.add_parser("report", help="run one report over a folder of tables")
    report.add_argument("name")
    source = report.add_mutually_exclusive_group(required=True)
    source.add_argument("--data")
    source.add_argument("--warehouse")
    report.add_argument("--out")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"ripplestat-{args.command}").getOrCreate()
    if args.command == "init":
        from ripplestat.sources.schemas import STAGING_TABLES
        from ripplestat.sources.warehouse import Warehouse

        base = args.staging.rstrip("/")
        Warehouse.create(spark, args.warehouse, {n: f"{base}/{n}.parquet" for n in STAGING_TABLES})
        return 0
    if args.command == "refresh":
        from ripplestat.operators.quality import DataQualityError
        from ripplestat.plans.refresh import refresh_from_files

        try:
            refresh_from_files(spark, args.feed, args.warehouse, json_lines=not args.multi_line)
        except DataQualityError as failure:
            print(failure, file=sys.stderr)
            return 2
        return 0
    if args.command == "compact":
        from ripplestat.sources.warehouse import Warehouse

        Warehouse(spark, args.warehouse).compact()
        return 0
    if args.command == "ingest":
        from ripplestat.streaming.ingest import ingest_feed_directory

        ingest_feed_directory(spark, args.landing, args.warehouse, args.checkpoint,
                              by_arrival=not args.by_name)
        return 0
    if args.warehouse:
        from ripplestat.plans.refresh import dashboard
        from ripplestat.sources.warehouse import Warehouse

        warehouse = Warehouse(spark, args.warehouse)
        if args.name != "dashboard" and not warehouse.has_table(args.name):
            print(f"not stored: {args.name}", file=sys.stderr)
            return 1
        result = dashboard(warehouse) if args.name == "dashboard" else warehouse.table(args.name)
    else:
        from ripplestat.plans import catalog

        query = getattr(catalog, args.name, None)
        if query is None or args.name.startswith("_") or not callable(query):
            print(f"unknown report: {args.name}", file=sys.stderr)
            return 1
        result = query(spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    if {"check_name", "passed"} <= set(result.columns):
        from ripplestat.operators.quality import DataQualityError, enforce

        try:
            enforce(result)
        except DataQualityError as failure:
            print(failure, file=sys.stderr)
            return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
