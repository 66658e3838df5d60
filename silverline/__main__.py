"""Command line: run the jobs or write any report.

    python -m silverline medallion --source /data/sources --output /data/warehouse [--mode fail]
    python -m silverline medallion --csv --source /data/files --rules /data/rules --output /data/warehouse
    python -m silverline landing --folder /data/landing --state /data/landing-state [--csv]
    python -m silverline verify --source /data/sources --output /data/warehouse
    python -m silverline report customer_order_summary --source /data/sources --to /data/out

On a cluster, submit this file (``silverline/__main__.py``) with ``spark-submit``
and the package on the Python path. The session comes from the launcher's
configuration; ``spark.checkpoint.dir`` should name shared storage.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from silverline.plans import catalog, jobs
from silverline.plans.medallion import MedallionJob
from silverline.sources.events import RunLog
from silverline.sources.raw import CsvFolder
from silverline.streaming.landing import LandingIngest


def _reports() -> dict:
    names = {}
    for module in (jobs, catalog):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                names.setdefault(name, fn)
    return names


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="silverline")
    sub = parser.add_subparsers(dest="command", required=True)
    m = sub.add_parser("medallion", help="build and publish the nine main tables")
    m.add_argument("--source", required=True)
    m.add_argument("--output", required=True)
    m.add_argument("--mode", default="drop", choices=("drop", "fail"))
    m.add_argument("--full-refresh", action="store_true")
    m.add_argument("--csv", action="store_true", help="the source is a folder of CSV files; needs --rules")
    m.add_argument("--rules", help="parquet table of quality rules for a folder of CSV files")
    v = sub.add_parser("verify", help="medallion run, health checks, then contract checks")
    v.add_argument("--source", required=True)
    v.add_argument("--output", required=True)
    ld = sub.add_parser("landing", help="ingest newly landed order files")
    ld.add_argument("--folder", required=True)
    ld.add_argument("--state", required=True)
    ld.add_argument("--schemas", help="folder for the saved column lists, by default inside --state")
    ld.add_argument("--checkpoints", help="folder for the stream checkpoints, by default inside --state")
    ld.add_argument("--csv", action="store_true", help="the folder holds the CSV files themselves")
    r = sub.add_parser("report", help="write one named report as parquet")
    r.add_argument("name")
    r.add_argument("--source", required=True)
    r.add_argument("--to", required=True)
    args = parser.parse_args(argv)
    csv = args.command == "medallion" and args.csv
    if csv and not args.rules:
        parser.error("--csv needs --rules")

    spark = (SparkSession.builder.appName(f"silverline-{args.command}")
             .config("spark.ui.enabled", "false").getOrCreate())
    if args.command in ("medallion", "verify"):
        sources = CsvFolder(spark, args.source, spark.read.parquet(args.rules)) if csv else None
        job = MedallionJob(spark, args.source, args.output, getattr(args, "mode", "drop"), sources=sources,
                           run_log=RunLog(spark, f"{args.output.rstrip('/')}/run_log"))
        job.run(full_refresh=getattr(args, "full_refresh", False))
        if args.command == "verify":
            try:
                jobs.verified_run_checks(spark, job).show(200, truncate=False)
            except jobs.VerificationFailed as failed:
                failed.checks.show(200, truncate=False)
                return 1
    elif args.command == "landing":
        LandingIngest(spark, args.state, schema_dir=args.schemas, checkpoint_dir=args.checkpoints).run(
            args.folder, source_format="csv" if args.csv else "parquet")
    else:
        reports = _reports()
        if args.name not in reports:
            parser.error(f"unknown report {args.name!r}")
        reports[args.name](spark, args.source).write.mode("errorifexists").parquet(args.to)
    return 0


if __name__ == "__main__":
    sys.exit(main())
