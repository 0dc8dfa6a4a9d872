"""Command line: run one job over a folder of tables.

    python -m adega list
    python -m adega run category_share /data/sales --show 20
    python -m adega run completed_sales_fact /data/sales --out /data/exports/fact

Under ``spark-submit`` the cluster's session settings apply; otherwise a local
session is started. ``--checkpoint-dir`` sets the shared folder for jobs that
stage work, when the session has none.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from adega.plans import (
    approx,
    corrections,
    customers,
    dashboard,
    enrichment,
    gold,
    gold_model,
    insights,
    layers,
    models,
    orders,
    people,
    prices,
    quality,
    recommendations,
    restatements,
    sales_reports,
    sharing,
    synthetic,
)
from adega.session import local_session
from adega.streaming import runs as streams

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Every job that runs from a folder of tables, by name."""
    found: dict[str, Job] = {}
    for module in (dashboard, gold_model, sales_reports, quality, approx, customers, gold, layers, insights,
                   models, synthetic, streams, people, prices, enrichment, orders, recommendations, restatements,
                   sharing, corrections):
        for attr in dir(module):
            if attr.startswith("run_"):
                found.setdefault(attr[len("run_"):], getattr(module, attr))
    # The stored fact is the one a data team runs by that name.
    found["completed_sales_fact"] = gold.run_stored_completed_sales_fact
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="adega", description="Run a sales lakehouse job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding the <table>.parquet inputs")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--checkpoint-dir", help="shared folder for staged work, if the session has none")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        print("\n".join(available))
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m adega list'")
    spark = SparkSession.getActiveSession() or local_session("adega")
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = available[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
