"""Command line: run one job over a folder of input tables.

    python -m postflow list
    python -m postflow run category_summary /data/posts
    python -m postflow run clean_records /data/posts --out /data/serving --format parquet

Run it with ``spark-submit`` (or with ``pyspark`` installed) so the session
picks up the cluster's settings; the master is never set here.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from postflow.plans.catalog import JOBS


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="postflow", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("folder", help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", help="output format (default parquet)")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0

    session = spark or SparkSession.builder.appName(f"postflow-{args.job}").getOrCreate()
    result = JOBS[args.job](session, args.folder)
    if args.out:
        result.write.format(args.format).mode("overwrite").save(args.out)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
