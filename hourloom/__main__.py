"""Run one job from the command line.

    python -m hourloom hourly_fact /data/raw --out /data/marts/fact
    python -m hourloom latest_fact_rows /data/raw --show 30

The Spark master and settings come from the environment (spark-defaults,
``PYSPARK_SUBMIT_ARGS``), as for any PySpark program.

The job reads ``<base_dir>/<table>.parquet``; ``--out`` writes its result as
Parquet (replacing the folder), ``--show`` prints the first rows.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from hourloom import jobs
from hourloom.session import configure


def _job_names() -> list[str]:
    return sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n)) and getattr(jobs, n).__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hourloom", description="Run an hourloom job over a folder of raw tables.")
    parser.add_argument("job", choices=_job_names())
    parser.add_argument("base_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"hourloom-{args.job}").getOrCreate())
    result = getattr(jobs, args.job)(spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
