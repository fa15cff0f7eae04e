"""Run one load-and-rebuild cycle on tables that last from run to run.

    python -m hourloom.cycle --tables /shared/hourloom/tables \\
        --incoming /incoming/listings --processed /incoming/loaded --locations /data/locations.parquet

Loads the CSV files waiting in ``--incoming`` and moves them to
``--processed``, requests the weather of every place in ``--locations`` and
merges it, then tests the raw tables and rebuilds the hourly fact.  Each part is
left out without its option; ``--raw-only`` leaves out the fact.  A failed part
doesn't stop the other load, but the command then fails and the fact stays as it
was.  Run it from a scheduler, one run at a time.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from hourloom.operators.store import TableStore
from hourloom.plans import cycles, loads
from hourloom.session import configure
from hourloom.sources.fetch import Transport, http_transport


def main(argv: list[str] | None = None, transport: Transport = http_transport) -> int:
    parser = argparse.ArgumentParser(prog="hourloom.cycle", description="Load what has arrived and rebuild the hourly fact.")
    parser.add_argument("--tables", required=True, help="root of the stored tables")
    parser.add_argument("--incoming", help="folder in which CSV drop files arrive")
    parser.add_argument("--processed", help="folder that loaded files move to")
    parser.add_argument("--locations", help="Parquet table of places to request weather for")
    parser.add_argument("--raw-only", action="store_true", help="load only, without the fact")
    args = parser.parse_args(argv)
    if bool(args.incoming) != bool(args.processed):
        parser.error("--incoming and --processed go together")

    spark = configure(SparkSession.builder.appName("hourloom-cycle").getOrCreate())
    store, now = TableStore(spark, args.tables), dt.datetime.now(dt.timezone.utc)
    parts = []
    if args.incoming:
        parts.append(lambda: loads.load_folder(store, args.incoming, args.processed, run_ts=now))
    if args.locations:
        parts.append(lambda: loads.fetch_and_load(store, spark.read.parquet(args.locations), None, now, transport))
    errors = []
    for part in parts:
        try:
            part()
        except Exception as error:
            errors.append(error)
    if errors:
        raise cycles.LoadFailed("; ".join(map(str, errors))) from errors[0]
    if not args.raw_only:
        cycles.checked_rebuild(store, loads.listings_table(store).read(), loads.weather_table(store).read())
    return 0


if __name__ == "__main__":
    sys.exit(main())
