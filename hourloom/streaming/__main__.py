"""Run the ingestion streams from the command line.

    python -m hourloom.streaming --drops /incoming/listings --payloads /landing/weather \
        --tables /shared/hourloom/tables --checkpoints /shared/hourloom/checkpoints

CSV drops arriving in ``--drops`` and weather responses landed as Parquet in
``--payloads`` are merged into the raw tables under ``--tables``.  By
default the streams poll every 15 seconds and run until stopped; with
``--available-now`` they drain what has arrived, the fact is rebuilt from
the merged tables, and the program exits (run it on a schedule).
``--initial`` names a folder with ``vehicle_listings.parquet`` and
``weather_hourly.parquet`` to start from when the tables do not exist yet.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from hourloom.operators.store import TableStore
from hourloom.plans import cycles, loads
from hourloom.schemas import LISTINGS, WEATHER
from hourloom.session import configure
from hourloom.sources import tables
from hourloom.streaming import ingest


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="hourloom.streaming", description="Merge arriving drops and weather responses into the raw tables.")
    parser.add_argument("--drops", required=True, help="folder CSV drop files arrive in")
    parser.add_argument("--payloads", required=True, help="folder weather responses are landed in (Parquet)")
    parser.add_argument("--tables", required=True, help="root of the versioned raw tables and the fact")
    parser.add_argument("--checkpoints", required=True, help="root of the stream checkpoints")
    parser.add_argument("--initial", help="folder holding the raw tables to start from")
    parser.add_argument("--archive", help="move consumed CSV drops here")
    parser.add_argument("--trigger", default="15 seconds", help="polling interval of the streams")
    parser.add_argument("--available-now", action="store_true", help="drain, rebuild the fact and exit")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName("hourloom-streams").getOrCreate())
    store = TableStore(spark, args.tables)
    if args.initial:
        init_l, init_w = tables.listings(spark, args.initial), tables.weather(spark, args.initial)
    else:
        init_l, init_w = spark.createDataFrame([], LISTINGS), spark.createDataFrame([], WEATHER)
    drops = ingest.csv_folder_stream(spark, args.drops, archive_dir=args.archive)
    payloads = ingest.payload_stream(spark, args.payloads)
    common = {"available_now": args.available_now, "processing_time": args.trigger, "run_ts": None}
    listing_q = ingest.start_listing_stream(drops, store, init_l, f"{args.checkpoints}/listings", **common)
    weather_q = ingest.start_weather_stream(payloads, store, init_w, f"{args.checkpoints}/weather", **common)
    listing_q.awaitTermination()
    weather_q.awaitTermination()
    if args.available_now:
        cycles.checked_rebuild(store, loads.listings_table(store).read(), loads.weather_table(store).read())
    return 0


if __name__ == "__main__":
    sys.exit(main())
