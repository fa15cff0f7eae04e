"""Streaming real CSV files from a folder: each file is one drop with its
own header, names with spaces or '+' are kept, and a restart consumes only
files it has not seen."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

from hourloom.operators.store import TableStore
from hourloom.plans import loads
from hourloom.schemas import LISTINGS
from hourloom.streaming import ingest

HEADER = "listing_id,listing_ts,location,make,model,vehicle_year,price_sek,mileage_km"
RUN_TS = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)


def _write(folder, name, text, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write(text)
    os.utime(path, (mtime, mtime))


def test_csv_folder_stream_merges_files_in_arrival_order(spark):
    root = tempfile.mkdtemp()
    incoming = os.path.join(root, "incoming")
    os.makedirs(incoming)
    t0 = 1_770_000_000
    _write(incoming, "listings_drop_20260225_020000.csv", f"{HEADER}\nK1,2026-02-25T01:00:00Z,Lund,Volvo,V60,2018,100000,50000\n", t0)
    reordered = "price_sek,listing_id,listing_ts,location,make,model,vehicle_year,mileage_km"
    _write(incoming, "listings_drop+20260225_010000 copy.csv", f"{reordered}\r\n120000,K1,2026-02-25T01:30:00+01:00,Malmo,Volvo,V60,2018,50000\r\n", t0 + 10)
    _write(incoming, "listings_drop_20260225_030000.csv", f"{HEADER}\nK2,2026-02-25T02:00:00Z,Lund,Audi,A4,2019,abc,1000\n", t0 + 20)
    store = TableStore(spark, os.path.join(root, "tables"), keep=1)
    initial = spark.createDataFrame([], LISTINGS)
    q = ingest.start_listing_stream(ingest.csv_folder_stream(spark, incoming, 1), store, initial, os.path.join(root, "ck"), RUN_TS)
    q.awaitTermination()
    rows = {r.listing_id: r for r in loads.listings_table(store).read().collect()}
    assert set(rows) == {"K1"}
    k1 = rows["K1"]
    assert (k1.location, k1.price_sek, k1.source_file) == ("Malmo", decimal.Decimal("120000"), "listings_drop+20260225_010000 copy.csv")
    assert k1.listing_ts == dt.datetime(2026, 2, 25, 0, 30)
    quarantined = [r.file_name for r in store.read_all("vehicle_listings__quarantine").collect()]
    assert quarantined == ["listings_drop_20260225_030000.csv"]

    _write(incoming, "listings_drop_20260225_040000.csv", f"{HEADER}\nK3,2026-02-25T03:00:00Z,Lund,Audi,A4,2019,90000,1000\n", t0 + 30)
    q = ingest.start_listing_stream(ingest.csv_folder_stream(spark, incoming, 1), store, initial, os.path.join(root, "ck"), RUN_TS)
    q.awaitTermination()
    rows = {r.listing_id: r for r in loads.listings_table(store).read().collect()}
    assert set(rows) == {"K1", "K3"} and rows["K1"].source_file == "listings_drop+20260225_010000 copy.csv"


def test_streaming_command_drains_and_rebuilds(spark, sf001):
    from hourloom.streaming.__main__ import main
    from hourloom.sources import tables

    root = tempfile.mkdtemp()
    incoming = os.path.join(root, "incoming")
    os.makedirs(incoming)
    _write(incoming, "listings_drop_20260225_020000.csv", f"{HEADER}\nNEW-1,2026-02-25T01:00:00Z,Lund,Volvo,V60,2018,100000,50000\n", 1_770_000_000)
    landing = os.path.join(root, "landing")
    tables.payloads(spark, sf001).write.parquet(landing)
    args = ["--drops", incoming, "--payloads", landing, "--tables", os.path.join(root, "tables"), "--checkpoints", os.path.join(root, "ck"), "--initial", sf001, "--available-now"]
    assert main(args) == 0
    store = TableStore(spark, os.path.join(root, "tables"))
    fact = store.read("fact_listings_weather_hourly")
    assert fact.where("location = 'Lund' AND ts_hour = '2026-02-25 01:00:00'").count() == 1
    assert loads.listings_table(store).read().count() == tables.listings(spark, sf001).count() + 1
