"""The weather fetcher with a fake transport: one request per place, the
service's status and body kept, and each response landed once."""

from __future__ import annotations

import datetime as dt
import json
import sys
import tempfile
from urllib.parse import parse_qs, urlparse

from pyspark import cloudpickle

from hourloom import cycle
from hourloom.operators.store import TableStore
from hourloom.sources import fetch
from hourloom.sources.weather import validate_payloads

cloudpickle.register_pickle_by_value(sys.modules[__name__])

REQUESTED_AT = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)


def fake_transport(url: str) -> tuple:
    """Made up for the test: a service that fails for one place, times out
    for another, and answers the rest with two hours of weather."""
    q = parse_qs(urlparse(url).query)
    assert q["hourly"] == ["temperature_2m,precipitation,wind_speed_10m,weather_code"]
    assert q["past_days"] == ["2"] and q["forecast_days"] == ["2"] and q["timezone"] == ["GMT"]
    lat = float(q["latitude"][0])
    if lat == 1.0:
        return 429, "Too Many Requests"
    if lat == 2.0:
        return None, None
    hourly = {"time": ["2026-03-03T00:00", "2026-03-03T01:00"], "temperature_2m": [lat, lat + 1], "precipitation": [0.0, 0.1]}
    return 200, json.dumps({"hourly": hourly})


def test_fetch_and_land_once(spark):
    places = spark.createDataFrame([("A", 1.0, 10.0), ("B", 2.0, 10.0), ("C", 58.5, 11.0), ("D", 59.5, 12.0)], "location string, latitude double, longitude double")
    store = TableStore(spark, tempfile.mkdtemp())
    fetched = fetch.fetch_payloads(places, REQUESTED_AT, fake_transport)
    fetch.land_payloads(store, fetched)
    landed = fetch.land_payloads(store, fetch.fetch_payloads(places, REQUESTED_AT, fake_transport))
    rows = {r.location: r for r in landed.collect()}
    assert len(rows) == 4 and landed.select("fetch_id").distinct().count() == 4
    assert (rows["A"].status, rows["B"].status, rows["C"].status) == (429, None, 200)
    verdicts = {r.location: r.reason for r in validate_payloads(landed).collect()}
    assert verdicts == {"A": "http_error", "B": "no_response", "C": None, "D": None}


def counting(folder):
    """The made-up service, noting each request in a file of its own."""

    def transport(url: str) -> tuple:
        with tempfile.NamedTemporaryFile("w", dir=folder, delete=False) as f:
            f.write(url)
        return fake_transport(url)

    return transport


def test_cycle_command_keeps_its_tables(spark, tmp_path):
    """Two runs: each requests every place once, and the second one builds on
    the tables of the first."""
    for name in ("requests", "in"):
        (tmp_path / name).mkdir()
    places = [("A", 1.0, 10.0), ("B", 2.0, 10.0), ("Lund", 58.5, 11.0)]
    spark.createDataFrame(places, "location string, latitude double, longitude double").write.parquet(f"{tmp_path}/places")
    args = ["--tables", f"{tmp_path}/tables", "--incoming", f"{tmp_path}/in", "--processed", f"{tmp_path}/done", "--locations", f"{tmp_path}/places"]
    header = "listing_id,listing_ts,location,make,model,vehicle_year,price_sek,mileage_km\n"
    for run in (1, 2):
        (tmp_path / "in" / f"drop{run}.csv").write_text(f"{header}K{run},2026-03-03T0{run - 1}:10:00Z,Lund,Volvo,V60,2018,100000,5000\n")
        assert cycle.main(args, counting(f"{tmp_path}/requests")) == 0
        asked = [p.read_text() for p in (tmp_path / "requests").iterdir()]
        assert len(asked) == 3 * run and len(set(asked)) == 3
        fact = TableStore(spark, f"{tmp_path}/tables").read("fact_listings_weather_hourly").orderBy("ts_hour").collect()
        assert [(r.location, r.listings_cnt, float(r.temperature_2m)) for r in fact] == [("Lund", 1, 58.5), ("Lund", 1, 59.5)][:run]
    assert sorted(p.name for p in (tmp_path / "done").iterdir() if p.suffix == ".csv") == ["drop1.csv", "drop2.csv"]
