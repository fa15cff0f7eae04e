"""Loads that must not lose or accept the wrong input, with literal results.

All drops and responses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import time

import pytest
from pyspark.sql import functions as F

from hourloom.operators.store import TableStore
from hourloom.plans import analytics, loads
from hourloom.schemas import DROP_FILES, LISTINGS, PAYLOADS, WEATHER
from hourloom.sources import drops, weather
from hourloom.streaming import ingest

HEADER = "listing_id,listing_ts,location,make,model,vehicle_year,price_sek,mileage_km"
NOW = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)


def drop_files(spark, texts):
    return spark.createDataFrame([(f"f{i}.csv", NOW + dt.timedelta(minutes=i), t) for i, t in enumerate(texts)], DROP_FILES)


def test_long_notes_load_and_line_breaks_are_bad_values(spark):
    row = "K{},2026-02-25T01:00:00Z,Lund,Volvo,V60,{},{},50000"
    texts = [
        f'{HEADER},seller_note\n{row.format(1, 2018, 149000)},"{"x" * 200_000}"\n',
        f'{HEADER}\n{row.format(2, 2018, chr(34) + "149000" + chr(10) + chr(34))}\n',
        f'{HEADER}\n{row.format(3, chr(34) + "2018" + chr(10) + chr(34), 149000)}\n',
        f'{HEADER}\n{row.format(4, 2018, 149000).replace("00Z", "00Z" + chr(10)).replace("2026-02-25T01:00:00Z" + chr(10), chr(34) + "2026-02-25T01:00:00Z" + chr(10) + chr(34))}\n',
    ]
    got = {r.file_name: (r.reason, r.data_rows) for r in drops.parse_drops(drop_files(spark, texts)).collect()}
    assert got == {"f0.csv": (None, 1), "f1.csv": ("bad_value", 1), "f2.csv": ("bad_value", 1), "f3.csv": ("bad_value", 1)}


def long_repeats(spark, n):
    """One file, made up for the test, whose first n ids all occur twice."""
    lines = [f"K{i % n},2026-02-25T01:00:00Z,Lund,Volvo,V60,2018,149000,50000" for i in range(2 * n)]
    return drop_files(spark, ["\n".join([HEADER, *lines, lines[0].replace("K0", "good")]) + "\n"])


def test_salvage_takes_little_longer_for_many_repeats_in_a_file(spark):
    files, start = long_repeats(spark, 20_000), time.monotonic()
    assert [(r.listing_id, r.line_no) for r in loads.salvageable(drops.parse_drops(files)).collect()] == [("good", 40_001)]
    assert time.monotonic() - start < 60  # comparing every line with every other takes many minutes


def test_report_takes_little_longer_for_many_repeats_in_a_file(spark):
    parsed, start = drops.for_reuse(drops.parse_drops(long_repeats(spark, 20_000))).persist(), time.monotonic()
    problems = {r.problem: r["count"] for r in drops.rejected_lines(parsed).groupBy("problem").count().collect()}
    assert problems == {"repeated_key": 40_000, "file_rejected": 1}
    assert time.monotonic() - start < 60


def payloads(spark, bodies):
    rows = [(i, "Lund", 55.7, 13.2, NOW + dt.timedelta(minutes=i), 200, json.dumps({"hourly": b})) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAYLOADS)


def test_one_odd_element_costs_only_its_own_value(spark):
    body = {"time": ["2026-02-26T01:00", "2026-02-26T02:00"], "temperature_2m": [1.5, "x"], "weather_code": [3.0, 61.0], "wind_speed_10m": [None, 2]}
    got = weather.flatten_payloads(payloads(spark, [body])).orderBy("ts_hour").collect()
    assert [(r.temperature_2m, r.weather_code, r.wind_speed_10m) for r in got] == [(decimal.Decimal("1.5"), 3, None), (None, 61, 2)]
    ragged = weather.validate_payloads(payloads(spark, [body | {"precipitation": ["x"]}])).first()
    assert (ragged.reason, ragged.missing_measures) == ("ragged", 0)


def test_hours_that_do_not_parse_stay_out_of_the_table(spark, tmp_path):
    body = {"time": ["2026-02-26T01:00", "soon"], "temperature_2m": [1, 2]}
    store = TableStore(spark, str(tmp_path))
    loads.load_weather(store, payloads(spark, [body]), spark.createDataFrame([], WEATHER), NOW)
    assert [r.ts_hour for r in loads.weather_table(store).read().collect()] == [dt.datetime(2026, 2, 26, 1)]


def land(df, folder):
    """One file a row, in order, as the stream sources read them."""
    for r in df.collect():
        df.sparkSession.createDataFrame([r], df.schema).coalesce(1).write.mode("append").parquet(folder)


def test_rejects_of_every_batch_stay_and_a_new_checkpoint_loses_nothing(spark, tmp_path):
    incoming, store = f"{tmp_path}/in", TableStore(spark, f"{tmp_path}/tables", keep=1)
    good = HEADER + "\nK{},2026-02-25T01:00:00Z,Lund,Volvo,V60,2018,100000,50000\n"

    def run(checkpoint):
        stream = ingest.drop_rows_stream(spark, incoming, 1)
        ingest.start_listing_stream(stream, store, spark.createDataFrame([], LISTINGS), f"{tmp_path}/{checkpoint}", NOW).awaitTermination()

    land(drop_files(spark, ["bad", good.format(1), "worse", "worst"]), incoming)
    run("first")
    assert {r.file_name for r in store.read_all("vehicle_listings__quarantine").collect()} == {"f0.csv", "f2.csv", "f3.csv"}
    land(drop_files(spark, [good.format(2)]), incoming)
    run("second")
    assert {r.listing_id for r in loads.listings_table(store).read().collect()} == {"K1", "K2"}


def test_a_batch_load_a_stream_and_a_reset_checkpoint_share_tables(spark, tmp_path):
    """Rejected and accepted files of all three stay, also when a new stream
    starts at the path of an old one."""
    store, empty = TableStore(spark, f"{tmp_path}/tables"), spark.createDataFrame([], LISTINGS)
    good = HEADER + "\nK{},2026-02-25T01:00:00Z,Lund,Volvo,V60,2018,100000,50000\n"
    for _ in range(3):  # one bad file is quarantined once
        loads.load_listings(store, drop_files(spark, ["bad", good.format(0)]), empty, NOW)
    checkpoint = tmp_path / "checkpoint"
    for k in (1, 2):
        incoming = f"{tmp_path}/in{k}"
        files = drop_files(spark, ["worse", good.format(k)]).withColumn("file_name", F.concat(F.lit(f"stream{k}"), "file_name"))
        land(files, incoming)
        ingest.start_listing_stream(ingest.drop_rows_stream(spark, incoming, 1), store, empty, str(checkpoint), NOW).awaitTermination()
        checkpoint.rename(tmp_path / f"old{k}")  # as when someone resets it
    assert {r.listing_id for r in loads.listings_table(store).read().collect()} == {"K0", "K1", "K2"}
    assert sorted(r.file_name for r in store.read_all("vehicle_listings__quarantine").collect()) == ["f0.csv", "stream1f0.csv", "stream2f0.csv"]


@pytest.mark.parametrize("crash_at", ["weather_hourly__quarantine", "weather_hourly__changes", "weather_hourly__consumed_payloads"])
def test_weather_stream_restarts_after_a_crash_between_writes(spark, tmp_path, crash_at):
    """Stop before the second batch publishes each of its tables in turn."""
    incoming = f"{tmp_path}/in"
    land(payloads(spark, [{"time": [f"2026-02-26T0{i}:00"], "temperature_2m": [i]} for i in range(3)]), incoming)

    class Stopping(TableStore):
        def publish(self, df, name, version=None, **options):
            if name == crash_at and self.exists(crash_at):
                raise RuntimeError("stopped for the test")
            return super().publish(df, name, version, **options)

    def run(store):
        stream = ingest.payload_stream(spark, incoming, 1)
        ingest.start_weather_stream(stream, store, spark.createDataFrame([], WEATHER), f"{tmp_path}/checkpoint", NOW).awaitTermination()

    with pytest.raises(Exception, match="stopped for the test"):
        run(Stopping(spark, f"{tmp_path}/tables", keep=1))
    store = TableStore(spark, f"{tmp_path}/tables", keep=1)
    run(store)
    assert sorted(int(r.temperature_2m) for r in loads.weather_table(store).read().collect()) == [0, 1, 2]


@pytest.mark.parametrize("k", [2, 2.0])
def test_price_at_exactly_the_limit_is_no_outlier(spark, k):
    prices = ["100.1", "100.2", "100.3", "100.4", "100.5", "100.8", "100.9"]
    rows = [(f"K{i}", "Volvo", "V60", 2018, decimal.Decimal(p)) for i, p in enumerate(prices)]
    listings = spark.createDataFrame(rows, "listing_id string, make string, model string, vehicle_year int, price_sek decimal(18,4)")
    # median 100.4, deviations .3 .2 .1 0 .1 .4 .5: their median is .2
    assert [r.listing_id for r in analytics.price_outliers(listings, k=k).collect()] == ["K6"]


def test_written_names_with_spaces_read_back(spark, tmp_path):
    from hourloom.sources import dropwriter

    (tmp_path / "a b+c.csv").write_text(HEADER + "\n")
    assert [r.file_name for r in dropwriter.read_drop_folder(spark, str(tmp_path)).collect()] == ["a b+c.csv"]


def test_generated_ids_are_unique(spark):
    from hourloom.sources import synthetic

    made = synthetic.synthetic_listings(spark, 200_000, 4, NOW)
    assert made.agg(F.count_distinct(F.substring("listing_id", -8, 8))).first()[0] == 200_000
