"""Edge cases on small rows built here, and properties of the operators."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import random
import statistics

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourloom.functions.numeric import exact_avg
from hourloom.operators.merge import last_wins, upsert
from hourloom.operators.ranking import global_rank
from hourloom.operators.stats import exact_medians
from hourloom.plans import cycles, loads, models, reports
from hourloom.schemas import DROP_FILES, LISTINGS, PAYLOADS, WEATHER
from hourloom.sources import drops as drop_src
from hourloom.sources import weather as weather_src

D = decimal.Decimal
UTC = dt.timezone.utc
RUN_TS = dt.datetime(2026, 3, 3, tzinfo=UTC)
HEADER = "listing_id,listing_ts,location,make,model,vehicle_year,price_sek,mileage_km"


def drop_df(spark, files):
    """files: [(file_name, arrived_at, text)]"""
    return spark.createDataFrame(files, DROP_FILES)


def empty_listings(spark):
    return spark.createDataFrame([], LISTINGS)


def empty_weather(spark):
    return spark.createDataFrame([], WEATHER)


def csv_text(rows, header=HEADER, end="\n"):
    return end.join([header, *rows]) + end


def listing_line(lid, ts, loc, price, make="Volvo", model="V60", year=2018, mileage=90000):
    return f"{lid},{ts},{loc},{make},{model},{year},{price},{mileage}"


# --------------------------------------------------------------- golden


GOLDEN = [
    ("2026-02-12T03:00:00Z", "Goteborg", [27000, 123000]),
    ("2026-02-12T03:00:00Z", "Lund", [45000]),
    ("2026-02-12T03:00:00Z", "Malmo", [201000, 117000, 84000]),
    ("2026-02-12T02:00:00Z", "Goteborg", [25000, 73000, 93000, 95000]),
    ("2026-02-12T01:00:00Z", "Goteborg", [62000]),
    ("2026-02-12T01:00:00Z", "Lund", [190000, 115000]),
    ("2026-02-12T01:00:00Z", "Malmo", [111000, 25000, 185000]),
]


def golden_drops(spark):
    lines = []
    n = 0
    for ts, loc, prices in GOLDEN:
        for p in prices:
            n += 1
            lines.append(listing_line(f"GOT-{n:08X}", ts, loc, p))
    at = dt.datetime(2026, 2, 12, 3, 30)
    files = [
        ("listings_drop_20260212_031504.csv", at, csv_text(lines[:7])),
        ("listings_drop_20260212_032207.csv", at, csv_text(lines[7:9])),
        ("listings_drop_20260212_032707.csv", at, csv_text(lines[9:])),
    ]
    return drop_df(spark, files)


def lund_payload(spark):
    body = json.dumps(
        {
            "hourly": {
                "time": ["2026-02-12T01:00", "2026-02-12T02:00"],
                "temperature_2m": [-1.5, -2.0],
                "precipitation": [0.0, 0.3],
                "wind_speed_10m": [12.4, None],
                "weather_code": [3, 71],
            }
        }
    )
    return spark.createDataFrame([(1, "Lund", 55.7047, 13.1910, dt.datetime(2026, 2, 12, 4), 200, body)], PAYLOADS)


def test_golden_fact(spark):
    listings = loads.merged_listings(golden_drops(spark), empty_listings(spark), RUN_TS)
    weather = loads.merged_weather(lund_payload(spark), empty_weather(spark), RUN_TS)
    fact = reports.report_rows(models.hourly_fact(listings, weather)).orderBy("report_rank").collect()
    got = [(r.ts_hour.hour, r.location, r.listings_cnt, r.avg_price_sek) for r in fact]
    want = [
        (int(ts[11:13]), loc, len(p), (D(sum(p)) / len(p)).quantize(D("0.00000001"))) for ts, loc, p in GOLDEN
    ]
    assert got == want
    lund1 = [r for r in fact if r.location == "Lund" and r.ts_hour.hour == 1][0]
    assert (lund1.temperature_2m, lund1.precipitation, lund1.wind_speed_10m, lund1.weather_code) == (D("-1.5"), D("0"), D("12.4"), 3)
    assert sum(1 for r in fact if r.weather_code is not None) == 1
    pivot = reports.price_series(models.hourly_fact(listings, weather)).orderBy("ts_hour").collect()
    assert len(pivot) == 3
    assert set(pivot[1].prices) == {"Goteborg"}


# --------------------------------------------------------------- drops


def parsed(spark, files):
    return drop_src.parse_drops(drop_df(spark, files))


def test_reordered_header_extra_column_and_quoting(spark):
    at = dt.datetime(2026, 2, 25)
    header = "seller_note,price_sek,listing_id,listing_ts,location,make,model,vehicle_year,mileage_km"
    # made up for the test: a free-text note with commas, doubled quotes and a line break
    note = '"Nice car, ""mint"" condition\nno rust"'
    text = csv_text([f"{note},149000.0,NOR-0000000A,2026-02-25T02:00:00Z,Lillvik ,Dalen,D7,2024,34000"], header, "\r\n")
    rows = drop_src.drop_rows(parsed(spark, [("a.csv", at, text)])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.listing_id, r.location, r.price_sek, r.mileage_km) == ("NOR-0000000A", "Lillvik ", D("149000"), D("34000"))
    v = drop_src.validate_drops(parsed(spark, [("a.csv", at, text)])).collect()[0]
    assert v.accepted and v.data_rows == 1


@pytest.mark.parametrize(
    "text,reason",
    [
        ("", "empty_file"),
        (csv_text([], "listing_id,listing_ts,location,make,model,vehicle_year,price_sek"), "missing_column"),
        (csv_text([listing_line("A", "2026-02-25T02:00:00Z", "X", "")]), "empty_field"),
        (csv_text([listing_line("A", "2026-02-25T02:00:00Z", "X", "NA")]), "bad_value"),
        (csv_text([listing_line("A", "2026-02-25T02:00:00Z", "X", "12 500")]), "bad_value"),
        (csv_text([listing_line("A", "2026-02-25T02:00:00Z", "X", '"1,5e5"')]), "bad_value"),
        (csv_text([listing_line("A", "2026-02-25T02:00:00Z", "X", "NaN")]), "bad_value"),
        (csv_text([listing_line("A", "2026-02-25 02:00:00", "X", "100")]), "bad_value"),
        (csv_text([listing_line("A", "2026-02-25T02:00:00Z", "X", "100"), listing_line("A", "2026-02-25T03:00:00Z", "Y", "200")]), "repeated_key"),
        (csv_text([]), None),
        (HEADER, None),
    ],
)
def test_file_verdicts(spark, text, reason):
    v = drop_src.validate_drops(parsed(spark, [("f.csv", dt.datetime(2026, 2, 25), text)])).collect()[0]
    assert v.reason == reason
    assert v.accepted == (reason is None)


def test_rejected_file_applies_nothing(spark):
    at = dt.datetime(2026, 2, 25)
    good = ("b.csv", at, csv_text([listing_line("K1", "2026-02-25T02:00:00Z", "X", "100")]))
    bad = ("c.csv", at, csv_text([listing_line("K2", "2026-02-25T02:00:00Z", "X", "100"), listing_line("K3", "2026-02-25T02:00:00Z", "X", "abc")]))
    out = loads.merged_listings(drop_df(spark, [good, bad]), empty_listings(spark), RUN_TS)
    assert sorted(r.listing_id for r in out.collect()) == ["K1"]


def test_greater_file_name_wins_whatever_listing_ts(spark):
    at = dt.datetime(2026, 2, 25)
    early = ("listings_drop_20260225_010000.csv", at, csv_text([listing_line("K", "2026-02-25T05:00:00Z", "X", "100")]))
    late = ("listings_drop_20260225_020000.csv", at - dt.timedelta(hours=5), csv_text([listing_line("K", "2026-02-20T01:00:00Z", "Y", "200")]))
    out = loads.merged_listings(drop_df(spark, [late, early]), empty_listings(spark), RUN_TS).collect()
    assert [(r.location, r.price_sek, r.source_file) for r in out] == [("Y", D("200"), "listings_drop_20260225_020000.csv")]


def test_hour_floor_respects_offsets(spark):
    at = dt.datetime(2026, 2, 25)
    text = csv_text([listing_line("K1", "2026-02-12T01:59:59Z", "X", "1"), listing_line("K2", "2026-02-12T03:30:00+02:00", "X", "1"), listing_line("K3", "2026-02-12T01:00:00Z", "X", "2")])
    listings = loads.merged_listings(drop_df(spark, [("a.csv", at, text)]), empty_listings(spark), RUN_TS)
    stats = models.hourly_stats(models.stage_listings(listings)).collect()
    assert [(r.ts_hour, r.listings_cnt, r.avg_price_sek) for r in stats] == [(dt.datetime(2026, 2, 12, 1), 3, D("1.33333333"))]


def test_file_name_with_space_and_plus_is_kept(spark):
    at = dt.datetime(2026, 2, 25)
    name = "listings_drop+20260225_010000 copy.csv"
    out = loads.merged_listings(drop_df(spark, [(name, at, csv_text([listing_line("K", "2026-02-25T05:00:00Z", "X", "1")]))]), empty_listings(spark), RUN_TS)
    assert out.collect()[0].source_file == name


# -------------------------------------------------------------- weather


def payload(spark, fid, requested_at, hourly, status=200, loc="Lund"):
    body = json.dumps({"hourly": hourly}) if hourly is not None else json.dumps({"latitude": 1.0})
    return (fid, loc, 55.7, 13.2, requested_at, status, body)


def test_payload_verdicts_and_missing_measure(spark):
    t0 = dt.datetime(2026, 2, 25)
    rows = [
        payload(spark, 1, t0, {"time": ["2026-02-25T00:00", "2026-02-25T01:00"], "temperature_2m": [3.7, None]}),
        payload(spark, 2, t0, {"temperature_2m": [1.0]}),
        payload(spark, 3, t0, {"time": ["2026-02-25T00:00"], "temperature_2m": [1.0, 2.0]}),
        payload(spark, 4, t0, None),
        (5, "Lund", 55.7, 13.2, t0, 503, "Service Unavailable"),
        (6, "Lund", 55.7, 13.2, t0, None, None),
        (7, "Lund", 55.7, 13.2, t0, 200, "not json"),
    ]
    df = spark.createDataFrame(rows, PAYLOADS)
    v = {r.fetch_id: (r.reason, r.hours, r.missing_measures) for r in weather_src.validate_payloads(df).collect()}
    assert v == {
        1: (None, 2, 3),
        2: ("no_time", None, 3),
        3: ("ragged", 1, 3),
        4: ("no_hourly", None, None),
        5: ("http_error", None, None),
        6: ("no_response", None, None),
        7: ("bad_json", None, None),
    }
    flat = weather_src.flatten_payloads(df).orderBy("ts_hour").collect()
    assert [(r.temperature_2m, r.precipitation) for r in flat] == [(D("3.7"), None), (None, None)]


def test_refetch_null_replaces_value(spark):
    t0 = dt.datetime(2026, 2, 25)
    first = payload(spark, 1, t0, {"time": ["2026-02-25T00:00"], "temperature_2m": [1.0], "precipitation": [0.5]})
    second = payload(spark, 2, t0 + dt.timedelta(hours=6), {"time": ["2026-02-25T00:00"], "temperature_2m": [2.0], "precipitation": [None]})
    out = loads.merged_weather(spark.createDataFrame([second, first], PAYLOADS), empty_weather(spark), RUN_TS).collect()
    assert [(r.temperature_2m, r.precipitation) for r in out] == [(D("2"), None)]


# --------------------------------------------------------- cycles, merge


def test_correction_moving_only_listing_removes_group(spark):
    at = dt.datetime(2026, 2, 25)
    stored = spark.createDataFrame(
        [("K", dt.datetime(2026, 2, 20, 1), "X", "Volvo", "V60", 2018, D("100"), D("1000"), "old.csv", dt.datetime(2026, 2, 20, 2))], LISTINGS
    )
    drop = ("listings_drop_20260225_000000.csv", at, csv_text([listing_line("K", "2026-02-21T05:00:00Z", "Y", "150")]))
    after = loads.merged_listings(drop_df(spark, [drop]), stored, RUN_TS)
    fact = models.hourly_fact(after, empty_weather(spark)).collect()
    assert [(r.location, r.ts_hour) for r in fact] == [("Y", dt.datetime(2026, 2, 21, 5))]
    diff = {r.change for r in cycles.fact_diff(models.hourly_fact(stored, empty_weather(spark)), models.hourly_fact(after, empty_weather(spark))).collect()}
    assert diff == {"added", "removed"}


def test_upsert_replaces_whole_row_and_is_idempotent(spark):
    target = spark.createDataFrame(
        [("L", dt.datetime(2026, 1, 1), D("1"), D("2"), D("3"), 1, dt.datetime(2026, 1, 2)), ("M", dt.datetime(2026, 1, 1), D("1"), D("2"), D("3"), 1, dt.datetime(2026, 1, 2))],
        WEATHER,
    )
    batch = spark.createDataFrame([("L", dt.datetime(2026, 1, 1), D("5"), None, None, None), ("N", dt.datetime(2026, 1, 1), D("6"), None, None, 2)], "location string, ts_hour timestamp, temperature_2m decimal(18,4), precipitation decimal(18,4), wind_speed_10m decimal(18,4), weather_code int")
    once = upsert(target, batch, ["location", "ts_hour"], RUN_TS)
    twice = upsert(once, batch, ["location", "ts_hour"], RUN_TS)
    got = sorted(tuple(r) for r in once.collect())
    assert got == sorted(tuple(r) for r in twice.collect())
    byloc = {r[0]: r for r in got}
    assert byloc["L"][2:6] == (D("5"), None, None, None)
    assert byloc["M"][6] == dt.datetime(2026, 1, 2)
    assert byloc["N"][6] == dt.datetime(2026, 3, 3)


def test_last_wins_picks_greatest_order(spark):
    df = spark.createDataFrame([("k", "a", 1), ("k", "c", 2), ("k", "b", 3), ("j", "a", 4)], "key string, f string, v int")
    got = {r.key: r.v for r in last_wins(df, ["key"], ["f"]).collect()}
    assert got == {"k": 2, "j": 4}


# -------------------------------------------------------------- reports


def small_fact(spark):
    rows = [
        ("B", dt.datetime(2026, 1, 1, h), 1, D("1"), None, None, None, None) for h in range(20)
    ] + [("A", dt.datetime(2026, 1, 1, h), 1, D("2"), None, None, None, None) for h in range(20)]
    schema = "location string, ts_hour timestamp, listings_cnt bigint, avg_price_sek decimal(22,8), temperature_2m decimal(18,4), precipitation decimal(18,4), wind_speed_10m decimal(18,4), weather_code int"
    return spark.createDataFrame(rows, schema)


def test_latest_rows_cut_follows_location_order(spark):
    rows = reports.latest_rows(small_fact(spark)).orderBy("row_rank").collect()
    assert len(rows) == 30
    assert [(r.ts_hour.hour, r.location) for r in rows[:4]] == [(19, "A"), (19, "B"), (18, "A"), (18, "B")]
    assert (rows[-1].ts_hour.hour, rows[-1].location) == (5, "B")


def test_empty_choice_gives_nothing(spark):
    fact = small_fact(spark)
    assert reports.latest_rows(fact, []).count() == 0
    assert reports.price_series(fact, []).count() == 0
    assert reports.filter_locations(fact, ["A", "A", "nowhere"]).count() == 20


# ------------------------------------------------------------ properties


@settings(max_examples=25, deadline=None)
@given(st.lists(st.decimals(min_value=-10**6, max_value=10**6, places=4, allow_nan=False), min_size=1, max_size=30))
def test_exact_avg_is_half_up(spark, values):
    df = spark.createDataFrame([(D(v),) for v in values], "x decimal(18,4)")
    got = df.agg(exact_avg("x").alias("m")).first().m
    with decimal.localcontext() as ctx:
        ctx.prec = 60
        exact = sum(D(v) for v in values) / D(len(values))
        want = exact.quantize(D("0.00000001"), rounding=decimal.ROUND_HALF_UP)
    assert got == want


def test_global_rank_matches_sorted_order(spark):
    rnd = random.Random(3)
    rows = [(rnd.randrange(50), f"k{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "a int, b string").repartition(13)
    got = [(r.a, r.b) for r in global_rank(df, [F.col("a").desc(), F.col("b")], "rank").orderBy("rank").collect()]
    ranks = [r.rank for r in global_rank(df, [F.col("a").desc(), F.col("b")], "rank").collect()]
    assert sorted(ranks) == list(range(1, 3001))
    assert got == sorted(rows, key=lambda x: (-x[0], x[1]))


def test_exact_medians_match_statistics(spark):
    rnd = random.Random(5)
    rows = [(g, D(rnd.randrange(0, 40)) * 1000) for g in ("a", "b", "c") for _ in range(rnd.randrange(1, 60))]
    rows += [("hot", D(rnd.randrange(0, 10))) for _ in range(5000)]
    df = spark.createDataFrame(rows, "g string, v decimal(18,4)")
    got = {r.g: (r.n, r.lower_median, r.median) for r in exact_medians(df, ["g"], "v").collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(v for k, v in rows if k == g)
        n = len(vals)
        assert got[g][0] == n
        assert got[g][1] == vals[(n + 1) // 2 - 1]
        assert got[g][2] == D(statistics.median(vals)).quantize(D("0.00000001"))


def test_price_series_wide_form(spark):
    fact = small_fact(spark)
    wide = reports.price_series_wide(fact, ["B", "A"]).collect()
    assert wide[0].__fields__ == ["ts_hour", "A", "B"]
    assert len(wide) == 20 and (wide[0]["A"], wide[0]["B"]) == (D("2"), D("1"))
    assert reports.price_series_wide(fact, ["A"]).columns == ["ts_hour", "A"]
