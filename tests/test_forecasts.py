"""Forecasts known when a car was listed, and forecasts of listing counts."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from hourloom import jobs
from hourloom.plans import forecasts
from tests.tables import rows

HOUR = dt.timedelta(hours=1)
MEASURES = ["temperature_2m", "precipitation", "wind_speed_10m", "weather_code"]


def floor(t):
    return t.replace(minute=0, second=0, microsecond=0)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_newest_forecast_before_each_listing(spark, request, folder):
    base = request.getfixturevalue(folder)
    known = collections.defaultdict(list)
    for r in jobs.flatten_weather_payloads(spark, base).collect():
        known[r.location, r.ts_hour].append(r)
    listed = {r.listing_id: r for r in jobs.load_listing_drops(spark, base).collect()}
    got = jobs.forecast_when_listed(spark, base).collect()
    assert len(got) == len(listed)
    matched = 0
    for r in got:
        own = listed[r.listing_id]
        assert (r.listing_ts, r.location) == (own.listing_ts, own.location)
        early = [f for f in known[r.location, floor(r.listing_ts)] if f.requested_at < r.listing_ts]
        # no response of these tables holds an hour twice
        best = max(early, key=lambda f: (f.requested_at, f.fetch_id), default=None)
        want = [best.fetch_id, best.requested_at, *[best[m] for m in MEASURES]] if best else [None] * 6
        assert list(r)[3:] == want
        matched += best is not None
    assert matched


def test_ties_of_forecasts(spark):
    cols = "fetch_id long, requested_at timestamp, location string, ts_hour timestamp, temperature_2m int, precipitation int, wind_speed_10m int, weather_code int, position int"
    hour = dt.datetime(2026, 1, 1, 5)
    known = [(1, hour, "a", hour, 1, 1, 1, 1, 0), (2, hour, "a", hour, 2, 2, 2, 2, 0), (2, hour, "a", hour, None, 3, 3, 3, 1), (3, hour + HOUR / 2, "a", hour, 4, 4, 4, 4, 0), (9, hour, "a", None, 5, 5, 5, 5, 2)]
    listed = [("on time", hour, "a"), ("later", hour + HOUR / 4, "a"), ("same", hour + HOUR / 2, "a"), ("elsewhere", hour + HOUR / 4, "b"), ("nowhere", hour, None)]
    out = forecasts.forecast_when_listed(spark.createDataFrame(listed, "listing_id string, listing_ts timestamp, location string"), spark.createDataFrame(known, cols))
    assert {r.listing_id: (r.fetch_id, r.temperature_2m, r.precipitation) for r in out.collect()} == {
        "on time": (None, None, None), "later": (2, None, 3), "same": (2, None, 3), "elsewhere": (None, None, None), "nowhere": (None, None, None)
    }


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_count_forecast(spark, request, folder):
    base = request.getfixturevalue(folder)
    counts = collections.Counter((r["location"], floor(r["listing_ts"])) for r in rows(base, "vehicle_listings"))
    first, last = min(h for _, h in counts), max(h for _, h in counts)
    out = jobs.listing_count_forecast(spark, base)
    got = {(r.location, r.ts_hour): (r.listings_cnt, r.predicted_cnt) for r in out.collect()}
    places = {p for p, _ in counts}
    assert got.keys() == {(p, last + i * HOUR) for p in places for i in range(-47, 49)}
    assert all(n == (counts[p, h] if h <= last else None) and c >= 0 for (p, h), (n, c) in got.items())
    # against each location's mean up to the backtest
    hours = (last - 48 * HOUR - first) // HOUR + 1
    past = collections.Counter()
    for (p, h), n in counts.items():
        if h <= last - 48 * HOUR:
            past[p] += n
    tested = [(n, c, past[p] / hours) for (p, h), (n, c) in got.items() if h <= last]
    error, plain = sum((n - c) ** 2 for n, c, _ in tested), sum((n - m) ** 2 for n, _, m in tested)
    assert error <= 1.02 * plain
    assert {(r.location, r.ts_hour): (r.listings_cnt, r.predicted_cnt) for r in jobs.listing_count_forecast(spark, base).collect()} == got


def test_count_forecast_learns_a_season(spark):
    """Listings only at noon, and more of them in the larger place."""
    start = dt.datetime(2026, 1, 1)
    listed = [(start + i * 24 * HOUR + 12 * HOUR, p) for i in range(40) for p, n in [("a", 3), ("b", 9)] for _ in range(n)]
    listings = spark.createDataFrame(listed, "listing_ts timestamp, location string")
    weather = spark.createDataFrame([], "location string, ts_hour timestamp, temperature_2m double, precipitation double, wind_speed_10m double")
    got = {(r.location, r.ts_hour): r.predicted_cnt for r in forecasts.listing_count_forecast(listings, weather).collect()}
    noon = start + 40 * 24 * HOUR + 12 * HOUR
    assert got["b", noon] > 2 * got["a", noon] > 0
    assert got["a", noon] > 3 * got["a", noon + 12 * HOUR]
    assert forecasts.listing_count_forecast(listings.limit(0), weather).count() == 0
