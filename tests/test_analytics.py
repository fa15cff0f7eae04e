"""Analytics against exact plain-Python results: error bounds of the
approximate queries, the prediction quality rule, the regression, and the
drop and listing audits."""

from __future__ import annotations

import collections
import hashlib
import math
import statistics

import numpy as np
import pytest

from hourloom import jobs
from hourloom.plans import analytics
from tests import bruteforce as bf
from tests.tables import rows


@pytest.fixture(scope="module", params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _drops(base):
    return [(r["file_name"], r["arrived_at"], r["content"]) for r in rows(base, "drop_files")]


def test_approx_distinct_within_bounds(spark, base):
    got = {(r.location, r.arrival_date): r.approx_listings for r in jobs.approx_distinct_listings_by_day(spark, base).collect()}
    exact = collections.defaultdict(set)
    for fn, at, text in _drops(base):
        _n, reason, typed = bf.file_verdict(text)
        if reason is None:
            for _ln, _raw, v, _e, _b in typed:
                exact[(v["location"], at.date())].add(v["listing_id"])
    assert set(got) == set(exact)
    for k, ids in exact.items():
        n = len(ids)
        assert abs(got[k] - n) <= (2 if n < 40 else 0.05 * n)


def test_approx_quantiles_within_rank_error(spark, base):
    got = {r.make: r for r in jobs.approx_price_quantiles(spark, base).collect()}
    prices = collections.defaultdict(list)
    for r in rows(base, "vehicle_listings"):
        prices[r["make"]].append(r["price_sek"])
    assert set(got) == set(prices)
    for make, ps in prices.items():
        ps.sort()
        n = len(ps)
        assert got[make].n == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.1, got[make].p10), (0.5, got[make].p50), (0.9, got[make].p90)):
            positions = [i + 1 for i, p in enumerate(ps) if p == v]
            assert positions and min(abs(p - q * n) for p in positions) <= tol + 1


def test_top_locations_bounds(spark, base):
    got = {r.location: r.approx_listings for r in jobs.approx_top_locations(spark, base).collect()}
    counts = collections.Counter(r["location"] for r in rows(base, "vehicle_listings"))
    n = sum(counts.values())
    for loc, c in counts.items():
        if c >= 0.015 * n:
            assert loc in got
        if c < 0.005 * n:
            assert loc not in got
    for loc, c in got.items():
        assert abs(c - counts[loc]) <= 0.005 * n


def test_price_prediction_beats_group_mean_baseline(spark, base):
    preds = {r.listing_id: r.predicted_price for r in jobs.price_prediction(spark, base).collect()}
    stored = rows(base, "vehicle_listings")
    stored_ids = {r["listing_id"] for r in stored}
    new = {lid: v for lid, (v, _fn, _at) in bf.winners(_drops(base)).items() if lid not in stored_ids}
    assert set(preds) == set(new)
    assert all(p > 0 for p in preds.values())
    sums = collections.defaultdict(lambda: [0.0, 0])
    for r in stored:
        s = sums[(r["make"], r["vehicle_year"])]
        s[0] += float(r["price_sek"])
        s[1] += 1
    overall = sum(float(r["price_sek"]) for r in stored) / len(stored)
    model_err, base_err = [], []
    for lid, v in new.items():
        actual = float(v["price_sek"])
        s = sums.get((v["make"], v["vehicle_year"]))
        baseline = s[0] / s[1] if s else overall
        model_err.append(abs(preds[lid] - actual))
        base_err.append(abs(baseline - actual))
    assert statistics.median(model_err) <= statistics.median(base_err)


def test_weather_clusters_part_warm_from_cold_places(spark, sf001):
    # made-up weather: three cold, wet places and two warm, dry ones
    stored = jobs.tables.weather(spark, sf001)
    places = {"Cold A": 0, "Cold B": 0, "Cold C": 0, "Warm A": 1, "Warm B": 1}
    made = spark.createDataFrame([(p, float(w)) for p, w in places.items()], "place string, warm double")
    hours = stored.where("temperature_2m IS NOT NULL").select("ts_hour").distinct().orderBy("ts_hour").limit(48)
    weather = hours.crossJoin(made).selectExpr(
        "place AS location",
        "ts_hour",
        "-5 + 30 * warm + hour(ts_hour) / 24 AS temperature_2m",
        "2 - 2 * warm AS precipitation",
        "9 - 7 * warm AS wind_speed_10m",
        "CAST(61 - 61 * warm AS INT) AS weather_code",
    )
    listings = jobs.tables.listings(spark, sf001).limit(20).selectExpr("* EXCEPT (location)", "'Warm A' AS location")
    found = {r.location: r for r in analytics.location_weather_clusters(listings, weather, k=2).collect()}
    assert set(found) == set(places)
    assert len({found[p].cluster for p in places}) == 2
    assert all((found[p].cluster == found["Warm A"].cluster) == bool(w) for p, w in places.items())
    assert {p: found[p].cluster_locations for p in places} == {p: 2 if w else 3 for p, w in places.items()}
    assert {p: found[p].listings for p in places} == {p: 20 if p == "Warm A" else 0 for p in places}


def test_weather_effect_matches_numpy(spark, base):
    got = {r.term: (r.coefficient, r.n) for r in jobs.weather_effect_on_listings(spark, base).collect()}
    fact = jobs.models.hourly_fact(jobs.tables.listings(spark, base), jobs.tables.weather(spark, base)).collect()
    pts = [r for r in fact if r.temperature_2m is not None and r.precipitation is not None and r.wind_speed_10m is not None]
    x = np.array([[1.0, float(r.temperature_2m), float(r.precipitation), float(r.wind_speed_10m)] for r in pts])
    y = np.array([float(r.listings_cnt) for r in pts])
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    for term, b in zip(["intercept", "temperature_2m", "precipitation", "wind_speed_10m"], beta):
        assert got[term][1] == len(pts)
        assert math.isclose(got[term][0], b, rel_tol=1e-6, abs_tol=1e-6)


def test_listing_corrections(spark, base):
    got = {r.listing_id: tuple(r)[1:] for r in jobs.listing_corrections(spark, base).collect()}
    stored = {r["listing_id"]: r for r in rows(base, "vehicle_listings")}
    want = {}
    for lid, (v, fn, _at) in bf.winners(_drops(base)).items():
        if lid in stored:
            o = stored[lid]
            want[lid] = (
                o["price_sek"],
                v["price_sek"],
                o["listing_ts"].replace(minute=0, second=0, microsecond=0) != v["listing_ts"].replace(minute=0, second=0, microsecond=0),
                o["location"] != v["location"],
                all(o[c] == v[c] for c in bf.COLS),
                fn,
            )
    assert got == want


def test_repeated_drop_contents(spark, base):
    got = {(r.file_name, r.arrived_at): (r.first_file_name, r.first_arrived_at, r.data_rows) for r in jobs.repeated_drop_contents(spark, base).collect()}
    first = {}
    want = {}
    for fn, at, text in sorted(_drops(base), key=lambda x: (x[1], x[0].encode())):
        if text == "":
            continue
        h = hashlib.sha256(text.encode()).hexdigest()
        if h in first:
            want[(fn, at)] = (*first[h], len(bf.split_file(text)[1]))
        else:
            first[h] = (fn, at)
    assert got == want


def test_check_not_null(spark, base):
    got = {(r.model_name, r.column_name): (r.failing_rows, r.passed) for r in jobs.check_not_null(spark, base).collect()}
    null_ids = 0
    for _fn, _at, text in _drops(base):
        _n, _reason, typed = bf.file_verdict(text)
        null_ids += sum(1 for _ln, _raw, v, _e, _b in typed or [] if v["listing_id"] is None)
    flat = bf.flatten(rows(base, "weather_payloads"))
    nl = sum(1 for r in flat if r["location"] is None)
    nt = sum(1 for r in flat if r["ts_hour"] is None)
    assert got == {
        ("listings", "listing_id"): (null_ids, null_ids == 0),
        ("weather", "location"): (nl, nl == 0),
        ("weather", "ts_hour"): (nt, nt == 0),
    }
