"""The completed fact against a search through all places."""

from __future__ import annotations

import math

import pytest

from hourloom import jobs
from hourloom.plans import nearest
from tests.tables import rows

MEASURES = ["temperature_2m", "precipitation", "wind_speed_10m", "weather_code"]


def km(a, b):
    p, q = math.radians(a["latitude"]), math.radians(b["latitude"])
    h = math.sin((p - q) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(a["longitude"] - b["longitude"]) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(h, 1)))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_given_tables(spark, request, folder):
    base = request.getfixturevalue(folder)
    places = {r["location"]: r for r in rows(base, "locations")}
    weather = {(r["location"], r["ts_hour"]): [r[m] for m in MEASURES] for r in rows(base, "weather_hourly")}
    by_hour = {}
    for name, hour in weather:
        if name in places:
            by_hour.setdefault(hour, []).append(name)
    fact = {(r.location, r.ts_hour): (r.listings_cnt, r.avg_price_sek) for r in jobs.hourly_fact(spark, base).collect()}
    got = {(r.location, r.ts_hour): r for r in jobs.fact_with_nearest_weather(spark, base).collect()}
    assert {k: (r.listings_cnt, r.avg_price_sek) for k, r in got.items()} == fact
    borrowed = 0
    for (name, hour), r in got.items():
        found = [r[m] for m in MEASURES]
        if (name, hour) in weather:
            assert (found, r.weather_location, r.distance_km) == (weather[name, hour], name, 0)
            continue
        alike = [p for p in places if p.strip().casefold() == name.strip().casefold()]
        own = name if name in places else alike[0] if len(alike) == 1 else None
        near = sorted((km(places[own], places[p]), p != own, p.encode()) for p in by_hour.get(hour, ())) if own else []
        if not near:
            assert (found, r.weather_location, r.distance_km) == ([None] * 4, None, None)
            continue
        borrowed += 1
        assert r.distance_km == pytest.approx(near[0][0], abs=1e-6)
        assert r.weather_location.encode() == near[0][2]
        assert found == weather[r.weather_location, hour]
    assert borrowed


def test_search_widens_and_crosses_the_date_line(spark):
    places = nearest.with_point(spark.createDataFrame([("W", 10.0, -179.9), ("E", 10.0, 170.0), ("S", -90.0, 0.0), ("Q", -89.0, 180.0)], "location string, latitude double, longitude double"))
    held = places.selectExpr("CAST(0 AS timestamp) AS ts_hour", "struct(*) AS source", "struct(1 AS t) AS weather")
    wanted = spark.createDataFrame([("a", 10.0, 179.9), ("b", -89.9, 90.0), ("c", 89.0, 0.0)], "location string, latitude double, longitude double")
    points = nearest.with_point(wanted).selectExpr("location", "CAST(0 AS timestamp) AS ts_hour", "struct(*) AS place")
    assert {r.location: r.best["at"].name for r in nearest.nearest(points, held).collect()} == {"a": "W", "b": "S", "c": "E"}
