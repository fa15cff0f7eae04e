"""Similar listings and the price index, against plain-Python results."""

from __future__ import annotations

import collections
import datetime as dt
import math
import random
from decimal import Decimal

import numpy as np
import pytest

from hourloom import jobs
from hourloom.operators.store import TableStore
from hourloom.plans import priceindex, similar
from tests.conftest import data_dir
from tests.tables import rows


def brute_similar(listings, most=5):
    kinds = collections.defaultdict(list)
    for r in listings:
        kinds[r["make"], r["model"]].append(r)
    out = set()
    for group in kinds.values():
        group.sort(key=lambda r: r["listing_id"].encode())
        group.sort(key=lambda r: r["listing_ts"], reverse=True)
        for r in group:
            others = [o for o in group if o is not r]
            others.sort(key=lambda o: (abs(o["vehicle_year"] - r["vehicle_year"]), abs(o["mileage_km"] - r["mileage_km"])))
            out |= {(r["listing_id"], k, o["listing_id"], r["price_sek"], o["price_sek"]) for k, o in enumerate(others[:most], 1)}
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_similar_listings(spark, folder):
    want = brute_similar(rows(data_dir(folder), "vehicle_listings"))
    got = jobs.similar_listings(spark, data_dir(folder)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_similar_listings_of_thin_years_and_ties(spark, tmp_path):
    rng = random.Random(3)
    made = [
        {
            "listing_id": f"L{i:04}",
            "listing_ts": dt.datetime(2026, 1, 1 + rng.randrange(3)),
            "make": "M",
            "model": f"m{min(int(rng.expovariate(0.4)), 9)}",
            "vehicle_year": int(2000 + rng.gauss(0, 4)),
            "mileage_km": Decimal(rng.randrange(6) * 1000),
            "price_sek": Decimal(i),
        }
        for i in range(600)
    ]
    schema = "listing_id string, listing_ts timestamp, make string, model string, vehicle_year int, mileage_km decimal(18,4), price_sek decimal(18,4)"
    table = spark.createDataFrame([tuple(r.values()) for r in made], schema)
    got = similar.similar_listings(TableStore(spark, f"{tmp_path}/s"), table).collect()
    assert {tuple(r) for r in got} == brute_similar(made)


def brute_index(listings):
    """Dense least squares, one set of linked cells at a time."""
    pairs = collections.defaultdict(lambda: [0, 0.0])
    for r in listings:
        if r["price_sek"] > 0:
            pair = pairs[(r["location"], r["listing_ts"].date()), (r["make"], r["model"], r["vehicle_year"])]
            pair[0] += 1
            pair[1] += math.log(r["price_sek"])
    of = collections.defaultdict(set)
    for cell, kind in pairs:
        of["cell", cell].add(("kind", kind))
        of["kind", kind].add(("cell", cell))
    out, seen = {}, set()
    for start in of:
        if start in seen:
            continue
        seen.add(start)
        found = [start]
        for node in found:
            new = of[node] - seen
            seen |= new
            found += new
        cells = {c: i for i, c in enumerate(v for what, v in found if what == "cell")}
        kinds = {k: i for i, k in enumerate(v for what, v in found if what == "kind")}
        n, logs = np.zeros((len(cells), len(kinds))), np.zeros((len(cells), len(kinds)))
        for c in cells:
            for _what, k in of["cell", c]:
                n[cells[c], kinds[k]], logs[cells[c], kinds[k]] = pairs[c, k]
        size = n.sum(1)
        normal = np.diag(n.sum(0)) - n.T @ (n / size[:, None])
        worth = np.linalg.lstsq(normal, logs.sum(0) - n.T @ (logs.sum(1) / size), rcond=1e-12)[0]
        level = (logs.sum(1) - n @ worth) / size
        index = np.exp(level - (level * size).sum() / size.sum())
        out |= {c: (int(size[i]), int(size.sum()), index[i]) for c, i in cells.items()}
    return out


def same_index(got, want):
    got = {(r.location, r.day): (r.listings, r.linked_listings, r.price_index) for r in got}
    assert got.keys() == want.keys()
    for cell, (n, linked, index) in want.items():
        assert got[cell][:2] == (n, linked)
        assert got[cell][2] == pytest.approx(index, rel=1e-8)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_price_index(spark, folder):
    same_index(jobs.like_for_like_price_index(spark, data_dir(folder)).collect(), brute_index(rows(data_dir(folder), "vehicle_listings")))


def test_price_index_of_chains_and_lone_cells(spark, tmp_path):
    """Cells linked in a long chain, two lone ones, and prices of 0."""
    schema = "location string, listing_ts timestamp, make string, model string, vehicle_year int, price_sek decimal(18,4)"
    day, rng = dt.datetime(2026, 1, 1), random.Random(4)
    made = [(f"P{i}", day, "M", "m", year, Decimal(rng.randrange(10_000, 90_000))) for i in range(15) for year in (i, i + 1)]
    made += [("Q", day, "M", "m", 500, Decimal(7)), ("R", day, "M", "m", 600, Decimal(9)), ("R", day, "M", "m", 601, Decimal(5)), ("S", day, "M", "m", 1, Decimal(0))]
    got = priceindex.price_index(TableStore(spark, f"{tmp_path}/i"), spark.createDataFrame(made, schema)).collect()
    same_index(got, brute_index([dict(zip(["location", "listing_ts", "make", "model", "vehicle_year", "price_sek"], r)) for r in made]))
    assert {r.location: r.price_index for r in got}["Q"] == 1
    assert priceindex.price_index(TableStore(spark, f"{tmp_path}/n"), spark.createDataFrame([], schema)).count() == 0
