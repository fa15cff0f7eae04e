"""The seeded generator: deterministic, within the listing rules, and
readable back through a written drop."""

from __future__ import annotations

import datetime as dt
import decimal
import re
import tempfile

from pyspark.sql import functions as F

from hourloom.plans import analytics
from hourloom.sources import dropwriter, synthetic

ANCHOR = dt.datetime(2026, 2, 12, 3, 25, tzinfo=dt.timezone.utc)


def test_same_seed_same_rows_under_any_partitioning(spark):
    a = synthetic.synthetic_listings(spark, 2000, 11, ANCHOR, partitions=3)
    b = synthetic.synthetic_listings(spark, 2000, 11, ANCHOR, partitions=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    c = synthetic.synthetic_listings(spark, 2000, 12, ANCHOR)
    assert sorted(map(tuple, a.collect())) != sorted(map(tuple, c.collect()))


def test_rows_follow_the_listing_rules(spark):
    rows = synthetic.synthetic_listings(spark, 5000, 3, ANCHOR).collect()
    ids = [r.listing_id for r in rows]
    assert len(ids) == len(set(ids))
    hours = {dt.datetime(2026, 2, 12, h) for h in (1, 2, 3)}
    for r in rows:
        assert re.fullmatch(r"(LUND|MALMO|GOT)-[0-9A-F]{8}", r.listing_id)
        assert r.listing_ts in hours
        assert r.location in synthetic.LOCATIONS
        assert r.model in synthetic.MAKES_MODELS[r.make]
        assert 2010 <= r.vehicle_year <= 2024
        assert r.price_sek >= 25000 and r.price_sek % 1000 == 0
        assert r.mileage_km >= 0 and r.mileage_km % 1000 == 0
        age = 2026 - r.vehicle_year
        assert r.mileage_km <= age * 22000 + 15000 + 500


def test_depreciation_fit_sees_falling_prices(spark):
    listings = synthetic.synthetic_listings(spark, 20000, 5, ANCHOR)
    fit = {r.make: r for r in analytics.depreciation_fit(listings).collect()}
    assert set(fit) == set(synthetic.MAKES_MODELS)
    assert all(r.slope_per_year < 0 for r in fit.values())
    assert fit["Volvo"].base_price > fit["Toyota"].base_price


def test_written_drop_reads_back_unchanged(spark):
    listings = synthetic.synthetic_listings(spark, 300, 8, ANCHOR).withColumn(
        # made up for the test: texts that need quoting or keep edge spaces
        "location", F.when(F.col("vehicle_year") == 2015, F.lit(' Malmo, "C" ')).otherwise(F.col("location"))
    )
    back = dropwriter.round_trip(spark, listings, tempfile.mkdtemp(), ANCHOR)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, listings.collect()))
    assert decimal.Decimal(0) <= min(r.price_sek for r in back.collect())


def test_stored_listings_round_trip_through_a_drop(spark, odd):
    from hourloom import jobs
    from hourloom.schemas import LISTING_COLUMNS
    from hourloom.sources import tables

    back = jobs.write_listing_drops(spark, odd)
    original = tables.listings(spark, odd).select(*LISTING_COLUMNS)
    assert back.count() == original.count()
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_fractional_seconds_survive_the_drop(spark):
    from hourloom.schemas import LISTINGS

    rows = [("K1", dt.datetime(2026, 2, 25, 1, 2, 3, 456789), "Lund", "Volvo", "V60", 2018, decimal.Decimal("1.5"), decimal.Decimal("0"), "f", dt.datetime(2026, 3, 3))]
    listings = spark.createDataFrame(rows, LISTINGS).drop("source_file", "ingested_at")
    back = dropwriter.round_trip(spark, listings, tempfile.mkdtemp(), ANCHOR).collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in listings.collect()]
