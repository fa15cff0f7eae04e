"""Seeded synthetic listings at any size, generated by Spark.

Every random draw is a hash of (seed, field, row id), so the table is the
same under any partitioning and on any rerun, and no random state lives in
Python.  The clock is a parameter.  Rows follow the listing rules of the
drop producer: uniform make, model within make, place and model year; price
``base(make) - age * U[8000, 15000] + U[-15000, 20000]`` rounded to the
nearest 1,000 (half to even) and at least 25,000; mileage
``age * U[10000, 22000] + U[0, 15000]`` rounded to the nearest 1,000; age is
``max(0, 2026 - year)``; the listing time is the anchor hour minus 0-2 hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.schemas import LISTING_COLUMNS, PRICE

# Places of the drop producer.
LOCATIONS = ["Lund", "Malmo", "Goteborg"]

# Makes and their models, as the drop producer lists them.
MAKES_MODELS = {
    "Volvo": ["V60", "V90", "XC40", "XC60"],
    "Volkswagen": ["Golf", "Passat", "Tiguan"],
    "BMW": ["320i", "330e", "X3"],
    "Audi": ["A3", "A4", "Q3"],
    "Toyota": ["Corolla", "RAV4", "Yaris"],
}

# Base price in SEK per make; any other make uses OTHER_BASE_PRICE.
BASE_PRICES = {
    "Volvo": 220_000,
    "Volkswagen": 160_000,
    "BMW": 210_000,
    "Audi": 200_000,
    "Toyota": 150_000,
}
OTHER_BASE_PRICE = 170_000

# Listing id prefixes; the prefix says nothing about the place.
ID_PREFIXES = ["LUND", "MALMO", "GOT"]

ID_MULTIPLIER = 2_654_435_761
YEAR_RANGE = (2010, 2024)
REFERENCE_YEAR = 2026
MIN_PRICE = 25_000


def _uniform(seed: int, field: str, lo: int, hi: int) -> Column:
    """Integer in [lo, hi] (both ends) drawn from a hash of seed, field, id."""
    h = F.xxhash64(F.lit(seed), F.lit(field), F.col("id"))
    return (F.pmod(h, F.lit(hi - lo + 1)) + F.lit(lo)).cast("long")


def _pick(seed: int, field: str, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), _uniform(seed, field, 1, len(values)).cast("int"))


def synthetic_listings(spark: SparkSession, n: int, seed: int, anchor: dt.datetime, partitions: int | None = None) -> DataFrame:
    """``n`` generated listings (the eight listing columns), each id once."""
    base = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    anchor_hour = anchor.replace(minute=0, second=0, microsecond=0)
    make = _pick(seed, "make", list(MAKES_MODELS))
    models = F.create_map(*[x for mk, ms in MAKES_MODELS.items() for x in (F.lit(mk), F.array(*[F.lit(m) for m in ms]))])
    df = base.select(
        "id",
        make.alias("make"),
        _uniform(seed, "year", *YEAR_RANGE).cast("int").alias("vehicle_year"),
        _pick(seed, "location", LOCATIONS).alias("location"),
        _pick(seed, "prefix", ID_PREFIXES).alias("_prefix"),
        _uniform(seed, "model", 1, 1_000_000).alias("_m"),
        _uniform(seed, "hours_back", 0, 2).alias("_back"),
        _uniform(seed, "dep", 8_000, 15_000).alias("_dep"),
        _uniform(seed, "noise", -15_000, 20_000).alias("_noise"),
        _uniform(seed, "km_per_year", 10_000, 22_000).alias("_kpy"),
        _uniform(seed, "km_extra", 0, 15_000).alias("_kx"),
    )
    model_list = F.element_at(models, F.col("make"))
    base_price = F.coalesce(
        F.element_at(F.create_map(*[x for mk, p in BASE_PRICES.items() for x in (F.lit(mk), F.lit(p))]), F.col("make")),
        F.lit(OTHER_BASE_PRICE),
    )
    age = F.greatest(F.lit(0), F.lit(REFERENCE_YEAR) - F.col("vehicle_year"))
    raw_price = base_price - age * F.col("_dep") + F.col("_noise")
    raw_km = age * F.col("_kpy") + F.col("_kx")
    # an odd multiplier permutes the 32-bit numbers, so ids are unique up to 2**32 rows
    number = F.pmod(F.col("id") * ID_MULTIPLIER + F.xxhash64(F.lit(seed)).bitwiseAND(0xFFFFFFFF), F.lit(1 << 32))
    listing_id = F.concat_ws("-", F.col("_prefix"), F.lpad(F.hex(number), 8, "0"))
    out = df.select(
        "id",
        listing_id.alias("listing_id"),
        (F.lit(anchor_hour).cast("timestamp") - F.make_dt_interval(F.lit(0), F.col("_back").cast("int"))).alias("listing_ts"),
        "location",
        "make",
        F.element_at(model_list, (F.pmod(F.col("_m"), F.size(model_list)) + 1).cast("int")).alias("model"),
        "vehicle_year",
        F.greatest(F.lit(MIN_PRICE), F.bround(raw_price / 1000, 0) * 1000).cast(PRICE).alias("price_sek"),
        F.greatest(F.lit(0), F.bround(raw_km / 1000, 0) * 1000).cast(PRICE).alias("mileage_km"),
    )
    return out.select(*LISTING_COLUMNS)
