"""Staging projections and the hourly listings-and-weather fact.

Shape of the fact plan: scan listings (only the four columns it needs),
floor to the UTC hour, partial aggregate per task, shuffle on
(location, ts_hour), final aggregate, then a left join to staged weather on
the same key, so the aggregate's hash partitioning is reused by the join.
Aggregating before the join keeps the join one-to-one and small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.functions.numeric import exact_avg
from hourloom.functions.timefns import floor_hour
from hourloom.schemas import FACT_COLUMNS, PRICE, WEATHER_KEY


def stage_listings(raw: DataFrame) -> DataFrame:
    """Listing rows with the UTC hour instead of the timestamp, decimal
    measures and no audit columns."""
    return raw.select(
        "listing_id",
        floor_hour("listing_ts").alias("ts_hour"),
        "location",
        "make",
        "model",
        F.col("vehicle_year").cast("int").alias("vehicle_year"),
        F.col("price_sek").cast(PRICE).alias("price_sek"),
        F.col("mileage_km").cast(PRICE).alias("mileage_km"),
    )


def stage_weather(raw: DataFrame) -> DataFrame:
    """Weather key and measures, without the audit column; ts_hour as stored."""
    return raw.select(
        "location",
        "ts_hour",
        F.col("temperature_2m").cast(PRICE).alias("temperature_2m"),
        F.col("precipitation").cast(PRICE).alias("precipitation"),
        F.col("wind_speed_10m").cast(PRICE).alias("wind_speed_10m"),
        F.col("weather_code").cast("int").alias("weather_code"),
    )


def hourly_stats(staged: DataFrame, by: str = "location") -> DataFrame:
    """Listing count and exact mean price per (``by``, ts_hour)."""
    return staged.groupBy(by, "ts_hour").agg(
        F.count(F.lit(1)).alias("listings_cnt"),
        exact_avg("price_sek").alias("avg_price_sek"),
    )


def join_weather(stats: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Left join hourly stats to the weather row of the same location and
    hour; hours with weather but no listings give no row."""
    return stats.join(staged_weather, WEATHER_KEY, "left").select(*FACT_COLUMNS)


def hourly_fact(raw_listings: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """The hourly fact over raw listings and raw weather."""
    return join_weather(hourly_stats(stage_listings(raw_listings)), stage_weather(raw_weather))


def publish_staging_views(raw_listings: DataFrame, raw_weather: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Publish both staging projections as temporary views (no rows stored)."""
    sl = stage_listings(raw_listings)
    sw = stage_weather(raw_weather)
    sl.createOrReplaceTempView("stg_vehicle_listings")
    sw.createOrReplaceTempView("stg_weather_hourly")
    return sl, sw
