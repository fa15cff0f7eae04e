"""Explicit schemas and keys of the raw tables and the hourly fact."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 4)
MEAN = T.DecimalType(22, 8)

# The eight listing columns, in table order, as drop headers name them.
LISTING_COLUMNS = [
    "listing_id",
    "listing_ts",
    "location",
    "make",
    "model",
    "vehicle_year",
    "price_sek",
    "mileage_km",
]
LISTING_KEY = ["listing_id"]

LISTINGS = T.StructType(
    [
        T.StructField("listing_id", T.StringType()),
        T.StructField("listing_ts", T.TimestampType()),
        T.StructField("location", T.StringType()),
        T.StructField("make", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("vehicle_year", T.IntegerType()),
        T.StructField("price_sek", PRICE),
        T.StructField("mileage_km", PRICE),
        T.StructField("source_file", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

WEATHER_MEASURES = ["temperature_2m", "precipitation", "wind_speed_10m", "weather_code"]
WEATHER_KEY = ["location", "ts_hour"]

WEATHER = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("ts_hour", T.TimestampType()),
        T.StructField("temperature_2m", PRICE),
        T.StructField("precipitation", PRICE),
        T.StructField("wind_speed_10m", PRICE),
        T.StructField("weather_code", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

DROP_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

PAYLOADS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

LOCATIONS = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

FACT_KEY = ["location", "ts_hour"]
FACT_COLUMNS = [
    "location",
    "ts_hour",
    "listings_cnt",
    "avg_price_sek",
    "temperature_2m",
    "precipitation",
    "wind_speed_10m",
    "weather_code",
]

TABLE_SCHEMAS = {
    "vehicle_listings": LISTINGS,
    "weather_hourly": WEATHER,
    "drop_files": DROP_FILES,
    "weather_payloads": PAYLOADS,
    "locations": LOCATIONS,
}
