"""Reading the raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``, conformed to the declared schema.

    Columns are selected and cast by name so that column pruning and filter
    pushdown reach the Parquet scan.
    """
    df = spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
    schema = TABLE_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "vehicle_listings")


def weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_hourly")


def drop_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "drop_files")


def payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_payloads")


def locations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "locations")
