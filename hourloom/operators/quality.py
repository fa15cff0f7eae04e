"""Data-quality tests: not-null and unique, as failing-row queries.

Counts for every not-null test of a table come from one aggregation pass
(``count_if`` per column), and the unique test is a partial aggregate on the
key, so neither collects rows to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class QualityCheckFailed(RuntimeError):
    """Raised when a blocking test fails; carries the test results."""

    def __init__(self, results: list[dict]):
        self.results = results
        failed = [f"{r['test']} {r['model_name']}.{r['column_name']} ({r['failing_rows']})" for r in results if not r["passed"]]
        super().__init__("quality tests failed: " + ", ".join(failed))


def not_null_counts(df: DataFrame, model_name: str, columns: list[str]) -> DataFrame:
    """One row per column: (model_name, column_name, failing_rows, passed)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    rows = [
        agg.select(
            F.lit(model_name).alias("model_name"),
            F.lit(c).alias("column_name"),
            F.col(c).cast("long").alias("failing_rows"),
        )
        for c in columns
    ]
    out = reduce(DataFrame.unionByName, rows)
    return out.withColumn("passed", F.col("failing_rows") == 0)


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows failing a not-null test."""
    return df.where(F.col(column).isNull())


def duplicate_keys(df: DataFrame, key: str, count_name: str = "n_records") -> DataFrame:
    """Every non-NULL ``key`` value seen on more than one row, with its count."""
    # NULLs count as none instead of being filtered out first: with a filter,
    # Spark no longer sees that a stored table is dealt by its key, and shuffles it
    return df.groupBy(key).agg(F.count(key).alias(count_name)).where(F.col(count_name) > 1)


def staging_test_results(staged_listings: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """The four staging tests: listing_id not_null and unique, weather
    location and ts_hour not_null.  Columns: model_name, column_name, test,
    failing_rows, passed."""
    nn_w = not_null_counts(staged_weather, "stg_weather_hourly", ["location", "ts_hour"]).withColumn("test", F.lit("not_null"))
    # both tests of listing_id from one grouping, so that the listings are read once
    ids = staged_listings.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n"))
    missing = F.coalesce(F.sum(F.when(F.col("listing_id").isNull(), F.col("n"))), F.lit(0))
    repeated = F.count_if(F.col("listing_id").isNotNull() & (F.col("n") > 1))
    failing = ids.agg(missing.alias("not_null"), repeated.alias("unique"))
    of_ids = failing.select(F.stack(F.lit(2), F.lit("not_null"), "not_null", F.lit("unique"), "unique").alias("test", "failing_rows")).select(
        F.lit("stg_vehicle_listings").alias("model_name"),
        F.lit("listing_id").alias("column_name"),
        "test",
        F.col("failing_rows").cast("long").alias("failing_rows"),
        (F.col("failing_rows") == 0).alias("passed"),
    )
    return of_ids.unionByName(nn_w)


def staging_failing_rows(staged_listings: DataFrame, staged_weather: DataFrame) -> dict[str, DataFrame]:
    """Failing rows of each staging test, by test name."""
    return {
        "not_null_stg_vehicle_listings_listing_id": null_rows(staged_listings, "listing_id"),
        "unique_stg_vehicle_listings_listing_id": duplicate_keys(staged_listings, "listing_id"),
        "not_null_stg_weather_hourly_location": null_rows(staged_weather, "location"),
        "not_null_stg_weather_hourly_ts_hour": null_rows(staged_weather, "ts_hour"),
    }
