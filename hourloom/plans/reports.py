"""Report reads of the fact: ordered rows, location choices, filter, latest
rows and the hour-by-location price series.

Ordered outputs carry an explicit rank column so the order survives any
later shuffle.  Full orderings use ``global_rank`` (parallel range sort);
the latest-rows cut is a top-k (``TakeOrderedAndProject``), never a full
sort into one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourloom.operators.ranking import global_rank
from hourloom.schemas import FACT_COLUMNS

LATEST_ROWS = 30


def report_order() -> list:
    """Newest hour first, then location ascending by code point."""
    return [F.col("ts_hour").desc(), F.col("location").asc()]


def report_rows(fact: DataFrame) -> DataFrame:
    """Every fact row, hour first, ranked newest hour first then location."""
    cols = ["ts_hour", "location"] + [c for c in FACT_COLUMNS if c not in ("ts_hour", "location")]
    ranked = global_rank(fact.select(*cols), report_order(), "report_rank")
    return ranked.select("report_rank", *cols)


def location_choices(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL fact locations, ranked ascending by code point."""
    locs = fact.select("location").where(F.col("location").isNotNull()).distinct()
    return global_rank(locs, [F.col("location").asc()], "choice_rank").select("choice_rank", "location")


def filter_locations(fact: DataFrame, picked: Iterable[str] | None = None) -> DataFrame:
    """Fact rows whose location is one of ``picked`` (exact text).

    ``None`` keeps every row; an empty choice keeps none.  The IN list is
    pushed down to the scan when the fact is read from Parquet.
    """
    if picked is None:
        return fact
    values = sorted(set(picked))
    if not values:
        return fact.where(F.lit(False))
    return fact.where(F.col("location").isin(values))


def latest_rows(fact: DataFrame, picked: Iterable[str] | None = None, n: int = LATEST_ROWS) -> DataFrame:
    """The first ``n`` picked fact rows, newest hour first, then location."""
    cols = ["ts_hour", "location"] + [c for c in FACT_COLUMNS if c not in ("ts_hour", "location")]
    top = filter_locations(fact, picked).select(*cols).orderBy(*report_order()).limit(n)
    # at most n rows: numbering them in one task is bounded by the top-k size
    w = Window.orderBy(*report_order())
    return top.withColumn("row_rank", F.row_number().over(w).cast("long")).select("row_rank", *cols)


def price_series(fact: DataFrame, picked: Iterable[str] | None = None) -> DataFrame:
    """One row per hour with picked rows: ``prices`` maps each location to
    its mean of avg_price_sek in that hour (one fact row each).

    Rows are pre-aggregated per (hour, location) and then collected per
    hour; a group holds at most one entry per known place.
    """
    cells = (
        filter_locations(fact, picked)
        .where(F.col("avg_price_sek").isNotNull())
        .groupBy("ts_hour", "location")
        .agg(F.avg("avg_price_sek").cast("decimal(22,8)").alias("price"))
    )
    return (
        cells.groupBy("ts_hour")
        .agg(F.sort_array(F.collect_list(F.struct("location", "price"))).alias("entries"))
        .select("ts_hour", F.map_from_entries("entries").alias("prices"))
    )


def column_names(values: list[str]) -> list[str]:
    """The values as column names. Spark doesn't tell names apart by case, so
    one that differs only in case from an earlier one gets a number."""
    taken: set[str] = {"ts_hour"}
    names = []
    for value in values:
        name, number = value, 1
        while name.lower() in taken:
            number += 1
            name = f"{value} ({number})"
        taken.add(name.lower())
        names.append(name)
    return names


def price_series_wide(fact: DataFrame, picked: Iterable[str] | None = None) -> DataFrame:
    """The same series pivoted wide: one column per picked location present,
    in ascending order, NULL where a location has no row that hour.  Of names
    that differ only in case, all but the first get a number."""
    filtered = filter_locations(fact, picked).where(F.col("avg_price_sek").isNotNull() & F.col("location").isNotNull())
    present = sorted(r.location for r in filtered.select("location").distinct().collect())  # one column each
    wide = filtered.groupBy("ts_hour").pivot("location", present).agg(F.avg("avg_price_sek"))
    return wide.toDF("ts_hour", *column_names(present)).orderBy("ts_hour")


def drop_load_history(consumed: DataFrame, listings: DataFrame) -> DataFrame:
    """One row per ledger row, with the listings whose source file and load
    time are its own; a name consumed twice never shares a listing."""
    owned = listings.groupBy(F.col("source_file").alias("file_name"), F.col("ingested_at").alias("consumed_at")).agg(
        F.count(F.lit(1)).alias("rows_owned")
    )
    return consumed.join(owned, ["file_name", "consumed_at"], "left").select(
        "file_name", "run_id", "consumed_at", "rows_submitted", F.coalesce("rows_owned", F.lit(0)).alias("rows_owned")
    )
