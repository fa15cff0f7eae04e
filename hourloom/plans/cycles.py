"""Whole cycles over the raw tables and the fact: checked rebuild, the full
hourly cycle, the raw-only cycle, replay checks, incremental refresh, the
date-partitioned fact, and comparisons between fact builds.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourloom.functions.numeric import half_up_mean
from hourloom.functions.timefns import floor_hour, utc_date
from hourloom.operators.keyed import KeyedTable, buckets_for
from hourloom.operators.quality import QualityCheckFailed, staging_failing_rows, staging_test_results
from hourloom.operators.store import TableStore
from hourloom.plans import loads, models
from hourloom.schemas import FACT_COLUMNS, FACT_KEY, LISTING_KEY, LISTINGS, MEAN, WEATHER, WEATHER_KEY, WEATHER_MEASURES
from hourloom.sources import drops as drop_src
from hourloom.sources import weather as weather_src

FACT = "fact_listings_weather_hourly"


def checked_rebuild(store: TableStore, raw_listings: DataFrame, raw_weather: DataFrame, fact_name: str = FACT) -> DataFrame:
    """Stage both raw tables as views, run the four staging tests, keep
    their failing rows, and replace the fact whole only when all pass.

    All four verdicts come from one pass over the staged tables; the
    failing rows of a failed test are stored as ``test_failures__<test>``
    (a passing test has none).  On a failed test the previous fact version
    stays current and ``QualityCheckFailed`` is raised.
    """
    sl, sw = models.publish_staging_views(raw_listings, raw_weather)
    results = [r.asDict() for r in staging_test_results(sl, sw).collect()]  # four rows, one per test
    if not all(r["passed"] for r in results):
        failing = staging_failing_rows(sl, sw)
        for r in results:
            if not r["passed"]:
                name = f"{r['test']}_{r['model_name']}_{r['column_name']}"
                store.publish(failing[name], f"test_failures__{name}")
        raise QualityCheckFailed(results)
    fact = models.join_weather(models.hourly_stats(sl), sw)
    return store.publish(fact, fact_name)


class LoadFailed(RuntimeError):
    """One or both raw loads failed; the other load still ran."""


def load_both(
    store: TableStore,
    drop_files: DataFrame,
    payloads: DataFrame,
    initial_listings: DataFrame | None,
    initial_weather: DataFrame | None,
    run_ts: dt.datetime,
) -> tuple[loads.LoadResult, loads.LoadResult]:
    """Load listings and weather independently: a failed load merges nothing
    (its table stays as it was) and does not stop the other; failures are
    raised after both ran."""
    results, errors = {}, {}
    for name, run in (
        ("vehicle_listings", lambda: loads.load_listings(store, drop_files, initial_listings, run_ts)),
        ("weather_hourly", lambda: loads.load_weather(store, payloads, initial_weather, run_ts)),
    ):
        try:
            results[name] = run()
        except Exception as exc:
            errors[name] = exc
    if errors:
        raise LoadFailed(", ".join(f"{k}: {v}" for k, v in errors.items())) from next(iter(errors.values()))
    return results["vehicle_listings"], results["weather_hourly"]


def full_cycle(
    store: TableStore,
    drop_files: DataFrame,
    payloads: DataFrame,
    initial_listings: DataFrame | None,
    initial_weather: DataFrame | None,
    run_ts: dt.datetime = loads.DEFAULT_RUN_TS,
) -> DataFrame:
    """Ensure both raw tables, load drops and weather independently (one
    run stamp), then run the checked fact rebuild on the merged tables."""
    lres, wres = load_both(store, drop_files, payloads, initial_listings, initial_weather, run_ts)
    return checked_rebuild(store, lres.table, wres.table)


def successive_cycles(
    store: TableStore, drop_files: DataFrame, payloads: DataFrame, initial_listings: DataFrame, initial_weather: DataFrame
) -> DataFrame:
    """Run the full cycle for each UTC date on which inputs arrived, each run on
    the tables that the last one left, and log what it changed in the fact.

    Returns the log: one row per run and fact row added, removed or changed,
    with the row after the run.  Applied in run order to the first fact, it
    gives the last one.
    """
    loads.listings_table(store, initial_listings).seed()
    loads.weather_table(store, initial_weather).seed()
    if not store.exists(FACT):
        store.publish(models.hourly_fact(initial_listings, initial_weather), FACT)
    arrived, requested = utc_date("arrived_at"), utc_date("requested_at")
    days = drop_files.select(arrived.alias("day")).union(payloads.select(requested.alias("day"))).distinct()
    for day in sorted(r.day for r in days.collect()):  # one row per day of input
        run_ts = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        before = store.read(FACT)
        # the raw tables already hold what earlier days brought
        after = full_cycle(store, drop_files.where(arrived == F.lit(day)), payloads.where(requested == F.lit(day)), None, None, run_ts)
        store.append(fact_changes(before, after).select(F.lit(run_ts).cast("timestamp").alias("run_ts"), "*"), f"{FACT}__log")
    if not store.exists(f"{FACT}__log"):
        fact = store.read(FACT)
        return fact_changes(fact, fact).select(F.lit(None).cast("timestamp").alias("run_ts"), "*")
    return store.read_all(f"{FACT}__log")


def fact_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Fact rows added, removed or changed in any column, as they are after;
    removed ones with NULLs."""
    values = [c for c in FACT_COLUMNS if c not in FACT_KEY]
    row = F.struct(*values)
    both = before.select(*FACT_KEY, row.alias("old")).join(after.select(*FACT_KEY, row.alias("new")), FACT_KEY, "full_outer")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(*FACT_KEY, change.alias("change"), "new.*")


def raw_only_cycle(
    store: TableStore,
    drop_files: DataFrame,
    payloads: DataFrame,
    initial_listings: DataFrame | None,
    initial_weather: DataFrame | None,
    run_ts: dt.datetime = loads.DEFAULT_RUN_TS,
) -> DataFrame:
    """Merge pending drops and responses into both raw tables, nothing
    downstream.  One row per table: rows_submitted, inputs_rejected,
    rows_after."""
    lres, wres = load_both(store, drop_files, payloads, initial_listings, initial_weather, run_ts)
    out = []
    for res in (lres, wres):
        after = res.table.agg(F.count(F.lit(1)).alias("rows_after"))
        out.append(res.report.crossJoin(after))  # one row each side
    return out[0].unionByName(out[1]).select("table_name", "rows_submitted", "inputs_rejected", "rows_after")


def rows_differing(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose rows differ between two tables in any column (NULLs equal),
    including keys present on one side only."""
    cols = [c for c in a.columns if c not in keys]
    a_ = a.select(*keys, F.struct(*cols).alias("_a"))
    b_ = b.select(*keys, F.struct(*cols).alias("_b"))
    j = a_.join(b_, keys, "full_outer")
    return j.where(~F.col("_a").eqNullSafe(F.col("_b")))


def replay_check(
    store: TableStore,
    drop_files: DataFrame,
    payloads: DataFrame,
    listings: DataFrame,
    weather: DataFrame,
    run_ts: dt.datetime = loads.DEFAULT_RUN_TS,
) -> DataFrame:
    """Apply both loads once (run A), then the same inputs again onto run A's
    outputs (run B, as after a crash before inputs were marked consumed).
    One row per table: rows_a, rows_b, rows_differing (must be 0).

    The stored rows are bucketed by key first, and both outputs alike, so that
    they are shuffled once for both runs and the comparison."""
    out = []
    plans = [
        (LISTINGS, "vehicle_listings", listings, lambda t, n: loads.merged_listings(drop_files, t, run_ts, n), LISTING_KEY),
        (WEATHER, "weather_hourly", weather, lambda t, n: loads.merged_weather(payloads, t, run_ts, n), WEATHER_KEY),
    ]
    for schema, name, target, merge, keys in plans:
        buckets = buckets_for(target)

        def stored(rows: DataFrame, table: str) -> DataFrame:
            store.publish(rows, table, bucket_by=keys, buckets=buckets)
            return store.read_bucketed(table, schema, keys)

        a = stored(merge(stored(target, f"{name}__before"), buckets), f"{name}__run_a")
        b = stored(merge(a, buckets), f"{name}__run_b")
        diff = rows_differing(a, b, keys).agg(F.count(F.lit(1)).alias("rows_differing"))
        ca = a.agg(F.count(F.lit(1)).alias("rows_a"))
        cb = b.agg(F.count(F.lit(1)).alias("rows_b"))
        out.append(ca.crossJoin(cb).crossJoin(diff).select(F.lit(name).alias("table_name"), "rows_a", "rows_b", "rows_differing"))
    return out[0].unionByName(out[1])


# ----------------------------------------------------- partitioned fact


def with_fact_date(fact: DataFrame) -> DataFrame:
    return fact.withColumn("fact_date", utc_date("ts_hour"))


def daily_partitions(store: TableStore, listings: DataFrame, weather: DataFrame, name: str = "fact_by_date") -> DataFrame:
    """Write the hourly fact partitioned by UTC date (a new complete version,
    so partitions are replaced atomically for readers) and report rows per
    partition: fact_rows, listings, weather_rows."""
    fact = with_fact_date(models.hourly_fact(listings, weather))
    written = store.publish(fact, name, partition_by=["fact_date"])
    has_weather = reduce(lambda x, y: x | y, [F.col(m).isNotNull() for m in WEATHER_MEASURES])
    return written.groupBy("fact_date").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("listings_cnt").cast("long").alias("listings"),
        F.count_if(has_weather).cast("long").alias("weather_rows"),
    )


PRICE_SUM = T.DecimalType(28, 4)
#: The fact as it is refreshed: with the exact sum behind each mean. A group
#: that lost its last listing stays as a row with none, which readers skip.
SUMMED_FACT = T.StructType(
    [
        T.StructField("location", T.StringType()),
        T.StructField("ts_hour", T.TimestampType()),
        T.StructField("listings_cnt", T.LongType()),
        T.StructField("price_sum", PRICE_SUM),
        *[f for f in WEATHER.fields if f.name in WEATHER_MEASURES],
    ]
)


def summed_fact(store: TableStore, initial: DataFrame | None = None) -> KeyedTable:
    return KeyedTable(store, "fact_sums", SUMMED_FACT, FACT_KEY, initial)


def with_sums(listings: DataFrame, weather: DataFrame) -> DataFrame:
    """The fact with sums, built whole."""
    sums = models.stage_listings(listings).groupBy(*FACT_KEY).agg(F.count(F.lit(1)).alias("listings_cnt"), F.sum("price_sek").alias("price_sum"))
    return sums.join(models.stage_weather(weather), WEATHER_KEY, "left").select(*SUMMED_FACT.names)


def fact_of_sums(sums: DataFrame) -> DataFrame:
    """The fact that a table of sums stands for."""
    approx = (F.col("price_sum") / F.col("listings_cnt")).cast(MEAN)
    mean = half_up_mean(F.col("price_sum"), F.col("listings_cnt"), approx)
    return sums.where("listings_cnt > 0").withColumn("avg_price_sek", mean).select(*FACT_COLUMNS)


def refresh_from_differences(table: KeyedTable, old_listings: DataFrame, listings: DataFrame, written_weather: DataFrame, weather: DataFrame) -> None:
    """Bring the fact up to date with a load, without aggregating the listings
    that it left alone.

    ``listings`` and ``written_weather`` are the rows that the load wrote,
    ``old_listings`` the listings before it and ``weather`` the weather after
    it.  What the written listings counted before is subtracted from their old
    groups and what they count now is added to their new ones.
    """
    columns = ["location", "listing_ts", "price_sek"]
    old = old_listings.join(listings.select(*LISTING_KEY), LISTING_KEY, "left_semi").select(*columns, F.lit(-1).alias("sign"))
    moved = old.unionByName(listings.select(*columns, F.lit(1).alias("sign"))).groupBy("location", floor_hour("listing_ts").alias("ts_hour"))
    differences = moved.agg(F.sum("sign").alias("more"), F.sum(F.col("sign") * F.col("price_sek")).cast(PRICE_SUM).alias("more_price"))
    stored = table.read().select(*FACT_KEY, "listings_cnt", "price_sum")
    touched = differences.join(written_weather.select(*FACT_KEY), FACT_KEY, "full_outer").join(stored, FACT_KEY, "left")
    # written weather of an hour without listings is no part of the fact
    groups = touched.where("more IS NOT NULL OR listings_cnt IS NOT NULL").select(
        *FACT_KEY,
        (F.coalesce("listings_cnt", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("listings_cnt"),
        (F.coalesce("price_sum", F.lit(0)) + F.coalesce("more_price", F.lit(0))).cast(PRICE_SUM).alias("price_sum"),
    )
    table.merge(groups.join(models.stage_weather(weather), WEATHER_KEY, "left"))


def recompute_groups(table: KeyedTable, groups: DataFrame, listings: DataFrame, weather: DataFrame) -> None:
    """Aggregate some groups of the fact anew from the listings. Doing it twice
    changes nothing, and a group left without listings drops out of the fact."""
    in_groups = listings.withColumn("ts_hour", floor_hour("listing_ts")).join(groups, FACT_KEY, "left_semi").drop("ts_hour")
    table.merge(groups.join(with_sums(in_groups, weather), FACT_KEY, "left").fillna(0, ["listings_cnt"]))


def incremental_refresh(
    store: TableStore,
    drop_files: DataFrame,
    payloads: DataFrame,
    listings: DataFrame,
    weather: DataFrame,
    run_ts: dt.datetime = loads.DEFAULT_RUN_TS,
) -> DataFrame:
    """Load pending inputs, then refresh only the fact groups that they change.
    Returns the whole refreshed fact."""
    old_listings, old_weather = loads.listings_table(store, listings).read(), loads.weather_table(store, weather).read()
    table = summed_fact(store)
    if not store.exists(table.name):
        table = summed_fact(store, with_sums(old_listings, old_weather)).seed()
    lres, wres = load_both(store, drop_files, payloads, listings, weather, run_ts)
    refresh_from_differences(table, old_listings, lres.batch, wres.batch, wres.table)
    return fact_of_sums(table.read())


# -------------------------------------------------------- comparisons


def fact_diff(fact_a: DataFrame, fact_b: DataFrame) -> DataFrame:
    """Groups added, removed or changed between two fact builds."""
    cols = [c for c in FACT_COLUMNS if c not in FACT_KEY]
    a = fact_a.select(*FACT_KEY, *[F.col(c).alias(f"{c}_a") for c in cols], F.lit(True).alias("_in_a"))
    b = fact_b.select(*FACT_KEY, *[F.col(c).alias(f"{c}_b") for c in cols], F.lit(True).alias("_in_b"))
    j = a.join(b, FACT_KEY, "full_outer")
    differs = reduce(lambda x, y: x | y, [~F.col(f"{c}_a").eqNullSafe(F.col(f"{c}_b")) for c in cols])
    change = (
        F.when(F.col("_in_a").isNull(), F.lit("added"))
        .when(F.col("_in_b").isNull(), F.lit("removed"))
        .when(differs, F.lit("changed"))
    )
    return j.withColumn("change", change).where(F.col("change").isNotNull()).select(
        *FACT_KEY,
        "change",
        "listings_cnt_a",
        "listings_cnt_b",
        "avg_price_sek_a",
        "avg_price_sek_b",
        "temperature_2m_a",
        "temperature_2m_b",
    )


def groups_touched(listings: DataFrame, drop_files: DataFrame) -> DataFrame:
    """Fact groups a drop load changes, with listing counts and mean prices
    before and after the load (0 and NULL where the group is empty)."""
    # the reduced batch feeds two branches: materialize it once
    batch = loads.listing_batch(drop_src.parse_drops(drop_files)).checkpoint()
    columns = ["location", "listing_ts", "price_sek"]
    old = listings.join(batch.select(*LISTING_KEY), LISTING_KEY, "left_semi").select(*columns, F.lit(-1).alias("sign"))
    moved = old.unionByName(batch.select(*columns, F.lit(1).alias("sign")))

    def totals(rows: DataFrame, suffix: str) -> DataFrame:
        return rows.groupBy("location", floor_hour("listing_ts").alias("ts_hour")).agg(
            F.sum("sign").alias(f"cnt_{suffix}"),
            F.sum(F.when(F.col("price_sek").isNotNull(), F.col("sign"))).alias(f"prices_{suffix}"),
            F.sum(F.col("sign") * F.col("price_sek")).cast(PRICE_SUM).alias(f"sum_{suffix}"),
        )

    # a group without a place or an hour counts no listings
    before = totals(listings.select(*columns, F.lit(1).alias("sign")), "before")
    whole = F.col("location").isNotNull() & F.col("ts_hour").isNotNull()
    both = totals(moved, "moved").join(before, FACT_KEY, "left")
    for c in ("cnt", "prices", "sum"):
        both = both.withColumn(f"{c}_after", F.when(whole, F.coalesce(f"{c}_before", F.lit(0)) + F.coalesce(f"{c}_moved", F.lit(0))))

    def mean(suffix: str) -> Column:
        total, n = F.col(f"sum_{suffix}").cast(PRICE_SUM), F.nullif(F.col(f"prices_{suffix}"), F.lit(0))
        return half_up_mean(total, n, (total / n).cast(MEAN))

    return both.select(
        *FACT_KEY,
        F.coalesce("cnt_before", F.lit(0)).cast("long").alias("cnt_before"),
        F.coalesce("cnt_after", F.lit(0)).cast("long").alias("cnt_after"),
        mean("before").alias("avg_before"),
        mean("after").alias("avg_after"),
    )


def load_counts(listings: DataFrame, drop_files: DataFrame, payloads: DataFrame) -> DataFrame:
    """Rows submitted per drop file and per distinct weather response.

    new_keys counts a file's rows whose listing_id is neither stored nor in
    an earlier-applied accepted file (name order): per key, only its first
    applied occurrence among non-stored keys is new.
    """
    # verdicts and typed rows, without the texts, materialized once for both branches
    parsed = drop_src.parse_drops(drop_files).select("file_name", "arrived_at", "accepted", "data_rows", "rows").checkpoint()
    verdict = parsed.select("file_name", "arrived_at", "accepted", "data_rows")
    rows = drop_src.drop_rows(parsed, accepted_only=True).withColumnRenamed("source_file", "file_name")
    fresh = rows.join(listings.select(*LISTING_KEY), LISTING_KEY, "left_anti")
    first = fresh.groupBy(*LISTING_KEY).agg(F.min(F.struct("file_name", "arrived_at")).alias("f"))
    new_keys = first.groupBy(F.col("f.file_name").alias("file_name"), F.col("f.arrived_at").alias("arrived_at")).agg(
        F.count(F.lit(1)).alias("new_keys")
    )
    drops_out = verdict.join(new_keys, ["file_name", "arrived_at"], "left").select(
        F.lit("drop").alias("source"),
        F.col("file_name").alias("name"),
        F.col("arrived_at").alias("at"),
        "accepted",
        F.when(F.col("accepted"), F.col("data_rows")).otherwise(0).cast("long").alias("rows_submitted"),
        F.when(F.col("accepted"), F.coalesce("new_keys", F.lit(0))).otherwise(0).cast("long").alias("new_keys"),
    )
    v = weather_src.validate_payloads(payloads).join(
        weather_src.distinct_payloads(payloads).select("fetch_id", "requested_at"), "fetch_id"
    )
    weather_out = v.select(
        F.lit("weather").alias("source"),
        F.col("fetch_id").cast("string").alias("name"),
        F.col("requested_at").alias("at"),
        "accepted",
        F.when(F.col("accepted"), F.col("hours")).otherwise(0).cast("long").alias("rows_submitted"),
        F.lit(None).cast("long").alias("new_keys"),
    )
    return drops_out.unionByName(weather_out)


def run_store(spark: SparkSession, root: str, label: str) -> TableStore:
    """A fresh store for one run under ``root``."""
    return TableStore(spark, f"{root}/{label}-{uuid.uuid4().hex[:12]}")
