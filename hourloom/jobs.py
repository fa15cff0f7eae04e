"""Runnable jobs: each takes a SparkSession and the folder holding the
tables (``<base_dir>/<name>.parquet``) and returns a DataFrame.

Jobs that write (merged raw tables, facts, quarantine, ledgers) write under
a fresh folder inside the session's shared checkpoint directory
(``spark.checkpoint.dir``), so concurrent runs never collide.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.functions.timefns import utc_date
from hourloom.operators.quality import not_null_counts
from hourloom.plans import analytics, cycles, forecasts, loads, models, nearest, priceindex, reports, similar, undo
from hourloom.schemas import FACT_COLUMNS, FACT_KEY
from hourloom.session import configure, work_root
from hourloom.sources import drops as drop_src
from hourloom.sources import tables
from hourloom.sources import weather as weather_src

RUN_TS = loads.DEFAULT_RUN_TS
BAD_DATE = dt.date(2026, 2, 27)


def _store(spark: SparkSession, label: str):
    return cycles.run_store(spark, work_root(spark), label)


def _fact(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    return models.hourly_fact(tables.listings(spark, base_dir), tables.weather(spark, base_dir))


# ------------------------------------------------------------ models


def stage_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged listings, published as the view ``stg_vehicle_listings``."""
    configure(spark)
    models.publish_staging_views(tables.listings(spark, base_dir), tables.weather(spark, base_dir))
    return spark.table("stg_vehicle_listings")


def stage_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged weather, published as the view ``stg_weather_hourly``."""
    configure(spark)
    models.publish_staging_views(tables.listings(spark, base_dir), tables.weather(spark, base_dir))
    return spark.table("stg_weather_hourly")


def hourly_listing_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing count and exact mean price per location and UTC hour."""
    configure(spark)
    return models.hourly_stats(models.stage_listings(tables.listings(spark, base_dir)))


def hourly_make_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing count, mean price and mean mileage per make and UTC hour."""
    from hourloom.functions.numeric import exact_avg

    configure(spark)
    staged = models.stage_listings(tables.listings(spark, base_dir))
    return staged.groupBy("make", "ts_hour").agg(
        F.count(F.lit(1)).alias("listings_cnt"),
        exact_avg("price_sek").alias("avg_price_sek"),
        exact_avg("mileage_km").alias("avg_mileage_km"),
    )


def hourly_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flagship fact, stored as a table rebuilt whole, read back."""
    fact = _fact(spark, base_dir)
    return _store(spark, "hourly_fact").publish(fact, "fact_listings_weather_hourly")


def fact_with_nearest_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact, completed with the weather of the nearest place that has some."""
    configure(spark)
    return nearest.complete_fact(tables.listings(spark, base_dir), tables.weather(spark, base_dir), tables.locations(spark, base_dir))


# ----------------------------------------------------------- reports


def fact_report_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fact row, hour first, ranked newest hour first then location (the report's read of the fact)."""
    return reports.report_rows(_fact(spark, base_dir))


def location_choices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-NULL fact locations a report user can pick, ranked ascending."""
    return reports.location_choices(_fact(spark, base_dir))


def location_filter(spark: SparkSession, base_dir: str, picked: Iterable[str] | None = None) -> DataFrame:
    """Fact rows of the picked locations (exact text); all by default, none for an empty choice."""
    return reports.filter_locations(_fact(spark, base_dir), picked)


def latest_fact_rows(spark: SparkSession, base_dir: str, picked: Iterable[str] | None = None) -> DataFrame:
    """The first 30 fact rows of the picked locations, newest hour first, then location."""
    return reports.latest_rows(_fact(spark, base_dir), picked)


def price_series_pivot(spark: SparkSession, base_dir: str, picked: Iterable[str] | None = None) -> DataFrame:
    """Average price per hour as a location-to-price map, one row per hour, for a line chart."""
    return reports.price_series(_fact(spark, base_dir), picked)


# ------------------------------------------------------- drops, weather


def read_listing_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of every drop file whose header names all eight columns, tagged with file and line."""
    configure(spark)
    return drop_src.drop_rows(drop_src.parse_drops(tables.drop_files(spark, base_dir)))


def validate_listing_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per drop file: data lines, whether it may load, and the first reason it may not."""
    configure(spark)
    return drop_src.validate_drops(drop_src.parse_drops(tables.drop_files(spark, base_dir)))


def rejected_drop_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine report of rejected files' lines; the rejected files are
    also kept, with their reason, in a quarantine table."""
    configure(spark)
    store = _store(spark, "quarantine")
    # parsed once, materialized for both the quarantine table and the report
    parsed = drop_src.for_reuse(drop_src.parse_drops(tables.drop_files(spark, base_dir))).checkpoint()
    store.publish(drop_src.rejected_files(parsed), "quarantine_drops")
    return drop_src.rejected_lines(parsed)


def last_file_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per listing_id from accepted files: the row of the greatest file name."""
    configure(spark)
    return loads.listing_batch(drop_src.parse_drops(tables.drop_files(spark, base_dir)))


def flatten_weather_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted weather responses as one row per location and hour."""
    configure(spark)
    return weather_src.flatten_payloads(tables.payloads(spark, base_dir))


def validate_weather_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct response: whether it may load and the first reason it may not."""
    configure(spark)
    return weather_src.validate_payloads(tables.payloads(spark, base_dir))


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Not-null tests on listing_id of every parsed drop row and on weather
    location and ts_hour of flattened responses."""
    configure(spark)
    rows = drop_src.drop_rows(drop_src.parse_drops(tables.drop_files(spark, base_dir)))
    flat = weather_src.flatten_payloads(tables.payloads(spark, base_dir))
    return not_null_counts(rows, "listings", ["listing_id"]).unionByName(not_null_counts(flat, "weather", ["location", "ts_hour"]))


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """listing_id values seen on more than one parsed drop row, with their
    row count and the number of distinct files holding them."""
    configure(spark)
    rows = drop_src.drop_rows(drop_src.parse_drops(tables.drop_files(spark, base_dir)))
    return (
        rows.where(F.col("listing_id").isNotNull())
        .groupBy("listing_id")
        .agg(
            F.count(F.lit(1)).alias("n_records"),
            F.count_distinct("source_file", "arrived_at").alias("n_files"),
        )
        .where(F.col("n_records") > 1)
    )


# ------------------------------------------------------------- loads


def load_listing_drops(spark: SparkSession, base_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Validate, quarantine and apply pending drops to the raw listings table; the merged table."""
    configure(spark)
    res = loads.load_listings(_store(spark, "load_listings"), tables.drop_files(spark, base_dir), tables.listings(spark, base_dir), run_ts)
    return res.table


def load_weather_payloads(spark: SparkSession, base_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Decode, quarantine and apply pending responses to the raw weather table; the merged table."""
    configure(spark)
    res = loads.load_weather(_store(spark, "load_weather"), tables.payloads(spark, base_dir), tables.weather(spark, base_dir), run_ts)
    return res.table


def salvage_rejected_drops(spark: SparkSession, base_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Load pending drops with the good lines of rejected files; the rows saved."""
    configure(spark)
    return loads.salvage_listings(_store(spark, "salvage"), tables.drop_files(spark, base_dir), tables.listings(spark, base_dir), run_ts)


def undo_drop_loads(spark: SparkSession, base_dir: str, bad_date: dt.date = BAD_DATE, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Load pending drops, then take back the files that arrived on one date; the listings restored or removed."""
    configure(spark)
    store, files = _store(spark, "undo"), tables.drop_files(spark, base_dir)
    listings, weather = tables.listings(spark, base_dir), tables.weather(spark, base_dir)
    loaded = loads.load_listings(store, files, listings, run_ts, undoable=True).table
    cycles.summed_fact(store, cycles.with_sums(loaded, weather)).seed()
    return undo.take_back(store, files.where(utc_date("arrived_at") == F.lit(bad_date)), weather, listings)


def listing_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each listing, stored and pending, with its time span."""
    configure(spark)
    return loads.listing_versions(tables.listings(spark, base_dir), tables.drop_files(spark, base_dir))


def _cycle_inputs(spark: SparkSession, base_dir: str):
    return (
        tables.drop_files(spark, base_dir),
        tables.payloads(spark, base_dir),
        tables.listings(spark, base_dir),
        tables.weather(spark, base_dir),
    )


def raw_only_cycle(spark: SparkSession, base_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Merge pending drops and responses into both raw tables; rows submitted, rejected and after."""
    configure(spark)
    return cycles.raw_only_cycle(_store(spark, "raw_only_cycle"), *_cycle_inputs(spark, base_dir), run_ts)


def hourly_full_cycle(spark: SparkSession, base_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Load drops and responses, test the staged tables, and rebuild the fact; the new fact."""
    configure(spark)
    return cycles.full_cycle(_store(spark, "hourly_full_cycle"), *_cycle_inputs(spark, base_dir), run_ts)


def checked_fact_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stage, test and rebuild the fact from the stored raw tables, blocking on a failed test."""
    configure(spark)
    return cycles.checked_rebuild(_store(spark, "checked_rebuild"), tables.listings(spark, base_dir), tables.weather(spark, base_dir))


def replay_idempotence(spark: SparkSession, base_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Apply the pending inputs twice and count rows that differ between the two runs (zero)."""
    configure(spark)
    return cycles.replay_check(_store(spark, "replay"), *_cycle_inputs(spark, base_dir), run_ts)


def incremental_fact_refresh(spark: SparkSession, base_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Refresh only fact groups the pending inputs touch; equals a full rebuild."""
    configure(spark)
    return cycles.incremental_refresh(_store(spark, "incremental"), *_cycle_inputs(spark, base_dir), run_ts)


def successive_full_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the full cycle for each day of pending inputs, one on the tables of
    the other; the log of every change to the fact."""
    configure(spark)
    return cycles.successive_cycles(_store(spark, "successive_cycles"), *_cycle_inputs(spark, base_dir)).select(
        "run_ts", "location", "ts_hour", "change", *[c for c in FACT_COLUMNS if c not in FACT_KEY]
    )


def fact_daily_partitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the fact partitioned by UTC date and report rows, listings and weather rows per date."""
    configure(spark)
    return cycles.daily_partitions(_store(spark, "daily_partitions"), tables.listings(spark, base_dir), tables.weather(spark, base_dir))


def fact_diff_between_builds(spark: SparkSession, base_dir: str, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Fact groups added, removed or changed by the full hourly cycle."""
    configure(spark)
    before = models.hourly_fact(tables.listings(spark, base_dir), tables.weather(spark, base_dir))
    after = cycles.full_cycle(_store(spark, "fact_diff"), *_cycle_inputs(spark, base_dir), run_ts)
    return cycles.fact_diff(before, after)


def fact_groups_touched_by_drops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact groups pending drops change, with listing counts and mean prices before and after."""
    configure(spark)
    return cycles.groups_touched(tables.listings(spark, base_dir), tables.drop_files(spark, base_dir))


def load_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows submitted per drop file and per weather response, with new listing keys per file."""
    configure(spark)
    return cycles.load_counts(tables.listings(spark, base_dir), tables.drop_files(spark, base_dir), tables.payloads(spark, base_dir))


# --------------------------------------------------------- analytics


def approx_distinct_listings_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct listings per location and arrival day in pending drops."""
    configure(spark)
    rows = drop_src.drop_rows(drop_src.parse_drops(tables.drop_files(spark, base_dir)), accepted_only=True)
    return analytics.approx_distinct_listings_by_day(rows)


def approx_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per make."""
    configure(spark)
    return analytics.approx_price_quantiles(tables.listings(spark, base_dir))


def approx_top_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locations holding at least one percent of stored listings, with their counts."""
    configure(spark)
    return analytics.top_locations(tables.listings(spark, base_dir))


def price_by_make_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price and mileage profile per make and model year, with the lower median price."""
    configure(spark)
    return analytics.price_by_make_year(tables.listings(spark, base_dir))


def price_outlier_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings more than five median absolute deviations from their make, model and year median."""
    configure(spark)
    return analytics.price_outliers(tables.listings(spark, base_dir))


def like_for_like_price_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price level of like vehicles per location and day, free of changes in the mix listed."""
    configure(spark)
    return priceindex.price_index(_store(spark, "price_index"), tables.listings(spark, base_dir))


def similar_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five listings of the same make and model most like each stored listing."""
    configure(spark)
    return similar.similar_listings(_store(spark, "similar"), tables.listings(spark, base_dir))


def price_depreciation_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares base price and yearly depreciation per make."""
    configure(spark)
    return analytics.depreciation_fit(tables.listings(spark, base_dir))


def price_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted price for each new listing (winning drop row not stored)."""
    configure(spark)
    stored = tables.listings(spark, base_dir)
    winners = loads.listing_batch(drop_src.parse_drops(tables.drop_files(spark, base_dir)))
    new = winners.join(stored.select("listing_id"), "listing_id", "left_anti")
    return analytics.predict_prices(stored, new)


def weather_null_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location: stored weather hours and hours lacking each measure."""
    configure(spark)
    return analytics.weather_null_measures(tables.weather(spark, base_dir))


def weather_coverage_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of missing hours in each location's stored weather."""
    configure(spark)
    return analytics.coverage_gaps(tables.weather(spark, base_dir))


def weather_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How accepted responses revised each location-hour: versions, changes, temperature steps."""
    configure(spark)
    return analytics.weather_revisions(weather_src.flatten_payloads(tables.payloads(spark, base_dir)))


def forecast_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forecast temperature error against later observations, by lead time in hours."""
    configure(spark)
    return analytics.forecast_error(weather_src.flatten_payloads(tables.payloads(spark, base_dir)))


def weather_effect_on_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares coefficients of hourly listing counts on weather."""
    coef, n = analytics.weather_effect(_fact(spark, base_dir))
    terms = ["intercept", "temperature_2m", "precipitation", "wind_speed_10m"]
    return spark.createDataFrame([(t, float(c), int(n)) for t, c in zip(terms, coef)], "term string, coefficient double, n bigint")


def forecast_when_listed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing, pending drops included, with the weather forecast known when it was listed."""
    known = weather_src.flatten_payloads(tables.payloads(spark, base_dir), positions=True)
    return forecasts.forecast_when_listed(load_listing_drops(spark, base_dir), known)


def listing_count_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly listing counts per location for the next two days, with a two-day backtest."""
    configure(spark)
    return forecasts.listing_count_forecast(tables.listings(spark, base_dir), tables.weather(spark, base_dir))


def late_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per load date: listings loaded and those loaded more than a day after being listed."""
    configure(spark)
    return analytics.late_listings(tables.listings(spark, base_dir))


def source_file_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source file: rows it still owns and its load and listing time ranges."""
    configure(spark)
    return analytics.source_file_lineage(tables.listings(spark, base_dir))


def drop_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Name stamp against arrival time per drop file, with name and arrival order ranks."""
    configure(spark)
    return analytics.drop_arrival_lag(tables.drop_files(spark, base_dir))


def repeated_drop_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drop files whose text repeats an earlier arrival's text, with the first such file."""
    configure(spark)
    return analytics.repeated_drop_contents(tables.drop_files(spark, base_dir))


def duplicate_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """fetch_ids recorded more than once, and whether the copies are identical."""
    configure(spark)
    p = tables.payloads(spark, base_dir)
    return (
        p.groupBy("fetch_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(F.struct(*p.columns)).alias("_d"))
        .where(F.col("copies") > 1)
        .select("fetch_id", "copies", (F.col("_d") == 1).alias("identical"))
    )


def listing_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """What pending drops change for stored listings: prices, moved hour or place, unchanged."""
    configure(spark)
    winners = loads.listing_batch(drop_src.parse_drops(tables.drop_files(spark, base_dir)))
    return analytics.listing_corrections(tables.listings(spark, base_dir), winners)


def location_text_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing location texts matching one known place only after trimming and case folding."""
    configure(spark)
    return analytics.location_text_variants(tables.listings(spark, base_dir), tables.locations(spark, base_dir))


def listings_without_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per location: fact hours and listings without a matching weather row."""
    configure(spark)
    return analytics.listings_without_weather(tables.listings(spark, base_dir), tables.weather(spark, base_dir))


def daily_location_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily listings and prices per location beside the day's mean temperature."""
    configure(spark)
    return analytics.daily_location_summary(tables.listings(spark, base_dir), tables.weather(spark, base_dir))


def location_weather_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Locations clustered by weather profile (k-means) beside their listing activity."""
    configure(spark)
    return analytics.location_weather_clusters(tables.listings(spark, base_dir), tables.weather(spark, base_dir))


def write_listing_drops(spark: SparkSession, base_dir: str, stamp: dt.datetime = RUN_TS) -> DataFrame:
    """Write stored listings as a headered CSV drop folder and read it back
    with the load rules."""
    from hourloom.sources import dropwriter

    configure(spark)
    parent = f"{work_root(spark)}/drops-{dt.datetime.now().strftime('%Y%m%d%H%M%S%f')}"
    return dropwriter.round_trip(spark, tables.listings(spark, base_dir), parent, stamp)


def synthetic_listings(spark: SparkSession, base_dir: str, seed: int = 1, now: dt.datetime = RUN_TS) -> DataFrame:
    """As many generated listings as are stored, written as CSV drops and read
    back with the load rules, to load-test the drop loaders."""
    from hourloom.sources import dropwriter, synthetic

    configure(spark)
    rows = synthetic.synthetic_listings(spark, tables.listings(spark, base_dir).count(), seed, now)
    parent = f"{work_root(spark)}/synthetic-{dt.datetime.now().strftime('%Y%m%d%H%M%S%f')}"
    return dropwriter.round_trip(spark, rows, parent, now)


def drop_load_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each consumed drop file with its run and how many listings it still owns."""
    configure(spark)
    return reports.drop_load_history(tables.read_table(spark, base_dir, "consumed_files"), tables.listings(spark, base_dir))


def price_series_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average price per hour as a wide table, one column per location."""
    return reports.price_series_wide(_fact(spark, base_dir))


def fact_weekly_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly listings, mean price and mean temperature per location."""
    configure(spark)
    return analytics.weekly_rollup(tables.listings(spark, base_dir), tables.weather(spark, base_dir))
