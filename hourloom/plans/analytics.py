"""Analytics over the raw tables, the drops and the fact.

Every function is a DataFrame plan: aggregations pre-reduce per task before
shuffling, windows partition by bounded keys (a location's hours, a
weather hour's versions, a group's distinct values), and the only results
brought to the driver are fixed-size model coefficients.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourloom.functions.numeric import exact_avg
from hourloom.functions.timefns import floor_hour, utc_date
from hourloom.operators.ranking import global_rank
from hourloom.operators.stats import exact_medians, ols_fit
from hourloom.plans import models
from hourloom.schemas import LISTING_COLUMNS, WEATHER_KEY, WEATHER_MEASURES

# ------------------------------------------------------------ approximate


def approx_distinct_listings_by_day(batch_rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listing_id per (location, UTC
    arrival date) over accepted drop rows; a fixed-size sketch per group."""
    return batch_rows.groupBy("location", utc_date("arrived_at").alias("arrival_date")).agg(
        F.approx_count_distinct("listing_id", rsd).alias("approx_listings")
    )


def approx_price_quantiles(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per make: exact row count and the 10th/50th/90th price percentiles
    from a bounded quantile sketch (rank error 1/accuracy)."""
    q = F.percentile_approx("price_sek", [0.1, 0.5, 0.9], accuracy)
    return listings.groupBy("make").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "make",
        "n",
        F.col("_q")[0].cast("decimal(18,4)").alias("p10"),
        F.col("_q")[1].cast("decimal(18,4)").alias("p50"),
        F.col("_q")[2].cast("decimal(18,4)").alias("p90"),
    )


def top_locations(listings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Locations holding at least ``min_share`` of all listings.

    Counts come from a partial (map-side) aggregate, so each task ships one
    row per location it saw; the result is exact, which is within any
    heavy-hitter error bound.
    """
    counts = listings.groupBy("location").agg(F.count(F.lit(1)).alias("approx_listings"))
    total = listings.agg(F.count(F.lit(1)).alias("_n"))
    return counts.crossJoin(total).where(F.col("approx_listings") >= F.col("_n") * F.lit(min_share)).select(
        "location", "approx_listings"
    )


# ------------------------------------------------------------ prices


def price_by_make_year(listings: DataFrame) -> DataFrame:
    """Per (make, vehicle_year): count, exact mean price, extremes, lower
    median price and exact mean mileage."""
    base = listings.groupBy("make", "vehicle_year").agg(
        F.count(F.lit(1)).alias("listings"),
        exact_avg("price_sek").alias("avg_price_sek"),
        F.min("price_sek").alias("min_price_sek"),
        F.max("price_sek").alias("max_price_sek"),
        exact_avg("mileage_km").alias("avg_mileage_km"),
    )
    med = exact_medians(listings, ["make", "vehicle_year"], "price_sek").select(
        "make", "vehicle_year", F.col("lower_median").cast("decimal(18,4)").alias("median_price_sek")
    )
    return base.join(med, ["make", "vehicle_year"], "left").select(
        "make",
        "vehicle_year",
        "listings",
        "avg_price_sek",
        "min_price_sek",
        "max_price_sek",
        "median_price_sek",
        "avg_mileage_km",
    )


def price_outliers(listings: DataFrame, k: float | Decimal = 5) -> DataFrame:
    """Listings whose price is more than ``k`` median absolute deviations
    from the median of their (make, model, vehicle_year) group."""
    g = ["make", "model", "vehicle_year"]
    med = exact_medians(listings, g, "price_sek").select(*g, F.col("median").alias("median_price"))
    dev = listings.join(med, g).withColumn("_dev", F.abs(F.col("price_sek") - F.col("median_price")).cast("decimal(23,8)"))
    mad = exact_medians(dev, g, "_dev").select(*g, F.col("median").alias("mad"))
    flagged = dev.join(mad, g).where((F.col("mad") > 0) & (F.col("_dev") > F.col("mad") * F.lit(Decimal(str(k)))))
    return flagged.select(
        "listing_id",
        "price_sek",
        F.col("median_price").cast("decimal(22,8)").alias("median_price"),
        F.col("mad").cast("decimal(22,8)").alias("mad"),
        (F.col("_dev").cast("double") / F.col("mad").cast("double")).alias("score"),
    )


def depreciation_fit(listings: DataFrame, ref_year: int = 2026) -> DataFrame:
    """Per make with at least two distinct ages: least-squares fit of
    price = base_price + slope_per_year * age, age = max(0, ref_year - year)."""
    age = F.greatest(F.lit(0), F.lit(ref_year) - F.col("vehicle_year")).cast("double")
    df = listings.select("make", age.alias("age"), F.col("price_sek").cast("double").alias("price"))
    fit = df.groupBy("make").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("age").alias("_amin"),
        F.max("age").alias("_amax"),
        F.regr_intercept("price", "age").alias("base_price"),
        F.regr_slope("price", "age").alias("slope_per_year"),
        F.regr_r2("price", "age").alias("r2"),
    )
    return fit.where(F.col("_amin") < F.col("_amax")).select(
        "make", "n", F.col("base_price").cast("double"), F.col("slope_per_year").cast("double"), F.col("r2").cast("double")
    )


def price_model(training: DataFrame) -> DataFrame:
    """Typical price and mileage of listings, and how price falls with mileage.

    One row per (make, year, model), per (make, year), per make and for all
    listings, told apart by ``level`` (0 is the finest, 7 all listings). One
    aggregation makes them from mergeable sketches, whatever the group sizes.
    """
    price, mileage = F.col("price_sek").cast("double"), F.col("mileage_km").cast("double")
    return training.rollup("make", "vehicle_year", "model").agg(
        F.grouping_id().alias("level"),
        F.percentile_approx(price, 0.5, 10_000).alias("price"),
        F.percentile_approx(mileage, 0.5, 10_000).alias("mileage"),
        # few listings say little about mileage: weigh their slope by its fit
        (F.regr_slope(price, mileage) * F.regr_r2(price, mileage)).alias("per_km"),
    )


def predict_prices(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """Predict a positive price for each scoring row: the typical price of the
    finest group that has one, moved by how far the row's mileage is from the
    typical mileage there. Unknown mileage moves nothing."""
    model = price_model(training).checkpoint()  # small, and joined once per level
    out, keys = scoring, ["make", "vehicle_year", "model"]
    found = []
    for level, used in ((0, keys), (1, keys[:2]), (3, keys[:1])):
        name = f"_level{level}"
        group = model.where(F.col("level") == level).select(*used, F.struct("price", "mileage", "per_km").alias(name))
        out = out.join(group, used, "left")
        found.append(F.when(F.col(f"{name}.price").isNotNull(), F.col(name)))
    overall = model.where(F.col("level") == 7).select(F.struct("price", "mileage", "per_km").alias("_all"))
    best = F.coalesce(*found, F.col("_all"))
    out = out.crossJoin(overall).select("listing_id", F.col("mileage_km").cast("double").alias("_km"), best.alias("_g"))  # one row
    moved = F.coalesce((F.col("_km") - F.col("_g.mileage")) * F.col("_g.per_km"), F.lit(0.0))
    return out.select("listing_id", F.greatest(F.col("_g.price") + moved, F.lit(1.0)).alias("predicted_price"))


# ------------------------------------------------------------- weather


def weather_null_measures(weather: DataFrame) -> DataFrame:
    """Per location: stored hours and how many lack each measure."""
    all_null = reduce(lambda a, b: a & b, [F.col(m).isNull() for m in WEATHER_MEASURES])
    return weather.groupBy("location").agg(
        F.count(F.lit(1)).alias("hours"),
        F.count_if(F.col("temperature_2m").isNull()).cast("long").alias("null_temperature"),
        F.count_if(F.col("precipitation").isNull()).cast("long").alias("null_precipitation"),
        F.count_if(F.col("wind_speed_10m").isNull()).cast("long").alias("null_wind"),
        F.count_if(F.col("weather_code").isNull()).cast("long").alias("null_code"),
        F.count_if(all_null).cast("long").alias("all_null"),
    )


def coverage_gaps(weather: DataFrame) -> DataFrame:
    """Maximal runs of missing hours between each location's first and last
    stored hour.  The window spans one location's distinct hours."""
    hours = weather.select("location", floor_hour("ts_hour").alias("ts_hour")).distinct()
    w = Window.partitionBy("location").orderBy("ts_hour")
    prev = hours.withColumn("_prev", F.lag("ts_hour").over(w))
    diff_h = ((F.unix_seconds("ts_hour") - F.unix_seconds("_prev")) / 3600).cast("long")
    gaps = prev.where(F.col("_prev").isNotNull() & (diff_h > 1))
    return gaps.select(
        "location",
        (F.col("_prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col("ts_hour") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        (diff_h - 1).alias("missing_hours"),
    )


def weather_revisions(flat: DataFrame) -> DataFrame:
    """Per (location, hour) carried by at least two accepted responses: how
    many versions, first and last temperature, how many consecutive
    versions changed any measure, and the largest temperature step."""
    w = Window.partitionBy(*WEATHER_KEY).orderBy("requested_at", "fetch_id")
    prev = {m: F.lag(m).over(w) for m in WEATHER_MEASURES}
    changed = reduce(lambda a, b: a | b, [~F.col(m).eqNullSafe(prev[m]) for m in WEATHER_MEASURES])
    first_row = F.row_number().over(w) == 1
    step = F.abs(F.col("temperature_2m") - prev["temperature_2m"])
    v = flat.select(
        *WEATHER_KEY,
        "requested_at",
        "fetch_id",
        "temperature_2m",
        F.when(first_row, F.lit(False)).otherwise(changed).alias("_changed"),
        step.alias("_step"),
    )
    order = F.struct("requested_at", "fetch_id")
    return (
        v.groupBy(*WEATHER_KEY)
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.min_by("temperature_2m", order).alias("first_temperature"),
            F.max_by("temperature_2m", order).alias("last_temperature"),
            F.count_if("_changed").cast("long").alias("n_changes"),
            F.max("_step").cast("decimal(18,4)").alias("max_temp_step"),
        )
        .where(F.col("n_versions") >= 2)
    )


def forecast_error(flat: DataFrame) -> DataFrame:
    """Forecast temperature error by lead time against the observation: the
    value from the latest response requested at least an hour after the
    hour (ties by greater fetch_id)."""
    after = flat.where(F.col("requested_at") >= F.col("ts_hour") + F.expr("INTERVAL 1 HOUR"))
    observed = after.groupBy(*WEATHER_KEY).agg(
        F.max_by("temperature_2m", F.struct("requested_at", "fetch_id")).alias("observed")
    )
    lead_s = F.unix_micros("ts_hour") - F.unix_micros("requested_at")
    forecasts = flat.where(F.col("requested_at") < F.col("ts_hour")).select(
        *WEATHER_KEY,
        F.ceil(lead_s / F.lit(3_600_000_000)).cast("int").alias("lead_hours"),
        F.col("temperature_2m").alias("forecast"),
    )
    pairs = forecasts.join(observed, WEATHER_KEY).where(F.col("forecast").isNotNull() & F.col("observed").isNotNull())
    err = F.abs(F.col("forecast") - F.col("observed"))
    return pairs.groupBy("lead_hours").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg(err.cast("double")).alias("mean_abs_error"),
        F.max(err).cast("decimal(18,4)").alias("max_abs_error"),
    )


def weather_effect(fact: DataFrame) -> tuple[list[float], int]:
    """Least-squares fit of hourly listing counts on temperature,
    precipitation and wind over fact rows with all three present."""
    xs = ["temperature_2m", "precipitation", "wind_speed_10m"]
    rows = fact.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in xs]))
    return ols_fit(rows, "listings_cnt", xs)


# ------------------------------------------------------- listings, drops


def late_listings(listings: DataFrame) -> DataFrame:
    """Per UTC load date: listings loaded, those loaded more than a day
    after being listed, the largest lag in whole hours, the late share."""
    lag_us = F.unix_micros("ingested_at") - F.unix_micros("listing_ts")
    return (
        listings.select(utc_date("ingested_at").alias("load_date"), lag_us.alias("_lag"))
        .groupBy("load_date")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.count_if(F.col("_lag") > F.lit(24 * 3_600_000_000)).cast("long").alias("late_listings"),
            F.floor(F.max("_lag") / F.lit(3_600_000_000)).cast("long").alias("max_lag_hours"),
        )
        .withColumn("late_share", F.col("late_listings").cast("double") / F.col("listings").cast("double"))
    )


def source_file_lineage(listings: DataFrame) -> DataFrame:
    """Per source file: rows it still owns, load time range, listing time range."""
    return listings.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("ingested_at").alias("first_loaded"),
        F.max("ingested_at").alias("last_loaded"),
        F.min("listing_ts").alias("min_listing_ts"),
        F.max("listing_ts").alias("max_listing_ts"),
    )


# Name stamp of a drop file: 'listings_drop', '_' or '+', then YYYYMMDD_HHMMSS.
DROP_STAMP_RE = r"listings_drop[_+]([0-9]{8}_[0-9]{6})"


def drop_arrival_lag(drop_files: DataFrame) -> DataFrame:
    """Stamp in each file name against its arrival, with name-order and
    arrival-order ranks and whether they disagree."""
    stamp_txt = F.regexp_extract("file_name", DROP_STAMP_RE, 1)
    stamp = F.when(stamp_txt != "", F.try_to_timestamp(stamp_txt, F.lit("yyyyMMdd_HHmmss")))
    base = drop_files.select("file_name", "arrived_at", stamp.alias("stamp_ts"))
    lag = F.floor((F.unix_micros("arrived_at") - F.unix_micros("stamp_ts")) / F.lit(1_000_000)).cast("long")
    named = global_rank(base, [F.col("file_name"), F.col("arrived_at")], "name_rank")
    both = global_rank(named, [F.col("arrived_at"), F.col("file_name")], "arrival_rank")
    return both.select(
        "file_name",
        "arrived_at",
        "stamp_ts",
        lag.alias("lag_seconds"),
        "name_rank",
        "arrival_rank",
        (F.col("name_rank") != F.col("arrival_rank")).alias("out_of_order"),
    )


def repeated_drop_contents(drop_files: DataFrame) -> DataFrame:
    """Files whose text repeats an earlier arrival's text byte for byte.

    Texts are grouped by SHA-256 digest and length, so the shuffle carries
    a fixed-size key rather than whole texts.
    """
    from hourloom.functions.csvtext import tokenize_csv_column

    keyed = drop_files.where(F.col("content") != "").select(
        "file_name", "arrived_at", "content", F.sha2("content", 256).alias("_h"), F.length("content").alias("_l")
    )
    first = keyed.groupBy("_h", "_l").agg(F.min(F.struct("arrived_at", "file_name")).alias("_f"))
    rep = keyed.join(first, ["_h", "_l"]).where(
        F.struct("arrived_at", "file_name") != F.col("_f")
    )
    tok = tokenize_csv_column(rep.select("file_name", "arrived_at", "content", "_f"), "content")
    return tok.select(
        "file_name",
        "arrived_at",
        F.col("_f.file_name").alias("first_file_name"),
        F.col("_f.arrived_at").alias("first_arrived_at"),
        F.coalesce(F.size("records"), F.lit(0)).cast("int").alias("data_rows"),
    )


def listing_corrections(listings: DataFrame, winners: DataFrame) -> DataFrame:
    """Stored listings that pending drops rewrite: old and new price, and
    whether the hour or the place moved, or nothing changed."""
    old = listings.select(*[F.col(c).alias(f"o_{c}") for c in LISTING_COLUMNS])
    j = winners.join(old, F.col("listing_id") == F.col("o_listing_id"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"o_{c}")) for c in LISTING_COLUMNS])
    return j.select(
        "listing_id",
        F.col("o_price_sek").alias("old_price"),
        F.col("price_sek").alias("new_price"),
        (floor_hour("listing_ts") != floor_hour("o_listing_ts")).alias("moved_hour"),
        (F.col("location") != F.col("o_location")).alias("moved_location"),
        same.alias("unchanged"),
        "source_file",
    )


# Leading or trailing white space, Unicode spaces included.
_EDGE_SPACE_RE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def fold_location(c):
    return F.lower(F.regexp_replace(c, _EDGE_SPACE_RE, ""))


def location_text_variants(listings: DataFrame, locations: DataFrame) -> DataFrame:
    """Listing location texts that name no known place exactly but match
    exactly one after trimming white space and folding case."""
    texts = listings.groupBy("location").agg(F.count(F.lit(1)).alias("listings"))
    unknown = texts.join(locations.select("location"), "location", "left_anti")
    folded = (
        locations.select(F.col("location").alias("canonical"), fold_location(F.col("location")).alias("_k"))
        .groupBy("_k")
        .agg(F.count(F.lit(1)).alias("_m"), F.first("canonical").alias("canonical"))
        .where(F.col("_m") == 1)
    )
    return unknown.withColumn("_k", fold_location(F.col("location"))).join(folded, "_k").select(
        F.col("location").alias("variant"), "canonical", "listings"
    )


# ---------------------------------------------------------------- fact


def fact_with_weather_flag(listings: DataFrame, weather: DataFrame) -> DataFrame:
    """The hourly fact plus ``has_weather``: whether a weather row exists
    for the group (a row with all measures NULL still counts)."""
    stats = models.hourly_stats(models.stage_listings(listings))
    w = models.stage_weather(weather).withColumn("has_weather", F.lit(True))
    return stats.join(w, WEATHER_KEY, "left").withColumn("has_weather", F.coalesce("has_weather", F.lit(False)))


def listings_without_weather(listings: DataFrame, weather: DataFrame) -> DataFrame:
    """Per fact location with unmatched hours: those hours, their listings,
    and all its fact hours."""
    f = fact_with_weather_flag(listings, weather)
    return (
        f.groupBy("location")
        .agg(
            F.count_if(~F.col("has_weather")).cast("long").alias("hours_without"),
            F.sum(F.when(~F.col("has_weather"), F.col("listings_cnt")).otherwise(0)).cast("long").alias("listings_without"),
            F.count(F.lit(1)).alias("hours_total"),
        )
        .where(F.col("hours_without") > 0)
    )


def daily_location_summary(listings: DataFrame, weather: DataFrame) -> DataFrame:
    """Daily listings and prices per location beside that day's mean
    temperature (exact, over non-NULL stored hours)."""
    day = listings.select(
        "location", utc_date("listing_ts").alias("day"), floor_hour("listing_ts").alias("_h"), "price_sek"
    ).groupBy("location", "day").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("_h").alias("hours_listed"),
        exact_avg("price_sek").alias("avg_price_sek"),
        F.min("price_sek").alias("min_price_sek"),
        F.max("price_sek").alias("max_price_sek"),
    )
    wday = weather.select("location", utc_date("ts_hour").alias("day"), "temperature_2m").groupBy("location", "day").agg(
        exact_avg("temperature_2m").alias("avg_temperature")
    )
    return day.join(wday, ["location", "day"], "left")




# ------------------------------------------------------------ clusters

PROFILE_FEATURES = ["mean_temperature", "mean_precipitation", "mean_wind", "wet_share"]


def weather_profiles(weather: DataFrame) -> DataFrame:
    """Per location: mean temperature, precipitation and wind over stored
    hours, and the share of hours with precipitation."""
    return weather.groupBy("location").agg(
        F.avg(F.col("temperature_2m").cast("double")).alias("mean_temperature"),
        F.avg(F.col("precipitation").cast("double")).alias("mean_precipitation"),
        F.avg(F.col("wind_speed_10m").cast("double")).alias("mean_wind"),
        F.avg(F.when(F.col("precipitation").isNotNull(), (F.col("precipitation") > 0).cast("double"))).alias("wet_share"),
        F.count(F.lit(1)).alias("weather_hours"),
    )


def location_weather_clusters(listings: DataFrame, weather: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster locations by standardized weather profile with k-means
    (MLlib, iterative and distributed), then set each location's listing
    activity beside its weather regime.

    Columns: location, cluster, the profile features, weather_hours,
    listings, listings_per_hour (listings per fact hour of the location),
    cluster_locations.  Locations whose profile lacks a feature take the
    mean of that feature.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler

    prof = weather_profiles(weather).checkpoint()  # small; each fitting step reads it
    imputed = Imputer(inputCols=PROFILE_FEATURES, outputCols=[f"_i_{c}" for c in PROFILE_FEATURES]).fit(prof).transform(prof)
    vec = VectorAssembler(inputCols=[f"_i_{c}" for c in PROFILE_FEATURES], outputCol="_raw").transform(imputed)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True).fit(vec).transform(vec)
    n_loc = scaled.count()
    model = KMeans(k=max(1, min(k, n_loc)), seed=seed, maxIter=50, featuresCol="features", predictionCol="cluster").fit(scaled)
    clustered = model.transform(scaled).select("location", "cluster", *PROFILE_FEATURES, "weather_hours")
    activity = models.hourly_stats(models.stage_listings(listings)).groupBy("location").agg(
        F.sum("listings_cnt").alias("listings"), F.count(F.lit(1)).alias("_fact_hours")
    )
    out = clustered.join(activity, "location", "left").withColumn("listings", F.coalesce("listings", F.lit(0)).cast("long"))
    sizes = clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_locations"))
    return out.join(sizes, "cluster").select(
        "location",
        F.col("cluster").cast("int").alias("cluster"),
        *PROFILE_FEATURES,
        "weather_hours",
        "listings",
        (F.col("listings") / F.col("_fact_hours")).alias("listings_per_hour"),
        "cluster_locations",
    )


def weekly_rollup(listings: DataFrame, weather: DataFrame) -> DataFrame:
    """Per location and ISO week (Monday start, UTC): listings, exact mean
    price, and the exact mean of that week's stored temperatures."""
    def week(c: str):
        return F.to_date(F.date_trunc("week", c))

    lw = listings.groupBy("location", week("listing_ts").alias("week_start")).agg(
        F.count(F.lit(1)).alias("listings"),
        exact_avg("price_sek").alias("avg_price_sek"),
    )
    ww = weather.groupBy("location", week("ts_hour").alias("week_start")).agg(exact_avg("temperature_2m").alias("avg_temperature"))
    return lw.join(ww, ["location", "week_start"], "left")
