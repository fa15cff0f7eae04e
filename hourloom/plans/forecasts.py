"""Weather forecasts as they were known, and forecasts of listing counts."""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourloom.functions.timefns import floor_hour
from hourloom.operators.stats import ols_fit
from hourloom.schemas import WEATHER_KEY, WEATHER_MEASURES

# ------------------------------------------------------- weather as forecast


def forecast_when_listed(listings: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Each listing with the newest forecast of its place and hour that had been
    requested before it was listed, NULLs where there was none.

    ``forecasts`` has one row per response and hour, with its ``position`` in the
    response.  Instants of listings and forecasts are laid in one order and the
    last forecast runs along it.  An instant counts once however many listings
    share it, so a busy hour holds no more rows than it has moments.
    """
    found = F.struct("fetch_id", "requested_at", *WEATHER_MEASURES)
    known = forecasts.where("ts_hour IS NOT NULL").select(
        *WEATHER_KEY, F.col("requested_at").alias("at"), F.lit(1).alias("kind"), "fetch_id", "position", found.alias("forecast")
    )
    moments = listings.select("location", floor_hour("listing_ts").alias("ts_hour"), F.col("listing_ts").alias("at"), F.lit(0).alias("kind")).distinct()
    # a moment comes before forecasts of the same time: those are too late for it
    order = Window.partitionBy(*WEATHER_KEY).orderBy("at", "kind", "fetch_id", "position").rowsBetween(Window.unboundedPreceding, 0)
    seen = known.unionByName(moments, allowMissingColumns=True).withColumn("forecast", F.last("forecast", ignorenulls=True).over(order))
    seen = seen.where("kind = 0 AND forecast IS NOT NULL").select("location", F.col("at").alias("listing_ts"), "forecast")
    return listings.join(seen, ["location", "listing_ts"], "left").select("listing_id", "listing_ts", "location", "forecast.*")


# ------------------------------------------------------------ listing counts

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)
#: Hours that are forecast, and hours before them that serve as a backtest.
AHEAD = 48
#: The end of what is learnt from, on which the season and weather terms are tried.
TRIAL = 7 * DAY
WEATHER_TERMS = ["temperature_2m", "precipitation", "wind_speed_10m"]


def hourly_examples(listings: DataFrame, weather: DataFrame, first: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every location and hour from ``first`` to ``end``: its listings, 0 for
    none, and the terms that may explain them.

    Hours and weekdays enter as waves, weather as its distance from what is usual
    at the place; missing weather counts as usual.
    """
    span = F.sequence(F.lit(first), F.lit(end), F.expr("INTERVAL 1 HOUR"))
    hours = listings.select("location").distinct().withColumn("ts_hour", F.explode(span))
    counts = listings.groupBy("location", floor_hour("listing_ts").alias("ts_hour")).agg(F.count(F.lit(1)).alias("listings_cnt"))
    usual = Window.partitionBy("location")
    unusual = weather.select(*WEATHER_KEY, *[(F.col(m).cast("double") - F.avg(F.col(m).cast("double")).over(usual)).alias(m) for m in WEATHER_TERMS])
    day = F.hour("ts_hour") * (2 * math.pi / 24)
    week = F.weekday("ts_hour") * (2 * math.pi / 7)
    waves = {"day_sin": F.sin(day), "day_cos": F.cos(day), "half_sin": F.sin(2 * day), "half_cos": F.cos(2 * day), "week_sin": F.sin(week), "week_cos": F.cos(week)}
    return (
        hours.join(counts, WEATHER_KEY, "left")
        .join(unusual, WEATHER_KEY, "left")
        .fillna(0, ["listings_cnt", *WEATHER_TERMS])
        .withColumns(waves)
    )


TERMS = ["day_sin", "day_cos", "half_sin", "half_cos", "week_sin", "week_cos", *WEATHER_TERMS]


def with_mean(examples: DataFrame, until: dt.datetime) -> DataFrame:
    """Add each location's mean hourly count up to an hour, and the terms in
    proportion to it: a busy place gains more listings in a good hour."""
    means = examples.where(F.col("ts_hour") <= F.lit(until)).groupBy("location").agg(F.avg("listings_cnt").alias("mean_cnt"))
    return examples.join(means, "location").withColumns({t: F.col(t) * F.col("mean_cnt") for t in TERMS}).withColumn("beyond", F.col("listings_cnt") - F.col("mean_cnt"))


def explained(examples: DataFrame, until: dt.datetime) -> Column:
    """What season and weather add to a location's mean, fitted up to an hour."""
    fitted, _ = ols_fit(examples.where(F.col("ts_hour") <= F.lit(until)), "beyond", TERMS)
    if any(math.isnan(b) for b in fitted):
        return F.lit(0.0)
    # sums of doubles depend on their order in the last digits
    return reduce(lambda a, b: a + b, [F.lit(round(b, 9)) * F.col(t) for t, b in zip(TERMS, fitted[1:], strict=True)], F.lit(round(fitted[0], 9)))


def predict_counts(examples: DataFrame, until: dt.datetime) -> DataFrame:
    """Forecasts for the hours after ``until``, learnt from the listings up to it.

    A forecast is the location's mean plus a share of what season and weather
    explain.  The share is the one that would have served best in the last week,
    with terms fitted before it, so patterns that don't last have no weight.
    """
    before = until - TRIAL
    trial = with_mean(examples, before)
    gain = explained(trial, before)
    tried = trial.where((F.col("ts_hour") > F.lit(before)) & (F.col("ts_hour") <= F.lit(until)))
    hit, size = tried.agg(F.sum(gain * F.col("beyond")), F.sum(gain * gain)).first()
    share = round(min(max(hit / size, 0.0), 1.0), 6) if size else 0.0
    final = with_mean(examples, until)
    predicted = F.col("mean_cnt") + share * explained(final, until)
    return final.where(F.col("ts_hour") > F.lit(until)).withColumn("predicted_cnt", F.round(F.greatest(predicted, F.lit(0.0)), 6))


def listing_count_forecast(listings: DataFrame, weather: DataFrame) -> DataFrame:
    """Hourly listing counts per location: forecasts for the two days after the
    last listing, and for the two days before as if they were still to come."""
    # as text, since Python times would take the zone of the machine
    hour = floor_hour("listing_ts")
    first, last = (dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc) if t else None for t in listings.agg(F.min(hour).cast("string"), F.max(hour).cast("string")).first())
    if last is None:
        nothing = "location string, ts_hour timestamp, listings_cnt bigint, predicted_cnt double"
        return listings.sparkSession.createDataFrame([], nothing)
    examples = hourly_examples(listings, weather, first, last + AHEAD * HOUR).checkpoint()
    past = predict_counts(examples, last - AHEAD * HOUR).where(F.col("ts_hour") <= F.lit(last))
    coming = predict_counts(examples, last).withColumn("listings_cnt", F.lit(None).cast("long"))
    return past.unionByName(coming).select("location", "ts_hour", "listings_cnt", "predicted_cnt")
