"""Completing the hourly fact with the weather of the nearest place.

Places lie in cubic cells around their points on the unit sphere, which has no
edge at a pole or a date line.  Whatever lies within a cell's side of a point is
in the cell around it or in one of the 26 next to that, so a search compares only
places of 27 cells.  What finds nothing there is searched again in larger cells.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.plans import models
from hourloom.plans.analytics import fold_location
from hourloom.schemas import FACT_COLUMNS, WEATHER_KEY, WEATHER_MEASURES

EARTH_KM = 6371.0
#: Sides of the cells, in radii of the earth; the last one reaches every place.
SIDES = [0.01, 0.04, 0.16, 0.64, 2.0]
AXES = ["x", "y", "z"]


def with_point(places: DataFrame) -> DataFrame:
    """Add each place's point on the unit sphere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return places.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})


def distance_km(a: str, b: str) -> Column:
    """Great-circle distance between two structs with latitude and longitude."""
    lat, lon = (F.radians(F.col(f"{a}.{c}") - F.col(f"{b}.{c}")) / 2 for c in ("latitude", "longitude"))
    across = F.cos(F.radians(f"{a}.latitude")) * F.cos(F.radians(f"{b}.latitude")) * F.pow(F.sin(lon), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(F.pow(F.sin(lat), 2) + across, F.lit(1.0))))


def cell(side: float, *shifts: Column) -> Column:
    """The cell of a row's point, or one next to it."""
    return F.struct(*[(F.floor(F.col(a) / side) + s).cast("int").alias(a) for a, s in zip(AXES, shifts or [F.lit(0)] * 3, strict=True)])


def positions(names: DataFrame, places: DataFrame) -> DataFrame:
    """The place of each location name: that of equal text, else the only one
    equal but for case and outer white space.  Names without one are left out."""
    exact = names.join(places.select(F.col("location"), F.struct(*places.columns).alias("place")), "location", "left")
    alike = places.groupBy(fold_location(F.col("location")).alias("folded")).agg(F.count(F.lit(1)).alias("n"), F.first(F.struct(*places.columns)).alias("only"))
    both = exact.join(alike.where("n = 1"), fold_location(F.col("location")) == F.col("folded"), "left")
    return both.select("location", F.coalesce("place", "only").alias("place")).where("place IS NOT NULL")


def nearest(wanted: DataFrame, sources: DataFrame) -> DataFrame:
    """For each wanted row (location, ts_hour, place) the nearest of the sources
    (ts_hour, source, weather) of that hour: location, ts_hour, best."""
    steps = F.sequence(F.lit(-1), F.lit(1))
    found = []
    for side in SIDES:
        around = wanted.select("location", "ts_hour", "place", "place.x", "place.y", "place.z")
        for axis in AXES:
            around = around.withColumn(f"d{axis}", F.explode(steps))
        around = around.select("location", "ts_hour", "place", cell(side, *[F.col(f"d{a}") for a in AXES]).alias("cell"))
        held = sources.select("ts_hour", "source", "weather", "source.x", "source.y", "source.z").withColumn("cell", cell(side)).drop(*AXES)
        apart = reduce(lambda a, b: a + b, [F.pow(F.col(f"place.{a}") - F.col(f"source.{a}"), 2) for a in AXES])
        near = around.join(held, ["ts_hour", "cell"]).where(apart <= side * side if side < SIDES[-1] else F.lit(True))
        order = F.struct(
            distance_km("place", "source").alias("distance_km"), (F.col("place.location") != F.col("source.location")).alias("other"), F.col("source.location").alias("name")
        )
        best = near.groupBy("location", "ts_hour").agg(F.min_by(F.struct(order.alias("at"), "weather"), order).alias("best")).checkpoint()
        found.append(best)
        wanted = wanted.join(best, ["location", "ts_hour"], "left_anti")
        if wanted.isEmpty():
            break
    return reduce(DataFrame.union, found)


def complete_fact(listings: DataFrame, weather: DataFrame, locations: DataFrame) -> DataFrame:
    """The hourly fact, where hours without weather of their own take that of the
    nearest known place which has some; weather_location and distance_km say
    from where."""
    places = with_point(locations)
    measured = models.stage_weather(weather).select(*WEATHER_KEY, F.struct(*WEATHER_MEASURES).alias("weather"))
    fact = models.hourly_stats(models.stage_listings(listings)).join(measured, WEATHER_KEY, "left").checkpoint()
    lacking = fact.where("weather IS NULL").select(*WEATHER_KEY)
    wanted = lacking.join(positions(lacking.select("location").distinct(), places), "location").checkpoint()
    hours = wanted.select("ts_hour").distinct()
    sources = measured.join(hours, "ts_hour", "left_semi").join(places.select("location", F.struct(*places.columns).alias("source")), "location")
    filled = fact.join(nearest(wanted, sources.drop("location").checkpoint()), WEATHER_KEY, "left")
    own = F.col("weather").isNotNull()
    return filled.select(
        *[c for c in FACT_COLUMNS if c not in WEATHER_MEASURES],
        *[F.coalesce(f"weather.{m}", F.when(~own, F.col(f"best.weather.{m}"))).alias(m) for m in WEATHER_MEASURES],
        F.when(own, F.col("location")).otherwise(F.col("best.at.name")).alias("weather_location"),
        F.when(own, F.lit(0.0)).otherwise(F.col("best.at.distance_km")).alias("distance_km"),
    )
