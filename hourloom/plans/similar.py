"""The listings most like each listing, as a page shows them beside a vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourloom.operators.store import TableStore

KIND = ["make", "model"]
LINE = [*KIND, "vehicle_year"]
PLACE = [*LINE, "mileage_km"]


def similar_listings(store: TableStore, listings: DataFrame, most: int = 5) -> DataFrame:
    """For each listing the ``most`` others of its make and model that are
    nearest in year, then in mileage, then listed last, then least in id.

    Listings of one year and mileage have the same order of neighbours. So each
    such place keeps its first ``most + 1`` listings, finds the first
    ``most + 1`` of all around it once, and every listing there takes those
    other than itself. No two listings are compared with each other.
    """
    enough = most + 1
    newest = Window.partitionBy(*PLACE).orderBy(F.desc("listing_ts"), "listing_id")
    row = F.struct((-F.unix_micros("listing_ts")).alias("age"), "listing_id", "price_sek")
    first = listings.select(*PLACE, row.alias("row"), F.row_number().over(newest).alias("at")).where(F.col("at") <= enough)
    places = store.publish(first.groupBy(*PLACE).agg(F.sort_array(F.collect_list("row")).alias("rows")), "listing_places")

    around = _in_own_year(places, enough).unionByName(_across_years(places, enough))
    others = F.slice(F.filter("around", lambda r: r["listing_id"] != F.col("listing_id")), 1, most)
    matched = listings.select("listing_id", "price_sek", *PLACE).join(around, PLACE)
    return matched.select("listing_id", "price_sek", F.posexplode(others).alias("at", "other")).select(
        "listing_id",
        (F.col("at") + 1).alias("match_rank"),
        F.col("other.listing_id").alias("similar_id"),
        "price_sek",
        F.col("other.price_sek").alias("similar_price_sek"),
    )


def _years(places: DataFrame, enough: int) -> DataFrame:
    """The years of each make and model, with up to how many listings they have
    (``held``) and the years whose listings can be among the first of theirs."""
    years = places.groupBy(*LINE).agg(F.sum(F.size("rows")).alias("held"))
    near = Window.partitionBy(*KIND).orderBy("vehicle_year").rowsBetween(1 - enough, enough - 1)
    year = F.col("vehicle_year")

    def nearer(than):
        """Listings in years nearer than one."""
        years_nearer = F.filter("near", lambda y: F.abs(y["vehicle_year"] - year) < F.abs(than["vehicle_year"] - year))
        return F.aggregate(years_nearer, F.lit(0).cast("long"), lambda n, y: n + y["held"])

    collected = years.withColumn("near", F.collect_list(F.struct("vehicle_year", "held")).over(near))
    return collected.select(*LINE, "held", F.filter("near", lambda y: nearer(y) < enough).alias("near"))


def _in_own_year(places: DataFrame, enough: int) -> DataFrame:
    """First listings around each place whose year holds enough of them: they
    lie in the nearest places on either side."""
    beside = Window.partitionBy(*LINE).orderBy("mileage_km").rowsBetween(1 - enough, enough - 1)
    held = F.sum(F.size("rows")).over(Window.partitionBy(*LINE))
    found = places.select(*PLACE, held.alias("held"), F.collect_list(F.struct("mileage_km", "rows")).over(beside).alias("beside")).where(F.col("held") >= enough)

    def by_distance(place):
        distance = F.abs(place["mileage_km"] - F.col("mileage_km"))
        return F.transform(place["rows"], lambda r: F.struct(distance.alias("distance"), r.alias("row")))

    ordered = F.slice(F.sort_array(F.flatten(F.transform("beside", by_distance))), 1, enough)
    return found.select(*PLACE, F.transform(ordered, lambda r: r["row"]).alias("around"))


def _across_years(places: DataFrame, enough: int) -> DataFrame:
    """First listings around each place whose year holds too few. Such places
    are few, and a year is searched by less than ``2 * enough`` of them."""
    thin = _years(places, enough).where(F.col("held") < enough).select(*LINE, F.explode("near.vehicle_year").alias("other_year"))
    searched = places.select(*KIND, F.col("vehicle_year").alias("other_year"), F.col("mileage_km").alias("other_km"), F.explode("rows").alias("row"))
    pairs = places.select(*PLACE).join(thin, LINE).join(searched, [*KIND, "other_year"])
    order = F.struct(F.abs(F.col("other_year") - F.col("vehicle_year")).alias("years"), F.abs(F.col("other_km") - F.col("mileage_km")).alias("km"), "row")
    nearest = Window.partitionBy(*PLACE).orderBy("order")
    first = pairs.select(*PLACE, order.alias("order")).withColumn("at", F.row_number().over(nearest)).where(F.col("at") <= enough)
    ordered = F.sort_array(F.collect_list("order"))
    return first.groupBy(*PLACE).agg(F.transform(ordered, lambda r: r["row"]).alias("around"))
