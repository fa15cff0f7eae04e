"""Price levels of places and days for like vehicles.

A mean price moves with the mix of vehicles listed. Here each log price is the
level of its cell (a location and a day) plus the worth of its kind (make, model
and year), fitted by least squares over all listings. Only the worths are
solved for: given them, a cell's level is a mean.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourloom.functions.timefns import utc_date
from hourloom.operators.store import TableStore

CELL = ["location", "day"]
KIND = ["make", "model", "vehicle_year"]
#: The fit ends when what it leaves unexplained is this small a part of the
#: squared log prices, close to the rounding of doubles.
TOLERANCE = 1e-26


def price_index(store: TableStore, listings: DataFrame) -> DataFrame:
    """One row per location and day: how dear like vehicles were there, against
    the mean of all cells that share kinds with it, directly or through others."""
    priced = listings.where("price_sek > 0").select("location", utc_date("listing_ts").alias("day"), *KIND, F.ln(F.col("price_sek").cast("double")).alias("log"))
    sums = store.publish(priced.groupBy(*CELL, *KIND).agg(F.count(F.lit(1)).alias("n"), F.sum("log").alias("log")), "index_sums")
    kinds = store.publish(sums.select(*KIND).distinct().withColumn("kind", F.monotonically_increasing_id()), "index_kinds")
    # kept by cell, so that a step of the fit shuffles no more than sums by kind
    pairs = sums.join(kinds, KIND).select(*CELL, "kind", "n", "log").repartition(*CELL).sortWithinPartitions(*CELL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        known = _worths(store, pairs).join(_linked(store, pairs), "kind")
        levels = pairs.join(known, "kind").groupBy(*CELL).agg(
            F.sum("n").alias("listings"), (F.sum(F.col("log") - F.col("n") * F.col("worth")) / F.sum("n")).alias("level"), F.min("linked").alias("linked")
        )
        levels = store.publish(levels, "index_levels")
    finally:
        pairs.unpersist()
    sets = levels.groupBy("linked").agg(F.sum("listings").alias("linked_listings"), (F.sum(F.col("level") * F.col("listings")) / F.sum("listings")).alias("mean"))
    return levels.join(sets, "linked").select(*CELL, "listings", "linked_listings", F.exp(F.col("level") - F.col("mean")).alias("price_index"))


def _cell_mean(total: Column) -> Column:
    """Mean over the listings of a pair's cell, from a sum for each pair."""
    cell = Window.partitionBy(*CELL)
    return F.sum(total).over(cell) / F.sum("n").over(cell)


def _worths(store: TableStore, pairs: DataFrame) -> DataFrame:
    """Worth of each kind, by conjugate gradients on the normal equations from
    which the levels are eliminated; every step is one pass over the pairs."""
    own = F.col("log") - F.col("n") * _cell_mean(F.col("log"))
    start = pairs.select("kind", "n", "log", own.alias("own")).groupBy("kind").agg(F.sum("n").alias("weight"), F.sum("own").alias("rest"), F.sum("log").alias("log"))
    state = start.select("kind", "weight", F.lit(0.0).alias("worth"), "rest", (F.col("rest") / F.col("weight")).alias("step"), (F.col("log") ** 2 / F.col("weight")).alias("size"))
    while True:
        moved = pairs.join(state.select("kind", "step"), "kind")
        shared = moved.select("kind", (F.col("n") * _cell_mean(F.col("n") * F.col("step"))).alias("shared")).groupBy("kind").agg(F.sum("shared").alias("shared"))
        pushed = state.join(shared, "kind").withColumn("push", F.col("weight") * F.col("step") - F.col("shared")).drop("shared")
        state = store.publish(pushed, "index_fit")
        rest, along, size = state.agg(F.sum(F.col("rest") ** 2 / F.col("weight")), F.sum(F.col("step") * F.col("push")), F.sum("size")).first()
        if not rest or rest <= TOLERANCE * size:
            return state.select("kind", "worth")
        length = rest / along
        left = F.col("rest") - length * F.col("push")
        turn = state.agg(F.sum(left**2 / F.col("weight"))).first()[0] / rest
        state = state.select(
            "kind", "weight", (F.col("worth") + length * F.col("step")).alias("worth"), left.alias("rest"), (left / F.col("weight") + turn * F.col("step")).alias("step"), "size"
        )


def _linked(store: TableStore, pairs: DataFrame) -> DataFrame:
    """The least kind that chains of shared cells reach from each kind."""
    known, seen = pairs.select("kind", F.col("kind").alias("linked")).distinct(), None
    while True:
        least = pairs.join(known, "kind").select("kind", F.min("linked").over(Window.partitionBy(*CELL)).alias("linked"))
        reached = store.publish(least.groupBy("kind").agg(F.min("linked").alias("linked")), "index_links")
        total = reached.agg(F.sum(F.col("linked").cast("decimal(38,0)"))).first()[0]
        if total == seen:
            return reached
        seen = total
        # what the reached kind reaches, so that long chains take few rounds
        further = reached.select(F.col("kind").alias("linked"), F.col("linked").alias("further"))
        known = reached.join(further, "linked").select("kind", F.col("further").alias("linked"))
