"""Taking drop files back that were loaded by mistake."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.functions.timefns import floor_hour
from hourloom.operators.merge import last_wins
from hourloom.operators.store import TableStore
from hourloom.plans import cycles, loads
from hourloom.schemas import FACT_KEY, LISTING_KEY, LISTINGS

#: How versions of a listing followed each other: stored rows of unknown
#: arrival come before the files of the load that overwrote them.
APPLIED = ["load", "arrived_at IS NOT NULL", "source_file", "arrived_at"]


def take_back(store: TableStore, files: DataFrame, weather: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Undo the loads of some drop files: the raw listings table becomes what it
    would be without them, and the summed fact follows.

    ``files`` names them by file_name and arrived_at; their loads must have been
    undoable. Listings that another kind of load wrote since stay as they are.
    Returns a row for each listing whose stored row came from one of the files:
    ``change`` is restored or removed, ``undone_file`` the file, and the other
    columns hold the row that stands now.

    The files are marked as taken back last. A run that stops before that can be
    repeated: it finds the same changes and makes them again.
    """
    table = loads.listings_table(store, initial)
    files = loads.unseen(files.select("file_name", "arrived_at").distinct(), store, [loads.TAKEN_BACK], ["file_name", "arrived_at"])
    files = store.publish(files, f"{loads.TAKEN_BACK}_now")
    undone = store.publish(_undone(store, table.read(), files), f"{table.name}__undone")

    back = undone.where("change = 'restored'")
    table.merge(back, removed=undone.where("change = 'removed'"))
    if store.exists(cycles.summed_fact(store).name):
        hours = undone.select(F.col("undone_location").alias("location"), floor_hour("undone_ts").alias("ts_hour"))
        hours = hours.union(back.select("location", floor_hour("listing_ts"))).distinct()
        cycles.recompute_groups(cycles.summed_fact(store), hours, table.read(), weather)
    store.append(files, loads.TAKEN_BACK)
    return undone.select(*LISTING_KEY, "change", "undone_file", *[c for c in LISTINGS.names if c not in LISTING_KEY])


def _undone(store: TableStore, stored: DataFrame, files: DataFrame) -> DataFrame:
    """The listings whose last version came from the files, each with its last
    version from elsewhere."""
    file = ["source_file", "arrived_at"]
    versions = store.read_all(loads.VERSIONS)
    if store.exists(loads.TAKEN_BACK):
        versions = versions.join(store.read_all(loads.TAKEN_BACK).withColumnRenamed("file_name", "source_file"), file, "left_anti")
    marked = versions.join(files.select(F.col("file_name").alias("source_file"), "arrived_at", F.lit(True).alias("bad")), file, "left")
    order = [F.expr(e) for e in APPLIED]
    last = last_wins(marked, LISTING_KEY, order).where("bad").select(
        *LISTING_KEY, F.col("source_file").alias("undone_file"), F.col("location").alias("undone_location"), F.col("listing_ts").alias("undone_ts")
    )
    left = last_wins(marked.where("bad IS NULL"), LISTING_KEY, order).select(*LISTINGS.names)
    foreign = stored.join(last, LISTING_KEY, "left_semi").join(versions, loads.VERSION_KEY, "left_anti")
    change = F.when(F.col("source_file").isNull(), "removed").otherwise("restored")
    return last.join(foreign, LISTING_KEY, "left_anti").join(left, LISTING_KEY, "left").withColumn("change", change)
