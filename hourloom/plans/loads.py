"""Keyed, repeatable loads of drops and weather responses into raw tables.

Pure plan functions (``listing_batch``, ``merge_listings``, ...) build the
merged tables as DataFrames.  ``load_listings`` and ``load_weather`` add the
side effects of a real load, in a crash-safe order: quarantine rejected
inputs, merge the accepted rows into the stored table, and only then record
the consumed inputs, so a crash before the ledger write replays the same
inputs onto the same result.  Tables, ledgers and quarantine last from run
to run in their store; each load adds only its own rows to them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourloom.operators.keyed import KeyedTable
from hourloom.operators.merge import last_wins, rows_among, upsert
from hourloom.operators.store import TableStore
from hourloom.schemas import LISTING_COLUMNS, LISTING_KEY, LISTINGS, WEATHER, WEATHER_KEY, WEATHER_MEASURES
from hourloom.sources import drops as drop_src
from hourloom.sources import weather as weather_src
from hourloom.sources.dropwriter import list_drop_folder, read_drop_folder
from hourloom.sources.fetch import Transport, fetch_payloads, http_transport
from hourloom.sources.folders import Folder

DEFAULT_RUN_TS = dt.datetime(2026, 3, 3, 0, 0, 0, tzinfo=dt.timezone.utc)

DROP_APPLY_ORDER = ["file_name", "arrived_at"]
PAYLOAD_APPLY_ORDER = ["requested_at", "fetch_id"]


# ---------------------------------------------------------------- listings


def listing_batch(parsed: DataFrame, order: list[str] = DROP_APPLY_ORDER) -> DataFrame:
    """Winning row per listing_id among accepted files: the row of the file
    applied last (greatest ``order``), whatever its listing_ts.  Columns:
    the eight listing columns, source_file, arrived_at."""
    rows = drop_src.drop_rows(parsed, accepted_only=True).withColumnRenamed("source_file", "file_name")
    won = last_wins(rows.drop("line_no"), LISTING_KEY, order)
    return won.select(*LISTING_COLUMNS, F.col("file_name").alias("source_file"), "arrived_at")


def merge_listings(target: DataFrame, batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Upsert the winning drop rows into the raw listings table."""
    return upsert(target.select(*LISTINGS.names), batch.select(*LISTING_COLUMNS, "source_file"), LISTING_KEY, run_ts)


def listings_table(store: TableStore, initial: DataFrame | None = None) -> KeyedTable:
    """The stored raw listings table."""
    return KeyedTable(store, "vehicle_listings", LISTINGS, LISTING_KEY, initial)


def stamped(batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Rows with the time of the run that writes them."""
    return batch.withColumn("ingested_at", F.lit(run_ts).cast("timestamp"))


def unseen(inputs: DataFrame, store: TableStore, names: list[str], keys: list[str]) -> DataFrame:
    """Inputs whose keys none of the named ledgers holds."""
    for name in names:
        if store.exists(name):
            inputs = inputs.join(store.read_all(name).select(*keys), keys, "left_anti")
    return inputs


@dataclass
class LoadResult:
    table: DataFrame
    report: DataFrame
    #: The rows that were merged, one per key.
    batch: DataFrame


#: Every version of the listings that undoable loads wrote or overwrote, and
#: the files that were taken back.
VERSIONS, TAKEN_BACK = "vehicle_listings__versions", "vehicle_listings__taken_back"
VERSION_KEY = [*LISTING_KEY, "source_file", "ingested_at"]


def keep_versions(table: KeyedTable, parsed: DataFrame, run_ts: dt.datetime) -> None:
    """Keep the rows of all accepted files, and the stored rows that they are
    about to overwrite unless those are kept already."""
    store = table.store
    load = store.next_version(VERSIONS)
    rows = stamped(drop_src.drop_rows(parsed, accepted_only=True), run_ts).select(*LISTINGS.names, "arrived_at")
    overwritten = rows_among(table.read(), rows, LISTING_KEY)
    if store.exists(VERSIONS):
        overwritten = overwritten.join(store.read_all(VERSIONS).select(*VERSION_KEY), VERSION_KEY, "left_anti")
    versions = rows.unionByName(overwritten, allowMissingColumns=True)
    store.append(versions.withColumn("load", F.lit(load).cast("long")), VERSIONS, version=load)


def load_listings(
    store: TableStore, drop_files: DataFrame, initial: DataFrame | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS, undoable: bool = False
) -> LoadResult:
    """Validate every drop that was neither consumed nor rejected before,
    quarantine rejected files with their reason, merge accepted files in name
    order, then mark them consumed.  The report counts rows submitted.

    An ``undoable`` load also keeps what ``undo.take_back`` needs.  Files that
    were taken back don't load again.
    """
    table = listings_table(store, initial)
    ledger, quarantine = f"{table.name}__consumed_drops", f"{table.name}__quarantine"
    pending = unseen(drop_files, store, [ledger, quarantine, TAKEN_BACK], ["file_name", "arrived_at"])
    parsed = drop_src.for_reuse(drop_src.parse_drops(pending)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.append(drop_src.rejected_files(parsed), quarantine)
        if undoable:
            keep_versions(table, parsed, run_ts)
        batch = table.merge(stamped(listing_batch(parsed), run_ts))
        store.append(parsed.where("accepted").select("file_name", "arrived_at", F.lit(run_ts).cast("timestamp").alias("consumed_at")), ledger)
        report = parsed.agg(
            F.lit(table.name).alias("table_name"),
            F.coalesce(F.sum(F.when(F.col("accepted"), F.col("data_rows")).otherwise(0)), F.lit(0)).cast("long").alias("rows_submitted"),
            F.count_if(~F.col("accepted")).cast("long").alias("inputs_rejected"),
        )
        report = store.publish(report, f"{table.name}__load_report")
    finally:
        parsed.unpersist()
    return LoadResult(table.read(), report, batch)


def load_folder(store: TableStore, incoming: str, processed: str, initial: DataFrame | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Load every ``*.csv`` file directly in ``incoming``, then move the loaded
    ones to ``processed``; returns the raw listings table.

    Files move only once their rows and their ledger entries are stored.  A run
    that stops before that leaves them where they are, and the next one moves
    those that the ledger names without loading them again.  Rejected files stay
    for someone to mend: they are read again when they change.
    """
    folder = Folder(store.spark, incoming)
    table = listings_table(store, initial)
    if not folder.holds(".csv"):
        return table.read()
    result = load_listings(store, read_drop_folder(store.spark, incoming), initial, run_ts)
    # a file that changed since it was read has another time of arrival
    stored = store.read_all(f"{table.name}__consumed_drops")
    loaded = list_drop_folder(store.spark, incoming).join(stored, ["file_name", "arrived_at"], "left_semi")
    names = loaded.select("file_name").repartition("file_name")  # few partitions, as each comes by a job of its own
    folder.move((r.file_name for r in names.toLocalIterator()), processed)
    return result.table


def salvageable(parsed: DataFrame) -> DataFrame:
    """The rows that apply when rejected files give their good lines: all of
    accepted files, and of rejected ones with a whole header each line that is
    filled and valid and shares its listing_id with no other of its file."""
    files = parsed.select("file_name", "arrived_at", "accepted", F.when(F.col("header_ok"), F.col("rows")).alias("rows"))
    good = F.col("accepted") | (~F.col("r.has_empty") & ~drop_src.has_bad(F.col("r")) & ~F.col("repeated"))
    lines = drop_src.marked_lines(files)
    return lines.where(good).select("file_name", "arrived_at", "accepted", "r.line_no", *[f"r.{c}" for c in LISTING_COLUMNS])


def salvage_listings(store: TableStore, drop_files: DataFrame, initial: DataFrame | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Load drop files with the good lines of rejected ones, all in name order,
    so that a salvaged line never replaces a row from a later file.

    Bad lines go to quarantine with their problem.  Returns the rows that won
    although their file was rejected; ``was_missing`` says whether no accepted
    file and no stored row had the listing.
    """
    table = listings_table(store, initial)
    before = table.read()
    parsed = drop_src.for_reuse(drop_src.parse_drops(drop_files)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        lines = store.publish(salvageable(parsed), f"{table.name}__salvage_lines")
        salvaged = lines.where("NOT accepted").select("file_name", "arrived_at", "line_no")
        bad = drop_src.rejected_lines(parsed).join(salvaged, ["file_name", "arrived_at", "line_no"], "left_anti")
        store.publish(bad, f"{table.name}__bad_lines")
    finally:
        parsed.unpersist()
    won = last_wins(lines, LISTING_KEY, DROP_APPLY_ORDER).withColumnRenamed("file_name", "source_file")
    won = store.publish(won, f"{table.name}__salvage")
    table.merge(stamped(won, run_ts))
    known = before.select(*LISTING_KEY).union(lines.where("accepted").select(*LISTING_KEY)).distinct().withColumn("known", F.lit(True))
    return won.where("NOT accepted").join(known, LISTING_KEY, "left").select(
        *LISTING_COLUMNS, "source_file", F.col("line_no").cast("int").alias("line_no"), F.col("known").isNull().alias("was_missing")
    )


def listing_versions(listings: DataFrame, drop_files: DataFrame) -> DataFrame:
    """Every version of each listing with the span in which it was current.

    A stored row starts at its load time, a dropped one when its file arrived.
    Of versions that start together the one applied last counts, and a version
    equal to the one before it is part of it.
    """
    parsed = drop_src.parse_drops(drop_files)
    # files with equal name and time of arrival follow each other by their text
    same_file = Window.partitionBy("file_name", "arrived_at").orderBy("content")
    placed = parsed.withColumn("place", F.row_number().over(same_file))
    dropped = placed.select("file_name", "arrived_at", "place", F.explode(F.when(F.col("accepted"), F.col("rows"))).alias("r")).select(
        *[f"r.{c}" for c in LISTING_COLUMNS], F.col("file_name").alias("source_file"), F.col("arrived_at").alias("valid_from"), "place"
    )
    stored = listings.select(*LISTING_COLUMNS, "source_file", F.col("ingested_at").alias("valid_from"), F.lit(0).alias("place"))
    # dealt by listing once, for the versions that start together and for the history
    versions = stored.unionByName(dropped).repartition(*LISTING_KEY)
    starts = last_wins(versions, [*LISTING_KEY, "valid_from"], [F.col("place") > 0, "source_file", "place"])
    history = Window.partitionBy(*LISTING_KEY).orderBy("valid_from")
    values = F.struct(*[c for c in LISTING_COLUMNS if c not in LISTING_KEY])
    changed = starts.withColumn("same", F.lag(values).over(history).eqNullSafe(values) & F.lag(F.lit(True)).over(history).isNotNull()).where("NOT same")
    return changed.select(
        *LISTING_KEY,
        F.row_number().over(history).alias("version"),
        "valid_from",
        F.lead("valid_from").over(history).alias("valid_to"),
        *[c for c in LISTING_COLUMNS if c not in LISTING_KEY],
        "source_file",
    )


# ----------------------------------------------------------------- weather


def weather_batch(decoded: DataFrame) -> DataFrame:
    """Winning hourly row per (location, ts_hour) among accepted responses:
    the one applied last (requested_at, then fetch_id); its NULLs kept."""
    # an hour that doesn't parse has no key and can't be stored
    flat = weather_src.flatten_decoded(decoded).where(F.col("ts_hour").isNotNull())
    won = last_wins(flat, WEATHER_KEY, PAYLOAD_APPLY_ORDER)
    return won.select(*WEATHER_KEY, *WEATHER_MEASURES)


def merge_weather(target: DataFrame, batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Upsert hourly weather rows, replacing whole rows (NULLs included)."""
    return upsert(target.select(*WEATHER.names), batch, WEATHER_KEY, run_ts)


def weather_table(store: TableStore, initial: DataFrame | None = None) -> KeyedTable:
    """The stored raw weather table."""
    return KeyedTable(store, "weather_hourly", WEATHER, WEATHER_KEY, initial)


def rejected_payloads(decoded: DataFrame) -> DataFrame:
    """Rejected responses with their status, reason and text."""
    return decoded.where(~F.col("accepted")).select("fetch_id", "location", "requested_at", "status", "reason", "body")


def load_weather(store: TableStore, payloads: DataFrame, initial: DataFrame | None = None, run_ts: dt.datetime = DEFAULT_RUN_TS) -> LoadResult:
    """Decode responses not consumed before (a repeated fetch_id once),
    quarantine failed ones with their status and reason, merge accepted
    hours, then mark responses consumed."""
    table = weather_table(store, initial)
    ledger = f"{table.name}__consumed_payloads"
    pending = weather_src.distinct_payloads(unseen(payloads, store, [ledger], ["fetch_id"]))
    decoded = weather_src.decode_payloads(pending).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        store.append(rejected_payloads(decoded), f"{table.name}__quarantine")
        batch = table.merge(stamped(weather_batch(decoded), run_ts))
        store.append(decoded.select("fetch_id", F.lit(run_ts).cast("timestamp").alias("consumed_at")), ledger)
        report = decoded.agg(
            F.lit(table.name).alias("table_name"),
            F.coalesce(F.sum(F.when(F.col("accepted"), F.col("hours")).otherwise(0)), F.lit(0)).cast("long").alias("rows_submitted"),
            F.count_if(~F.col("accepted")).cast("long").alias("inputs_rejected"),
        )
        report = store.publish(report, f"{table.name}__load_report")
    finally:
        decoded.unpersist()
    return LoadResult(table.read(), report, batch)


def fetch_and_load(store: TableStore, locations: DataFrame, initial: DataFrame | None, run_ts: dt.datetime, transport: Transport = http_transport) -> LoadResult:
    """Request the weather of every place once, land the responses, and merge
    the accepted ones into the raw weather table.

    A failed or rejected response is quarantined with its status and reason and
    doesn't stop the others.
    """
    fetched = store.append(fetch_payloads(locations, run_ts, transport), "weather_payloads")
    return load_weather(store, fetched, initial, run_ts)


def merged_listings(drop_files: DataFrame, target: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS, buckets: int | None = None) -> DataFrame:
    """The raw listings table after applying every drop (no side effects).

    A target dealt by key into so many ``buckets`` stays dealt."""
    batch = listing_batch(drop_src.parse_drops(drop_files))
    return merge_listings(target, batch.repartition(buckets, *LISTING_KEY) if buckets else batch, run_ts)


def merged_weather(payloads: DataFrame, target: DataFrame, run_ts: dt.datetime = DEFAULT_RUN_TS, buckets: int | None = None) -> DataFrame:
    """The raw weather table after applying every response (no side effects);
    ``buckets`` as in ``merged_listings``."""
    batch = weather_batch(weather_src.decode_payloads(weather_src.distinct_payloads(payloads)))
    return merge_weather(target, batch.repartition(buckets, *WEATHER_KEY) if buckets else batch, run_ts)
