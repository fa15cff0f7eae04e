"""Structured Streaming ingestion of drop files and weather responses.

Sources are file streams with a fixed schema.  Each micro-batch adds its rows
to a keyed raw table in ``foreachBatch``, under a label made of the stream's id
and the batch's number.  Spark keeps that id in the checkpoint, so a batch
replayed after a crash between its write and its checkpoint commit finds its
label and is skipped, while a new checkpoint starts a new stream even at the
same path.  Restarts never apply a file twice or lose one, and other loads may
write to the same tables between runs.  No watermark is used: late rows are
never dropped.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourloom.operators.store import TableStore
from hourloom.plans import loads
from hourloom.schemas import DROP_FILES, PAYLOADS
from hourloom.sources import drops as drop_src
from hourloom.sources import weather as weather_src
from hourloom.sources.dropwriter import file_base_name

# Drop files apply in the order they arrived, ties by name.
ARRIVAL_ORDER = ["arrived_at", "file_name"]

BatchFn = Callable[[DataFrame, int], None]


def drop_rows_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed drop rows (file_name, arrived_at, content) from
    Parquet files in ``folder``, in file arrival order."""
    reader = spark.readStream.schema(DROP_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def csv_folder_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Stream of raw CSV drop files in ``folder``: one row per file with its
    base name, modification time as arrival time, and whole text.

    Each file keeps its own header, so columns are matched by name later
    instead of by position.  With ``archive_dir``,
    files are moved there after their batch commits (the checkpoint, not the
    archive, is what guarantees each file is consumed once).
    """
    reader = spark.readStream.format("text").option("wholetext", "true").option("pathGlobFilter", "*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    raw = reader.load(folder)
    return raw.select(
        file_base_name().alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("content"),
    )


def payload_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landed weather responses from Parquet files in ``folder``."""
    reader = spark.readStream.schema(PAYLOADS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def batch_label(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for a batch that no batch of another checkpoint has."""
    stream = json.loads(spark.read.text(f"{checkpoint}/metadata").first().value)["id"]
    return f"{stream}-{batch_id}"


def listing_batch_merger(store: TableStore, initial: DataFrame, checkpoint: str, run_ts: dt.datetime | None) -> BatchFn:
    """foreachBatch function merging a micro-batch of drop files into the raw
    listings table (accepted files in arrival order, later file wins per
    listing_id) and quarantining rejected files.

    Rows are stamped with ``run_ts``, or with the time of their batch when it
    is None.
    """
    table = loads.listings_table(store, initial).seed(bucketed=False)

    def merge(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(store.spark, checkpoint, batch_id)
        if table.has_batch(label):
            return  # replay of a batch that is already stored
        parsed = drop_src.for_reuse(drop_src.parse_drops(batch)).persist()
        try:
            store.append(drop_src.rejected_files(parsed), f"{table.name}__quarantine", label)
            table.merge(loads.stamped(loads.listing_batch(parsed, ARRIVAL_ORDER), run_ts or _now()), label)
        finally:
            parsed.unpersist()

    return merge


def weather_batch_merger(store: TableStore, initial: DataFrame, checkpoint: str, run_ts: dt.datetime | None) -> BatchFn:
    """foreachBatch function merging a micro-batch of weather responses into
    the raw weather table.  A fetch_id already consumed by an earlier batch or
    load is ignored.

    The ledger of consumed ids is written last, so that a batch replayed after a
    crash on the way doesn't take its own ids for consumed ones.
    """
    table = loads.weather_table(store, initial).seed(bucketed=False)
    ledger = f"{table.name}__consumed_payloads"

    def merge(batch: DataFrame, batch_id: int) -> None:
        label = batch_label(store.spark, checkpoint, batch_id)
        if store.has_label(ledger, label):
            return
        fresh = weather_src.distinct_payloads(loads.unseen(batch, store, [ledger], ["fetch_id"]))
        decoded = weather_src.decode_payloads(fresh).persist()
        try:
            now = run_ts or _now()
            store.append(loads.rejected_payloads(decoded), f"{table.name}__quarantine", label)
            table.merge(loads.stamped(loads.weather_batch(decoded), now), label)
            store.append(decoded.select("fetch_id", F.lit(now).cast("timestamp").alias("consumed_at")), ledger, label)
        finally:
            decoded.unpersist()

    return merge


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def start_listing_stream(
    stream: DataFrame,
    store: TableStore,
    initial: DataFrame,
    checkpoint: str,
    run_ts: dt.datetime | None = loads.DEFAULT_RUN_TS,
    available_now: bool = True,
    processing_time: str = "15 seconds",
    wrap: Callable[[BatchFn], BatchFn] | None = None,
) -> StreamingQuery:
    """Start merging a drop stream into the raw listings table.

    ``available_now`` drains what has landed and stops; otherwise the query
    polls every ``processing_time``.  ``wrap`` may decorate the batch
    function (for example to add metrics).
    """
    fn = listing_batch_merger(store, initial, checkpoint, run_ts)
    if wrap is not None:
        fn = wrap(fn)
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def start_weather_stream(
    stream: DataFrame,
    store: TableStore,
    initial: DataFrame,
    checkpoint: str,
    run_ts: dt.datetime | None = loads.DEFAULT_RUN_TS,
    available_now: bool = True,
    processing_time: str = "15 seconds",
    wrap: Callable[[BatchFn], BatchFn] | None = None,
) -> StreamingQuery:
    """Start merging a weather-response stream into the raw weather table."""
    fn = weather_batch_merger(store, initial, checkpoint, run_ts)
    if wrap is not None:
        fn = wrap(fn)
    writer = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
