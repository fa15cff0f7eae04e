"""Running counts over streamed drop files.

``start_quality_counts`` is a native stateful streaming aggregation (state
kept in the checkpoint's state store, so counts survive restarts); the
grouping key is the arrival hour, so state grows with hours, not files.

``start_hourly_listing_counts`` needs an exact distinct count, which
streaming aggregation does not offer, so each micro-batch appends a
pre-aggregated delta (location, ts_hour, listing_id, rows) under its batch
id (a replay overwrites its own delta), and ``hourly_listing_counts`` folds
the deltas on read.  Late rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourloom.functions.timefns import floor_hour
from hourloom.operators.store import TableStore
from hourloom.sources import drops as drop_src


def file_verdicts(stream: DataFrame) -> DataFrame:
    """Per streamed drop file: arrival hour, accepted, data lines."""
    parsed = drop_src.parse_drops(stream)
    return parsed.select(
        floor_hour("arrived_at").alias("arrival_hour"),
        "accepted",
        "data_rows",
    )


def quality_counts(verdicts: DataFrame) -> DataFrame:
    """Per arrival hour: files, rejected files, empty files, data lines, and
    data lines of accepted files (works on a stream or a batch)."""
    return verdicts.groupBy("arrival_hour").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(~F.col("accepted")).cast("long").alias("rejected_files"),
        F.count_if(F.col("data_rows") == 0).cast("long").alias("empty_files"),
        F.sum("data_rows").cast("long").alias("data_rows"),
        F.sum(F.when(F.col("accepted"), F.col("data_rows")).otherwise(0)).cast("long").alias("accepted_rows"),
    )


def start_quality_counts(stream: DataFrame, store: TableStore, checkpoint: str, table: str = "drop_quality_counts", available_now: bool = True) -> StreamingQuery:
    """Stateful streaming aggregation of drop quality per arrival hour.

    In complete mode every micro-batch emits all hours (one row each), and
    the batch publishes them as version ``k + 1`` of ``table``; a replayed
    batch finds its version complete and is skipped.
    """

    def publish(counts: DataFrame, batch_id: int) -> None:
        store.publish(counts, table, version=batch_id + 1)

    writer = (
        quality_counts(file_verdicts(stream))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
    return writer.start()


def listing_deltas(batch: DataFrame) -> DataFrame:
    """Accepted drop rows of a batch, reduced to (location, ts_hour,
    listing_id) with the number of rows each."""
    rows = drop_src.drop_rows(drop_src.parse_drops(batch), accepted_only=True)
    return rows.groupBy("location", floor_hour("listing_ts").alias("ts_hour"), "listing_id").agg(
        F.count(F.lit(1)).alias("rows")
    )


def start_hourly_listing_counts(stream: DataFrame, delta_folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's listing deltas under ``batch_id=<k>``;
    replaying a batch overwrites only its own delta."""

    def write(batch: DataFrame, batch_id: int) -> None:
        listing_deltas(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy("batch_id").parquet(delta_folder)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="15 seconds")
    return writer.start()


def hourly_listing_counts(spark: SparkSession, delta_folder: str) -> DataFrame:
    """Fold the deltas: rows and distinct listings per (location, ts_hour)."""
    deltas = spark.read.parquet(delta_folder)
    per_key = deltas.groupBy("location", "ts_hour", "listing_id").agg(F.sum("rows").alias("rows"))
    return per_key.groupBy("location", "ts_hour").agg(
        F.sum("rows").cast("long").alias("drop_rows"),
        F.count(F.lit(1)).alias("distinct_listings"),
    )
