"""Global ranking without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
``global_rank`` instead range-sorts in parallel, numbers rows inside each
sorted partition, and adds the row counts of all earlier partitions (one
small row per partition, broadcast back).  The order columns must form a
total order (a key), so the numbering is deterministic on recomputation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` (bigint, from 1) numbering rows in ``order``."""
    # written once to the shared checkpoint folder: both the per-partition
    # counts and the numbering read the same rows, and no executor memory
    # stays pinned after the job
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).select("_pid", "_off")
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), _LOCAL_BITS)
    ranked = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_off") + local + 1).cast("long"))
    return ranked.drop("_pid", "_mono", "_off")
