"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected ``target / source size`` times in the
mix. The expected copies are summed over the source's documents in order of
size; one random offset is added, and a document is emitted once for every
integer boundary that its stretch of the sum crosses. Sorting by size makes
every stretch of the sum hold documents of like size, so the words taken stay
within about one document of the target.

Where a few long documents make up much of a source, one document is a lot. So
documents are sampled in bands of size, the longest first, and the expected
copies of each band share what the bands before have left of the target. What
long documents miss or exceed is made up by shorter ones, and over all offsets
each document still gets its expected copies. A source has few documents that
hold over a 1024th of its words, so their sizes are handled as one short array.

The running sum needs a document's rank in its source. Range partitions sorted
by (source, size, id) give it: the row's place in its partition plus the
counts of the partitions before. A source that holds most rows spans many
partitions, and no task sees a whole source.

Defined results: a NULL size counts as 0; NULL is a source of its own; a
source without words has target 0 and is not taken; rows equal in all columns
are sampled each on its own; an empty table gives an empty result. The ranks
follow from the data alone, so reruns agree.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from hourloom.llm.common import text_or_empty, word_count, written
from hourloom.session import configure
from hourloom.sources.tables import read_table

#: Weights that the sources take in turn, in order of their names.
WEIGHTS = (5, 2, 1)
#: A source is repeated this often at most.
MAX_REPEATS = 3
SEED = 17
#: Bands of long documents: those over this part of their source's size.
PARTS = (4, 16, 64, 256, 1024)


def capped_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source (source, weight, source_size).

    The sources share the sum of all sizes by weight; none gets more than
    ``max_repeats`` times its size, and what is cut off is shared again among
    the others. That ends with every uncapped source at one common multiple of
    its weight. Sources reach their cap in order of size / weight, and capping
    one more raises the multiple just as long as that cap binds, so the
    multiple is the largest over all lengths of that order. One row per source
    meets in one task.
    """
    order = W.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(W.unboundedPreceding, -1)
    onward = order.rowsBetween(0, W.unboundedFollowing)
    everything = order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    cap = F.col("source_size") * max_repeats
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0))
    return (
        sources.withColumn("multiple", left / F.sum("weight").over(onward))
        .withColumn("target", F.least(cap.cast("double"), F.max("multiple").over(everything) * F.col("weight")))
        .drop("multiple")
    )


def mix(
    docs: DataFrame,
    size: Column,
    source: str = "source",
    doc_id: str = "doc_id",
    weights: tuple[int, ...] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Decide how often each document enters the mix.

    Returns one row per document: ``row`` (a struct of all input columns),
    size, source_size, target (both of its source) and copies.
    """
    placed = written(
        docs.select(
            F.struct("*").alias("row"),
            F.col(source).alias("source"),
            F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
            F.col(doc_id).alias("doc_id"),
        )
        .repartitionByRange("source", "size", "doc_id")
        .sortWithinPartitions("source", "size", "doc_id")
        # partition number in the upper 31 bits, row number in the lower 33
        .withColumn("place", F.monotonically_increasing_id())
        .drop("doc_id"),
        "mix_order",
    )
    part = F.shiftright("place", 33)
    runs = placed.groupBy("source", part.alias("part")).agg(
        F.min("place").alias("first_place"), F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size")
    )
    earlier = W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = runs.select(
        F.col("source").alias("run_source"),
        "part",
        (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first_place")).alias("shift"),
    )
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = runs.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    targets = capped_targets(sources, max_repeats).withColumnRenamed("source", "target_source")
    starts = starts.join(targets, F.col("run_source").eqNullSafe(F.col("target_source")))

    ranked = placed.join(
        starts, F.col("source").eqNullSafe(F.col("run_source")) & (part == F.col("part"))
    ).withColumn("rank", F.col("place") + F.col("shift"))
    # the offset has few binary digits, so that whole rates stay whole
    offset = F.lit(random.Random(seed).randrange(1 << 16) / (1 << 16))
    rates = band_rates(ranked, offset, max_repeats)
    rate = F.element_at("rates", band(F.col("size"), F.col("source_size")))
    return ranked.join(rates, F.col("source").eqNullSafe(F.col("rated_source"))).select(
        "row", "size", "source_size", "target", copies(F.col("rank"), rate, offset).alias("copies")
    )


def copies(rank: Column, rate: Column, offset: Column) -> Column:
    """The integer boundaries that a document's stretch of the sum crosses."""
    return F.floor((rank + 1) * rate + offset) - F.floor(rank * rate + offset)


def band(size: Column, source_size: Column) -> Column:
    """Number of a document's band of size, from 1 for the longest."""
    return sum((F.when(size * part > source_size, 0).otherwise(1) for part in PARTS), F.lit(1))


def band_rates(ranked: DataFrame, offset: Column, max_repeats: int) -> DataFrame:
    """Expected copies of a document in each band, one row per source:
    rated_source, rates."""
    is_long = F.col("size") * PARTS[-1] > F.col("source_size")
    rows = ranked.groupBy(F.col("source").alias("rated_source"), "source_size", "target").agg(
        F.collect_list(F.when(is_long, F.struct("rank", "size"))).alias("long")
    )
    rows = rows.withColumns({"left_words": F.col("target"), "left_size": F.col("source_size")})
    for i in range(1, len(PARTS) + 2):
        even = F.when(F.col("left_size") > 0, F.col("left_words") / F.col("left_size")).otherwise(0.0)
        rows = rows.withColumn(f"rate_{i}", F.greatest(F.lit(0.0), F.least(even, F.lit(float(max_repeats)))))
        rows = rows.withColumn("held", F.filter("long", lambda d: band(d["size"], F.col("source_size")) == i))
        taken = F.aggregate("held", F.lit(0).cast("long"), lambda n, d: n + d["size"] * copies(d["rank"], F.col(f"rate_{i}"), offset))
        size = F.aggregate("held", F.lit(0).cast("long"), lambda n, d: n + d["size"])
        rows = rows.withColumns({"left_words": F.col("left_words") - taken, "left_size": F.col("left_size") - size})
    return rows.select("rated_source", F.array(*[f"rate_{i}" for i in range(1, len(PARTS) + 2)]).alias("rates"))


def emitted(decisions: DataFrame) -> DataFrame:
    """The mix itself: the input's columns, each document as often as taken."""
    return (
        decisions.filter("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
        .select("row.*")
    )


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    configure(spark)
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    return mix(docs, F.col("size")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
