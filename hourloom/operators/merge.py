"""Keyed merges: last-wins reduction and upsert into a keyed table.

Both are pure DataFrame functions; writing the result is the caller's job
(see ``operators.store``), because a Parquet table cannot be overwritten
while it is being read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits in the filter of a set of keys: 8,192 bitmaps of 512 words of 64 bits,
#: 32 MB when all are in use.
FILTER_BITS = 1 << 28
#: Partitions that make these bitmaps: decoding them costs far more than their
#: size tells, so Spark must not put them together.
FILTER_PARTS = 64


def last_wins(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (lexicographic).

    A hash aggregate with ``max_by`` over a struct of the order columns, so
    each task pre-reduces its rows before the shuffle (no full sort, no
    window); a key held by a third of the rows still shuffles one partial
    row per task.
    """
    cols = [c for c in df.columns if c not in keys]
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    winner = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order_cols))
    return df.groupBy(*keys).agg(winner.alias("_w")).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in cols])


def _with_candidates(rows: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with ``_candidate``: false where surely no row of ``others`` has
    their key, by a bit for each key's hash."""
    slot = F.pmod(F.xxhash64(*keys), F.lit(FILTER_BITS))
    bitmap, place = F.shiftright(slot, 15).cast("int"), slot.bitwiseAND(F.lit((1 << 15) - 1))
    # dealt by bitmap first, so that each is built once instead of in every task
    dealt = others.select(bitmap.alias("_bitmap"), place.alias("_place")).repartition(FILTER_PARTS, "_bitmap")
    bitmaps = dealt.groupBy("_bitmap").agg(F.bitmap_construct_agg("_place").alias("_bytes"))
    # as numbers of 64 bits, which are quick to test; their first byte holds the highest bits
    words = F.expr("transform(sequence(0, 511), w -> cast(conv(hex(substring(_bytes, w * 8 + 1, 8)), 16, -10) AS long))")
    marked = rows.withColumn("_bitmap", bitmap).join(F.broadcast(bitmaps.select("_bitmap", words.alias("_words"))), "_bitmap", "left")
    word, bit = F.shiftright(place, 6).cast("int"), place.bitwiseAND(F.lit(63)).bitwiseXOR(F.lit(56)).cast("int")
    candidate = F.coalesce(F.getbit(F.get("_words", word), bit) == 1, F.lit(False))
    return marked.withColumn("_candidate", candidate).drop("_bitmap", "_words")


def rows_among(rows: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of a large table whose key ``others`` has. Only rows that pass
    a filter of these keys are shuffled."""
    found = _with_candidates(rows, others, keys).where("_candidate").drop("_candidate")
    return found.join(others.select(*keys), keys, "left_semi").select(*rows.columns)


def rows_beside(rows: DataFrame, others: DataFrame, keys: list[str]) -> DataFrame:
    """The other rows: those whose key ``others`` lacks, NULL keys included."""
    marked = _with_candidates(rows, others, keys)
    unsure = marked.where("_candidate").drop("_candidate").join(others.select(*keys), keys, "left_anti")
    return marked.where("NOT _candidate").drop("_candidate").unionByName(unsure).select(*rows.columns)


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: list[str],
    run_ts: dt.datetime | None = None,
    stamp_col: str | None = "ingested_at",
) -> DataFrame:
    """Insert new keys, replace every column of existing keys, keep the rest.

    ``batch`` must hold one row per key (apply ``last_wins`` first).  Batch
    rows are stamped with ``run_ts`` in ``stamp_col``, whether or not any
    value changed; a NULL in the batch replaces the stored value.  Merging
    the same batch twice gives the same table.
    """
    stamped = batch
    if stamp_col is not None:
        stamped = batch.withColumn(stamp_col, F.lit(run_ts).cast("timestamp"))
    stamped = stamped.select(*target.columns)
    # Spark broadcasts the keys when their size in bytes allows it
    kept = target.join(stamped.select(*keys), keys, "left_anti")
    return kept.unionByName(stamped)
