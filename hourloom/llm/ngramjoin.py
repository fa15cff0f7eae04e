"""Near-duplicate join: documents whose word n-gram sets are similar.

1. Each text becomes its set of hashed word n-grams (letters and digits,
   lower case), and that set becomes MinHash band keys. Bands and rows per
   band are chosen for a target recall at the similarity asked for.
2. Documents with equal sets form a class; one of each class goes on, so a
   large group of copies costs no more than one document.
3. Documents shuffle on their band keys. Each ties to the smallest id that
   shares a key with it, one edge a key instead of one a pair; connected
   components of these edges hold every pair of candidates.
4. Within a component all pairs are verified on the full n-gram sets. A large
   component is cut into blocks, and each pair of blocks is a group of its
   own, so no task holds more than two blocks. Only counts of links and one
   tie a document leave a task, never the pairs.

Defined results: NULL text counts as empty; texts without words are like no
other; texts with fewer words than n are one n-gram; repeated rows are copies
of one another; rows without id only join copies of their text; an empty
table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.llm.common import text_or_empty, written
from hourloom.llm.components import components
from hourloom.session import configure
from hourloom.sources.tables import read_table

N = 5
SIMILARITY = 0.8
RECALL = 0.995
MOST_BANDS = 32
#: Documents and characters of a block of a component.
BLOCK_ROWS = 256
BLOCK_CHARS = 8_000_000

NOT_WORD = re.compile(r"[\W_]+")
#: Odd multiplier of the polynomial byte hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def choose_bands(similarity: float = SIMILARITY, recall: float = RECALL, most_bands: int = MOST_BANDS) -> tuple[int, int]:
    """Bands and rows: as many rows as still find pairs at ``similarity`` with
    probability ``recall``, then as few bands as that takes."""
    rows = 1
    while 1 - (1 - similarity ** (rows + 1)) ** most_bands >= recall:
        rows += 1
    bands = 1
    while 1 - (1 - similarity**rows) ** bands < recall and bands < most_bands:
        bands += 1
    return bands, rows


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def ngrams(text: str, n: int = N) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word n-grams."""
    words = NOT_WORD.sub(" ", text.lower()).strip()
    if not words:
        return np.empty(0, dtype=np.uint64)
    data = np.frombuffer(words.encode("utf-8", "replace"), dtype=np.uint8)
    spaces = np.flatnonzero(data == 32)
    starts, ends = np.append(0, spaces + 1), np.append(spaces, len(data))
    if len(starts) > n:
        starts, ends = starts[: 1 - n or None], ends[n - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    # hash of bytes i to j: a difference of prefix sums, moved back to place 0
    sums = np.append(np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(data)), dtype=np.uint64))
    return np.unique(_mixed((sums[ends] - sums[starts]) * _powers(INVERSE, len(data))[starts]))


def band_keys(grams: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band from ``bands * rows`` minimum hashes."""
    draw = np.random.default_rng(7)
    multipliers = draw.integers(0, 1 << 31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    masks = draw.integers(0, 1 << 32, bands * rows, dtype=np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.array([((short ^ m) * a).min() for a, m in zip(multipliers, masks, strict=True)], dtype=np.uint64)
    key = np.arange(1, bands + 1, dtype=np.uint64)
    for r in range(rows):
        key = _mixed(key * np.uint64(BASE) + least[r::rows])
    return key.view(np.int64)


def _signatures(bands: int, rows: int, n: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            grams = [ngrams(t, n) for t in pdf["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": pdf["doc_id"].astype("Int64"),
                    # two sums of differently mixed hashes stand for the set
                    "set_key": [
                        int(g.sum(dtype=np.uint64)).to_bytes(8, "big") + int(_mixed(g).sum(dtype=np.uint64)).to_bytes(8, "big") if len(g) else None
                        for g in grams
                    ],
                    "keys": [band_keys(g, bands, rows) if len(g) else None for g in grams],
                }
            )

    return run


def similar_pairs(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Symmetric matrix: which of the sets are at least that similar."""
    sizes = np.array([len(s) for s in sets])
    grams, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = max(64, (1 << 22) // len(sets))
    for at in range(0, len(grams), width):
        lo, hi = np.searchsorted(column, [at, at + width])
        has = np.zeros((len(sets), min(width, len(grams) - at)), dtype=np.float32)
        has[row[lo:hi], column[lo:hi] - at] = 1
        common += has @ has.T
    return common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6


def _verify(similarity: float, n: int):
    """For each group of rows (sorted by group): links and a tie per document."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        for pdf in batches:
            yield from pdf.itertuples(index=False)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for _, group in groupby(rows(batches), key=lambda r: (r.component, r.low, r.high)):
            own = list(group)
            alike = similar_pairs([ngrams(r.text, n) for r in own], similarity)
            blocks, ids = np.array([r.block for r in own]), np.array([r.doc_id for r in own])
            if own[0].low != own[0].high:  # pairs inside a block are verified by its own group
                alike &= blocks[:, None] != blocks[None, :]
            np.fill_diagonal(alike, False)
            links = alike @ np.array([r.copies for r in own])
            # ties along the links: each document takes the least id it can reach
            least = ids.copy()
            while True:
                new = np.minimum(least, np.where(alike, least[None, :], np.iinfo(np.int64).max).min(axis=1))
                if (new == least).all():
                    break
                least = new
            out.append(pd.DataFrame({"doc_id": ids, "links": links, "tie": least}))
            if len(out) >= 500:
                yield pd.concat(out)
                out = []
        if out:
            yield pd.concat(out)

    return run


def near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, n: int = N, recall: float = RECALL, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per document: doc_id, class_id, n_links, n_copies.

    ``class_id`` is the least id among the documents that chains of links
    reach, ``n_links`` the number of other documents at least that similar,
    copies included, and ``n_copies`` those among them with an equal set.
    """
    bands, rows = choose_bands(similarity, recall)
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text"))
    signed = written(
        texts.mapInPandas(_signatures(bands, rows, n), "doc_id long, set_key binary, keys array<long>"), "signatures"
    )
    classes = written(
        signed.filter("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.any_value("keys").alias("keys")),
        "classes",
    )
    keys = classes.filter("first_id IS NOT NULL").select("first_id", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("first_id").alias("hub"), F.max("first_id").alias("last")).filter("hub != last")
    candidates = components(keys.join(hubs, "key").select(F.col("first_id").alias("node"), F.col("hub").alias("other")))
    members = candidates.union(candidates.select("component", "component").distinct())

    counted = classes.select("first_id", "copies").join(members, F.col("first_id") == F.col("node")).select("first_id", "copies", "component")
    # a repeated id with several texts has a row for each of them
    found = written(
        texts.join(counted.groupBy("first_id").agg(F.max("copies").alias("copies"), F.first("component").alias("component")), F.col("doc_id") == F.col("first_id"))
        .select("doc_id", "text", "copies", "component"),
        "candidates",
    )
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("text")).alias("chars"))
    blocks = sizes.select("component", F.ceil(F.greatest(F.col("n") / BLOCK_ROWS, F.col("chars") / BLOCK_CHARS)).cast("int").alias("blocks"))
    placed = found.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    paired = placed.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"), "block", "doc_id", "copies", "text"
    )
    order = ["component", "low", "high"]
    verified = written(
        paired.repartition(*order).sortWithinPartitions(*order, "doc_id").mapInPandas(_verify(similarity, n), "doc_id long, links long, tie long"),
        "links",
    )
    groups = components(verified.select(F.col("doc_id").alias("node"), F.col("tie").alias("other")))
    links = verified.groupBy("doc_id").agg(F.sum("links").alias("links")).withColumnRenamed("doc_id", "linked_id")
    named = (
        classes.select("set_key", "first_id", "copies")
        .join(links, F.col("first_id") == F.col("linked_id"), "left")
        .join(groups, F.col("first_id") == F.col("node"), "left")
        .select(
            F.col("set_key").alias("class_key"),
            F.coalesce("component", "first_id").alias("class_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            (F.col("copies") - 1).alias("n_copies"),
        )
    )
    return signed.join(named, F.col("set_key") == F.col("class_key"), "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("n_copies", F.lit(0)).alias("n_copies"),
    )


def one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without near duplicates: of each group the least id stays,
    with all columns of the input."""
    kept = near_duplicates(docs, similarity).filter(F.col("doc_id").eqNullSafe(F.col("class_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate class and number of similar documents for each document."""
    configure(spark)
    return near_duplicates(read_table(spark, base_dir, "documents"))
