"""Mining the phrases whose words occur together more than apart.

1. Every word with the three after it in its piece of text is a suffix, cut to
   the longest phrase and led by the text's language. Equal ones are added up
   where they are read.
2. The suffixes are routed by their leading words into ranges of some millions
   of suffixes each. Ranges are cut on whole suffixes, so that even one leading
   pair of a third of all suffixes is split. Where to cut is learnt from a sample
   of the texts, which decides about nothing else.
3. Each range orders pointers to its suffixes by multikey three-way quicksort.
   The pointers equal to the pivot at a depth share a phrase, and their number
   is its count. Partitions too small to hold a frequent phrase are abandoned.
   Only phrases that the neighbouring ranges may hold as well (those at either
   end) are passed on whatever their count; counts are then added up.
4. The frequent phrases, at most four for each ``least`` words of text, are
   scored and compared with one another by joins.

Defined results: a NULL language is "und"; A-Z are lower-cased; NULL and empty
texts have no words; repeated rows count as often as they occur; ties end in
the order of the phrases' bytes; an empty table gives no rows.
"""

from __future__ import annotations

import pickle
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourloom.llm.common import text_or_empty, written
from hourloom.session import configure
from hourloom.sources.tables import read_table

#: Words of the longest phrases, least count of a phrase, phrases per language.
WORDS = 4
LEAST = 30
TOP = 2000
#: A longer phrase this often (in fifths) stands for those inside it.
COVERED_FIFTHS = 4

#: Bytes of text whose suffixes are added up at a time, and of a range.
AT_ONCE = 6 << 20
RANGE_BYTES = 8 << 20
#: Suffixes of the sample for each range, and texts of the sample at least.
SAMPLED = 32
SAMPLED_TEXTS = 1000

#: Lower-cases, parts pieces by a line feed and words by a zero byte; a zero
#: byte in a word becomes a tab, which no word holds.
FOLDED = bytes.maketrans(string.ascii_uppercase.encode() + b" \t\0.,;:!?\n\x0b\x0c\r", string.ascii_lowercase.encode() + b"\0\0\t" + b"\n" * 10)
PIECE_BREAK = re.compile(rb"[.,;:!?\n\x0b\x0c\r]")
PIECE_END = re.compile(rb"\0*\n[\0\n]*")
GAP = re.compile(rb"\0\0+")


@dataclass
class Suffixes:
    """Distinct suffixes in sorted order.

    ``codes`` has a row for each depth and a column for each suffix, with places
    in the sorted ``words``, or -1 behind the end; ``counts`` says how often each
    suffix occurs.
    """

    words: list[bytes]
    codes: np.ndarray
    counts: np.ndarray

    def __getitem__(self, at: int) -> tuple[bytes, ...]:
        return tuple(self.words[k] for k in self.codes[:, at].tolist() if k >= 0)

    def place(self, suffix: tuple[bytes, ...]) -> int:
        """How many of the suffixes sort before another one."""
        low, high = 0, len(self.counts)
        for row, word in zip(self.codes, suffix):
            code = bisect_left(self.words, word)
            known = code < len(self.words) and self.words[code] == word
            low, high = low + np.searchsorted(row[low:high], [code, code + known])
            if low == high:
                break
        return int(low)

    def packed(self, start: int, end: int) -> bytes:
        """Some of the suffixes, compressed: their words, codes and counts. Codes
        are as short as the number of words allows, with 0 behind the end."""
        used, codes = np.unique(self.codes[:, start:end], return_inverse=True)
        codes = codes.reshape(len(self.codes), -1) + (used[0] >= 0)
        words = [self.words[k] for k in used.tolist() if k >= 0]
        return zstandard.compress(pickle.dumps((words, codes.astype(np.min_scalar_type(len(words))), self.counts[start:end])))


def suffixes(texts: dict[str, list[bytes]], words: int = WORDS) -> Suffixes | None:
    """The suffixes of the texts of each language; None when there is no word."""
    names, tokens, lasts, langs = list(texts), [], [], []
    for number, some in enumerate(texts.values()):
        data = GAP.sub(b"\0", PIECE_END.sub(b"\n", b"\n".join(some).translate(FOLDED))).strip(b"\0\n")
        if not data:
            continue
        signs = np.frombuffer(data, dtype=np.uint8)
        of_piece = signs[(signs == 0) | (signs == 10)] == 10
        ends = np.append(np.flatnonzero(of_piece), len(of_piece))
        lasts.append(np.repeat(ends, np.diff(ends, prepend=-1)) + sum(map(len, lasts)))
        langs.append(np.full(len(of_piece) + 1, number))
        tokens.append(pa.array(data.replace(b"\n", b"\0").split(b"\0"), pa.binary()))
    if not tokens:
        return None
    coded = pa.concat_arrays([*tokens, pa.array([n.encode() for n in names], pa.binary())]).dictionary_encode()
    vocabulary = coded.dictionary.to_pylist()
    order = sorted(range(len(vocabulary)), key=vocabulary.__getitem__)
    rank = np.empty(len(order), dtype=np.int32)
    rank[order] = np.arange(len(order), dtype=np.int32)
    code = rank[coded.indices.to_numpy()]
    lang, last = np.concatenate(langs), np.concatenate(lasts)
    size = len(last)
    codes = np.full((words + 1, size), -1, dtype=np.int32)
    codes[0] = code[size:][lang]
    for k in range(words):
        has = np.flatnonzero(np.arange(size) + k <= last)
        codes[k + 1, has] = code[has + k]
    codes = codes[:, np.lexsort(codes[::-1])]
    new = np.flatnonzero(np.append(True, (codes[:, 1:] != codes[:, :-1]).any(axis=0)))
    return Suffixes([vocabulary[k] for k in order], codes[:, new], np.diff(new, append=size).astype(np.int32))


def in_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list[bytes]]]:
    """Texts by language, in parts of bounded size. A longer text is cut where a
    piece of it ends, which no phrase crosses."""
    waiting, held = {}, 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            data, start = text.as_py(), 0
            while start < len(data) or not start:
                cut = PIECE_BREAK.search(data, start + AT_ONCE)
                end = cut.end() if cut else len(data)
                waiting.setdefault(lang, []).append(data[start:end])
                held += end - start
                start = max(end, 1)
                if held > AT_ONCE:
                    yield waiting
                    waiting, held = {}, 0
    if waiting:
        yield waiting


def _routed(words: int, cuts: Broadcast):
    """Suffixes by range."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in in_parts(batches):
            found = suffixes(texts, words)
            if found is None:
                continue
            places = [0, *map(found.place, cuts.value), len(found.counts)]
            ranges = [(number, a, b) for number, (a, b) in enumerate(pairwise(places)) if a < b]
            packed = pa.array([found.packed(a, b) for _, a, b in ranges], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([number for number, *_ in ranges], pa.int32()), packed], ["range", "suffixes"])

    return run


def _sampled(words: int, each: int):
    """Every ``each``-th of the distinct suffixes of some texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in in_parts(batches):
            if found := suffixes(texts, words):
                some = [found[k] for k in range(each // 2, len(found.counts), each)]
                yield pa.RecordBatch.from_arrays([pa.array(some, pa.list_(pa.binary()))], ["suffix"])

    return run


def choose_cuts(texts: DataFrame, words: int) -> list[tuple[bytes, ...]]:
    """The suffixes at which the next range starts, one for each ``RANGE_BYTES``
    of text, so that they take about a millionth of its size."""
    size = texts.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length("text")).alias("bytes")).first()
    ranges = (size.bytes or 0) // RANGE_BYTES + 1
    if ranges == 1:
        return []
    # about 64 suffixes of 8 bytes of text each are read for one that is kept
    share = min(1.0, max(SAMPLED_TEXTS / size.rows, ranges * SAMPLED * 512 / size.bytes))
    each = max(1, int(share * size.bytes / 8 / (ranges * SAMPLED)))
    sample = texts.sample(share, seed=1).mapInArrow(_sampled(words, each), "suffix array<binary>")
    found = sorted(tuple(map(bytes, r.suffix)) for r in sample.collect())
    return sorted({found[k * len(found) // ranges] for k in range(1, ranges)}) if found else []


def frequent_prefixes(codes: np.ndarray, counts: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Beginnings of suffixes that occur at least ``least`` times, as (a suffix
    that has it, its length, its count).

    ``codes`` has a row for each depth, with 0 behind the end of a suffix.
    """
    found = []
    todo = [(np.arange(codes.shape[1], dtype=np.int32), 0)]
    while todo:
        pointers, depth = todo.pop()
        if counts[pointers].sum() < least:
            continue
        at = codes[depth][pointers]
        pivot = at[len(at) // 2]
        same = pointers[at == pivot]
        todo += [(pointers[at < pivot], depth), (pointers[at > pivot], depth)]
        if pivot and (count := int(counts[same].sum())) >= least:
            found.append((int(same[0]), depth + 1, count))
            if depth + 1 < len(codes):
                todo.append((same, depth + 1))
    return found


def _phrases(least: int):
    """Counts of the phrases of one range."""

    def run(table: pa.Table) -> pa.Table:
        numbers: dict[bytes, int] = {}
        codes, counts, ends = [], [], []
        for packed in table["suffixes"]:
            own, local, counted = pickle.loads(zstandard.decompress(packed.as_py()))
            ends += [tuple(own[k - 1] for k in local[:, at].tolist() if k) for at in (0, -1)]
            codes.append(np.array([0, *(numbers.setdefault(w, len(numbers) + 1) for w in own)], dtype=np.int32)[local])
            counts.append(counted)
        codes, counts = np.concatenate(codes, axis=1), np.concatenate(counts).astype(np.int64)
        # beginnings of the first and the last suffix may go on in the ranges beside
        shared = {}
        for end in (min(ends), max(ends)):
            same = np.ones(len(counts), dtype=bool)
            for depth, word in enumerate(end):
                same &= codes[depth] == numbers[word]
                shared[end[: depth + 1]] = int(counts[same].sum())
        names = [b"", *numbers]
        found = {tuple(names[k] for k in codes[:depth, at].tolist()): count for at, depth, count in frequent_prefixes(codes, counts, least)}
        found |= shared
        return pa.table({"phrase": pa.array(list(found), pa.list_(pa.binary())), "n": pa.array(found.values(), pa.int64())})

    return run


def phrase_counts(texts: DataFrame, least: int = LEAST, words: int = WORDS) -> DataFrame:
    """Frequent phrases of up to ``words`` words in ``texts`` (lang, text as
    binary): lang, phrase (array), n. An empty phrase counts all words."""
    cuts = texts.sparkSession.sparkContext.broadcast(choose_cuts(texts, words))
    routed = texts.mapInArrow(_routed(words, cuts), "range int, suffixes binary")
    found = routed.groupBy("range").applyInArrow(_phrases(least), "phrase array<binary>, n long")
    return (
        found.groupBy(F.col("phrase").cast("array<string>").alias("phrase"))
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= least)
        .select(F.col("phrase")[0].alias("lang"), F.slice("phrase", F.lit(2), F.lit(words)).alias("phrase"), "n")
    )


def collocations(
    docs: DataFrame, least: int = LEAST, top: int = TOP, words: int = WORDS, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The best phrases of two words or more in each language.

    Cut in two, a phrase scores 2,000,000 times its count over the summed counts
    of both parts; its worst cut counts. Phrases that mostly occur inside a
    longer one are left out. Columns: lang, rank, phrase, a (its count), l and r
    (counts of the parts), n (words of the language), score.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), text_or_empty(text).cast("binary").alias("text"))
    phrases = written(phrase_counts(texts, least, words), "phrases")
    size = F.size("phrase")
    totals = phrases.filter(size == 0).select("lang", F.col("n").alias("total"))
    candidates = phrases.filter(size > 1)
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang",
        "phrase",
        F.col("n").alias("a"),
        "k",
        F.slice("phrase", F.lit(1), F.col("k")).alias("left"),
        F.slice("phrase", F.col("k") + 1, size - F.col("k")).alias("right"),
    )
    parts = phrases.select("lang", "phrase", "n")
    scored = (
        cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .withColumn("score", F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000BD div (CAST(l AS DECIMAL(20, 0)) + r)"))
        .groupBy("lang", "phrase")
        .agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
    )
    longer = candidates.filter(size > 2)
    inside = longer.select("lang", "n", F.explode(_shorter(F.col("phrase"), words)).alias("phrase")).filter("phrase IS NOT NULL")
    most = inside.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    alone = scored.join(most, ["lang", "phrase"], "left").filter(f"longer IS NULL OR 5BD * longer < {COVERED_FIFTHS}BD * cut.a")

    named = alone.select("lang", F.translate(F.array_join("phrase", " "), "\t", "\0").alias("phrase"), "cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def _shorter(phrase: Column, words: int) -> Column:
    """Phrases of two words or more inside a longer one; NULL for places that
    it is too short for."""
    size = F.size(phrase)
    inside = [
        F.when((size > length) & (size >= start + length), F.slice(phrase, start + 1, length))
        for length in range(2, words)
        for start in range(words - length + 1)
    ]
    return F.array(*inside)


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language in the documents."""
    configure(spark)
    return collocations(read_table(spark, base_dir, "documents"))
