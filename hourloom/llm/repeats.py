"""Finding stretches of a text that repeat with a period, and collapsing them.

A run is a stretch of words in which words ``period`` apart are identical and
which no neighbouring word continues. Every run holds a Lyndon word of its
period's length, the longest one that starts at its place for one of two orders
of the words. So each word of a text gives two candidates, and each is extended
in both directions by longest common extensions. These take constant time: they
are the lowest common ancestors in the suffix trees (Ukkonen's) of the words and
of the words reversed, found over an Euler tour.

Trees are built only for stretches whose words and word triples all occur often
enough to lie in a run, which leaves out most ordinary prose and no run.

Defined results: words are parted by white space; NULL and empty texts have no
words and no runs; repeated rows each get their result; a text of any length is
treated as a whole, at some 600 bytes for each word of its longest repetitive
stretch; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourloom.llm.common import text_or_empty

#: A run is at least this long, and at least this many times its period.
LEAST_WORDS = 6
LEAST_PERIODS = 4


class SuffixTree:
    """Suffix tree of a sequence of numbers from 0 on, with constant-time
    longest common extensions."""

    def __init__(self, sequence: list[int]) -> None:
        text = [*sequence, -1]  # an end that occurs nowhere else and sorts first
        self.order, between = self._tour(text, *self._build(text))
        self.rank = np.empty(len(text), dtype=np.int64)
        self.rank[self.order] = np.arange(len(text))
        # least depth of the tour between neighbouring leaves, over ranges of 1, 2, 4, ... of them
        self.least = [between]
        while (half := 1 << (len(self.least) - 1)) * 2 <= len(between):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _build(text: list[int]) -> tuple[list[int], list[int], list[dict[int, int] | None]]:
        """Ukkonen's construction: where each node's edge starts and ends in
        the text, and its children by their first word (None for leaves)."""
        size = len(text)
        start, end, link, below = [0], [0], [0], [{}]
        node = edge = length = waiting = 0
        for at, word in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = at
                child = below[node].get(text[edge])
                if child is None:
                    below[node][text[edge]] = len(start)
                    start.append(at)
                    end.append(size)
                    link.append(0)
                    below.append(None)
                    inner = node
                else:
                    span = min(end[child], at + 1) - start[child]
                    if length >= span:
                        edge, length, node = edge + span, length - span, child
                        continue
                    middle = start[child] + length
                    if text[middle] == word:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    inner = len(start)
                    below[node][text[edge]] = inner
                    start += (start[child], at)
                    end += (middle, size)
                    link += (0, 0)
                    below += ({word: inner + 1, text[middle]: child}, None)
                    start[child] = middle
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length, edge = length - 1, at - waiting + 1
        return start, end, below

    @staticmethod
    def _tour(text: list[int], start: list[int], end: list[int], below: list[dict[int, int] | None]) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in sorted order, and the least depth that an Euler tour
        passes between each and the next."""
        order, between = [], []
        todo, least = [(0, 0)], 0
        while todo:
            node, above = todo.pop()
            least = min(least, above)
            depth = above + end[node] - start[node]
            children = below[node]
            if children is None:
                order.append(len(text) - depth)
                between.append(least)
                least = depth
            else:
                todo += [(children[word], depth) for word in sorted(children, reverse=True)]
        return np.array(order), np.array(between[1:], dtype=np.int32)

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Length of what the suffixes at ``i`` and ``j`` have in common; the
        two differ at every place."""
        low, high = np.minimum(self.rank[i], self.rank[j]), np.maximum(self.rank[i], self.rank[j])
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            some = level == k
            out[some] = np.minimum(self.least[k][low[some]], self.least[k][high[some] - (1 << int(k))])
        return out


def next_smaller(ranks: list[int]) -> np.ndarray:
    """Place of the next smaller rank for each place, or the length."""
    out, open_places = [len(ranks)] * len(ranks), []
    for at, rank in enumerate(ranks):
        while open_places and ranks[open_places[-1]] > rank:
            out[open_places.pop()] = at
        open_places.append(at)
    return np.array(out, dtype=np.int64)


def often(codes: np.ndarray) -> np.ndarray:
    """Which words could lie in a run: a run of ``LEAST_PERIODS`` (four) periods
    or more holds each of its words four times and each of its triples three times."""
    size = int(codes.max()) + 1
    frequent = np.bincount(codes)[codes] >= 4
    if not frequent.any():
        return frequent
    pairs = np.unique(codes[:-1] * size + codes[1:], return_inverse=True)[1]
    _, triples, counts = np.unique(pairs[:-1] * size + codes[2:], return_inverse=True, return_counts=True)
    in_triple = np.zeros(len(codes), dtype=bool)
    starts = np.flatnonzero(counts[triples] >= 3)
    for k in range(3):
        in_triple[starts + k] = True
    return frequent & in_triple


def repetitive(codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches that hold every run."""
    todo = [(0, len(codes))]
    while todo:
        start, end = todo.pop()
        if end - start < LEAST_WORDS:
            continue
        some = np.unique(codes[start:end], return_inverse=True)[1]
        edges = np.flatnonzero(np.diff(often(some), prepend=False, append=False)).reshape(-1, 2) + start
        for a, b in edges.tolist():
            if 2 * (b - a) > end - start:  # cutting it again would save little
                yield a, b
            else:
                todo.append((a, b))


def find_runs(codes: np.ndarray) -> np.ndarray:
    """Start, length and period of every run of a sequence of word numbers,
    sorted by start, then period."""
    found = [np.empty((0, 3), dtype=np.int64)]
    for begin, stop in repetitive(codes):
        if stop - begin < LEAST_WORDS:
            continue
        size = stop - begin
        # numbers from 0 on, so that the end of the text sorts before all of them
        sequence = codes[begin:stop].tolist()
        ahead, back = SuffixTree(sequence), SuffixTree(sequence[::-1])
        ranks = ahead.rank[:size]
        i = np.tile(np.arange(size), 2)
        j = np.concatenate([next_smaller(ranks.tolist()), next_smaller((-ranks).tolist())])
        some = (j < size) & (LEAST_PERIODS * (j - i) <= size)
        i, j = i[some], j[some]
        if not len(i):
            continue
        period = j - i
        before = back.common(size - i, size - j)
        length = before + period + ahead.common(i, j)
        keep = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.column_stack([i - before + begin, length, period])[keep])
    runs = np.concatenate(found)
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def collapsed(words: list[str], runs: np.ndarray) -> str:
    """The text with only the first period of each run."""
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs.tolist():
        keep[start + period : start + length] = False
    return " ".join([words[k] for k in np.flatnonzero(keep).tolist()])


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        spans, texts = [], []
        for data in pdf["text"]:
            words = bytes(data).split()  # of bytes: at ASCII white space only
            numbers: dict[bytes, int] = {}
            codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), dtype=np.int64, count=len(words))
            runs = find_runs(codes)
            spans.append([{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()])
            texts.append(collapsed([w.decode("utf-8", "replace") for w in words], runs) if len(runs) else b" ".join(words).decode("utf-8", "replace"))
        yield pd.DataFrame({"doc_id": pdf["doc_id"], "runs": spans, "collapsed": texts})


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: doc_id, runs (array of start, length and
    period in words, by start, then period) and the collapsed text."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    # ids travel as text, which keeps long ids beside NULL ones exact
    found = rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        _runs, "doc_id string, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
    return found.withColumn("doc_id", F.col("doc_id").cast(id_type))


def run_digests(found: DataFrame) -> DataFrame:
    """The longest run and checksums in place of the runs and texts."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
