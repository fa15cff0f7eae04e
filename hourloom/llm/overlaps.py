"""Finding passages of benchmark items in texts.

The windows of all items (ten words in a row, or a shorter item as a whole)
form one Aho-Corasick automaton over numbered words. Each text is scanned once,
and what is found is reported in characters of the original text.

The items are read to the driver in parts of at most ``PART_CHARS`` characters,
each broadcast on its own. A benchmark that fits one part, as usual, gives one
automaton for each Python worker; of a larger one, a worker holds one part at a
time and scans every batch of texts with each in turn, so that memory stays
bounded and nothing is left out.

Defined results: A-Z are lower-cased, words are runs of letters, digits and
non-ASCII characters; NULL and empty texts have no words and are clean; items
without words match nothing; items that share an id count as one, those without
id as one too; repeated rows each get their result; empty tables give no rows
(texts) or clean texts (items).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.llm.common import text_or_empty
from hourloom.session import configure
from hourloom.sources.tables import read_table

#: Words of a window.
WINDOW = 10
#: Most characters of items in one automaton.
PART_CHARS = 4_000_000
#: A word in lower-cased UTF-8; bytes from 128 on belong to non-ASCII characters.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

Item = tuple[str, bytes]


class Windows:
    """The automaton over the windows of some items."""

    def __init__(self, items: list[Item], window: int = WINDOW) -> None:
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in WORD.findall(text.lower())]
            for at in range(max(len(words) - window, 0) + 1 if words else 0):
                owners.setdefault(tuple(words[at : at + window]), set()).add(item_id)
        self.owners = list(owners.values())
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for number, words in enumerate(owners):
            self.automaton.add_word(words, (number, len(words)))
        if owners:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words (first, behind last) that windows cover, and whose."""
        if not self.owners:
            return [], set()
        number = self.numbers.get
        spans, found = [], set()
        for last, (window, length) in self.automaton.iter(tuple([number(w, 0) for w in words])):
            spans.append((last + 1 - length, last + 1))
            found.add(window)
        return spans, set().union(*(self.owners[w] for w in found))


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def in_characters(data: bytes, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of words as spans of characters of the original text."""
    words = [m.span() for m in WORD.finditer(data)] if spans else []
    out, byte, char = [], 0, 0
    for first, behind in spans:
        place = []
        for at in (words[first][0], words[behind - 1][1]):
            char += len(data[byte:at].decode("utf-8", "replace"))
            byte = at
            place.append(char)
        out.append((place[0], place[1]))
    return out


@lru_cache(maxsize=1)
def _windows(part: int, items: Broadcast, window: int) -> Windows:
    return Windows(items.value, window)


def _parts(items: DataFrame, item_id: str, text: str, most_chars: int) -> Iterator[list[Item]]:
    """Items in lists of bounded size; at least one list, maybe empty."""
    rows = items.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item_id"), text_or_empty(text).cast("binary").alias("text")
    )
    part, held = [], 0
    for row in rows.toLocalIterator():
        if part and held + len(row.text) > most_chars:
            yield part
            part, held = [], 0
        part.append((row.item_id, bytes(row.text)))
        held += len(row.text)
    yield part


def find_items(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """What each text shares with the items.

    One row per row of ``docs``: doc_id, n_words, n_hit (words inside windows),
    item_ids (as sorted strings) and spans (start and end of each shared passage
    in characters of the text).
    """
    context = docs.sparkSession.sparkContext
    parts = [context.broadcast(p) for p in _parts(items, item_id, item_text, part_chars)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = [bytes(t).lower() for t in pdf["text"]]
            counts = []
            spans: list[list[tuple[int, int]]] = [[] for _ in texts]
            found: list[set[str]] = [set() for _ in texts]
            for number, part in enumerate(parts):
                windows = _windows(number, part, window)
                for k, data in enumerate(texts):
                    words = WORD.findall(data)
                    if not number:
                        counts.append(len(words))
                    some, owners = windows.find(words)
                    spans[k] += some
                    found[k] |= owners
            spans = [merged(s) for s in spans]
            yield pd.DataFrame(
                {
                    "doc_id": pdf["doc_id"],
                    "n_words": counts,
                    "n_hit": [sum(end - start for start, end in s) for s in spans],
                    "item_ids": [sorted(f) for f in found],
                    "spans": [[{"start": a, "end": b} for a, b in in_characters(t, s)] for t, s in zip(texts, spans, strict=True)],
                }
            )

    rows = docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).cast("binary").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    # ids travel as text, which keeps long ids beside NULL ones exact
    found = rows.withColumn("doc_id", F.col("doc_id").cast("string")).mapInPandas(
        run, "doc_id string, n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"
    )
    return found.withColumn("doc_id", F.col("doc_id").cast(id_type))


def benchmark_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    configure(spark)
    found = find_items(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
