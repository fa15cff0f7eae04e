"""Splitting whole CSV texts in pieces; all texts here are made up for the test."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from hourloom.functions import csvtext
from hourloom.session import configure


def test_large_texts_leave_in_small_batches():
    text = "a,b\n" + "1,2\n" * 100_000
    batch = pa.RecordBatch.from_pydict({"name": [f"f{i}" for i in range(20)], "content": [text] * 20})
    sizes, names = [], []
    for piece in csvtext._tokenize(iter([batch]), "content"):
        sizes.append(sum(len(t) for t in piece.column("content").to_pylist()))
        names += piece.column("name").to_pylist()
        assert len(piece.column("records")[0]) == 100_000
    assert names == batch.column("name").to_pylist()
    assert max(sizes) <= csvtext.PIECE_CHARS


def test_texts_are_split_only_when_their_piece_is_due(monkeypatch):
    split, seen = csvtext.split_csv_text, []
    monkeypatch.setattr(csvtext, "split_csv_text", lambda text: seen.append(text) or split(text))
    text = "a,b\n" + "1,2\n" * 200_000
    pieces = csvtext._tokenize(iter([pa.RecordBatch.from_pydict({"content": [text] * 10})]), "content")
    assert next(pieces).num_rows == 1 and len(seen) == 1


def test_python_gets_few_large_texts_at_a_time(spark):
    configure(spark)

    def size(batches):
        for b in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [b.nbytes]})

    texts = spark.range(0, 60, 1, 1).select(F.repeat(F.lit("x"), 1_000_000).alias("content"))
    assert max(r.bytes for r in texts.mapInArrow(size, "bytes long").collect()) < 20_000_000
