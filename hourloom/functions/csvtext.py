"""Tokenizing CSV text held in a column.

Drop files arrive as whole texts (one row per file), each with its own
header, so Spark's file-based CSV reader cannot be pointed at them and
``from_csv`` cannot follow quoted fields across lines.  This module is the
one Python step of drop parsing: an Arrow-batched ``mapInArrow`` that splits
each text into records with the standard ``csv`` tokenizer (RFC 4180 quoting,
doubled quotes, quoted line breaks, CRLF).  Header matching, typing,
validation and merging all stay in Spark expressions.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Ship this module's code with the task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_TYPE = T.StructType(
    [
        T.StructField("line_no", T.IntegerType()),
        T.StructField("raw", T.StringType()),
        T.StructField("fields", T.ArrayType(T.StringType())),
    ]
)

_ARROW_RECORD = pa.struct(
    [
        pa.field("line_no", pa.int32()),
        pa.field("raw", pa.string()),
        pa.field("fields", pa.list_(pa.string())),
    ]
)


def _strip_line_end(line: str) -> str:
    if line.endswith("\r\n"):
        return line[:-2]
    if line.endswith("\n") or line.endswith("\r"):
        return line[:-1]
    return line


def split_csv_text(text: str | None) -> tuple[list[str] | None, list[str], list[list[str]] | None]:
    """Split one CSV text into its header, the raw text of each data record
    without its line end, and the fields of each record, or None when they are
    what stands between the commas of the raw text.

    A quoted field that spans lines joins its physical lines with one line feed
    in the raw text.  Empty text gives (None, [], None); blank lines are skipped.
    """
    if text is None or text == "":
        return None, [], None
    if '"' not in text and "\r" not in text:  # every line is a record
        first, *data = [line for line in text.split("\n") if line] or [None]
        return ([] if first is None else first.split(",")), data, None
    consumed: list[str] = []

    def lines() -> Iterator[str]:
        for line in io.StringIO(text, newline=""):
            consumed.append(line)
            yield line

    header: list[str] | None = None
    raws: list[str] = []
    records: list[list[str]] = []
    csv.field_size_limit(2**31 - 1)  # set here, as tasks run in processes of their own
    for fields in csv.reader(lines(), strict=False):
        raw = "\n".join(_strip_line_end(x) for x in consumed)
        consumed.clear()
        if not fields:
            continue
        if header is None:
            header = fields
        else:
            raws.append(raw)
            records.append(fields)
    return (header if header is not None else []), raws, records


#: Characters of text that are tokenized at a time; a longer text goes alone.
PIECE_CHARS = 1_000_000


def _pieces(batch: pa.RecordBatch, content_col: str) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """A batch in pieces of few enough characters, each with its texts."""
    start, held, texts = 0, 0, []
    for i, value in enumerate(batch.column(content_col)):
        text = value.as_py()
        size = len(text or "")
        if texts and held + size > PIECE_CHARS:
            yield batch.slice(start, len(texts)), texts
            start, held, texts = i, 0, []
        texts.append(text)
        held += size
    if texts:
        yield batch.slice(start, len(texts)), texts


def _records(split: list[tuple[list[str], list[list[str]] | None]]) -> pa.ListArray:
    """The records of each text, from the raw texts and fields of its records."""
    sizes = np.array([len(raws) for raws, _ in split])
    ends = np.cumsum(sizes)
    numbers = np.arange(1, ends[-1] + 1) - np.repeat(ends - sizes, sizes)
    raws = pa.array([raw for raws, _ in split for raw in raws], pa.string())
    plain = np.repeat([fields is None for _, fields in split], sizes)
    fields = pc.split_pattern(raws.filter(pa.array(plain)), ",")
    if not plain.all():
        fields = pa.concat_arrays([fields, pa.array([x for _, fields in split for x in fields or []], fields.type)])
        # back in the order of the texts
        fields = fields.take(pa.array(np.where(plain, np.cumsum(plain), plain.sum() + np.cumsum(~plain)) - 1))
    records = pa.StructArray.from_arrays([pa.array(numbers, pa.int32()), raws, fields.cast(_ARROW_RECORD[2].type)], fields=list(_ARROW_RECORD))
    return pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), records)


def _tokenize(batches: Iterator[pa.RecordBatch], content_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece, texts in _pieces(batch, content_col):
            headers, split = [], []
            for text in texts:
                header, *records = split_csv_text(text)
                headers.append(header)
                split.append(records)
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(headers, type=pa.list_(pa.string())), _records(split)],
                names=[*batch.schema.names, "header", "records"],
            )


def tokenize_csv_column(df: DataFrame, content_col: str = "content") -> DataFrame:
    """Add ``header`` (array<string>, NULL for empty text) and ``records``
    (array<struct<line_no, raw, fields>>) parsed from ``content_col``.

    One output row per input row, so the step is narrow: no shuffle, and a
    file's records stay together for shuffle-free per-file validation.
    """
    schema = T.StructType(
        list(df.schema.fields)
        + [
            T.StructField("header", T.ArrayType(T.StringType())),
            T.StructField("records", T.ArrayType(RECORD_TYPE)),
        ]
    )
    return df.mapInArrow(lambda it: _tokenize(it, content_col), schema)
