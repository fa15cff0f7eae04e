"""What the corpus operators share: word pattern, tables written for reuse."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourloom.session import work_root

#: A word: a run of characters other than space, tab, line feed, vertical tab,
#: form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"


def text_or_empty(text: str | Column = "text") -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def split_words(text: Column) -> Column:
    """The words of a text as an array; none gives an empty array."""
    body = F.btrim(text, F.lit(SPACES))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, r"[\x20\x09-\x0D]+"))


def word_count(text: Column) -> Column:
    """Number of words of a text as a long."""
    return F.size(split_words(text)).cast("long")


def scratch_path(spark, label: str) -> str:
    """A new folder name in the storage that all executors share."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in shared storage and read back.

    Cuts the lineage: work that several later steps need is done once, and a
    lost executor costs no more than its unfinished tasks.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
