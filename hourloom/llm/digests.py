"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A batch is reduced
to one row per text first, so a group of copies of any size is pre-aggregated
where it is read. The reduced batch is anti-joined with the index, a
sort-merge join that needs no shuffle of the index, and what is new is
appended with one file per bucket. Only digests and ids are shuffled for that.

Each entry names the batch that brought it. A batch that is run again, as after
a crash between adding its digests and storing its texts, so gets the same texts
back; give it the same name.

Defined results: NULL text counts as empty; texts are equal when identical
after lower-casing A-Z; of equal texts in a batch the row with the largest id
stays (NULL ids are smallest); a text already in the index keeps the row that
entered first. Rows equal in id
and text share a verdict in ``verdicts`` and become one row in ``new_texts``.
An empty batch gives an empty result and leaves the index unchanged.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.llm.common import scratch_path, text_or_empty, written
from hourloom.session import configure
from hourloom.sources.tables import read_table


def text_digest(text: str | Column = "text") -> Column:
    """SHA-256 (binary) of the text's UTF-8 after lower-casing A-Z only."""
    lowered = F.translate(text_or_empty(text), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(lowered, 256))


LEAST_BUCKETS = 64
DIGESTS_IN_BUCKET = 1 << 20


@dataclass(frozen=True)
class DigestIndex:
    """A stored index: catalog name, folder and number of buckets.

    ``buckets`` is fixed when the index is created; ``buckets_for`` says how
    many suit a number of texts.
    """

    spark: SparkSession
    table: str
    path: str
    buckets: int = 64

    def open(self) -> DigestIndex:
        """Create the index, or attach to the one already stored at the path."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT, group_size BIGINT, batch STRING) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{self.path}'"
        )
        return self

    def digests(self) -> DataFrame:
        return self.spark.table(self.table).select("digest")

    def entries(self) -> DataFrame:
        """All entries, read as plain files: a join with them may then split a
        digest that most rows of a batch share over several tasks."""
        return self.spark.read.schema(self.spark.table(self.table).schema).parquet(self.path)

    def missing_from(self, groups: DataFrame) -> DataFrame:
        """The groups whose digest the index doesn't hold yet."""
        return groups.join(self.digests().hint("merge"), "digest", "left_anti")

    def append(self, groups: DataFrame, batch: str) -> None:
        (
            groups.select("digest", F.col("keep_id").cast("long").alias("keep_id"), "group_size", F.lit(batch).alias("batch"))
            .repartition(self.buckets, "digest")
            .write.mode("append")
            .format("parquet")
            .bucketBy(self.buckets, "digest")
            .sortBy("digest")
            .saveAsTable(self.table)
        )


def buckets_for(texts: int) -> int:
    """Buckets of about a million digests (50 MB), and enough to share the work."""
    return max(LEAST_BUCKETS, -(-texts // DIGESTS_IN_BUCKET))


def new_index(spark: SparkSession, buckets: int = LEAST_BUCKETS) -> DigestIndex:
    """A fresh index in the session's shared work folder."""
    path = scratch_path(spark, "digest_index")
    return DigestIndex(spark, path.rsplit("/", 1)[1].replace("-", "_"), path, buckets).open()


def verdicts(docs: DataFrame, index: DigestIndex, batch: str = "", doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add a batch to the index; one row per input row says what stays.

    Columns: doc_id, keep_id (the id that stays for this text), group_size
    (rows with this text in the batch that brought it), kept, digest.
    """
    rows = written(docs.select(F.col(doc_id).alias("doc_id"), text_digest(text).alias("digest")), "digests")
    groups = rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    index.append(index.missing_from(groups), batch)
    return rows.join(index.entries(), "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest"
    )


def new_texts(docs: DataFrame, index: DigestIndex, batch: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Add a batch to the index; return its rows whose text was new, one per
    text, with all columns of the input.

    The rows to return are chosen by digest and id alone. Texts then move once,
    dealt by both, so that copies of one text spread over all tasks.
    """
    rows = docs.select(text_digest(text).alias("digest"), F.struct("*").alias("row"))
    same = rows.groupBy("digest", F.col("row")[doc_id].alias("id")).agg(F.count(F.lit(1)).alias("n"))
    groups = written(
        same.groupBy("digest").agg(F.max(F.struct("id", "n")).alias("last"), F.sum("n").alias("group_size")).select(
            "digest", F.col("last.id").alias("keep_id"), "group_size", (F.col("last.n") > 1).alias("repeated")
        ),
        "digests",
    )
    index.append(index.missing_from(groups), batch)
    brought = index.entries().filter(F.col("batch") == batch).select("digest")
    chosen = groups.join(brought, "digest", "left_semi").select(F.col("digest").alias("chosen"), "keep_id", "repeated")
    is_chosen = (F.col("digest") == F.col("chosen")) & F.col("row")[doc_id].eqNullSafe(F.col("keep_id"))
    found = rows.join(chosen.hint("shuffle_hash"), is_chosen)
    once = found.filter(~F.col("repeated"))
    if not groups.filter("repeated").isEmpty():  # rows equal in id and text
        once = once.unionByName(found.filter("repeated").dropDuplicates(["digest"]))
    return once.select("row.*")


def deduplicated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the documents stay when each text may occur once."""
    configure(spark)
    docs = read_table(spark, base_dir, "documents")
    found = verdicts(docs, new_index(spark, buckets_for(docs.count())))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


#: DuckDB statement of what ``deduplicated_documents`` returns.
DEDUPLICATED_DOCUMENTS_SQL = """
WITH hashed AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS h
  FROM documents
)
SELECT doc_id, max(doc_id) OVER (PARTITION BY h) AS keep_id, count(*) OVER (PARTITION BY h) AS group_size,
       doc_id = max(doc_id) OVER (PARTITION BY h) AS kept, h AS text_sha256
FROM hashed
"""
