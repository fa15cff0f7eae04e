"""Publishing tables as immutable versions under a shared root.

Spark cannot overwrite a Parquet table it is reading, and plain Parquet has
no multi-writer transactions.  A table here is a folder of versions; each
write of version ``n`` goes to its own attempt folder
``<root>/<name>/v=<n>-<attempt>``, and an attempt is complete once Spark's
``_SUCCESS`` marker exists.  Readers take the newest version with a
complete attempt, so publishing is atomic for readers; a crash mid-write
leaves an incomplete attempt that is ignored and never written over.
A version may be bucketed by keys: joins and groupings on them then read it
without a shuffle.
Older versions this store wrote itself, beyond the newest ``keep``, are
removed; folders it did not write are never deleted.
"""

from __future__ import annotations

import hashlib
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: Comes before the number of buckets in the folder name of a bucketed version.
BUCKETS = "-buckets="


def _catalog_name(folder: str) -> str:
    """What Spark's catalog calls the bucketed version in a folder."""
    return f"stored_{hashlib.sha256(folder.encode()).hexdigest()[:32]}"


class TableStore:
    """Versioned Parquet tables under one root folder (one writer per table)."""

    def __init__(self, spark: SparkSession, root: str, keep: int = 2):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._written: dict[str, dict[int, str]] = {}
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def _attempts(self, name: str) -> list[tuple[int, str, bool]]:
        """(version, folder, complete) of every attempt folder of a table."""
        base = f"{self.root}/{name}"
        fs = self._fs(base)
        p = self._Path(base)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            folder = st.getPath().getName()
            if not folder.startswith("v="):
                continue
            version = int(folder[2:].split("-", 1)[0])
            out.append((version, f"{base}/{folder}", fs.exists(self._Path(st.getPath(), "_SUCCESS"))))
        return sorted(out)

    def _complete(self, name: str) -> dict[int, str]:
        found: dict[int, str] = {}
        for version, folder, complete in self._attempts(name):
            if complete and version not in found:
                found[version] = folder
        return found

    def versions(self, name: str) -> list[int]:
        """Versions of a table with a complete attempt, ascending."""
        return sorted(self._complete(name))

    def exists(self, name: str) -> bool:
        return bool(self._complete(name))

    def latest_path(self, name: str) -> str | None:
        found = self._complete(name)
        return found[max(found)] if found else None

    def read(self, name: str) -> DataFrame:
        """The newest complete version of a table."""
        p = self.latest_path(name)
        if p is None:
            raise FileNotFoundError(f"table {name} has no complete version under {self.root}")
        return self.spark.read.parquet(p)

    def buckets_of(self, name: str) -> int:
        """How many buckets the newest version of a table has; 0 if none."""
        _folder, mark, n = (self.latest_path(name) or "").rpartition(BUCKETS)
        return int(n) if mark and n.isdecimal() else 0

    def read_bucketed(self, name: str, schema: StructType, keys: list[str]) -> DataFrame:
        """The newest version of a table bucketed by ``keys``, whichever session
        wrote it."""
        folder = self.latest_path(name)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        by = ", ".join(f"`{k}`" for k in keys)
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {_catalog_name(folder)} ({columns}) USING parquet "
            f"CLUSTERED BY ({by}) SORTED BY ({by}) INTO {self.buckets_of(name)} BUCKETS LOCATION '{location}'"
        )
        return self.spark.table(_catalog_name(folder))

    def publish(
        self,
        df: DataFrame,
        name: str,
        version: int | None = None,
        partition_by: list[str] | None = None,
        keep: int | None = None,
        label: str | None = None,
        bucket_by: list[str] | None = None,
        buckets: int = 0,
    ) -> DataFrame:
        """Write ``df`` as a new version and return it read back.

        Without ``version`` the next number after every attempt seen is used.
        With an explicit ``version`` that is already complete the write is
        skipped, which makes replays of the same batch idempotent.
        ``keep`` overrides how many versions of this table stay, ``label``
        ends the folder's name instead of a random part. ``bucket_by`` deals
        the rows into ``buckets`` by these columns, for ``read_bucketed``.
        """
        complete = self._complete(name)
        if version is None:
            version = self.next_version(name)
        if version not in complete:
            folder = f"{self.root}/{name}/v={version:08d}-{label or uuid.uuid4().hex[:8]}"
            if bucket_by:
                folder = f"{folder}{BUCKETS}{buckets}"
                rows = df.repartition(buckets, *bucket_by).write.mode("errorifexists").format("parquet")
                rows.bucketBy(buckets, *bucket_by).sortBy(*bucket_by).option("path", folder).saveAsTable(_catalog_name(folder))
            else:
                writer = df.write.mode("errorifexists")
                if partition_by:
                    writer = writer.partitionBy(*partition_by)
                writer.parquet(folder)
            self._written.setdefault(name, {})[version] = folder
            complete[version] = folder
        self._prune(name, keep or self.keep)
        # a bucketed version without rows has no files to tell its columns
        reader = self.spark.read.schema(df.schema) if bucket_by else self.spark.read
        return reader.parquet(complete[version])

    def next_version(self, name: str) -> int:
        """The number after every attempt seen."""
        return max((v for v, _f, _c in self._attempts(name)), default=-1) + 1

    def append(self, df: DataFrame, name: str, label: str | None = None, version: int | None = None) -> DataFrame | None:
        """Add rows to a table whose versions are all kept, each holding what
        one batch added; ``read_all`` reads them together. Returns the rows read
        back; a label that was added before is skipped and gives None."""
        if label is not None and self.has_label(name, label):
            return None
        return self.publish(df, name, version, keep=sys.maxsize, label=label)

    def has_label(self, name: str, label: str) -> bool:
        return any(complete and folder.endswith(f"-{label}") for _v, folder, complete in self._attempts(name))

    def read_all(self, name: str) -> DataFrame:
        """The rows of all complete versions of a table."""
        return self.spark.read.parquet(*self._complete(name).values())

    def read_since(self, name: str, version: int, schema: StructType) -> DataFrame | None:
        """The rows of all complete versions after one, or None without any."""
        folders = [f for v, f in self._complete(name).items() if v > version]
        return self.spark.read.schema(schema).parquet(*folders) if folders else None

    def bytes_of(self, name: str, versions: list[int]) -> int:
        complete = self._complete(name)
        return sum(self._fs(complete[v]).getContentSummary(self._Path(complete[v])).getLength() for v in versions)

    def discard(self, name: str, versions: list[int]) -> None:
        """Delete versions that this store wrote itself."""
        for v in versions:
            folder = self._written.get(name, {}).pop(v, None)
            if folder is not None:
                if BUCKETS in folder:
                    self.spark.sql(f"DROP TABLE IF EXISTS {_catalog_name(folder)}")
                self._fs(folder).delete(self._Path(folder), True)

    def _prune(self, name: str, keep: int) -> None:
        vs = self.versions(name)
        self.discard(name, vs[: max(0, len(vs) - keep)])
