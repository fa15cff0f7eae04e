"""Tables with one row per key, to which every batch adds only its own rows.

A table is a base and the batches merged since. Reading takes the last row of
each key, so a merge writes as much as its batch holds, however large the table
is. Once the batches are large beside the base, or many, they are folded into a
new base.

A base may be bucketed by key: then reading and folding shuffle the batches
only, and so do joins and groupings by key of what was read. Bucketing costs one
shuffle and sort of the whole table. Of a base without buckets, reading shuffles
the rows that a filter of the batches' keys lets pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from hourloom.operators.merge import last_wins, rows_beside, upsert
from hourloom.operators.store import TableStore

#: Batches are folded when they hold this share of the base's bytes, or when
#: there are so many.
FOLD_SHARE = 0.25
FOLD_BATCHES = 64
#: Rows of the base in a bucket, and the least number of buckets.
ROWS_IN_BUCKET = 1 << 19
LEAST_BUCKETS = 8
BATCH, REMOVED = "_batch", "_removed"


def buckets_for(rows: DataFrame) -> int:
    """How many buckets suit a table with these rows."""
    return max(LEAST_BUCKETS, rows.count() // ROWS_IN_BUCKET)


class KeyedTable:
    """A keyed table in a store, for one writer at a time.

    ``initial`` is the table that the data already lives in. It is read where it
    is until ``seed`` copies it into the store, which later runs need.
    """

    def __init__(self, store: TableStore, name: str, schema: StructType, keys: list[str], initial: DataFrame | None = None):
        self.store, self.name, self.schema, self.keys = store, name, schema, keys
        self.changes = f"{name}__changes"
        self.initial = initial

    def seed(self, bucketed: bool = True) -> KeyedTable:
        """Copy the initial table into the store, unless it holds one."""
        if self.initial is not None and not self.store.exists(self.name) and not self.store.exists(self.changes):
            rows = self.initial.select(*self.schema.names)
            if bucketed:
                self._publish(rows, 0, buckets_for(rows))
            else:
                self.store.publish(rows, self.name, version=0)
        return self

    def _publish(self, rows: DataFrame, version: int, buckets: int) -> None:
        self.store.publish(rows, self.name, version=version, bucket_by=self.keys, buckets=buckets)

    def read(self) -> DataFrame:
        versions = self.store.versions(self.name)
        buckets = self.store.buckets_of(self.name)
        if buckets:
            base = self.store.read_bucketed(self.name, self.schema, self.keys)
        elif versions:
            base = self.store.read(self.name)
        elif self.initial is not None:
            base = self.initial.select(*self.schema.names)
        else:
            base = self.store.spark.createDataFrame([], self.schema)
        # batches stored before rows could be removed lack that column: it reads as NULL
        schema = StructType([*self.schema.fields, StructField(BATCH, LongType()), StructField(REMOVED, BooleanType())])
        since = self.store.read_since(self.changes, versions[-1] if versions else 0, schema)
        if since is None:
            return base
        if not buckets:
            written = last_wins(since, self.keys, [BATCH]).where(F.col(REMOVED).isNull())
            return rows_beside(base, since, self.keys).unionByName(written.select(*base.columns))
        since = since.repartition(buckets, *self.keys)
        rows = upsert(base.withColumn(REMOVED, F.lit(None).cast("boolean")), last_wins(since, self.keys, [BATCH]).drop(BATCH), self.keys, stamp_col=None)
        return rows.where(F.col(REMOVED).isNull()).drop(REMOVED)

    def has_batch(self, label: str) -> bool:
        return self.store.has_label(self.changes, label)

    def merge(self, batch: DataFrame, label: str | None = None, removed: DataFrame | None = None) -> DataFrame | None:
        """Add a batch of whole rows, one per key, and return it read back. A
        batch whose label was merged before is skipped and gives None. The keys
        in ``removed`` lose their rows."""
        number = max(self.store.next_version(self.changes), 1)
        rows = batch.select(*self.schema.names)
        if removed is not None:
            gone = removed.select(*self.keys, F.lit(True).alias(REMOVED))
            rows = rows.unionByName(gone, allowMissingColumns=True)
        rows = rows.withColumn(BATCH, F.lit(number).cast("long"))
        stored = self.store.append(rows, self.changes, label, number)
        if stored is None:
            return None
        self._fold()
        return stored.drop(BATCH) if removed is None else stored.where(F.col(REMOVED).isNull()).drop(BATCH, REMOVED)

    def _fold(self) -> None:
        base = self.store.versions(self.name)
        if not base and self.initial is not None:
            return
        newer = [v for v in self.store.versions(self.changes) if v > (base[-1] if base else 0)]
        held = self.store.bytes_of(self.changes, newer)
        if len(newer) >= FOLD_BATCHES or held > FOLD_SHARE * self.store.bytes_of(self.name, base[-1:]):
            rows = self.read()
            # a table that outgrew its buckets is dealt into more
            buckets, fitting = self.store.buckets_of(self.name), buckets_for(rows)
            self._publish(rows, newer[-1], buckets if buckets and fitting < 2 * buckets else fitting)
            # plans made before this fold may still read what it covers
            self.store.discard(self.changes, [v for v in self.store.versions(self.changes) if v < newer[0]])
