"""Operator branches that small inputs do not reach on their own: the
shuffle-join merge, table versions, and empty or NULL inputs."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

from pyspark.sql import functions as F

from hourloom.operators import quality
from hourloom.operators.merge import upsert
from hourloom.operators.ranking import global_rank
from hourloom.operators.stats import exact_medians
from hourloom.operators.store import TableStore
from hourloom.plans import cycles
from hourloom.sources import tables

RUN_TS = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)


def test_shuffle_merge_equals_broadcast_merge(spark, sf001):
    raw = tables.listings(spark, sf001)
    target = raw.where(~F.substring("listing_id", -1, 1).isin("0", "1", "2", "3"))
    batch = raw.where(F.substring("listing_id", -1, 1).isin("0", "2", "4", "6")).drop("ingested_at")
    small = upsert(target, batch, ["listing_id"], RUN_TS)
    assert small.count() == raw.where(~F.substring("listing_id", -1, 1).isin("1", "3")).count()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = upsert(target, batch, ["listing_id"], RUN_TS).checkpoint()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert small.count() == large.count()
    assert cycles.rows_differing(small, large, ["listing_id"]).count() == 0


def test_store_versions_replay_and_prune(spark):
    root = tempfile.mkdtemp()
    store = TableStore(spark, root, keep=1)
    df = spark.createDataFrame([(1, "a")], "k int, v string")
    store.publish(df, "t", version=0)
    store.publish(spark.createDataFrame([(2, "b")], "k int, v string"), "t", version=1)
    assert store.versions("t") == [1]
    replay = store.publish(spark.createDataFrame([(9, "z")], "k int, v string"), "t", version=1)
    assert [tuple(r) for r in replay.collect()] == [(2, "b")]
    # an incomplete version (no _SUCCESS marker) is ignored by readers
    os.makedirs(os.path.join(root, "t", "v=00000002"))
    assert "/v=00000001-" in store.latest_path("t")
    other = TableStore(spark, root, keep=1)
    other.publish(df, "t")
    assert store.versions("t") == [1, 3]


def test_store_keeps_versions_it_did_not_write(spark):
    root = tempfile.mkdtemp()
    first = TableStore(spark, root, keep=1)
    first.publish(spark.createDataFrame([(1,)], "k int"), "t")
    second = TableStore(spark, root, keep=1)
    second.publish(spark.createDataFrame([(2,)], "k int"), "t")
    second.publish(spark.createDataFrame([(3,)], "k int"), "t")
    assert second.versions("t") == [0, 2]


def test_empty_inputs(spark):
    empty = spark.createDataFrame([], "g string, v decimal(18,4)")
    assert global_rank(empty, [F.col("g")], "r").count() == 0
    assert exact_medians(empty, ["g"], "v").count() == 0


def test_medians_ignore_nulls(spark):
    df = spark.createDataFrame([("a", decimal.Decimal(1)), ("a", None), ("a", decimal.Decimal(3)), ("b", None)], "g string, v decimal(18,4)")
    got = {r.g: (r.n, r.median) for r in exact_medians(df, ["g"], "v").collect()}
    assert got == {"a": (2, decimal.Decimal("2.00000000"))}


def test_staging_tests_read_the_listings_once(spark, tmp_path):
    spark.createDataFrame([("a",), ("a",), ("b",), (None,), (None,)], "listing_id string").write.parquet(f"{tmp_path}/listings")
    weather = spark.createDataFrame([("x", None)], "location string, ts_hour timestamp")
    results = quality.staging_test_results(spark.read.parquet(f"{tmp_path}/listings"), weather)
    failing = {(r.column_name, r.test): (r.failing_rows, r.passed) for r in results.collect()}
    assert failing == {
        ("listing_id", "not_null"): (2, False),
        ("listing_id", "unique"): (1, False),
        ("location", "not_null"): (0, True),
        ("ts_hour", "not_null"): (1, False),
    }
    assert results._jdf.queryExecution().optimizedPlan().toString().count("Relation ") == 1
