"""Merging into stored keyed tables doesn't shuffle them whole; all rows here are
made up for the test."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from hourloom.operators.keyed import KeyedTable
from hourloom.operators.merge import rows_among, rows_beside
from hourloom.operators.quality import duplicate_keys
from hourloom.operators.store import TableStore
from hourloom.plans import cycles
from hourloom.schemas import DROP_FILES, LISTINGS, PAYLOADS, WEATHER
from hourloom.session import configure, work_root


@pytest.fixture
def store(spark):
    configure(spark)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield TableStore(spark, f"{work_root(spark)}/it's-bucketed-{uuid.uuid4().hex}")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def _rows(spark, ids, value):
    return spark.range(*ids).select(F.col("id").cast("string").alias("k"), F.lit(value).alias("v"))


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


@pytest.fixture
def fixed_plans(spark, store):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def _rows_and_shuffled(df):
    """The rows, and how many rows all shuffles for them wrote."""
    rows, found = df.collect(), 0
    plans = [df._jdf.queryExecution().executedPlan()]
    for plan in plans:
        children = plan.children()
        plans += [children.apply(i) for i in range(children.size())]
        if plan.nodeName() == "Exchange":
            found += plan.metrics().apply("shuffleRecordsWritten").value()
    return rows, found


def test_a_load_shuffles_few_rows_of_the_table_it_merges_into(spark, store, fixed_plans):
    initial = _rows(spark, (0, 50_000), "old").union(spark.createDataFrame([(None, "old")], "k string, v string"))
    table = KeyedTable(store, "t", initial.schema, ["k"], initial)
    table.merge(_rows(spark, (49_990, 50_010), "new"), removed=_rows(spark, (0, 5), "gone"))
    rows, shuffled = _rows_and_shuffled(table.read())
    assert {r.k: r.v for r in rows} == {None: "old"} | {str(i): "old" if i < 49_990 else "new" for i in range(5, 50_010)}
    assert len(rows) == 50_006 and shuffled < 1_000


def test_rows_are_found_by_key_without_a_shuffle_of_the_others(spark, store, fixed_plans):
    rows = _rows(spark, (0, 50_000), "x").union(spark.createDataFrame([(None, "x"), ("7", "y")], "k string, v string"))
    others = _rows(spark, (0, 100), "z").union(spark.createDataFrame([(None, "z")], "k string, v string"))
    among, shuffled = _rows_and_shuffled(rows_among(rows, others, ["k"]))
    assert sorted((int(r.k), r.v) for r in among) == sorted([*((i, "x") for i in range(100)), (7, "y")]) and shuffled < 1_000
    beside = rows_beside(rows, others, ["k"]).collect()
    assert len(beside) == 49_901 and {r.k for r in beside} == {None, *map(str, range(100, 50_000))}


def test_a_table_copied_without_buckets_is_not_shuffled(spark, store, fixed_plans):
    initial = _rows(spark, (0, 50_000), "old")
    table = KeyedTable(store, "t", initial.schema, ["k"], initial).seed(bucketed=False)
    for at in range(3):
        table.merge(_rows(spark, (at, at + 2), f"new {at}"))
    rows, shuffled = _rows_and_shuffled(KeyedTable(TableStore(spark, store.root), "t", initial.schema, ["k"]).read())
    assert {r.k: r.v for r in rows} == {str(i): f"new {min(i, 2)}" if i < 4 else "old" for i in range(50_000)}
    assert shuffled < 1_000


def test_only_batches_of_a_stored_table_are_shuffled(spark, store):
    initial = _rows(spark, (0, 100_000), "old")
    table = KeyedTable(store, "t", initial.schema, ["k"], initial).seed()
    table.merge(_rows(spark, (99_999, 100_003), "new"))
    merged = table.read()
    # the batch, once for its keys and once for its rows
    assert _shuffles(merged) == 2
    assert _shuffles(duplicate_keys(merged, "k")) == 2
    assert {r.k: r.v for r in merged.collect()} == {str(i): "old" if i < 99_999 else "new" for i in range(100_003)}
    again = KeyedTable(TableStore(spark, store.root), "t", initial.schema, ["k"])
    assert again.read().count() == 100_003


def test_null_keys_are_no_duplicates(spark):
    df = spark.createDataFrame([(None,), (None,), ("a",), ("a",), ("b",)], "k string")
    assert [tuple(r) for r in duplicate_keys(df, "k").collect()] == [("a", 2)]


def test_a_stored_table_may_be_empty(spark, store):
    table = KeyedTable(store, "t", LISTINGS, ["listing_id"], spark.createDataFrame([], LISTINGS)).seed()
    assert table.read().count() == 0


def test_outputs_of_a_replay_compare_without_a_shuffle(spark, store):
    drops, payloads = spark.createDataFrame([], DROP_FILES), spark.createDataFrame([], PAYLOADS)
    listings = spark.range(20).select(*[F.col("id").cast("string").try_cast(f.dataType).alias(f.name) for f in LISTINGS.fields])
    cycles.replay_check(store, drops, payloads, listings, spark.createDataFrame([], WEATHER)).collect()
    a, b = (store.read_bucketed(f"vehicle_listings__{run}", LISTINGS, ["listing_id"]) for run in ("run_a", "run_b"))
    assert a.count() == 20 and _shuffles(cycles.rows_differing(a, b, ["listing_id"])) == 0
