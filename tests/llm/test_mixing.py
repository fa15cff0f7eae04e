import collections

from pyspark.sql import functions as F

from hourloom.llm import mixing
from tests.tables import rows


def reshared(sizes, weights, most=3):
    """Share all sizes by weight, cap, share the excess again until none is above."""
    target, free, left = dict.fromkeys(sizes, 0.0), set(sizes), float(sum(sizes.values()))
    while free and left > 1e-9:
        total = sum(weights[s] for s in free)
        for s in free:
            target[s] += left * weights[s] / total
        left = 0.0
        for s in [s for s in free if target[s] >= most * sizes[s]]:
            left += target[s] - most * sizes[s]
            target[s] = most * sizes[s]
            free.remove(s)
    return target


def test_targets_match_resharing(spark):
    sizes = {"a": 10, "b": 0, "c": 5000, "d": 300, "e": 70, "f": 1}
    weights = dict(zip(sizes, [5, 2, 1, 5, 2, 1], strict=True))
    table = spark.createDataFrame([(s, weights[s], n) for s, n in sizes.items()], "source string, weight int, source_size long")
    got = {r.source: r.target for r in mixing.capped_targets(table).collect()}
    want = reshared(sizes, weights)
    assert all(abs(got[s] - want[s]) < 1e-6 for s in sizes)


def test_documents(spark, sf001):
    got = mixing.mixed_documents(spark, sf001).collect()
    docs = {r["doc_id"]: r for r in rows(sf001, "documents")}
    sizes, taken, target = collections.Counter(), collections.Counter(), {}
    for r in got:
        source = docs[r.doc_id]["source"]
        assert r.size == len((docs[r.doc_id]["text"] or "").split())
        assert r.taken <= 3 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
        target[source] = r.target
    names = sorted(sizes, key=lambda s: (s is None, s))
    want = reshared(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)})
    assert len(got) == len(docs)
    for s in names:
        assert abs(target[s] - want[s]) < 1e-6 * want[s]
        assert abs(taken[s] - target[s]) < 0.03 * target[s]
    assert sorted(got) == sorted(mixing.mixed_documents(spark, sf001).collect())


def test_hot_source_spans_partitions(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "hot").alias("source"), F.lit(7).alias("n"))
    by_source = {r.source: r for r in mixing.mix(docs, F.col("n")).groupBy("row.source").agg(F.sum(F.col("copies") * 7).alias("taken"), F.first("target").alias("target"), F.min("copies").alias("low"), F.max("copies").alias("high")).collect()}
    for r in by_source.values():
        assert abs(r.taken - r.target) <= 7
        assert r.high - r.low <= 1


def test_odd_rows(odd_docs, no_docs):
    mix = mixing.mix(odd_docs, F.size(F.split("text", " ")))
    assert mix.count() == 11
    assert mixing.emitted(mix).columns == odd_docs.columns
    assert mixing.mix(no_docs, F.lit(1)).count() == 0


def test_long_documents_are_made_up_for(spark):
    """A source whose longest document holds a fifth of its words."""
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 200, "a").otherwise("b").alias("source"), F.when(F.col("id") % 200 == 0, 5000).otherwise(20 + F.col("id") % 200).alias("n"))
    for seed in (1, 2):
        for r in mixing.mix(docs, F.col("n"), seed=seed).groupBy("row.source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most")).collect():
            assert abs(r.taken - r.target) < 0.02 * r.target
            assert r.most <= 3
