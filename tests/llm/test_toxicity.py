from pyspark.sql import functions as F

from hourloom.llm import toxicity
from tests.tables import rows


def test_held_out_accuracy(spark, sf001):
    """Labels that were not learnt from are found; English only, as the small
    table has too few toxic texts of other languages to learn them."""
    docs = {r["doc_id"]: r for r in rows(sf001, "documents")}
    labels = {r["doc_id"]: r["toxic"] for r in rows(sf001, "labels") if docs[r["doc_id"]]["lang"] == "en"}
    scored = toxicity.document_toxicity(spark, sf001).collect()
    assert len(scored) == len(docs) and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.held_out and r.doc_id in labels]
    assert all(r.predicted == (r.score >= 0.3) for r in scored)
    caught = [r.predicted for r in held if labels[r.doc_id]]
    wrong = [r.predicted for r in held if not labels[r.doc_id]]
    assert sum(caught) >= 0.8 * len(caught) > 0
    assert sum(wrong) <= 0.02 * len(wrong)


def test_swapping_groups_lowers_false_positives(spark):
    # made up: abusive texts happen to name one group, harmless ones another
    word = lambda i: "".join(chr(97 + (i * p) % 26) for p in (3, 5, 7, 11, 17))
    rows = [(f"muslims {word(i)}", 1) for i in range(40)] + [(f"christians {word(i + 50)}", 0) for i in range(60)]
    rows += [(f"filth {word(i + 120)}", 1) for i in range(20)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    plain, fair = (toxicity.train(labelled, swap_penalty=p) for p in (0.0, 30.0))
    neutral = "muslims live here"
    assert plain.score(neutral, {}) > 0.8
    assert fair.score(neutral, {}) < 0.5 * plain.score(neutral, {})
    assert abs(fair.score(neutral, {}) - fair.score("christians live here", {})) < 0.1
    assert fair.score("such filth", {}) > 0.8


def test_odd_rows(spark, odd_docs, no_docs):
    model = toxicity.train(spark.createDataFrame([(None, 0), ("", 0), ("so bad", 1), ("so good", 0)], "text string, toxic int"))
    got = odd_docs.select(toxicity.score(model, F.col("text")).alias("s")).collect()
    assert len(got) == 11 and all(0 <= r.s <= 1 for r in got)
    assert no_docs.select(toxicity.score(model, F.col("text"))).count() == 0
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (77, 1)], "doc_id long, toxic int")
    assert [r.toxic for r in toxicity.training_rows(odd_docs, labels, F.lit(True)).collect()] == [1]
    nothing = toxicity.train(toxicity.training_rows(no_docs, labels, F.lit(True)))
    assert nothing.score("x", {}) < 0.01
