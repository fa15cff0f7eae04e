import corpus_pipeline
from tests.llm.conftest import LONG


def test_stages_keep_columns_and_take_effect(spark, make_docs, sf001, tmp_path):
    # made-up texts; "zorg" stands for abuse
    rows = [(i, f"text number{i} speaks of thing{i} and place{i} at length{i}", "en", "ab"[i % 2]) for i in range(60)]
    rows += [(100 + i, f"you zorg go away{i} from place{i}", "en", "a") for i in range(30)]
    rows += [(200, rows[0][1].upper(), "en", "a"), (201, LONG, "en", "b"), (202, LONG + " end", "en", "b"), (203, None, None, None)]
    docs = make_docs(rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(r[0], 1, int("zorg" in r[1])) for r in rows[:90]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == make_docs([]).columns
        kept[name] = {r.doc_id for r in docs.collect()}
    assert not {i for i in kept["toxicity"] if 100 <= i < 130} and len(kept["toxicity"]) == 64
    assert kept["toxicity"] - kept["exact copies"] == {0}
    assert kept["exact copies"] - kept["near copies"] == {202}
    assert kept["source mix"] <= kept["near copies"]
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.collect()} == kept["source mix"]
