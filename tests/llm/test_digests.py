from hourloom.llm import digests
from tests.compare import assert_same_rows, duck


def test_documents_match_sql(spark, sf001):
    got = digests.deduplicated_documents(spark, sf001)
    db = duck(sf001)
    db.execute(f"CREATE VIEW documents AS FROM '{sf001}/documents.parquet'")
    want = db.execute(digests.DEDUPLICATED_DOCUMENTS_SQL)
    assert got.columns == [d[0] for d in want.description]
    assert_same_rows(got.collect(), want.fetchall(), got.columns)


def test_odd_rows(spark, odd_docs, no_docs):
    found = digests.verdicts(odd_docs, digests.new_index(spark, 4)).collect()
    by_id = {r.doc_id: r for r in found}
    assert len(found) == 11
    assert (by_id[1].keep_id, by_id[1].group_size, by_id[1].kept) == (2, 2, False)
    assert (by_id[3].keep_id, by_id[4].kept, by_id[5].kept) == (4, True, True)
    assert by_id[7].kept and by_id[8].kept, "only A-Z are lower-cased"
    assert by_id[None].kept and by_id[9].group_size == 2
    assert digests.verdicts(no_docs, digests.new_index(spark, 4)).count() == 0


def test_index_persists(spark, odd_docs, make_docs):
    index = digests.new_index(spark, 4)
    first = digests.new_texts(odd_docs, index, "first")
    assert first.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in first.collect()) == [0, 2, 4, 5, 6, 7, 8, 9]
    spark.sql(f"DROP TABLE {index.table}")  # forgets the name, not the stored files
    again = digests.DigestIndex(spark, index.table, index.path, 4).open()
    batch = make_docs([(20, "THE quick brown fox jumps over the lazy dog near the river bank today", "en", "a"), (21, "new", "en", "a")])
    assert [r.doc_id for r in digests.new_texts(batch, again, "second").collect()] == [21]
    # run again, as after a crash before the texts were stored
    assert [r.doc_id for r in digests.new_texts(batch, again, "second").collect()] == [21]
    assert digests.new_texts(batch, again, "third").count() == 0
    replayed = {r.doc_id: r.keep_id for r in digests.verdicts(batch, again).collect()}
    assert replayed == {20: 2, 21: 21}
    assert again.digests().count() == 9


def test_buckets_follow_the_number_of_texts():
    assert digests.buckets_for(0) == digests.buckets_for(10**6) == 64
    assert digests.buckets_for(10**9) == 954
