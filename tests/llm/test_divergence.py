import collections
import math
import re

from pyspark.sql import functions as F

from hourloom.llm import divergence
from tests.tables import rows

SPLIT = re.compile(r"[^ \t\n\x0b\x0c\r]+")


def counts(text):
    words = SPLIT.findall(text)
    windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if SPLIT.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_plain_python(spark, sf001):
    texts = {r["doc_id"]: r["text"] or "" for r in rows(sf001, "documents")}
    got = divergence.document_quality(spark, sf001).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words)


def test_verdicts_agree_with_quality_labels(spark, sf001):
    kept = {r.doc_id: r.kept for r in divergence.document_quality(spark, sf001).filter("NOT base_failed").collect()}
    labels = {r["doc_id"]: r["quality"] for r in rows(sf001, "labels") if r["doc_id"] in kept}
    good = [kept[i] for i, q in labels.items() if q]
    bad = [kept[i] for i, q in labels.items() if not q]
    assert sum(good) >= 0.99 * len(good)
    assert sum(bad) <= 0.2 * len(bad)


def test_distance_matches_formula(spark):
    p, q = [3.0, 0.0, 1.0], [1.0, 5.0, 2.0]
    a, b = [x / sum(p) for x in p], [x / sum(q) for x in q]
    want = math.sqrt(sum(x * math.log2(2 * x / (x + y)) for u, v in ((a, b), (b, a)) for x, y in zip(u, v, strict=True) if x) / 2)
    array = lambda xs: F.array(*map(F.lit, xs))
    got = spark.range(1).select(divergence.jensen_shannon_distance(array(p), array(q)), divergence.jensen_shannon_distance(array(p), array([0.0] * 3))).first()
    assert abs(got[0] - want) < 1e-12 and got[1] is None


def test_odd_rows(odd_docs, no_docs):
    found = divergence.judge(odd_docs).collect()
    assert len(found) == 11 and all(r.kept is not None for r in found)
    assert {r.doc_id for r in found if not r.base_failed} == {6}
    assert divergence.judge(no_docs).count() == 0
