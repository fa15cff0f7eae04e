import collections
import random
import re

import pyarrow as pa
import pytest

from hourloom.llm import collocations


def brute_force(rows, least, top):
    """The same ranking from plain counts of all phrases."""
    out = []
    by_lang = collections.defaultdict(list)
    for text, lang in rows:
        by_lang["und" if lang is None else lang].append(text or "")
    for lang, texts in by_lang.items():
        counts, total = collections.Counter(), 0
        for text in texts:
            text = re.sub("[A-Z]", lambda m: m.group().lower(), text)
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
                words = re.findall(r"[^\x20\x09]+", piece)
                total += len(words)
                for n in range(1, 5):
                    counts.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = collections.defaultdict(int)
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(inside[p[i : i + n]], a)
        scored = []
        for p, a in candidates.items():
            if 100 * inside[p] >= 80 * a:
                continue
            score, _, left, right = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        scored.sort()
        out += [(lang, i + 1, p.decode(), -a, left, right, total, -s) for i, (s, a, p, left, right) in enumerate(scored[:top])]
    return sorted(out)


def test_documents_match_brute_force(spark, sf001):
    rows = [(r.text, r.lang) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    got = collocations.document_collocations(spark, sf001)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = brute_force(rows, 30, 2000)
    assert len(want) > 200
    assert sorted(tuple(r) for r in got.collect()) == want


@pytest.mark.parametrize("range_bytes", [collocations.RANGE_BYTES, 600])
def test_odd_texts(spark, monkeypatch, range_bytes):
    """Also with phrases that many ranges share."""
    monkeypatch.setattr(collocations, "RANGE_BYTES", range_bytes)
    rng = random.Random(2)
    signs = [" ", "  ", "\t", ", ", " . ", "\n", "\r\n", " ; ", " ", " \x01", "\0", " a b ", " A B ", " é É "]
    rows = [("".join(rng.choice("abc") * rng.randrange(1, 3) + rng.choice(signs) for _ in range(rng.randrange(60))), rng.choice(["en", "", None])) for _ in range(150)]
    rows += [(None, "en"), ("", "de"), (" ,. ", "fr")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    got = collocations.collocations(docs, least=4, top=50)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 4, 50)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_long_texts_are_cut_between_pieces(monkeypatch):
    monkeypatch.setattr(collocations, "AT_ONCE", 40)
    text = b", ".join(b"one two three" for _ in range(50))
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "en"]), pa.array([text, b""], pa.binary())], ["lang", "text"])
    parts = [p["en"] for p in collocations.in_parts(iter([batch]))]
    assert b"".join(t for p in parts for t in p) == text
    assert len(parts) > 10 and all(len(t) < 60 for p in parts for t in p)
