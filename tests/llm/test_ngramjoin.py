import collections
import random
import re

import pytest

from hourloom.llm import ngramjoin
from hourloom.llm.components import components


def brute_force(rows, similarity=0.8, n=5):
    """Class id and links of each text from all pairs."""
    sets = []
    for i, text in rows:
        words = re.findall(r"[^\W_]+", (text or "").lower())
        sets.append((i, {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()))
    links, parent = collections.Counter(), {i: i for i, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and len(a & b) >= similarity * len(a | b):
                links[i] += 1
                links[j] += 1
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {i: (root(i), links[i]) for i, _ in rows}


@pytest.mark.parametrize("block", [256, 7])
def test_matches_brute_force(spark, monkeypatch, block):
    """Also with components cut into many blocks."""
    monkeypatch.setattr(ngramjoin, "BLOCK_ROWS", block)
    rng, texts = random.Random(5), []
    for _ in range(12):
        base = [f"w{rng.randrange(3000)}" for _ in range(rng.randrange(20, 200))]
        for _ in range(rng.randrange(1, 25)):
            copy = list(base)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = f"edit{rng.randrange(99)}"
            texts.append(" ".join(copy))
    rows = list(enumerate([*texts, "", None, "two words", "Two, words!", "same"] + texts[:5]))
    got = ngramjoin.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), recall=0.9999).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in got} == brute_force(rows)


def test_recall_of_bands():
    bands, rows = ngramjoin.choose_bands(0.8, 0.995)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.995
    assert bands <= ngramjoin.MOST_BANDS


def test_components(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(60)] + [(100 + rng.randrange(5), 105 + rng.randrange(90)) for _ in range(200)] + [(7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "node long, other long")).collect()}
    assert all(got[i] == 0 for i in range(1, 61)) and 0 not in got
    assert components(spark.createDataFrame([], "node long, other long")).count() == 0


def test_odd_rows(odd_docs, no_docs):
    found = ngramjoin.near_duplicates(odd_docs).collect()
    by_id = {r.doc_id: (r.class_id, r.n_links) for r in found}
    assert len(found) == 11
    assert by_id == {1: (1, 1), 2: (1, 1), 3: (3, 0), 4: (4, 0), 5: (5, 0), 6: (6, 0), 7: (7, 1), 8: (7, 1), None: (None, 0), 9: (9, 1)}
    kept = ngramjoin.one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {1, 3, 4, 5, 6, 7, None, 9}
    assert ngramjoin.near_duplicates(no_docs).count() == 0
