import hashlib
import random

import numpy as np
import pytest

from hourloom.llm import repeats


def brute_force(words):
    """Every run, from its definition: (start, length, period)."""
    found = {}
    n = len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted((s, length, p) for (s, length), p in found.items())


def numbered(words):
    return np.unique(np.array(words), return_inverse=True)[1].astype(np.int64)


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_runs_match_brute_force(letters):
    rng = random.Random(letters)
    for size in [*range(1, 40), *range(50, 400, 37)]:
        for _ in range(4):
            words = [rng.randrange(letters) for _ in range(size)]
            if rng.random() < 0.7:
                a, p = rng.randrange(size), rng.randrange(1, size // 4 + 2)
                words = words[:a] + [words[a + (i - a) % p] if a + (i - a) % p < size else 0 for i in range(a, size)]
            assert [tuple(r) for r in repeats.find_runs(numbered(words)).tolist()] == brute_force(words), words


def test_common_extensions():
    rng = random.Random(3)
    text = [rng.randrange(2) for _ in range(300)]
    tree = repeats.SuffixTree(text)
    assert tree.order.tolist() == sorted(range(301), key=lambda i: text[i:])
    i, j = np.array([(a, b) for a in range(0, 300, 7) for b in range(1, 300, 11) if a != b]).T
    want = []
    for a, b in zip(i.tolist(), j.tolist()):
        n = 0
        while max(a, b) + n < 300 and text[a + n] == text[b + n]:
            n += 1
        want.append(n)
    assert tree.common(i, j).tolist() == want


def test_documents_match_brute_force(spark, odd_docs, make_docs):
    # made-up texts: ordinary words, then a passage that repeats
    rng = random.Random(8)
    texts = []
    for k in range(60):
        words = [f"w{rng.randrange(40)}" for _ in range(rng.randrange(0, 120))]
        period = words[-(1 + k % 9) :]
        texts.append("  ".join(words + period * rng.randrange(0, 7) + ["end", " ", "É"][: k % 4]))
    docs = odd_docs.unionByName(make_docs([(100 + k, t, "en", "a") for k, t in enumerate(texts)]))
    found = repeats.run_digests(repeats.periodic_runs(docs))
    got = {r.doc_id: r for r in found.collect()}
    for row in docs.select("doc_id", "text").collect():
        words = [w.decode() for w in (row.text or "").encode().split()]
        runs = brute_force(words) if row.doc_id != 6 else []  # the long text has none
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        text = " ".join(w for i, w in enumerate(words) if i not in dropped)
        r = got[row.doc_id]
        assert r.n_runs == len(runs)
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        assert r.collapsed_sha256 == hashlib.sha256(text.encode()).hexdigest()
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None, None, None))
        assert (r.start, r.length, r.period) == best
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)


def test_long_and_empty_input(spark, make_docs, no_docs):
    text = " ".join(f"word{i % 5000}" for i in range(60_000))
    [row] = repeats.periodic_runs(make_docs([(1, text, "en", "a")])).collect()
    assert [tuple(r) for r in row.runs] == [(0, 60_000, 5000)]
    assert len(row.collapsed.split()) == 5000
    assert repeats.periodic_runs(no_docs).count() == 0
