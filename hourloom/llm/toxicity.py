"""Toxicity scores from a counterfactually regularised classifier.

A logistic model over the words of a text and their beginnings. For every
training text that names a group of people, variants are made that name
another group or none; the difference of their scores is penalised, so naming
a group alone doesn't raise a score.

Only a bounded sample of labelled texts is learnt from (``MAX_ROWS``), and at
most ``MAX_FEATURES`` features, so what reaches Spark's driver has a fixed
bound. Every text is scored whole.

Defined results: NULL text counts as empty, and an empty text gets the score
that its lack of words implies; labels other than 0 and 1 are not used;
repeated labels of one document count once, as toxic if any of them says so;
without labels of both kinds every score is the share of toxic labels (0 when
there are none).
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.llm.common import text_or_empty, written
from hourloom.session import configure
from hourloom.sources.tables import read_table

#: Words that name groups of people; those on one line can stand for each other.
IDENTITY_TERMS = (
    "women men",
    "woman man",
    "female male",
    "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist",
    "black white asian latino arab",
    "gay lesbian bisexual straight transgender",
    "immigrants refugees foreigners natives",
    "frauen männer",
    "muslime christen juden",
    "ausländer einheimische flüchtlinge",
    "femmes hommes",
    "musulmans chrétiens juifs",
    "étrangers immigrés réfugiés",
    "mujeres hombres",
    "musulmanes cristianos judíos",
    "extranjeros inmigrantes refugiados",
)
OTHER_TERMS = {
    term: tuple(x for x in line.split() if x != term) for line in IDENTITY_TERMS for term in line.split()
}

WORDS = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings that are features beside the whole word.
BEGINNINGS = (4, 5, 6)
MAX_ROWS = 20_000
MAX_FEATURES = 4_096
#: Least likelihood ratio of a feature's tie to the label.
LEAST_TIE = 14.0
CUT = 0.3


def word_features(word: str) -> list[str]:
    """A word's features: itself, and its beginnings marked by ``-``."""
    return [word, *(word[:n] + "-" for n in BEGINNINGS if len(word) >= n)]


def text_features(words: set[str]) -> set[str]:
    return {f for w in words for f in word_features(w)}


def variants(words: set[str]) -> list[set[str]]:
    """The words with the groups they name swapped for others, and left out."""
    named = [w for w in words if w in OTHER_TERMS]
    if not named:
        return []
    rest = words.difference(named)
    most = max(len(OTHER_TERMS[w]) for w in named)
    return [rest, *(rest | {OTHER_TERMS[w][i % len(OTHER_TERMS[w])] for w in named} for i in range(most))]


@dataclass(frozen=True)
class Model:
    """Weights by feature, and the score of a text without any."""

    bias: float
    weights: dict[str, float]

    def score(self, text: str, memo: dict[str, tuple[str, ...]]) -> float:
        """``memo`` keeps which features of a word have weights."""
        found: set[str] = set()
        for w in set(WORDS.findall(text.lower())):
            if (own := memo.get(w)) is None:
                own = memo[w] = tuple(f for f in word_features(w) if f in self.weights)
            if own:
                found.update(own)
        # summed in order, so that reruns agree to the last digit
        z = self.bias + sum(self.weights[f] for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        counts = (Counter(), Counter())
        for text, toxic in zip(pdf["text"], pdf["toxic"], strict=True):
            counts[toxic].update(text_features(set(WORDS.findall(text.lower()))))
        for toxic, own in enumerate(counts):
            if own:
                yield pd.DataFrame({"feature": list(own), "toxic": toxic, "n": list(own.values())})


def _tie(a: Column, b: Column, n_a: int, n_b: int) -> Column:
    """Likelihood ratio of a feature that a of n_a and b of n_b texts have."""
    share = (a + b) / (n_a + n_b)

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    cells = ((a, share * n_a), (b, share * n_b), (n_a - a, (1 - share) * n_a), (n_b - b, (1 - share) * n_b))
    return 2 * sum((part(x, e) for x, e in cells), F.lit(0.0))


def _fit(n_features: int, rows: list[np.ndarray], labels: np.ndarray, pairs: list[tuple[int, np.ndarray]], swap_penalty: float, decay: float, steps: int = 400) -> tuple[float, np.ndarray]:
    """Minimise log loss + swap_penalty * mean squared score change + decay * w².

    rows: feature numbers of each text; pairs: text number, features of a variant.
    """
    n = len(rows)
    at, of = np.concatenate([*rows, []]).astype(int), np.repeat(np.arange(n), [len(r) for r in rows])
    swapped = [v for _, v in pairs]
    origin = np.array([i for i, _ in pairs], dtype=int)
    v_at, v_of = np.concatenate([*swapped, []]).astype(int), np.repeat(np.arange(len(pairs)), [len(v) for v in swapped])
    w, bias = np.zeros(n_features), float(np.log(labels.mean() / (1 - labels.mean())))
    m, v = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        z = np.bincount(of, w[at], n)
        error = 1 / (1 + np.exp(-np.clip(z + bias, -30, 30))) - labels
        grad = np.bincount(at, (error / n)[of], n_features) + 2 * decay * w
        if len(pairs):
            change = 2 * swap_penalty * (z[origin] - np.bincount(v_of, w[v_at], len(pairs))) / len(pairs)
            back = np.bincount(origin, change, n)
            grad += np.bincount(at, back[of], n_features) - np.bincount(v_at, change[v_of], n_features)
        g = np.append(grad, error.mean())
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        move = 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    return bias, w


def train(labelled: DataFrame, swap_penalty: float = 1.0, decay: float = 1e-4) -> Model:
    """Fit the model to rows of ``text`` and ``toxic`` (0 or 1).

    The rows should be a bounded sample; see ``training_rows``.
    """
    rows = written(labelled.select(text_or_empty().alias("text"), F.col("toxic").cast("int").alias("toxic")), "toxicity_rows")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return Model(30.0 if toxic else -30.0, {})
    counted = rows.mapInPandas(_count_features, "feature string, toxic int, n long").groupBy("feature")
    sums = counted.agg(F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("a"), F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("b"))
    groups = list(OTHER_TERMS)
    # only what speaks for toxicity: a text without such words then scores low, however unlike the training texts it is
    telling = (F.col("tie") >= LEAST_TIE) & (F.col("a") * clean > F.col("b") * toxic)
    tied = sums.withColumn("tie", _tie(F.col("a"), F.col("b"), toxic, clean)).filter(telling | F.col("feature").isin(groups))
    chosen = [r["feature"] for r in tied.orderBy(F.desc("tie"), "feature").limit(MAX_FEATURES).select("feature").collect()]
    number = {f: i for i, f in enumerate(sorted({*chosen, *groups}))}

    def numbers(words: set[str]) -> list[int]:
        return sorted(number[f] for f in text_features(words) if f in number)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            words = [set(WORDS.findall(t.lower())) for t in pdf["text"]]
            swaps = [[numbers(v) for v in variants(w)] for w in words]
            yield pd.DataFrame({"toxic": pdf["toxic"], "own": [numbers(w) for w in words], "swaps": swaps})

    encoded = rows.mapInPandas(encode, "toxic int, own array<int>, swaps array<array<int>>").collect()
    encoded.sort()
    pairs = [(i, np.array(s, dtype=int)) for i, r in enumerate(encoded) for s in r["swaps"]]
    labels = np.array([r["toxic"] for r in encoded], dtype=float)
    bias, w = _fit(len(number), [np.array(r["own"], dtype=int) for r in encoded], labels, pairs, swap_penalty, decay)
    return Model(float(bias), {f: float(w[i]) for f, i in number.items() if w[i]})


def training_rows(docs: DataFrame, labels: DataFrame, usable: Column, limit: int = MAX_ROWS) -> DataFrame:
    """Texts and labels of at most ``limit`` labelled documents for which
    ``usable`` (a condition on doc_id) holds, chosen by a hash of the id."""
    known = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & usable)
    known = known.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")


def score(model: Model, text: Column) -> Column:
    """Toxicity of a text from 0 to 1."""

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo: dict[str, tuple[str, ...]] = {}
        for texts in batches:
            yield pd.Series([model.score(t, memo) for t in texts], dtype=float)
            if len(memo) > 1_000_000:
                memo.clear()

    return scores(F.coalesce(text, F.lit("")))


def held_out() -> Column:
    """Documents whose labels are never learnt from, a quarter of all."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model learnt from the labels."""
    configure(spark)
    docs = read_table(spark, base_dir, "documents")
    model = train(training_rows(docs, read_table(spark, base_dir, "labels"), ~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= CUT).cast("int"))
