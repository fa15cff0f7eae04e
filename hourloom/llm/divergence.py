"""Quality rules: how far a document's make-up lies from its language's.

Two histograms describe a document: its characters by class, and its words by
a list of very common words. Summed over all documents of a language that pass
the base rules they give that language's references. A document is kept when
the Jensen-Shannon distance of each histogram to its reference stays below a
limit. Short texts scatter widely around any reference, so each comparison has
a least length, below which it passes.

Everything about a text is computed inside its own row, from its whole text;
only about a hundred numbers a document are shuffled or written.

Defined results: NULL text has no words; documents with fewer than 50 words,
or with more than half of the words in repeated 3-word windows, fail the base
rules; NULL is a language of its own; a language in which no document passes
the base rules has no reference, and its documents fail anyway. Repeated rows
are judged one by one. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.llm.common import WORD, split_words, text_or_empty, written
from hourloom.session import configure
from hourloom.sources.tables import read_table

SYMBOLS = "#*$%&|<>"

#: Very common words of English, German, French and Spanish.
COMMON_WORDS = (
    "the of and to in is that it for was "
    "der die und das ist nicht mit von zu den "
    "le la les et des est une dans pour que "
    "el los las y en con por para del se"
).split()

LEAST_WORDS = 50
#: Least words for judging the common words.
LEAST_WORDS_COMMON = 100
MAX_CLASS_DISTANCE = 0.2
MAX_COMMON_DISTANCE = 0.4


def _left_without(text: Column, pattern: str) -> Column:
    """Characters left of a text when all matches are cut out."""
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_window_words(words: Column, window: int = 3) -> Column:
    """Words that lie in a ``window``-word run found twice or more in the text.

    Runs are hashed. Where some hash repeats, they are sorted with their
    positions, so that equal ones become neighbours, and the positions that
    they cover are counted once.
    """

    def hashes(w: Column) -> Column:
        starts = F.when(F.size(w) >= window, F.sequence(F.lit(1), F.size(w) - (window - 1)))
        return F.transform(starts, lambda p: F.xxhash64(*[F.element_at(w, p + k) for k in range(window)]))

    def covered(runs: Column) -> Column:
        def same(a: Column, b: Column) -> Column:
            return F.coalesce(a["h"] == b["h"], F.lit(False))

        twins = F.filter(runs, lambda r, i: same(r, F.get(runs, i - 1)) | same(r, F.get(runs, i + 1)))
        spots = F.flatten(F.transform(twins, lambda r: F.array(*[r["p"] + k for k in range(window)])))
        return F.size(F.array_distinct(spots))

    def count(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, p: F.struct(x.alias("h"), p.alias("p"))))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), bound(placed, covered)).otherwise(0)

    return F.coalesce(bound(bound(words, hashes), count), F.lit(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def measures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts that the rules need, one row per document.

    ``classes`` counts upper-case letters, other letters, digits, symbols and
    other characters of words; ``common`` counts each common word, and last
    all other words.
    """
    body = text_or_empty(text)
    common = F.array(*map(F.lit, COMMON_WORDS))
    split = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), body.alias("text"), split_words(body).alias("words")
    )
    counted = split.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _left_without(F.col("text"), f"[^{SYMBOLS}]+").alias("n_symbols"),
        repeated_lines(F.col("text")).alias("n_dup_lines"),
        repeated_window_words(F.col("words")).alias("n_repeat_words"),
        (F.length("text") - _left_without(F.col("text"), r"\p{L}+")).alias("letters"),
        _left_without(F.col("text"), r"\P{Lu}+").alias("upper"),
        _left_without(F.col("text"), "[^0-9]+").alias("digits"),
        F.filter(F.transform("words", F.lower), lambda w: w.isin(COMMON_WORDS)).alias("hits"),
    )
    other = F.col("word_chars") - F.col("letters") - F.col("digits") - F.col("n_symbols")
    lower = F.col("letters") - F.col("upper")
    classes = F.array(*[c.cast("double") for c in (F.col("upper"), lower, F.col("digits"), F.col("n_symbols"), F.greatest(other, F.lit(0)))])
    each = F.transform(common, lambda w: (F.size("hits") - F.size(F.filter("hits", lambda h: h != w))).cast("double"))
    return counted.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        classes.alias("classes"),
        F.concat(each, F.array((F.col("n_words") - F.size("hits")).cast("double"))).alias("common"),
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Distance (0 to 1) of two histograms, each an array of counts; NULL if
    one of them is all zero."""

    def total(a: Column) -> Column:
        return F.aggregate(a, F.lit(0.0), lambda s, x: s + x)

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def between(sums: Column) -> Column:
        terms = F.zip_with(
            left, right, lambda a, b: part(a / sums["left"], b / sums["right"]) + part(b / sums["right"], a / sums["left"])
        )
        return F.when((sums["left"] > 0) & (sums["right"] > 0), F.sqrt(F.greatest(total(terms) / 2, F.lit(0.0))))

    return bound(F.struct(total(left).alias("left"), total(right).alias("right")), between)


def references(measured: DataFrame) -> DataFrame:
    """Summed histograms per language, one row per language."""
    sizes = {"classes": 5, "common": len(COMMON_WORDS) + 1}
    sums = [F.sum(F.col(name)[i]).alias(f"{name}_{i}") for name, n in sizes.items() for i in range(n)]
    return (
        measured.groupBy("lang")
        .agg(*sums)
        .select(
            F.col("lang").alias("reference_lang"),
            *[F.array(*[f"{name}_{i}" for i in range(n)]).alias(f"reference_{name}") for name, n in sizes.items()],
        )
    )


def compared(measured: DataFrame, reference: DataFrame) -> DataFrame:
    """Add each document's distances to its language's reference, and ``near``."""
    out = measured.join(reference, F.col("lang").eqNullSafe(F.col("reference_lang")), "left").withColumns(
        {
            "class_distance": F.coalesce(jensen_shannon_distance(F.col("classes"), F.col("reference_classes")), F.lit(0.0)),
            "common_distance": F.coalesce(jensen_shannon_distance(F.col("common"), F.col("reference_common")), F.lit(0.0)),
        }
    )
    common_near = (F.col("n_words") < LEAST_WORDS_COMMON) | (F.col("common_distance") <= MAX_COMMON_DISTANCE)
    return out.withColumn("near", (F.col("class_distance") <= MAX_CLASS_DISTANCE) & common_near)


def judge(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Measures, distances and verdict (``kept``) for each document.

    References are summed twice: over all documents that pass the base rules,
    then over those of them that lie near the first reference, so that junk
    doesn't shape what it is compared with.
    """
    few, repetitive = F.col("n_words") < LEAST_WORDS, 100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    measured = written(measures(docs, doc_id, text, lang).withColumn("base_failed", few | repetitive), "text_measures")
    passed = measured.filter(~F.col("base_failed"))
    typical = compared(passed, references(passed)).filter("near").select(*measured.columns)
    return compared(measured, references(typical)).withColumn("kept", ~F.col("base_failed") & F.col("near"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document by the base rules and its language's histograms."""
    configure(spark)
    return judge(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "common_distance",
    )
