"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and returns those that
it keeps; the last returns packed pieces. Run it as

    corpus_pipeline.run(spark, "/data/corpus")

where the folder holds ``documents.parquet`` and ``labels.parquet``. Between
stages the documents are written to the session's shared work folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourloom.llm import digests, mixing, ngramjoin, packing, toxicity
from hourloom.llm.common import text_or_empty, word_count, written
from hourloom.session import configure
from hourloom.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labels, accepts."""
    configure(spark)
    labels = read_table(spark, sf_dir, "labels")
    model = toxicity.train(toxicity.training_rows(docs, labels, ~toxicity.held_out()))
    return docs.filter(toxicity.score(model, F.col("text")) < toxicity.CUT)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    configure(spark)
    index = digests.new_index(spark, digests.buckets_for(docs.count()))
    return digests.new_texts(docs, index, "documents")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    configure(spark)
    return ngramjoin.one_of_each(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    configure(spark)
    return mixing.emitted(mixing.mix(docs, word_count(text_or_empty())))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents packed into training sequences."""
    configure(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.with_digests(packing.pack_texts(docs, tokenizer))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    configure(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus_{name.replace(' ', '_')}")
    return docs
