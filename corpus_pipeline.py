"""Prepare the documents of a corpus for training, stage by stage.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps, which are stored
before the next stage reads them; the last returns the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import linededup, mixing, neardup, packing, toxicity
from ledgerloom.operators.lineage import stored
from ledgerloom.plans.common import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the scorer, learned from the labels, doesn't reject."""
    terms, prior = toxicity.learn_terms(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, terms, prior).where("predicted = 0").select(COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that others hold too; ``n_chars`` follows the shorter text."""
    return linededup.drop_shared_lines(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(COLUMNS)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one row of each repeated document."""
    groups = neardup.near_duplicate_groups(docs)
    left = stored(docs.join(groups.where("NOT kept").select("doc_id"), "doc_id", "left_anti").select(COLUMNS))
    repeated = stored(left.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    once = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(once).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample with the default weights of sources, languages and topics."""
    # Stored, since weighing reads every text and the draw reads the weights twice.
    return mixing.mix_documents(stored(mixing.weighed(docs))).where("selected").select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, from the stored documents to packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
