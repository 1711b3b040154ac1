"""From raw documents to packed training sequences.

Rules and a classifier reject low-quality texts, near-duplicates and repeated passages go, and
what is left is packed. Every stage takes all that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.llm import near_duplicates, packing, quality_classifier, quality_rules, substring_dedup
from threadscope.sources.tables import read_table
from threadscope.storage import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 80


def _set_apart(docs: DataFrame) -> DataFrame:
    """What the operators read, and all other columns in one: their names may be any."""
    return docs.select("doc_id", "text", "lang", F.struct(*[c for c in docs.columns if c != "text"]).alias("document"))


def _whole(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, for the rows that are left."""
    return rows.select(*[F.col("text") if c == "text" else F.col("document").getField(c).alias(c) for c in docs.columns])


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the base rules and the language references accept."""
    return _whole(quality_rules.judge(_set_apart(docs)).where("kept"), docs)


def pass_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose neighbours among the labelled ones are mostly of good quality."""
    model = quality_classifier.fit(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return _whole(quality_classifier.score(_set_apart(docs), model).where(F.col("score") >= quality_classifier.ACCEPT), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _whole(near_duplicates.one_of_each(_set_apart(docs), SHINGLE_WORDS, MIN_PERCENT), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has too."""
    return _whole(substring_dedup.without_passages(_set_apart(docs)), docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of every document in the training sequences."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("quality classifier", pass_quality_classifier),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder, each result stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), spark, name.replace(" ", "_"))
    return docs
