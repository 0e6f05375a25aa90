"""From raw documents to packed training sequences.

Stages, in order: drop documents of poor quality, drop exact copies, keep one
document of each near-duplicate group, and pack what is left into sequences of
2048 tokens. Every stage reads the table that the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardstats.llm import exact_dedup, near_dedup, packing, quality
from boardstats.llm.common import read_table, stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact_dedup.keep_one_copy(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_dedup.keep_one_of_each_group(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("good_quality", good_quality),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("packed", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the places of all kept documents' tokens."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
