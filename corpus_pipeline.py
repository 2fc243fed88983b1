"""Prepare a corpus for training: keep good documents, once each, without secrets, mixed and packed.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is stored before the
next stage reads it.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm import mixing, near_duplicates, packing, quality_rules, secrets
from shelfmark.tables import read_table, saved


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules, which are fitted on the labels of these documents."""
    trees = quality_rules.fit_rules(docs, read_table(spark, tables_dir, "labels"))
    return quality_rules.good_documents(docs, trees)


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """The rows without an id, and of those with the same ``doc_id`` the lowest in the order of their columns."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = saved(repeated, "repeated-ids")
    if repeated.isEmpty():
        return docs
    lowest = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(docs.columns)).alias("lowest"))
    others = docs.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return saved(others.union(lowest.select("lowest.*")), "single-documents")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates: five-word shingles, 80% in common.

    Rows with one ``doc_id`` are one document; rows without an id are documents of their own.
    """
    docs = one_row_per_id(docs)
    others = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    masked = docs.withColumn("text", secrets.without_secrets("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix of sources takes, as many times as it takes them."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in the training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))


STAGES = [
    ("quality_rules", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("secrets", mask_secrets),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing the result of each in the shared work folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
