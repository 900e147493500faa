"""From raw documents to token ids: the stages of the corpus pipeline.

Each stage takes what its predecessor kept, with the columns of ``documents``,
and is written before the next one starts, so a lost executor costs a stage at
most and the decisions of a stage can be inspected.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from albaran.llm import byte_bpe, exact_dedup, language_id, mixing, near_dedup
from albaran.session import checkpointed, scratch_path


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are null or have no letter; ``lang`` becomes the language
    identified. Without any labelled text to learn from it stays null."""
    profiles = language_id.learn(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs.select(F.struct("*").alias("doc"), "text"), profiles)
    columns = [F.col("lang_pred" if c == "lang" else f"doc.{c}").alias(c) for c in docs.columns]
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(*columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.mark_copies(docs).where("kept").select("doc.*")


def numbered_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each document (``doc``) with a number of its own (``row``): its doc_id where
    all have one and none stands twice. Otherwise rows are numbered, and written
    with their numbers, which costs another copy of the texts."""
    whole = F.struct("*").alias("doc")
    if docs.agg(F.count("*") == F.count_distinct("doc_id")).first()[0]:
        return docs.select(F.col("doc_id").alias("row"), whole)
    out = scratch_path(spark, "rows")
    docs.select(F.monotonically_increasing_id().alias("row"), whole).write.parquet(out)
    return spark.read.parquet(out)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest
    doc_id, rows without one last."""
    rows = numbered_rows(spark, docs)
    found = near_dedup.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"))
    copies = found.where("class_size > 1").select(F.col("doc_id").alias("row"), "class_id")
    copies = checkpointed(copies.join(rows.select("row", "doc.doc_id"), "row"))
    kept = copies.groupBy("class_id").agg(F.min_by("row", F.struct(F.isnull("doc_id"), "doc_id", "row")).alias("row"))
    gone = copies.select("row").join(kept, "row", "left_anti")
    return rows.join(gone, "row", "left_anti").select("doc.*")


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source as often as its weight asks, in the order of the output shards."""
    return mixing.mixed_texts(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts; each is decoded again and compared before it is passed on."""
    return byte_bpe.encode_checked(docs, byte_bpe.rank_file())


STAGES = [
    ("language ID", known_languages),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_documents),
    ("source mixing", weighted_mix),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``; returns the encoded mix."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        out = scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
