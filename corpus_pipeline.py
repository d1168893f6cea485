"""Prepare a document table for training: drop poor and repeated text, then pack.

Every stage takes all documents that the one before it kept and returns a table
of the same columns; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import packing, quality, repeats, similar_texts
from tidemark.llm.tables import written

LEAST_QUALITY = 0.5


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are likelier good than poor, as learnt from the labelled ones."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(quality.quality_score(model, F.col("text")) >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near-duplicates."""
    repeated = similar_texts.similar_texts(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has.

    A character that a passage shares only some bytes of goes with it.
    """
    left = repeats.remove_repeats(docs, whole_characters=True)
    rest = F.col("kept").cast("string")
    left = left.withColumn("text", F.when(F.col("n_removed") > 0, rest).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        counted = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        left = left.withColumn("n_chars", counted.cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents' tokens in training sequences, similar documents together."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each result written before the next begins."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
