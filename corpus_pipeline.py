"""Prepare the ``documents`` table for training a language model.

Each stage takes the documents that the one before it kept.  Stages are written as Parquet and read
again, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histdim.llm import decontamination, ledger, line_dedup, near_dedup, queries
from histdim.llm.packing import pack_sequences
from histdim.llm.workers import ship_library
from histdim.session import scratch_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass all quality rules."""
    ship_library(spark)
    return ledger.keep_documents(docs, "web-2")


def shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that many documents share; ``n_chars`` follows the new text.

    Documents that are too short or mostly repetition without those lines go.
    """
    ship_library(spark)
    cleaned = line_dedup.drop_shared_lines(docs, describe=("measures_left", ledger.MEASURES, ledger.measure))
    kept = ledger.keep_measured(cleaned, "measures_left", "base")
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    ship_library(spark)
    groups = near_dedup.near_duplicates(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the ``benchmark`` table."""
    ship_library(spark)
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    ship_library(spark)
    return pack_sequences(docs, queries.vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("line dedup", shared_lines),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over ``documents``; the packed pieces."""
    folder = scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
