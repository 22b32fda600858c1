"""The text operators applied to a folder of tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histdim.llm import decontamination, language, ledger, line_dedup, near_dedup, packing, search, sharding, token_files, toxicity, viterbi
from histdim.llm.workers import ship_library
from histdim.session import scratch_dir


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    ship_library(spark)
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def vocabulary(name: str) -> str:
    """Path of a public tokenizer's vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failed rules and verdicts of every document."""
    rows = ledger.quality_ledger(documents(spark, tables_dir))
    return rows.select("*", (~ledger.passes(F.col("failures"), "base")).alias("base_failed"), ledger.passes(F.col("failures"), "web-2").alias("kept"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = packing.pack_sequences(documents(spark, tables_dir), vocabulary("byte_bpe_50k.json"))
    length = (F.octet_length("ids") / 4).cast("long")
    return pieces.select("doc_id", "start", length.alias("length"), F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates each document belongs to, by pairs of words."""
    groups = near_dedup.near_duplicates(documents(spark, tables_dir), shingle=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and describe each document's ids."""
    path = scratch_dir(spark, "tokens")
    token_files.write_token_files(documents(spark, tables_dir), vocabulary("word_bpe_49k.json"), path)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def line_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing shared lines does to each document."""
    cleaned = line_dedup.drop_shared_lines(documents(spark, tables_dir))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def curve_sharded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forty shards of equal row counts, close in size, source and language."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = documents(spark, tables_dir).select(
        "doc_id", "source", "lang", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    for name in ("source", "lang"):
        rows = sharding.with_text_rank(rows, name, f"{name}_rank").drop(name)
    placed = sharding.curve_shards(rows, ["size", "source_rank", "lang_rank"], 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the held-out fifth of the labels."""
    rows = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(_fold(5) != 0)
    model = toxicity.train_toxicity_model(rows.join(labels.select("doc_id", "toxic"), "doc_id"))
    scored = rows.select("doc_id", (_fold(5) == 0).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document by a model that never saw the held-out quarter."""
    rows = documents(spark, tables_dir)
    model = language.train_language_model(rows.where(_fold(4) != 2))
    found = rows.select("doc_id", (_fold(4) == 2).alias("held_out"), language.predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.accepted")


def token_counted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram token count and log probability of every document."""
    rows = documents(spark, tables_dir).select("doc_id", viterbi.token_counts(F.col("text"), vocabulary("piece_bpe_32k.model")).alias("counts"))
    return rows.select("doc_id", "counts.*")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontamination.benchmark_hits(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty documents closest to each benchmark item."""
    return search.ranked_documents(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
