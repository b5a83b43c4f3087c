"""Prepare a document table for training: filter by quality, remove near-duplicates and test data, mask secrets, mix sources.

``run(spark, base_dir)`` applies all stages to ``documents`` and returns the mix.
Each stage takes the documents its predecessor kept, and each result is written
to the shared folder before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwatch.llm import decontamination, mixing, quality, secret_scan, simhash_dedup
from stackwatch.llm.jobs import labelled_documents
from stackwatch.llm.tables import read_corpus, written

#: Documents scored lower are rejected.
MIN_QUALITY = 0.5


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labels that come with the corpus."""
    model = quality.train_quality_model(labelled_documents(docs, read_corpus(spark, base_dir, "labels")))
    return quality.score_quality(docs, model).where(F.col("score") >= MIN_QUALITY).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Rows that share that id are told apart by their content; of equal rows one
    is kept.
    """
    content = F.xxhash64("text", "lang", "source", "n_chars").alias("content")
    groups = simhash_dedup.simhash_groups(docs.select("doc_id", "text", content), keep=("content",))
    kept = groups.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content")).alias("first"), F.count(F.lit(1)).alias("n")
    )
    kept = written(kept.select(F.col("first.doc_id").alias("_id"), F.col("first.content").alias("_content")), "kept-documents")
    found = docs.withColumn("_here", content).join(kept, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_here") == F.col("_content")))
    repeated = groups.groupBy("doc_id", "content").count().where("count > 1").select(F.col("doc_id").alias("_twin"), F.col("content").alias("_twin_content"))
    same = F.col("doc_id").eqNullSafe(F.col("_twin")) & (F.col("_here") == F.col("_twin_content"))
    single = found.join(repeated, same, "left_anti").select(*docs.columns)
    return single.unionByName(found.join(repeated, same, "left_semi").select(*docs.columns).distinct())


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    numbered = docs.select(F.struct("doc_id", F.xxhash64("text").alias("content")).alias("doc_id"), "text")
    index = written(decontamination.positional_index(numbered), "word-index")
    found = decontamination.search_index(index, decontamination.windows(read_corpus(spark, base_dir, "benchmark")))
    leaked = found.where(F.size("hits") > 0).select(F.col("doc_id.doc_id").alias("_id"), F.col("doc_id.content").alias("_content")).distinct()
    return docs.join(leaked, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_content")), "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with every credential found in their texts replaced by a mask."""
    masked = secret_scan.scan_secrets(docs, mask=secret_scan.MASK)
    return masked.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's weight asks for, numbered by ``mix_copy``."""
    mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text")))
    return mixing.repeat_documents(mixed).select(*docs.columns, "mix_copy")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``base_dir``."""
    docs = read_corpus(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
