"""Turns raw documents into training tokens, stage by stage.

Each stage is a function ``(spark, docs, data_folder) -> DataFrame`` that works on all documents the stage before it has
kept. ``run`` writes what a stage returns as Parquet and hands the written table to the next one, so a lost executor
costs part of one stage only. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm import bpe, contamination, jobs, near_duplicates, quality, secrets
from tablelens.session import table_path, work_path


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely poor than good."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "quality")
    site = F.col("source"), F.col("lang")
    evidence = quality.gather(docs, labels, *site)
    return quality.combine(docs, evidence, *site, quality.measures("text")).where("quality_score >= 0.5").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and those without an id."""
    groups = near_duplicates.near_duplicate_groups(docs)
    first = docs.join(groups.where("doc_id = group_id").select("doc_id"), "doc_id", "semi").dropDuplicates(["doc_id"])
    return first.select(docs.columns).union(docs.where("doc_id IS NULL"))


def drop_leaked_tests(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = contamination.leaks(F.col("text"), jobs.benchmark_items(spark, sf_dir))
    return docs.where(F.size(found) == 0)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace keys and passwords in the texts by a mark."""
    text = secrets.redact(F.col("text"))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit integers)."""
    ids = bpe.encode_texts(docs.select("doc_id", "lang", "source", "text"), bpe.read_vocabulary())
    return ids.withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark items", drop_leaked_tests),
    ("secrets", hide_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the tokens of the documents that stay."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
