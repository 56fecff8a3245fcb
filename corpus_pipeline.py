"""From a table of documents to packed training sequences, in stages that are stored one by one.

Every stage reads what the one before kept, so a run that stops can go on from the last
stored stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import near_duplicates, packing, passages, quality, toxicity
from postlens.llm.workers import prepare_workers
from postlens.session import shared_path

TOXIC = 0.7


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the word rules and compression bands."""
    prepare_workers(spark)
    judged = docs.select(F.struct("*").alias("doc"), quality.quality_signals(F.col("text")).alias("signals"))
    return judged.filter(quality.keeps(F.col("signals"))).select("doc.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier trained on the table ``labels`` scores below 0.7."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = docs.select(F.struct("*").alias("doc"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.filter(F.col("score") < TOXIC).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near duplicates."""
    copies = near_duplicates.near_duplicates(docs).filter(~F.col("is_first")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of earlier ones; those left without text go."""
    cut = passages.remove_repeated(docs, spans="removed_spans")
    return (cut.filter((F.size("removed_spans") == 0) | (F.trim("text") != ""))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document and their place in sequences of 1,024 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(spark, docs, tokenizer, keep_ids=True)


STAGES = [("quality rules", keep_good_quality), ("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates),
          ("repeated passages", cut_repeated_passages), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        path = shared_path(spark)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
