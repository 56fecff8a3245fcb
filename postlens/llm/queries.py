"""Jobs over a folder of tables stored as ``<folder>/<name>.parquet``.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import (articles, byte_pieces, id_files, lexical_search, near_duplicates, packing, passages,
                          pieces, quality, token_counts, toxicity, vector_search)
from postlens.llm.workers import prepare_workers
from postlens.session import shared_path

CONTEXT_TOKENS = 2048


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    prepare_workers(spark)
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    count = token_counts.token_count(F.col("text"), _tokenizer("word_bpe_49k.json"))
    return (_documents(spark, folder)
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    count.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding gives its text back."""
    model = _tokenizer("piece_bpe_32k.model")
    ids = _documents(spark, folder).select("doc_id", "text", pieces.piece_ids(F.col("text"), model).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
                      (pieces.piece_text(F.col("ids"), model) == F.coalesce("text", F.lit(""))).alias("restored"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts, compression ratios and the verdict on every document."""
    found = F.col("signals")
    return (_documents(spark, folder).select("doc_id", quality.quality_signals(F.col("text")).alias("signals"))
            .select("doc_id", *(found[name].alias(name) for name in list(quality.SIGNALS)[:5]),
                    quality.base_failed(found).alias("base_failed"), quality.keeps(found).alias("kept"),
                    found["ratio"].alias("ratio"), found["chunk_ratio"].alias("chunk_ratio")))


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents as keyed shards, and report each document from them."""
    path = shared_path(spark)
    id_files.write_id_shards(_documents(spark, folder), path, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return id_files.document_digests(spark, path).withColumnRenamed("key", "doc_id")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, or piece of one, in sequences of 1,024 tokens."""
    return packing.pack_documents(spark, _documents(spark, folder), _tokenizer("byte_bpe_50k.json"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest document id."""
    return near_duplicates.near_duplicates(_documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    prepare_workers(spark)
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return vector_search.nearest(vectors.filter("vec_id % 100 = 0"), vectors, 10)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document holds."""
    return passages.remove_repeated(_documents(spark, folder).select("doc_id", "text"))


def extract_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    prepare_workers(spark)
    text = articles.article_text(F.col("html"))
    return (spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", text.alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic").filter(~held_out)
    model = toxicity.train(docs.join(labels, "doc_id"))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def encode_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    ids = _documents(spark, folder).select("doc_id", byte_pieces.encode_bytes(F.col("text"), ranks).alias("ids"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      F.sha2(byte_pieces.decode_bytes(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return lexical_search.search(items, _documents(spark, folder), 20)
