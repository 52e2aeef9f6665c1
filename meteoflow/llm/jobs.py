"""Corpus jobs over a folder of tables: each takes (spark, folder) and covers the whole table it is about."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import (
    bpe,
    decontamination,
    language_model,
    lexical_search,
    line_dedup,
    quality,
    repeated_passages,
    sharding,
    similar_documents,
    token_counts,
    toxicity,
)

TOKENIZER_FILE = "byte_bpe_50k.json"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_path(path: str | None = None) -> str:
    """The byte-level tokenizer's file, by default in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses because an earlier one holds them, and a digest of what it keeps."""
    kept = line_dedup.drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document; a fifth of them, by checksum of the id, is not learned from."""
    return language_model.score_texts(documents(spark, folder), held_out="pmod(crc32(cast(doc_id as string)), 5) = 1")


def find_benchmark_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, units or names."""
    return decontamination.find_benchmark_copies(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of a third of them, by checksum of the id, are not learned from."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    docs = documents(spark, folder)
    model = toxicity.train_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    predicted = (F.col("toxicity") >= toxicity.THRESHOLD).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted"))


def link_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of five-word runs overlap by 80 percent."""
    return similar_documents.link_similar(documents(spark, folder))


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents shuffled into 24 shards with row counts at most one apart."""
    found = sharding.assign_shards(documents(spark, folder), shards=24)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "row_number"
    )


def count_word_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return token_counts.count_pieces(documents(spark, folder), token_counts.load_counter(spark, tokenizer_path()))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.score_quality(documents(spark, folder))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    tokenizer = bpe.load_tokenizer(spark, tokenizer_path())
    encoded = documents(spark, folder).select("doc_id", bpe.encode(F.col("text"), tokenizer).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids"), tokenizer), 256).alias("decoded_sha256"),
    )


def rank_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.best_matches(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def drop_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses because passages of 35 words or more recur, and a digest of what it keeps."""
    kept = repeated_passages.drop_repeated_passages(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
