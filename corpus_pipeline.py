"""From raw documents to token ids for training: five stages, each written as Parquet before the next reads it.

Toxic documents go first, then lines that other documents hold, then all but one of each group of
similar documents, then documents that hold benchmark items; what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoflow.llm import bpe, jobs
from meteoflow.llm.decontamination import drop_benchmark_copies
from meteoflow.llm.line_dedup import drop_repeated_lines
from meteoflow.llm.similar_documents import keep_one_of_similar
from meteoflow.llm.toxicity import drop_toxic
from meteoflow.session import run_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold; all labels are learned from."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one holds; `n_chars` follows the text."""
    kept = drop_repeated_lines(docs, counts=False)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def remove_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    return keep_one_of_similar(docs)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_benchmark_copies(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    tokenizer = bpe.load_tokenizer(spark, jobs.tokenizer_path())
    encoded = docs.withColumn("token_ids", bpe.encode(F.col("text"), tokenizer))
    exact = bpe.decode(F.col("token_ids"), tokenizer) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids", exact.alias("exact"))


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("similar documents", remove_similar),
    ("benchmark decontamination", remove_benchmark),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables; returns the last stage's rows.

    Null texts pass as empty ones and rows without a doc_id stay. Rows that repeat a doc_id are one document. Columns of any
    name go through all stages but the last; an empty table gives an empty result.
    """
    folder = run_folder(spark, "corpus-pipeline")
    docs = jobs.documents(spark, sf_dir)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
