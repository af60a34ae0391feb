"""From raw documents to training sequences: filter, deduplicate, decontaminate, pack.

Each stage takes the documents that the one before it kept, and the folder of
the tables. All but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.llm import leaks, overlap, packing, passages, quality
from liftwise.llm.tokens import tokenizer_path
from liftwise.scratch import Scratch


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, given how their host does."""
    whole = docs.select(F.struct("*").alias("document"))
    judged = quality.judge(quality.measure(whole, "document.text"), "document.source")
    return judged.where("kept").select("document.*")


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies, once if its row is repeated."""
    copies = overlap.near_copies(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has too."""
    left = passages.without_passages(docs, passages.repeated_passages(docs))
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def without_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = leaks.leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens, cut into sequences of power-of-two lengths."""
    return packing.pack(docs, tokenizer_path("byte_bpe_50k.tiktoken"), end_id=1)


STAGES = [
    ("quality rules", good_documents),
    ("near-copies", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_leaks),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next starts."""
    docs, before = spark.read.parquet(f"{data_dir}/documents.parquet"), None
    for _, stage in STAGES:
        now = Scratch(spark)
        docs = now.table(stage(spark, docs, data_dir))
        if before:
            before.remove()
        before = now
    return docs
