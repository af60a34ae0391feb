"""Ready-to-run corpus queries ``(spark, data_dir)`` over ``documents``, ``pages`` and ``benchmark``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftwise.llm import (alignment, attribution, leaks, packing, passages, quality, sharding, sketches, urls,
                          wavelet)
from liftwise.llm.tokens import tokenizer_path

from liftwise.scratch import Scratch

# Hosts and path starts with their verdicts: an example policy for the pages table.
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document went, with a checksum of its token ids."""
    packed = packing.pack(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", F.lit(0).cast("long").alias("offset"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's measures, and whether the rules and its host let it stay."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    judged = quality.judge(quality.measure(docs).drop("text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "host_rate")


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard and place when ordered by source, language and size."""
    docs = _table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    levels = {"source": sharding.category_level("source", 5), "lang": sharding.category_level("lang", 5),
              "size": sharding.size_level(F.col("size"), 5)}
    placed = sharding.shard(docs, levels, bits=5, shards=16, ties=["source", "lang", "size", "text_crc32", "doc_id"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and describe each document as read back from them."""
    with Scratch(spark) as scratch:
        path = f"{scratch.folder}/tokens"
        wavelet.write_tokens(_table(spark, data_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
        return wavelet.read_tokens(spark, path).select(
            "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")).checkpoint()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    return urls.judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that repeat an earlier document's, with the document that has them first."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, even with some words changed."""
    return leaks.leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def section_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each line of each document takes."""
    return attribution.section_tokens(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how usual its links are."""
    with Scratch(spark) as scratch:
        aligned = alignment.align(_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"),
                                  tokenizer_path("piece_bpe_32k.model"))
        digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
        aligned = scratch.table(aligned.withColumn("groups_sha256", digest).drop("groups")
                                .withColumn("row", F.monotonically_increasing_id()))
        agreement = alignment.agreement(aligned, scratch.table(alignment.link_counts(aligned)))
        return (aligned.drop("links").join(agreement, "row")
                .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").checkpoint())


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, and how near it stays to an edited text and to the next document's."""
    return sketches.compare_with_next(_table(spark, data_dir, "documents"))
