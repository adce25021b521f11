"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridpulse.config import new_run_dir
from gridpulse.llm import (byte_dedup, decontamination, importance, jaccard_join, language_model, line_dedup, mixing, passage_dedup,
                           sharding, vector_join, warc)
from gridpulse.sources.tables import read_table


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return vector_join.link_vectors(read_table(spark, folder, "embeddings"), 0.95)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that resemble those labelled as good and hold no words typical of those labelled as toxic."""
    labels = read_table(spark, folder, "labels")
    marked = importance.resample(read_table(spark, folder, "documents"), labels.where("quality = 1 and toxic = 0"), labels.where("toxic = 1"))
    return marked.select("doc_id", "log_weight", "kept")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that quote a benchmark item."""
    marked = decontamination.mark_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return marked.select("doc_id", (F.size("leaked_items") > 0).alias("leaked"), "leaked_items")


def repeated_word_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the words of 20-word passages that earlier text has."""
    cleaned = passage_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", "kept_sha256")


def repeated_byte_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the 400-byte strings that occur more than once."""
    cleaned = byte_dedup.remove_repeated_bytes(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that ten or more sources share."""
    cleaned = line_dedup.remove_shared_lines(read_table(spark, folder, "documents"), 10)
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word 5-grams."""
    return jaccard_join.near_duplicates(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of 150 % of the corpus takes from each document."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"), (5, 2, 1), share=1.5, max_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of the documents with near-equal bytes."""
    sharded = sharding.shard_by_bytes(read_table(spark, folder, "documents"), 40)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC bundles and read the records back."""
    index = warc.write_bundles(read_table(spark, folder, "pages"), new_run_dir(spark, "archive"))
    return warc.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model learnt from nine tenths of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10)) == 0
    return language_model.score_texts(read_table(spark, folder, "documents"), held_out).select("doc_id", *language_model.ADDED)
