"""Ready-made corpus jobs.

Every job takes ``(spark, data_dir)``, reads whole tables of that folder and
returns its whole result.  Tokenizer files are taken from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    decontamination, language, licenses, near_duplicates, packing, placement, pseudo_likelihood, token_counts, warc, wavelet)
from tidemark.llm.encoding import tokenizer_path
from tidemark.session import new_workspace


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into training sequences of at most 1024 tokens."""
    return packing.pack_documents(
        spark, read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), capacity=1024, end_id=2)


def context_limit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of the documents for every context limit."""
    path = new_workspace(spark, "lengths")
    # Written once, because the totals read it twice.
    token_counts.length_histogram(read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json")).write.parquet(path)
    return token_counts.limit_totals(spark.read.parquet(path))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles agree to 75 percent or more."""
    return near_duplicates.near_duplicates(spark, read_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, learning from two thirds of the labelled ones.

    ``held_out`` marks the third that nothing was learned from.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    return language.predict(docs, language.train(docs.where("not held_out")), keep=["doc_id", "held_out"])


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that documents contain."""
    return decontamination.contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as WARC, each distinct payload once, and list what the archives hold."""
    path = new_workspace(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path, date="2024-07-02T02:00:00Z")
    return warc.read_archives(spark, path).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document on one of 64 shards."""
    return placement.place(read_table(spark, data_dir, "documents"), [f"shard-{k:03d}" for k in range(64)])


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids as compressed shards and list the documents found in the files."""
    path = new_workspace(spark, "tokens")
    wavelet.write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return wavelet.read_documents(spark, path)


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on all of them."""
    return pseudo_likelihood.score_documents(
        spark, read_table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licences that every document names."""
    found = licenses.scan(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", F.size("phrase_places").cast("long").alias("n_base"),
        F.array_min("phrase_places").alias("first_word"), F.array_max("phrase_places").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
