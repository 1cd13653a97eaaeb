"""Exact token totals of a corpus for every context limit.

Documents are aggregated by encoded length.  Suffix sums over that histogram
then answer, for every limit, how many documents are longer, how many tokens
remain when each document is cut at the limit, and which share of documents
fits.  The histogram is exact: no sketch and no sample.

Defined cases: a null or empty text has length 0; repeated rows count once
each; an empty table gives an empty result; columns other than the text are
ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.encoding import encoder_of

# Lengths are summed in blocks first, so no window holds all lengths.
BLOCK = 1024


def length_histogram(docs: DataFrame, tokenizer: str, text_column: str = "text") -> DataFrame:
    """Documents per encoded length: ``length``, ``documents``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        for batch in batches:
            lengths = Counter(len(ids) // 4 for ids in encoder.encode_all(batch.column(0)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(lengths.keys(), pa.int64()), pa.array(lengths.values(), pa.int64())],
                names=["length", "documents"])

    partial = docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(
        count, "length long, documents long")
    return partial.groupBy("length").agg(F.sum("documents").alias("documents"))


def limit_totals(histogram: DataFrame) -> DataFrame:
    """Totals for every context limit that occurs as a document length.

    ``context_limit``, ``documents`` (of exactly that length),
    ``documents_longer``, ``tokens_longer`` (whole lengths of those),
    ``tokens_kept`` (each document cut at the limit), ``total_tokens`` and
    ``share_whole`` (documents that fit, 0 to 1).  The row of quantile q is the
    first with ``share_whole >= q``.
    """
    lengths = histogram.select(
        "length", "documents", (F.col("length") * F.col("documents")).alias("tokens"),
        F.floor(F.col("length") / BLOCK).alias("block"))
    longer_blocks = Window.partitionBy(F.lit(0)).orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    blocks = lengths.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block",
        F.coalesce(F.sum("d").over(longer_blocks), F.lit(0)).alias("block_documents"),
        F.coalesce(F.sum("t").over(longer_blocks), F.lit(0)).alias("block_tokens"),
        F.sum("d").over(everything).alias("all_documents"),
        F.sum("t").over(everything).alias("total_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, -1)
    suffixes = (
        lengths.withColumn("d", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
        .withColumn("t", F.coalesce(F.sum("tokens").over(longer), F.lit(0)))
        .join(blocks, "block")
        .withColumn("documents_longer", F.col("d") + F.col("block_documents"))
        .withColumn("tokens_longer", F.col("t") + F.col("block_tokens"))
    )
    return suffixes.select(
        F.col("length").alias("context_limit"), "documents", "documents_longer", "tokens_longer",
        tokens_kept(F.col("total_tokens"), F.col("length")).alias("tokens_kept"),
        "total_tokens",
        (1 - F.col("documents_longer") / F.col("all_documents")).alias("share_whole"))


def tokens_kept(total, limit):
    """Tokens left when every document is cut at ``limit``, from the suffix sums above it."""
    return total - F.col("tokens_longer") + limit * F.col("documents_longer")


def totals_at(totals: DataFrame, limit: int) -> DataFrame:
    """The totals at any limit, also one that no document has as its length."""
    below = totals.where(F.col("context_limit") <= limit).orderBy(F.desc("context_limit")).limit(1)
    return below.select(
        F.lit(limit).cast("long").alias("context_limit"), "documents_longer", "total_tokens", "share_whole",
        tokens_kept(F.col("total_tokens"), F.lit(limit)).alias("tokens_kept"))
