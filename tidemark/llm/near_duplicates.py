"""Groups of near-duplicate documents by one-permutation MinHash.

1. Each text becomes its set of distinct five-word shingles.  Documents with
   equal sets form one class, so copies are compared once, not pairwise.
2. One permutation splits the hash range into bins, and a set's signature is
   the smallest hash of each bin.  An empty bin borrows from another bin in an
   order fixed for that bin (optimal densification), so equal sets and similar
   sets borrow alike.
3. Bands of the signature are bucket keys.  Within a bucket only star-shaped
   candidates are made: a few centres against the other members.
4. Each candidate pair is decided on the full shingle sets of both texts.
   Linked classes join a component.  Buckets that still hold several
   components go on with other centres, and more of them, until every pair in a
   bucket is in one component or has been decided, so no link that shares a
   bucket is lost.

Most pairs of a bucket need no look at their texts.  Each set has a sketch of 1024
bits, which tell for as many parts of the hash range whether it has an odd number of
shingles there.  Every bit in which two sketches differ stands for at least one shingle
that only one of the sets has.  Pairs with too many such bits cannot be similar enough.

With 32 bands of 4 bins, a pair at the least accepted similarity of 0.75
shares no bucket about five times in a million.

Defined cases: a document without words is alone in its component; repeated
rows are in one class; a null id never becomes a component's id unless the
component has no other; columns other than the id and the text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.components import components
from tidemark.llm.encoding import forget_encoders, texts_of
from tidemark.llm.shingles import common, mix, shingle_set, word_hashes
from tidemark.session import new_workspace

BIN_BITS = 7
BINS = 1 << BIN_BITS
BAND_ROWS = 4
# Shingles in the sets that a task keeps (8 bytes each).
MAX_STORED_SHINGLES = 1_000_000
# How many times more centres a bucket gets in each further round.
CENTRE_GROWTH = 64
SKETCH_BITS = 10
# Bits for each wanted key in the filter that texts pass before they are moved, and the most bits of a filter.
FILTER_BITS_PER_KEY = 16
MAX_FILTER_BITS = 1 << 26

_EDGES = (np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BIN_BITS))
# For each bin, the order in which it looks for another bin to borrow from.
_LENDERS = np.argsort(mix(np.arange(1, BINS * BINS + 1, dtype=np.uint64)).reshape(BINS, BINS), axis=1)
_BAND_FACTORS = mix(np.arange(7, 7 + BINS, dtype=np.uint64)) | np.uint64(1)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of each bin of a non-empty ascending set, empty bins filled."""
    first = np.searchsorted(hashes, _EDGES)
    filled = np.diff(np.append(first, len(hashes))) > 0
    if not filled.all():
        lender = _LENDERS[np.arange(BINS), filled[_LENDERS].argmax(axis=1)]
        first = np.where(filled, first, first[lender])
    return hashes[first]


def band_keys(values: np.ndarray) -> np.ndarray:
    """A bucket key per band; bands never share a key by design."""
    return mix((values * _BAND_FACTORS).reshape(-1, BAND_ROWS).sum(axis=1, dtype=np.uint64)
               + np.arange(BINS // BAND_ROWS, dtype=np.uint64)).view(np.int64)


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """For each of 1024 parts of the hash range, whether the set has an odd number of hashes in it."""
    counts = np.bincount((hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64), minlength=1 << SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def may_be_similar(one: Column, two: Column, total: Column, percent: int) -> Column:
    """Whether two sketches allow the similarity, given how many shingles both sets have in ``total``.

    It needs 100 * common >= percent * union, so at most this share of ``total`` may be in one set only.
    """
    differing = reduce(Column.__add__, [F.bit_count(one[k].bitwiseXOR(two[k])) for k in range((1 << SKETCH_BITS) // 64)])
    return differing * (100 + percent) <= total * (100 - percent)


def document_sets(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Per row: id, row key, set size, set digest, bucket keys and sketch (the last three null without words)."""
    source = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.col("text").cast("binary"))
    schema = T.StructType([
        *source.schema.fields[:2], T.StructField("n_shingles", T.LongType()),
        T.StructField("digest", T.BinaryType()), T.StructField("buckets", T.ArrayType(T.LongType())),
        T.StructField("sketch", T.ArrayType(T.LongType())),
    ])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_encoders()
        hashes = word_hashes()
        for batch in batches:
            sizes, digests, buckets, sketches = [], [], [], []
            for texts in texts_of(batch.column(2)):
                for text in texts:
                    found = shingle_set(hashes.words(text), shingle_size)
                    sizes.append(len(found))
                    digests.append(_digest(found))
                    buckets.append(band_keys(signature(found)) if len(found) else None)
                    sketches.append(parity_sketch(found) if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(buckets, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))], names=schema.names)

    return source.mapInArrow(describe, schema)


def _digest(found: np.ndarray) -> bytes | None:
    return hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None


class ShingleSets:
    """The sets a task has met, by digest: centres come up in many pairs."""

    def __init__(self, shingle_size: int):
        self.shingle_size = shingle_size
        self.stored: dict[bytes, np.ndarray] = {}
        self.size = 0

    def of(self, text: bytes, digest: bytes) -> np.ndarray:
        """The text's set, or an empty one if the digest is another text's: rows may share a key."""
        found = self.stored.get(digest)
        if found is None:
            found = shingle_set(word_hashes().words(text), self.shingle_size)
            if _digest(found) != digest:
                return found[:0]
            if self.size > MAX_STORED_SHINGLES:
                self.stored.clear()
                self.size = 0
            self.stored[digest] = found
            self.size += len(found)
        return found


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("text").cast("binary").alias("text"))


def possibly_wanted(texts: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """The texts whose ``key`` is among the keys, and a few others.

    A small bitmap of the keys goes to every task, so the other texts are left out before any join moves them.
    """
    n_bits = min(max(64, FILTER_BITS_PER_KEY * n_keys), MAX_FILTER_BITS)
    bit = F.pmod(F.col("key"), F.lit(n_bits))
    bitmap = keys.select(F.floor(bit / 64).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(key, {n_bits}) % 64 as int))").alias("bit"))
    bitmap = bitmap.groupBy("word").agg(F.bit_or("bit").alias("bits"))
    return (
        texts.withColumn("word", F.floor(bit / 64)).join(F.broadcast(bitmap), "word")
        .where(F.getbit("bits", (bit % 64).cast("int")) == 1).select(texts.columns)
    )


def linked_pairs(docs: DataFrame, pairs: DataFrame, percent: int, shingle_size: int) -> DataFrame:
    """The candidate pairs whose full sets meet the similarity.

    ``pairs``: ``a``, ``b`` and for each side its row key and digest.
    """
    keys = pairs.select(F.explode(F.array("key_a", "key_b")).alias("key"))
    texts = possibly_wanted(_keyed_texts(docs), keys, 2 * pairs.count())

    def side(name: str) -> DataFrame:
        wanted = pairs.select("a", "b", F.col(f"key_{name}").alias("key"), F.col(f"digest_{name}"))
        return texts.join(wanted, "key").select(
            "a", "b", f"digest_{name}", F.col("text").alias(f"text_{name}"))

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = ShingleSets(shingle_size)
        for batch in batches:
            keep = []
            for start in range(0, len(batch), 64):
                for row in batch.slice(start, 64).to_pylist():
                    one, two = sets.of(row["text_a"], row["digest_a"]), sets.of(row["text_b"], row["digest_b"])
                    both = common(one, two)
                    keep.append(both > 0 and 100 * both >= percent * (len(one) + len(two) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return side("a").join(side("b"), ["a", "b"]).mapInArrow(decide, "a long, b long").distinct()


def near_duplicates(spark: SparkSession, docs: DataFrame, percent: int = 75, shingle_size: int = 5,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns per row ``doc_id``, ``n_shingles``, ``component_id`` (smallest id
    reachable over links), ``kept`` (the document that stands for its group) and
    ``row_key`` (hash of the id and the text).
    """
    root = new_workspace(spark, "near-duplicates")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    rows = stored(document_sets(docs, shingle_size), "rows")
    classes = stored(
        rows.where("digest is not null").groupBy("digest")
        .agg(F.min("doc_id").alias("first_id"), F.min(F.struct("row_key", "n_shingles", "buckets", "sketch")).alias("one"))
        .select(F.monotonically_increasing_id().alias("node"), "digest", "first_id", "one.*"), "classes")
    about = classes.select("node", F.col("row_key").alias("key"), "digest")

    members = classes.select(F.explode("buckets").alias("bucket"), "node")
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(sizes, "bucket"), "members")
    # The text that others were copied from meets most of them, and more of them than they meet each other.
    met = members.groupBy("node").agg(F.sum("size").alias("met")).join(
        classes.select("node", F.col("n_shingles").alias("n"), "sketch", F.col("node").alias("component")), "node")
    active = stored(members.select("bucket", "node").join(met, "node"), "members-0")
    links: list[DataFrame] = []
    found = classes.select("node", F.col("node").alias("component"))
    tested: list[DataFrame] = []
    centres_per_bucket = 1
    while not active.isEmpty():
        step = len(tested)
        centre_class = F.pmod(F.xxhash64("node"), F.lit(centres_per_bucket)).alias("centre_class")
        centres = active.groupBy("bucket", centre_class).agg(F.max(F.struct("met", "node", "n", "sketch", "component")).alias("c")).select(
            "bucket", F.col("c.node").alias("centre"), F.struct("c.n", "c.sketch", "c.component").alias("c"))
        pairs = (
            active.join(centres, "bucket")
            .where(F.col("component") != F.col("c.component"))
            .where(may_be_similar(F.col("sketch"), F.col("c.sketch"), F.col("n") + F.col("c.n"), percent))
            .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
            .distinct()
        )
        if tested:
            pairs = pairs.join(reduce(DataFrame.union, tested), ["a", "b"], "left_anti")
        for name in ("a", "b"):
            pairs = pairs.join(about.select(
                F.col("node").alias(name), F.col("key").alias(f"key_{name}"), F.col("digest").alias(f"digest_{name}")), name)
        pairs = stored(pairs, f"pairs-{step}")
        tested.append(pairs.select("a", "b"))
        # Centres have met every member of their bucket.
        rest = active.join(centres.select("bucket", F.col("centre").alias("node")), ["bucket", "node"], "left_anti")
        if not pairs.isEmpty():
            new_links = stored(linked_pairs(docs, pairs, percent, shingle_size), f"links-{step}")
            if not new_links.isEmpty():
                links.append(new_links)
                found = components(spark, reduce(DataFrame.union, links))
                rest = rest.drop("component").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        mixed = rest.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
        centres_per_bucket *= CENTRE_GROWTH
        active = stored(rest.join(mixed.select("bucket"), "bucket"), f"members-{step + 1}")

    labelled = classes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    first = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (
        rows.join(labelled.join(first, "component").select("digest", "component_id"), "digest", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "row_key")
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"), "row_key")
    )


def keep_first(spark: SparkSession, docs: DataFrame, percent: int = 75, shingle_size: int = 5,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    Rows are told apart by id and text, so a text whose id another text shares
    is judged on its own.  Rows of a group that share the smallest id all stay.
    """
    groups = near_duplicates(spark, docs, percent, shingle_size, id_column, text_column)
    dropped = groups.where("not kept").select(F.col("row_key").alias("dropped_row"))
    row_key = F.xxhash64(docs[id_column], docs[text_column].cast("string"))
    return docs.join(dropped, row_key == dropped["dropped_row"], "left_anti")
