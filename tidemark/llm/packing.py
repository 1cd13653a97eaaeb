"""Pack documents into as few fixed-length training sequences as possible.

Documents are encoded once into pieces of at most ``capacity`` tokens.  Which
pieces share a sequence depends only on their lengths, and there are at most
``capacity`` different lengths.  So the packing is decided on the histogram of
lengths: pieces above a third of the capacity are matched first, at most two to
a sequence, and shorter pieces then go to the tightest gap that holds them.
The decision is a short list of layouts, each used many times.  Every piece
finds its place from its rank among the pieces of its length, so no document
list passes through the Spark driver or a single task.

Defined cases: a null or empty text is a document of the end token alone;
repeated rows are packed once each; an empty table gives an empty result;
columns other than the id and the text are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.encoding import encoder_of
from tidemark.llm.shingles import forget_words
from tidemark.session import new_workspace

# Pieces of one length are ranked in groups of about this many rows.
RANK_GROUP_ROWS = 50_000


def piece_bounds(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be short."""
    first = n_tokens % capacity or min(n_tokens, capacity)
    starts = [0, *range(first, n_tokens, capacity)]
    return [(s, (first if s == 0 else capacity)) for s in starts]


def encoded_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: document, piece number, start, length and checksum of its ids."""
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    schema = T.StructType([
        source.schema["doc_id"],
        T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType()),
    ])
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_words()
        encoder = encoder_of(tokenizer)
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for at, encoded in enumerate(encoder.encode_all(batch.column(1))):
                ids = encoded + end
                for k, (s, n) in enumerate(piece_bounds(len(ids) // 4, capacity)):
                    row.append(at)
                    piece.append(k)
                    start.append(s)
                    length.append(n)
                    crc.append(zlib.crc32(ids[4 * s:4 * (s + n)]))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
            ], names=schema.names)

    return source.mapInArrow(encode, schema)


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Layouts for pieces given as {length: count}.

    A layout is (number of sequences, [(length, how many of it), ...]); the
    runs of a layout fill a sequence from its start.
    """
    left = dict(counts)
    open_bins: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}

    def put(n: int, runs: list[tuple[int, int]]) -> None:
        if n:
            gap = capacity - sum(length * times for length, times in runs)
            open_bins.setdefault(gap, []).append((n, runs))

    # Large pieces: the longest is matched with the longest partner that still fits.
    large = sorted((x for x in left if 3 * x > capacity), reverse=True)
    for a in large:
        for b in large:
            if b > a or a + b > capacity or not left[b]:
                continue
            pairs = left[a] // 2 if a == b else min(left[a], left[b])
            left[a] -= pairs
            left[b] -= pairs
            put(pairs, [(a, 2)] if a == b else [(a, 1), (b, 1)])
            if not left[a]:
                break
        put(left[a], [(a, 1)])
        left[a] = 0

    # Small pieces, longest first: fill the tightest gap, then the next tightest.
    for s in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        n = left[s]
        for gap in sorted(g for g in open_bins if g >= s):
            if not n:
                break
            groups = open_bins.pop(gap)
            for bins, runs in groups:
                each = gap // s
                full = min(bins, n // each)
                put(full, [*runs, (s, each)])
                n -= full * each
                bins -= full
                if bins and n:
                    put(1, [*runs, (s, n)])
                    bins -= 1
                    n = 0
                put(bins, runs)
        each = capacity // s
        put(n // each, [(s, each)])
        if n % each:
            put(1, [(s, n % each)])
    return [layout for gap in sorted(open_bins) for layout in open_bins[gap]]


def _places(layouts: list[tuple[int, list[tuple[int, int]]]]) -> dict[int, np.ndarray]:
    """Per length, rows (first rank, first sequence, pieces per sequence, offset), by rank."""
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for bins, runs in layouts:
        offset = 0
        for length, times in runs:
            places.setdefault(length, []).append((used.get(length, 0), sequence, times, offset))
            used[length] = used.get(length, 0) + bins * times
            offset += length * times
        sequence += bins
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def _ranked(pieces: DataFrame, n_pieces: int) -> DataFrame:
    """Number the pieces of each length from 0, ranking in groups of bounded size."""
    groups = 1 + n_pieces // RANK_GROUP_ROWS
    grouped = pieces.withColumn("rank_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    before = (
        grouped.groupBy("length", "rank_group").agg(F.count("*").alias("n"))
        .withColumn("before", F.sum("n").over(
            Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)))
        .select("length", "rank_group", F.coalesce("before", F.lit(0)).alias("before"))
    )
    order = Window.partitionBy("length", "rank_group").orderBy("doc_id", "piece", "ids_crc32")
    return (
        grouped.withColumn("own", F.row_number().over(order) - 1)
        .join(before, ["length", "rank_group"])
        .withColumn("rank", F.col("own") + F.col("before"))
        .drop("own", "before", "rank_group")
    )


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Returns a row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  The pieces of a sequence
    lie side by side from offset 0.
    """
    path = new_workspace(spark, "packing")
    encoded_pieces(docs, tokenizer, capacity, end_id, id_column, text_column).write.parquet(path)
    pieces = spark.read.parquet(path)
    # At most `capacity` rows, whatever the size of the corpus.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(pack_lengths(counts, capacity))
    ranked = _ranked(pieces, sum(counts.values())).select(*pieces.columns, "rank")
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            ranks = batch.column("rank").to_numpy()
            sequence = np.zeros(len(lengths), np.int64)
            offset = np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                table = places[int(length)]
                first, base, times, at = table[np.searchsorted(table[:, 0], ranks[own], "right") - 1].T
                sequence[own] = base + (ranks[own] - first) // times
                offset[own] = at + (ranks[own] - first) % times * length
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names=schema.names)

    return ranked.mapInArrow(place, schema)
