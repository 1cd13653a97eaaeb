"""Store token ids as wavelet matrices, one per shard of documents.

Documents are encoded in ascending order of their ids.  About a million tokens
make a shard, whose ids are kept as bit-planes: the plane of the highest bit
first, each next plane ordered by the bits before.  With the number of ones
before every 512th position, one compressed file answers what token stands at
a position, how often a token occurs and where.  A shard is a row of a Parquet
file, so any store Spark reaches can hold it and a failed task leaves none
behind.

Defined cases: a null or empty text is the end token alone; repeated ids each
keep their own tokens, side by side; null ids come first; an empty table gives
an empty result; columns other than the id and the text are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.llm.encoding import encoder_of

SHARD_TOKENS = 1 << 20
RANK_BITS = 512


class WaveletMatrix:
    """Token ids with access, counting and occurrence lookup on bit-planes."""

    def __init__(self, length: int, zeros: list[int], planes: bytes, ranks: bytes):
        self.length = length
        self.zeros = zeros
        self.planes = np.frombuffer(planes, np.uint8).reshape(len(zeros), -1)
        self.ranks = np.frombuffer(ranks, "<u4").reshape(len(zeros), -1)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        levels = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        zeros, planes, ranks = [], [], []
        for level in range(levels - 1, -1, -1):
            ones = (ids >> level & 1).astype(bool)
            plane = np.packbits(np.append(ones, np.zeros(-len(ids) % RANK_BITS, bool)))
            counts = np.bitwise_count(plane.reshape(-1, RANK_BITS // 8)).sum(axis=1, dtype=np.uint32)
            planes.append(plane)
            ranks.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u4"))
            low = ids[~ones]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[ones]])
        return cls(len(ids), zeros, b"".join(p.tobytes() for p in planes), b"".join(r.tobytes() for r in ranks))

    def _ones_before(self, level: int, position: int) -> int:
        block = position // RANK_BITS
        start = block * RANK_BITS // 8
        rest = np.unpackbits(self.planes[level, start:(position + 7) // 8])[:position - 8 * start]
        return int(self.ranks[level, block]) + int(rest.sum())

    def access(self, position: int) -> int:
        """The token at a position."""
        token = 0
        for level, zeros in enumerate(self.zeros):
            bit = self.planes[level, position // 8] >> (7 - position % 8) & 1
            ones = self._ones_before(level, position)
            position = zeros + ones if bit else position - ones
            token = token << 1 | int(bit)
        return token

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """Where the token's occurrences from ``start`` to ``end`` lie below the last plane."""
        if token >> len(self.zeros):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            ones = self._ones_before(level, start), self._ones_before(level, end)
            if token >> (len(self.zeros) - 1 - level) & 1:
                start, end = zeros + ones[0], zeros + ones[1]
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often the token occurs from ``start`` up to ``end``."""
        lo, hi = self._range(token, start, self.length if end is None else end)
        return hi - lo

    def _select(self, level: int, bit: int, nth: int) -> int:
        """Position of the nth (from 0) bit of a kind in a plane."""
        before = self.ranks[level].astype(np.int64)
        if not bit:
            before = np.arange(len(before)) * RANK_BITS - before
        block = int(np.searchsorted(before, nth, "right")) - 1
        start = block * RANK_BITS // 8
        bits = np.unpackbits(self.planes[level, start:start + RANK_BITS // 8])
        return block * RANK_BITS + int(np.flatnonzero(bits == bit)[nth - before[block]])

    def positions(self, token: int) -> list[int]:
        """Every position of the token, ascending."""
        found = []
        for at in range(*self._range(token, 0, self.length)):
            for level in range(len(self.zeros) - 1, -1, -1):
                bit = token >> (len(self.zeros) - 1 - level) & 1
                at = self._select(level, bit, at - self.zeros[level] if bit else at)
            found.append(at)
        return found

    def tokens(self) -> np.ndarray:
        """All tokens in order, by undoing one plane after the other."""
        found = np.zeros(self.length, np.uint32 if len(self.zeros) > 16 else np.uint16)
        for level in range(len(self.zeros) - 1, -1, -1):
            ones = np.unpackbits(self.planes[level], count=self.length).astype(bool)
            before = np.empty_like(found)
            before[~ones] = found[:self.zeros[level]]
            before[ones] = found[self.zeros[level]:] | found.dtype.type(1 << (len(self.zeros) - 1 - level))
            found = before
        return found


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode whole documents and write their shards under ``path``, in ascending order of id."""
    source = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    ordered = source.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    id_type = source.schema["doc_id"].dataType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(id_type)), T.StructField("doc_lengths", T.ArrayType(T.LongType())),
        T.StructField("zeros", T.ArrayType(T.LongType())), T.StructField("planes", T.BinaryType()),
        T.StructField("ranks", T.BinaryType())])
    arrow = pa.schema([(f.name, to_arrow_type(f.dataType)) for f in schema])
    end = np.array([end_id], "<u4").tobytes()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer)
        # Ranges are numbered in ascending order, and so are the tasks that read them.
        part, start = TaskContext.get().partitionId(), 0
        ids, lengths, packed, size = [], [], [], 0

        def shard() -> pa.RecordBatch:
            tokens = np.frombuffer(b"".join(packed), "<u4")
            matrix = WaveletMatrix.build(tokens.astype(np.uint16) if tokens.max() < 1 << 16 else tokens)
            return pa.RecordBatch.from_pylist([{
                "part": part, "start": start, "length": size, "doc_ids": ids, "doc_lengths": lengths,
                "zeros": matrix.zeros, "planes": matrix.planes.tobytes(), "ranks": matrix.ranks.tobytes()}], schema=arrow)

        for batch in batches:
            for doc_id, encoded in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1))):
                ids.append(doc_id)
                packed.append(encoded + end)
                lengths.append(len(packed[-1]) // 4)
                size += lengths[-1]
                if size >= SHARD_TOKENS:
                    yield shard()
                    start += size
                    ids, lengths, packed, size = [], [], [], 0
        if ids:
            yield shard()

    ordered.mapInArrow(build, schema).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``doc_id``, ``start`` (tokens of all documents before), ``n_tokens``, ``ids_crc32``, from the files."""
    shards = spark.read.parquet(path)
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote.
    parts = shards.groupBy("part").agg(F.sum("length").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    id_type = shards.schema["doc_ids"].dataType.elementType
    schema = T.StructType([
        T.StructField("part", T.IntegerType()), T.StructField("doc_id", id_type), T.StructField("start", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                tokens = WaveletMatrix(row["length"], row["zeros"], row["planes"], row["ranks"]).tokens().astype("<u4")
                ends = np.cumsum(row["doc_lengths"])
                starts = ends - row["doc_lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["part"]] * len(ends), pa.int32()), pa.array(row["doc_ids"], to_arrow_type(id_type)),
                    pa.array(starts + row["start"], pa.int64()), pa.array(row["doc_lengths"], pa.int64()),
                    pa.array([zlib.crc32(tokens[a:b].tobytes()) for a, b in zip(starts, ends)], pa.int64()),
                ], names=schema.names)

    return shards.mapInArrow(decode, schema).join(parts, "part").select(
        "doc_id", (F.col("start") + F.col("part_start")).alias("start"), "n_tokens", "ids_crc32")
