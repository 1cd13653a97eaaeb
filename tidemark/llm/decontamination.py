"""Find passages of a benchmark inside documents.

For each benchmark item, windows of the item's own number of words slide over
the documents.  A window's SimHash has 256 bits in 64 blocks.  Two SimHashes
that differ in at most 63 bits agree in at least one whole block, so looking
up the blocks finds every item within that radius.  At the least accepted
similarity a window differs in about 40 bits, an unrelated one in about 128.
Each candidate is then decided exactly, on the weighted five-word shingles
of window and item (weight: how often the shingle occurs).

A window without any shingle of any item has similarity 0.  Such windows are
skipped before hashing, which spares nearly all of the text.

Benchmarks are handled in blocks of ``items_per_pass`` items, each a pass over
the documents, so what is sent to the tasks stays small for any benchmark.

Upper and lower case count as equal in every script.

Defined cases: null or empty texts match nothing; an item of fewer than five
words matches only a text with exactly those words; a text shorter than an
item is one window; repeated items each give their own rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.llm.encoding import texts_of
from tidemark.llm.shingles import mix, shingles, word_hashes

RADIUS = 63
BLOCKS = RADIUS + 1
_LANES = np.arange(1, 5, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
# Slots of the first, inexact test whether a shingle belongs to any item.
_SLOTS = 1 << 22


def votes(words: np.ndarray) -> np.ndarray:
    """Each word's vote, +1 or -1, on each of the 256 bits."""
    bits = np.unpackbits(mix(words[:, None] ^ _LANES).view(np.uint8).reshape(len(words), 32), axis=1)
    return bits.astype(np.int16) * 2 - 1


def simhashes(words: np.ndarray, width: int) -> np.ndarray:
    """Packed SimHash (32 bytes) of every window of ``width`` words."""
    sums = np.zeros((len(words) + 1, 256), np.int32)
    np.cumsum(votes(words), axis=0, out=sums[1:])
    return np.packbits(sums[width:] - sums[:-width] > 0, axis=1)


def blocks_of(packed: np.ndarray) -> np.ndarray:
    """The 64 four-bit blocks of each SimHash."""
    return np.stack([packed >> 4, packed & 15], axis=-1).reshape(len(packed), BLOCKS)


class ItemIndex:
    """The items of one pass, by the number of their words."""

    def __init__(self, items: list[tuple[object, str | None]]):
        hashes = word_hashes()
        self.ids = [item_id for item_id, _ in items]
        words = [hashes.words(text) for _, text in items]
        found = [shingles(w) for w in words]
        self.weights = [Counter(s.tolist()) for s in found]
        self.widths = [len(w) for w in words]
        self.slots = np.zeros(_SLOTS, bool)
        self.owners: dict[int, set[int]] = {}
        self.groups: dict[int, dict] = {}
        for item, (w, s) in enumerate(zip(words, found)):
            self.slots[s & np.uint64(_SLOTS - 1)] = True
            for one in set(s.tolist()):
                self.owners.setdefault(one, set()).add(len(w))
            if len(w):
                group = self.groups.setdefault(len(w), {"items": [], "hashes": [], "lookup": {}})
                packed = simhashes(w, len(w))
                for key in enumerate(blocks_of(packed)[0].tolist()):
                    group["lookup"].setdefault(key, []).append(len(group["items"]))
                group["items"].append(item)
                group["hashes"].append(packed[0])
        for group in self.groups.values():
            group["hashes"] = np.array(group["hashes"])

    def near(self, width: int, packed: np.ndarray) -> list[tuple[int, int]]:
        """(window, item) pairs within the radius, by way of equal blocks."""
        group = self.groups[width]
        pairs = []
        for window, keys in enumerate(blocks_of(packed).tolist()):
            members = sorted(set().union(*(group["lookup"].get(key, ()) for key in enumerate(keys))))
            if members:
                apart = np.bitwise_count(group["hashes"][members] ^ packed[window]).sum(axis=1)
                pairs += [(window, group["items"][m]) for m, d in zip(members, apart) if d <= RADIUS]
        return pairs

    def matches(self, words: np.ndarray, least: float) -> list[tuple[int, int, float]]:
        """(item, first word, similarity) of the best window for each item found in a text."""
        all_shingles = shingles(words)
        hits = np.flatnonzero(self.slots[all_shingles & np.uint64(_SLOTS - 1)])
        spots: dict[int, list[int]] = {}
        for at, one in zip(hits.tolist(), all_shingles[hits].tolist()):
            for width in self.owners.get(one, ()):
                spots.setdefault(width, []).append(at)
        best: dict[int, tuple[float, int]] = {}
        for width, places in spots.items():
            wide = min(width, len(words))
            for lo, hi in _stretches(places, wide, len(words)):
                for window, item in self.near(width, simhashes(words[lo:hi], wide)):
                    start = lo + window
                    own = Counter(all_shingles[start:start + max(1, wide - 4)].tolist())
                    both = (own & self.weights[item]).total()
                    similarity = both / (own.total() + self.weights[item].total() - both)
                    if similarity >= least and (similarity, -start) > best.get(item, (0, 0)):
                        best[item] = (similarity, -start)
        return [(item, -start, similarity) for item, (similarity, start) in sorted(best.items())]


def _stretches(places: list[int], width: int, n_words: int) -> Iterator[tuple[int, int]]:
    """Word ranges that hold every window of ``width`` words over any of the places."""
    lo = hi = None
    for at in places:
        first, last = max(0, at - width + 1), min(n_words, at + width + 4)
        if hi is None or first > hi:
            if hi is not None:
                yield lo, hi
            lo = first
        hi = last
    yield min(lo, n_words - width), max(hi, lo + width) if lo + width <= n_words else n_words


def _passes(items: DataFrame, id_column: str, text_column: str, size: int) -> Iterator[ItemIndex]:
    rows = items.select(F.col(id_column), F.lower(F.col(text_column).cast("string"))).toLocalIterator()
    for part in batched(rows, size):
        yield ItemIndex([tuple(row) for row in part])


def contaminated(docs: DataFrame, items: DataFrame, least: float = 0.75, items_per_pass: int = 10_000,
                 id_column: str = "doc_id", text_column: str = "text",
                 item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Rows ``doc_id``, ``item_id``, ``first_word``, ``n_words``, ``similarity``: each item's best window in a document."""
    source = docs.select(F.col(id_column).alias("doc_id"), F.lower(F.col(text_column).cast("string")).alias("text"))
    item_type = items.schema[item_id_column].dataType
    schema = T.StructType([
        source.schema["doc_id"], T.StructField("item_id", item_type), T.StructField("first_word", T.LongType()),
        T.StructField("n_words", T.LongType()), T.StructField("similarity", T.DoubleType())])

    def search(index: ItemIndex) -> DataFrame:
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = word_hashes()
            for batch in batches:
                rows, found, at = [], [], 0
                for texts in texts_of(batch.column(1)):
                    for text in texts:
                        for match in index.matches(hashes.words(text), least):
                            rows.append(at)
                            found.append(match)
                        at += 1
                ids = batch.column(0).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids, "item_id": [index.ids[m[0]] for m in found], "first_word": [m[1] for m in found],
                    "n_words": [index.widths[m[0]] for m in found], "similarity": [m[2] for m in found],
                }, schema=pa.schema([("doc_id", ids.type), ("item_id", to_arrow_type(item_type)), ("first_word", pa.int64()),
                                     ("n_words", pa.int64()), ("similarity", pa.float64())]))

        return source.mapInArrow(find, schema)

    found = [search(index) for index in _passes(items, item_id_column, item_text_column, items_per_pass)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def remove_contaminated(docs: DataFrame, items: DataFrame, least: float = 0.75, items_per_pass: int = 10_000,
                        text_column: str = "text", item_id_column: str = "item_id",
                        item_text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    at = docs.columns.index(text_column)

    def without(clean: DataFrame, index: ItemIndex) -> DataFrame:
        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hashes = word_hashes()
            for batch in batches:
                yield batch.filter(pa.array(
                    [not index.matches(hashes.words(text and text.lower()), least) for texts in texts_of(batch.column(at)) for text in texts],
                    pa.bool_()))

        return clean.mapInArrow(pick, clean.schema)

    return reduce(without, _passes(items, item_id_column, item_text_column, items_per_pass), docs)
