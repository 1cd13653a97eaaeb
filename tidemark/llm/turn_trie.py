"""The tree of all openings that conversations share.

A node stands for a distinct sequence of first turns; the conversations that start
with it are its members.  The tree shows what could be stored, or computed, once.

1. Every turn gets a 16-byte id from its role and text, and a conversation's key is
   its ids in a row.  Conversations with equal keys form one class.
2. Classes are sorted by key and cut into slices of about equal size, so openings
   that very many conversations share are spread over several tasks.
3. Each slice becomes an adaptive radix tree over the bytes of its keys.  Only depths
   at which a turn ends give nodes.
4. Nodes at the edges of a slice go on in the next ones.  A slice is therefore told
   the last key before it and the first key after it, and counts only what the
   slices before it have not counted.  So the counts of one node simply add up.

Defined cases: a null role or text counts as empty; turns are ordered by number,
nulls first, then by role and text; conversations without turns end at the root,
which has no parent; an empty table gives no nodes; other columns are ignored.  A
task holds the turn ids of one conversation, 16 bytes each, but never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.radix_tree import Node, RadixTree
from tidemark.llm.turns import joined_sha256, turn_id
from tidemark.session import new_workspace

ID_BYTES = 16
CLASSES_PER_SLICE = 20_000

NODE_COLUMNS = ("node_id", "parent_id", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


@dataclass
class Below:
    """What a part of the tree passes on to the node above it."""

    n_convs: int = 0
    conv_id: int | None = None
    sizes: list[int] | None = None
    n_leaves: int = 0
    saved: int = 0
    has_child: bool = False
    new_children: int = 0

    def add(self, other: Below) -> None:
        self.n_convs += other.n_convs
        self.conv_id = other.conv_id if self.conv_id is None else min(self.conv_id, other.conv_id)
        self.sizes = other.sizes
        self.n_leaves += other.n_leaves
        self.saved += other.saved
        self.has_child |= other.has_child
        self.new_children += other.new_children


def _shared_bytes(one: bytes, two: bytes) -> int:
    return next((at for at, (a, b) in enumerate(zip(one, two)) if a != b), min(len(one), len(two)))


def slice_nodes(classes: list[dict], before: bytes | None, after: bytes | None) -> Iterator[tuple]:
    """A slice's share of every node, in the order of NODE_COLUMNS.

    ``classes`` have a ``key``, the ``sizes`` of their texts, ``n_convs``, the
    smallest ``conv_id`` and ``ends_sha256``.
    """
    tree = RadixTree(ID_BYTES)
    for row in classes:
        tree.insert(row["key"], row)
    first, last = min(row["key"] for row in classes), max(row["key"] for row in classes)
    # Nodes up to this depth on the way to the first key were counted before.
    counted = -1 if before is None else _shared_bytes(before, first)
    goes_on = after is not None and after.startswith(last)

    def emit(node: Node, start: int, ids: list[bytes], found: Below, to_first: bool) -> Iterator[tuple]:
        """The tree nodes on the path to ``node``, deepest first; ``found`` then holds what they pass on."""
        end = start + len(node.path)
        ends = node.value
        if ends is not None:
            found.add(Below(ends["n_convs"], ends["conv_id"], ends["sizes"]))
        for depth in range(end // ID_BYTES, (start // ID_BYTES if node.path else -1), -1):
            is_end = ends is not None and depth * ID_BYTES == end
            if is_end and not found.has_child and not (goes_on and ends["key"] == last):
                found.n_leaves += 1
            new = not (to_first and depth * ID_BYTES <= counted)
            found.saved += (found.n_convs - new) * (found.sizes[depth - 1] if depth else 0)
            yield (ids[depth], ids[depth - 1] if depth else None, found.conv_id, depth, found.n_convs, found.new_children, found.n_leaves,
                   found.saved, ends["ends_sha256"] if is_end else None)
            found.has_child, found.new_children = True, int(new)

    # Depth first without recursion, since conversations may be long.
    running = hashlib.blake2b(digest_size=ID_BYTES)
    root_ids = [running.digest()]
    stack = [(tree.root, 0, b"", running, root_ids, True, Below(), iter(tree.root.children.items()))]
    while stack:
        node, start, rest, running, ids, to_first, found, children = stack[-1]
        _, below = next(children, (None, None))
        end = start + len(node.path)
        if below is None:
            stack.pop()
            yield from emit(node, start, ids, found, to_first)
            if stack:
                stack[-1][6].add(found)
            del ids[start // ID_BYTES + 1:]
        else:
            hashed, pending = running.copy(), rest + below.path
            while len(pending) >= ID_BYTES:
                hashed.update(pending[:ID_BYTES])
                ids.append(hashed.digest())
                pending = pending[ID_BYTES:]
            stack.append((below, end, pending, hashed, ids, to_first and first.startswith(below.path, end), Below(), iter(below.children.items())))


def _build(classes: pa.Table, edges: pa.Table) -> pa.Table:
    edge = edges.to_pylist()[0]
    columns = list(zip(*slice_nodes(classes.to_pylist(), edge["before"], edge["after"])))
    kinds = [pa.binary(), pa.binary(), *[pa.int64()] * 6, pa.string()]
    return pa.table([pa.array(values, kind) for values, kind in zip(columns, kinds)], names=NODE_COLUMNS)


def shared_openings(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None,
                    classes_per_slice: int = CLASSES_PER_SLICE) -> DataFrame:
    """Every node of the tree over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name conversations (``conv_id``) that have no turns.

    ``conv_id``: smallest member; ``depth``: number of turns; ``parent_conv_id``:
    the parent's smallest member; ``n_convs``: members; ``n_children``;
    ``n_leaves``: childless nodes in the subtree, itself included;
    ``saved_tokens``: bytes of text that the subtree's nodes save when members
    share them; ``ends_sha256``: hash of the members that end here, in order.
    """
    root = new_workspace(spark, "openings")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", role.alias("role"), F.hex(turn_id(role, text)).alias("id"),
                     F.octet_length(text).alias("size"))
    paths = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), place.alias("turn")).groupBy("conv_id").agg(
        F.array_sort(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        others = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        paths = others.join(paths, "conv_id", "left").withColumn("turns", F.coalesce("turns", F.array().cast(paths.schema["turns"].dataType)))
    paths = stored(paths.select(
        "conv_id", F.unhex(F.array_join("turns.id", "")).alias("key"), F.col("turns.size").alias("sizes")).withColumn("class", F.md5("key")), "paths")

    ends = joined_sha256(paths.select("class", "conv_id"), "class", ["conv_id"], "conv_id", ",").withColumnRenamed("sha256", "ends_sha256")
    classes = paths.groupBy("class").agg(
        F.first("key").alias("key"), F.first("sizes").alias("sizes"), F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"))
    classes = stored(classes.join(ends, "class").drop("class"), "classes")
    slices = 1 + classes.count() // classes_per_slice
    classes = stored(classes.repartitionByRange(slices, "key").withColumn("slice", F.spark_partition_id()), "slices")

    # One row for each slice.
    in_order = Window.partitionBy(F.lit(0)).orderBy("slice")
    edges = classes.groupBy("slice").agg(F.min("key").alias("first"), F.max("key").alias("last")).select(
        "slice", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("after"))
    parts = stored(classes.groupBy("slice").cogroup(edges.groupBy("slice")).applyInArrow(
        _build, "node_id binary, parent_id binary, conv_id long, depth long, n_convs long, n_children long, n_leaves long, "
                "saved_tokens long, ends_sha256 string"), "parts")
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = parts.groupBy("node_id").agg(
        F.min("parent_id").alias("parent_id"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        *[F.sum(name).alias(name) for name in sums], F.max("ends_sha256").alias("ends_sha256"))
    nodes = stored(nodes, "nodes")
    parents = nodes.select(F.col("node_id").alias("parent_id"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent_id", "left").select(
        "conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
