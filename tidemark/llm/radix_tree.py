"""An adaptive radix tree over byte keys, with compressed paths.

Every node holds its children in a layout that fits their number and moves to the
next one when it is full: up to 4 or 16 sorted bytes, an index of 256 bytes into up
to 48 places, or 256 places.  A run of bytes without a branch is kept as one path.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import Any


class SortedChildren:
    """Up to 4, later 16, children beside their sorted first bytes."""

    __slots__ = ("capacity", "firsts", "nodes")

    def __init__(self, capacity: int = 4):
        self.capacity, self.firsts, self.nodes = capacity, bytearray(), []

    def get(self, first: int) -> Node | None:
        at = self.firsts.find(first)
        return self.nodes[at] if at >= 0 else None

    def put(self, first: int, node: Node) -> SortedChildren | IndexedChildren:
        at = bisect_left(self.firsts, first)
        if at < len(self.firsts) and self.firsts[at] == first:
            self.nodes[at] = node
        elif len(self.nodes) < self.capacity:
            self.firsts.insert(at, first)
            self.nodes.insert(at, node)
        elif self.capacity == 4:
            self.capacity = 16
            return self.put(first, node)
        else:
            return _moved(self, IndexedChildren()).put(first, node)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return zip(self.firsts, self.nodes)


class IndexedChildren:
    """Up to 48 children, found through one byte for each possible first byte."""

    __slots__ = ("places", "nodes")

    def __init__(self):
        self.places, self.nodes = bytearray(256), []

    def get(self, first: int) -> Node | None:
        return self.nodes[self.places[first] - 1] if self.places[first] else None

    def put(self, first: int, node: Node) -> IndexedChildren | DirectChildren:
        if self.places[first]:
            self.nodes[self.places[first] - 1] = node
        elif len(self.nodes) < 48:
            self.nodes.append(node)
            self.places[first] = len(self.nodes)
        else:
            return _moved(self, DirectChildren()).put(first, node)
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((first, self.nodes[place - 1]) for first, place in enumerate(self.places) if place)


class DirectChildren:
    """A place for every possible first byte."""

    __slots__ = ("nodes",)

    def __init__(self):
        self.nodes = [None] * 256

    def get(self, first: int) -> Node | None:
        return self.nodes[first]

    def put(self, first: int, node: Node) -> DirectChildren:
        self.nodes[first] = node
        return self

    def items(self) -> Iterator[tuple[int, Node]]:
        return ((first, node) for first, node in enumerate(self.nodes) if node is not None)


def _moved(old, new):
    for first, node in old.items():
        new = new.put(first, node)
    return new


class Node:
    """The bytes that lead here from the node above, the value of the key that ends here, and the children."""

    __slots__ = ("path", "value", "children")

    def __init__(self, path: bytes, value: Any = None):
        self.path, self.value, self.children = path, value, SortedChildren()

    def add(self, node: Node) -> None:
        self.children = self.children.put(node.path[0], node)


def _shared(one: bytes, two: bytes, start: int, width: int) -> int:
    """How many bytes ``one`` and ``two`` from ``start`` on have in common, compared in steps of ``width`` first."""
    at = 0
    while at < len(one) and one[at:at + width] == two[start + at:start + at + width]:
        at += width
    while at < len(one) and start + at < len(two) and one[at] == two[start + at]:
        at += 1
    return min(at, len(one))


class RadixTree:
    """Values by byte keys; a key may be the start of another."""

    def __init__(self, width: int):
        self.root, self.width = Node(b""), width

    def insert(self, key: bytes, value: Any) -> None:
        node, at = self.root, 0
        while at < len(key):
            below = node.children.get(key[at])
            if below is None:
                node.add(Node(key[at:], value))
                return
            shared = _shared(below.path, key, at, self.width)
            if shared < len(below.path):
                between = Node(below.path[:shared])
                below.path = below.path[shared:]
                between.add(below)
                node.add(between)
                below = between
            node, at = below, at + shared
        node.value = value
