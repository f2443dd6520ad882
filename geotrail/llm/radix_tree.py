"""Adaptive radix tree over byte strings that keeps totals of the rows below each node.

A node stores the bytes that all keys below it share (path compression) and grows its table of
children from 4 over 16 and 48 to 256 places as they are needed.
"""

from __future__ import annotations

from collections.abc import Iterator


class Node:
    """Bytes shared below the node's first byte, children, and totals of all rows that pass."""

    __slots__ = ("path", "places", "index", "children", "row", "rows", "low", "low_weight", "weight", "marked")

    def __init__(self, path: bytes, row: int):
        self.path, self.row = path, row
        self.places, self.index, self.children = 4, bytearray(), []
        self.rows, self.low, self.low_weight, self.weight, self.marked = 0, None, 0, 0, 0

    def add(self, name: int, weight: int, mark: int) -> None:
        self.rows += 1
        self.weight += weight
        self.marked += mark
        if self.low is None or name < self.low:
            self.low, self.low_weight = name, weight

    def child(self, byte: int) -> Node | None:
        if self.places <= 16:
            at = self.index.find(byte)
            return self.children[at] if at >= 0 else None
        if self.places == 48:
            at = self.index[byte]
            return self.children[at - 1] if at else None
        return self.children[byte]

    def put(self, byte: int, node: Node) -> None:
        """Add a child, or replace the one with this byte."""
        if self.places == 256:
            self.children[byte] = node
            return
        at = self.index.find(byte) if self.places <= 16 else self.index[byte] - 1
        if at >= 0:
            self.children[at] = node
            return
        if len(self.children) == self.places:
            self._grow()
            self.put(byte, node)
            return
        self.children.append(node)
        if self.places <= 16:
            self.index.append(byte)
        else:
            self.index[byte] = len(self.children)

    def _grow(self) -> None:
        if self.places == 4:
            self.places = 16
        elif self.places == 16:
            table = bytearray(256)
            for at, byte in enumerate(self.index):
                table[byte] = at + 1
            self.places, self.index = 48, table
        else:
            self.places, self.children = 256, [self.children[at - 1] if at else None for at in self.index]

    def below(self) -> list[Node]:
        return [c for c in self.children if c is not None]


class RadixTree:
    """Keys are added with a row number, a name, a weight and a mark of 0 or 1."""

    def __init__(self):
        self.top: Node | None = None

    def add(self, key: bytes, row: int, name: int, weight: int, mark: int) -> None:
        if self.top is None:
            self.top = Node(key, row)
        node, above, byte, at = self.top, None, 0, 0
        while True:
            path = node.path
            if not key.startswith(path, at):
                # the key leaves inside the path: a new node takes over its first part
                same = next((k for k, (x, y) in enumerate(zip(path, key[at : at + len(path)])) if x != y), len(key) - at)
                upper = Node(path[:same], node.row)
                upper.rows, upper.low, upper.low_weight, upper.weight, upper.marked = node.rows, node.low, node.low_weight, node.weight, node.marked
                upper.put(path[same], node)
                node.path = path[same + 1 :]
                if above is None:
                    self.top = upper
                else:
                    above.put(byte, upper)
                node, path = upper, upper.path
            node.add(name, weight, mark)
            at += len(path)
            if at == len(key):
                return
            above, byte = node, key[at]
            at += 1
            node = above.child(byte)
            if node is None:
                node = Node(key[at:], row)
                above.put(byte, node)

    def nodes(self) -> Iterator[tuple[int, int, Node]]:
        """(first, last, node): the keys below `node` share it from `first` to `last` bytes of depth."""
        stack = [(self.top, 0, 0)] if self.top else []
        while stack:
            node, first, start = stack.pop()
            end = start + len(node.path)
            yield first, end, node
            stack.extend((child, end + 1, end + 1) for child in node.below())
