"""Adaptive radix tree over byte keys.

Inner nodes keep their children in a layout that grows with their number: a sorted list, then an index of bytes into a
list, then one place per byte. Bytes without a fork are kept as one path in the node below them.
"""

from __future__ import annotations

from bisect import bisect_left

SORTED_CHILDREN, INDEXED_CHILDREN = 16, 48


class Children:
    """Nodes by the first byte of their path."""

    __slots__ = ("layout", "keys", "nodes")

    def __init__(self) -> None:
        self.layout, self.keys, self.nodes = "sorted", bytearray(), []

    def get(self, byte: int) -> Node | None:
        if self.layout == "sorted":
            at = bisect_left(self.keys, byte)
            return self.nodes[at] if at < len(self.keys) and self.keys[at] == byte else None
        if self.layout == "indexed":
            at = self.keys[byte]
            return self.nodes[at - 1] if at else None
        return self.nodes[byte]

    def put(self, byte: int, node: Node) -> None:
        """Add the node for a byte, or replace it."""
        if self.layout == "sorted":
            at = bisect_left(self.keys, byte)
            if at < len(self.keys) and self.keys[at] == byte:
                self.nodes[at] = node
                return
            if len(self.nodes) < SORTED_CHILDREN:
                self.keys.insert(at, byte)
                self.nodes.insert(at, node)
                return
            index = bytearray(256)
            for place, key in enumerate(self.keys):
                index[key] = place + 1
            self.layout, self.keys = "indexed", index
        if self.layout == "indexed":
            if self.keys[byte]:
                self.nodes[self.keys[byte] - 1] = node
                return
            if len(self.nodes) < INDEXED_CHILDREN:
                self.nodes.append(node)
                self.keys[byte] = len(self.nodes)
                return
            self.nodes = [self.nodes[place - 1] if place else None for place in self.keys]
            self.layout, self.keys = "full", bytearray()
        self.nodes[byte] = node

    def ordered(self) -> list[Node]:
        if self.layout == "indexed":
            return [self.nodes[place - 1] for place in self.keys if place]
        return [node for node in self.nodes if node is not None]


class Node:
    """The bytes that lead here from the node above, what is stored here (None if no key ends), and the nodes below."""

    __slots__ = ("path", "value", "children")

    def __init__(self, path: bytes, value: int | None = None) -> None:
        self.path, self.value, self.children = path, value, Children()


def shared_length(a: bytes, b: bytes) -> int:
    """How many first bytes are equal; halves the range, as comparing slices is fast."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def insert(root: Node, key: bytes, value: int) -> None:
    """Store a value under a key; splits a path where the key leaves it."""
    node, at = root, 0
    while at < len(key):
        child = node.children.get(key[at])
        if child is None:
            node.children.put(key[at], Node(key[at:], value))
            return
        rest = key[at:at + len(child.path)]
        if rest != child.path:
            same = shared_length(rest, child.path)
            upper = Node(child.path[:same])
            child.path = child.path[same:]
            upper.children.put(child.path[0], child)
            node.children.put(key[at], upper)
            child = upper
        node, at = child, at + len(child.path)
    node.value = value
