"""A compressed radix (Patricia) trie over byte strings."""

from __future__ import annotations


class Node:
    __slots__ = ("label", "children", "value")

    def __init__(self, label: bytes):
        self.label, self.children, self.value = label, {}, None


def _shared(key: bytes, at: int, label: bytes) -> int:
    """How many leading bytes ``label`` shares with ``key`` from ``at`` on, by bisection over slices."""
    low, high = 0, min(len(label), len(key) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if key.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Strings with a common start share its bytes; ``size`` counts the bytes of all labels."""

    def __init__(self):
        self.root, self.size = Node(b""), 0

    def terminal(self, key: bytes) -> Node:
        """The node where ``key`` ends, made if it isn't there. Its ``value`` belongs to the caller (None when new)."""
        node, at = self.root, 0
        while at < len(key):
            child = node.children.get(key[at])
            if child is None:
                child = node.children[key[at]] = Node(key[at:])
                self.size += len(key) - at
            elif not key.startswith(child.label, at):
                cut = _shared(key, at, child.label)
                upper = node.children[key[at]] = Node(child.label[:cut])
                child.label = child.label[cut:]
                upper.children[child.label[0]] = child
                child = upper
            node, at = child, at + len(child.label)
        return node

    def items(self):
        """(key, value) of every string that has a value."""
        stack = [(b"", self.root)]
        while stack:
            start, node = stack.pop()
            key = start + node.label
            if node.value is not None:
                yield key, node.value
            stack.extend((key, child) for child in node.children.values())
