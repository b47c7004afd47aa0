"""Longest common extensions of any two places of a text in constant time, from a suffix tree."""

from __future__ import annotations

import numpy as np

#: Words of a text are numbered below 2^SHIFT.
SHIFT = 32


def suffixes(text: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes in lexical order, and how far each agrees with the one before it.

    ``text`` holds numbers from 0.  An end that is smaller than all of them is
    put after it, so the first suffix is that end alone.  The tree is built from left to right with suffix
    links (Ukkonen) and then toured once.
    """
    text = [w + 1 for w in text] + [0]
    n = len(text)
    begin, until, link, suffix = [0], [0], [0], [0]  # an edge's words belong to the node below; a leaf has a suffix
    below: dict[int, int] = {}  # by node and first word

    def add(start: int, stop: int, leaf_of: int = -1) -> int:
        begin.append(start)
        until.append(stop)
        link.append(0)
        suffix.append(leaf_of)
        return len(begin) - 1

    node = edge = length = 0  # the longest suffix that isn't a leaf yet ends here
    first = 0                 # where that suffix starts
    for i, word in enumerate(text):
        unlinked = 0
        while first <= i:
            if not length:
                edge = i
            way = node << SHIFT | text[edge]
            child = below.get(way)
            if child is None:
                below[way] = add(i, n, first)
                branch = node
            else:
                size = until[child] - begin[child]
                if length >= size:
                    node, edge, length = child, edge + size, length - size
                    continue
                at = begin[child] + length
                if text[at] == word:
                    length += 1
                    if unlinked:
                        link[unlinked] = node
                    break
                branch = below[way] = add(begin[child], at)
                below[branch << SHIFT | text[at]] = child
                below[branch << SHIFT | word] = add(i, n, first)
                begin[child] = at
            if unlinked:
                link[unlinked] = branch
            unlinked = branch if branch != node else 0
            first += 1
            if node:
                node = link[node]
            elif length:
                edge, length = edge + 1, length - 1
    return tour(np.array(until) - np.array(begin), below, suffix, n)


def tour(size: np.ndarray, below: dict[int, int], suffix: list[int], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Leaves in order, each with the depth of the highest node passed since the last one."""
    ways = np.fromiter(below, np.int64, len(below))
    by_way = np.argsort(ways)
    children = np.fromiter(below.values(), np.int64, len(below))[by_way]
    ends = np.searchsorted(ways[by_way] >> SHIFT, np.arange(len(suffix) + 1)).tolist()
    children, size = children.tolist(), size.tolist()
    order, shared, stack = [], [], [(0, 0, 0)]
    while stack:
        node, depth, passed = stack.pop()
        if suffix[node] >= 0 and node:
            order.append(suffix[node])
            shared.append(passed)
            continue
        first = ends[node]
        for at in range(ends[node + 1] - 1, first, -1):
            stack.append((children[at], depth + size[children[at]], depth))
        stack.append((children[first], depth + size[children[first]], passed))
    return np.array(order), np.array(shared)


class Extensions:
    """How many words agree from any two places of a text on.

    The answer is the depth of the lowest common ancestor of two leaves: the
    least depth on the tour between them, kept for all spans of 2^k leaves.
    """

    def __init__(self, text: list[int]):
        order, shared = suffixes(text)
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        self.least = [shared.astype(np.int32)]
        while 2 << len(self.least) - 1 <= len(order):
            last, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places; the place after the last word agrees with none."""
        low, high = np.minimum(self.rank[a], self.rank[b]) + 1, np.maximum(self.rank[a], self.rank[b]) + 1
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.zeros(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << int(k))])
        return out
