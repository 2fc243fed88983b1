"""Suffix trees that answer how far two places of a sequence agree."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

#: Ends every sequence; smaller than any of its numbers, which must not be negative.
END = -1


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of numbers."""

    def __init__(self, sequence: Sequence[int]) -> None:
        self.text = [*sequence, END]
        # A node is the stretch of text on the edge above it; leaves have no children and reach the end.
        self.start, self.stop, self.children = [0], [0], [{}]
        self._grow()

    def _add(self, start: int, stop: int, children: dict[int, int] | None) -> int:
        self.start.append(start)
        self.stop.append(stop)
        self.children.append(children)
        return len(self.start) - 1

    def _grow(self) -> None:
        """Add the text word by word; ``node``, ``edge`` and ``along`` say where the longest open suffix ends."""
        text, start, stop, children = self.text, self.start, self.stop, self.children
        link = {0: 0}
        node = edge = along = waiting = 0
        for i, word in enumerate(text):
            waiting += 1
            unlinked = 0
            while waiting:
                if not along:
                    edge = i
                below = children[node].get(text[edge])
                if below is None:
                    children[node][text[edge]] = self._add(i, len(text), None)
                    parent = node
                else:
                    size = stop[below] - start[below]
                    if along >= size:
                        node, edge, along = below, edge + size, along - size
                        continue
                    middle = start[below] + along
                    if text[middle] == word:
                        along += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    parent = self._add(start[below], middle, {text[middle]: below, word: self._add(i, len(text), None)})
                    children[node][text[edge]] = parent
                    start[below] = middle
                if unlinked:
                    link[unlinked] = parent
                unlinked = parent
                waiting -= 1
                if node:
                    node = link.get(node, 0)
                elif along:
                    along -= 1
                    edge = i - waiting + 1

    def tour(self, falling: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in the order of an Euler tour, and the depth of the tour's turn before each of them.

        Children are visited by rising or falling number, the end always first.  Between two leaves
        the tour turns at their lowest common ancestor, so no other node has to be written down.
        """
        start, stop, children = self.start, self.stop, self.children
        length = len(self.text)
        suffixes, turns = [], []
        todo = [(0, 0, 0)]  # node, its depth, depth of the last turn before it
        while todo:
            node, depth, turn = todo.pop()
            below = children[node]
            if below is None:
                suffixes.append(length - depth)
                turns.append(turn)
                continue
            order = sorted(below, reverse=not falling)  # the last one is visited first
            if falling and END in below:
                order.remove(END)
                order.append(END)
            first = order[-1]
            for word in order:
                child = below[word]
                todo.append((child, depth + stop[child] - start[child], turn if word == first else depth))
        return np.array(suffixes), np.array(turns)


class CommonLengths:
    """How many numbers from two places on are equal, in constant time for each pair of places."""

    def __init__(self, suffixes: np.ndarray, turns: np.ndarray) -> None:
        """Takes the tour of the sequence's suffix tree."""
        self.rank = np.empty(len(suffixes), dtype=np.int64)
        self.rank[suffixes] = np.arange(len(suffixes))
        # Lowest turn in each range of 1, 2, 4, ... leaves.
        self.lowest = [turns.astype(np.int32)]
        while 2 ** len(self.lowest) < len(turns):
            last, width = self.lowest[-1], 2 ** (len(self.lowest) - 1)
            self.lowest.append(np.minimum(last[:-width], last[width:]))

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common length of the suffixes at ``a`` and ``b``, which differ pair by pair."""
        a, b = self.rank[a], self.rank[b]
        first, last = np.minimum(a, b) + 1, np.maximum(a, b)
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(a), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            lowest = self.lowest[k]
            found[at] = np.minimum(lowest[first[at]], lowest[last[at] - 2**k + 1])
        return found
