"""Simple tree matching: the largest order-keeping alignment of two labelled trees, level by level."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

#: Pairs of children compared in one table; longer lists are halved first, with the same result.
TABLE_CELLS = 1 << 22


class Tree(NamedTuple):
    """A tree in page order: children of each node, where its subtree ends, and the numbers of its shape and of its whole content."""

    kids: list[list[int]]
    end: list[int]
    shape: list[int]
    whole: list[int]


def _scores(weights: Iterator[np.ndarray], m: int) -> Iterator[np.ndarray]:
    """Rows of the table of best sums: [j] for all rows so far against the first j columns."""
    row = np.zeros(m + 1, np.int64)
    yield row
    for w in weights:
        new = row.copy()
        np.maximum(new[1:], row[:-1] + w, out=new[1:])
        row = np.maximum.accumulate(new)
        yield row


def best_alignment(weight_row, rows: range, columns: range) -> list[tuple[int, int]]:
    """Pairs (i, j), rising in both, with the largest sum of weights; ``weight_row(i, columns)`` gives a row of them."""
    if not rows or not columns:
        return []
    if len(rows) > 1 and len(rows) * len(columns) > TABLE_CELLS:
        middle = len(rows) // 2
        for ahead in _scores((weight_row(i, columns) for i in rows[:middle]), len(columns)):
            pass
        for behind in _scores((weight_row(i, columns)[::-1] for i in reversed(rows[middle:])), len(columns)):
            pass
        at = int(np.argmax(ahead + behind[::-1]))
        return best_alignment(weight_row, rows[:middle], columns[:at]) + best_alignment(weight_row, rows[middle:], columns[at:])
    table = list(_scores((weight_row(i, columns) for i in rows), len(columns)))
    i, j, pairs = len(rows), len(columns), []
    while i and j:
        if table[i][j] == table[i - 1][j]:
            i -= 1
        elif table[i][j] == table[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((rows[i], columns[j]))
    return pairs[::-1]


def _equal_ends(a: list[int], b: list[int], x: list[int], y: list[int]) -> tuple[list[tuple[int, int]], list[int], list[int]]:
    """Pairs of equal numbers at the start and end of two lists of nodes, and what is left; some best alignment holds these pairs."""
    low, high, n = 0, 0, min(len(x), len(y))
    while low < n and a[x[low]] == b[y[low]]:
        low += 1
    while high < n - low and a[x[-1 - high]] == b[y[-1 - high]]:
        high += 1
    return [*zip(x[:low], y[:low]), *zip(x[len(x) - high :], y[len(y) - high :])], x[low : len(x) - high], y[low : len(y) - high]


class Forest:
    """Trees that can be aligned. Equal shapes and equal subtrees have one number each, so every pair of shapes is weighed once."""

    def __init__(self) -> None:
        self._shapes: dict[tuple, int] = {}
        self._wholes: dict[tuple, int] = {}
        self._labels: list[str] = []
        self._below: list[tuple[int, ...]] = []
        self._sizes: list[int] = []
        self._weights: dict[tuple[int, int], int] = {}

    def tree(self, labels: list[str], parents: list[int], texts: dict[int, str]) -> Tree:
        """The tree of nodes in page order, the root first; ``texts`` are those of its leaves."""
        n = len(labels)
        kids: list[list[int]] = [[] for _ in range(n)]
        for i in range(1, n):
            kids[parents[i]].append(i)
        end, shape, whole = list(range(1, n + 1)), [0] * n, [0] * n
        for i in range(n - 1, -1, -1):
            if kids[i]:
                end[i] = end[kids[i][-1]]
            below = tuple([shape[k] for k in kids[i]])
            shape[i] = s = self._shapes.setdefault((labels[i], below), len(self._shapes))
            if s == len(self._labels):
                self._labels.append(labels[i])
                self._below.append(below)
                self._sizes.append(1 + sum([self._sizes[k] for k in below]))
            key = (labels[i], texts.get(i), tuple([whole[k] for k in kids[i]]))
            whole[i] = self._wholes.setdefault(key, len(self._wholes))
        return Tree(kids, end, shape, whole)

    def _known(self, s: int, t: int) -> int | None:
        """The weight of two shapes if nothing has to be compared for it."""
        if s == t:
            return self._sizes[s]
        if self._labels[s] != self._labels[t]:
            return 0
        if not self._below[s] or not self._below[t]:
            return 1
        return self._weights.get((s, t))

    def weight(self, s: int, t: int) -> int:
        """Number of node pairs in the best alignment of two shapes whose roots are aligned; 0 if the labels differ."""
        open_ = [(s, t)]
        while open_:
            s, t = open_[-1]
            if self._known(s, t) is None:
                a, b = self._below[s], self._below[t]
                missing = [(x, y) for x in set(a) for y in set(b) if self._known(x, y) is None]
                if missing:
                    open_ += missing
                    continue
                row = self._rows(a, b)
                for last in _scores((row(i, range(len(b))) for i in range(len(a))), len(b)):
                    pass
                self._weights[s, t] = 1 + int(last[-1])
            open_.pop()
        return self._known(s, t)

    def _rows(self, a: tuple[int, ...] | list[int], b: tuple[int, ...] | list[int]):
        """A function that gives the weights of shape ``a[i]`` against some columns of ``b``."""
        kinds, at = np.unique(np.array(b, np.int64), return_inverse=True)
        weights = {x: np.array([self.weight(x, int(y)) for y in kinds], np.int64)[at] for x in set(a)}
        return lambda i, columns: weights[a[i]][columns.start : columns.stop]

    def aligned(self, a: Tree, b: Tree) -> Iterator[tuple[int, int, int]]:
        """(i, j, n) for aligned nodes of two trees, from the roots down: n nodes from i on match as many from j on.

        n is more than one if two subtrees are equal, or are elements that hold one text each.
        Of alignments with the same number of nodes, one with more equal subtrees among the children is taken.
        """
        open_ = [(0, 0)]
        while open_:
            i, j = open_.pop()
            if a.whole[i] == b.whole[j] or a.end[i] - i == 2 and a.shape[i] == b.shape[j]:
                yield i, j, a.end[i] - i
            else:
                yield i, j, 1
                if a.kids[i] and b.kids[j]:
                    open_ += self._children(a, b, a.kids[i], b.kids[j])

    def _children(self, a: Tree, b: Tree, x: list[int], y: list[int]) -> list[tuple[int, int]]:
        pairs, x, y = _equal_ends(a.whole, b.whole, x, y)
        if x and y and {a.whole[k] for k in x}.isdisjoint([b.whole[k] for k in y]):
            more, x, y = _equal_ends(a.shape, b.shape, x, y)
            pairs += more
        if not x or not y:
            return pairs
        names = [self._labels[a.shape[k]] for k in x]
        if len(set(names)) == len(x) and names == [self._labels[b.shape[k]] for k in y]:
            return pairs + list(zip(x, y))
        row, wholes, scale = self._rows([a.shape[k] for k in x], [b.shape[k] for k in y]), np.array([b.whole[k] for k in y]), min(len(x), len(y)) + 1
        weights = lambda i, columns: row(i, columns) * scale + (wholes[columns.start : columns.stop] == a.whole[x[i]])
        return pairs + [(x[i], y[j]) for i, j in best_alignment(weights, range(len(x)), range(len(y)))]
