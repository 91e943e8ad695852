"""Tree alignment against the plain recursive definition, on small random trees."""

import random

import numpy as np
import pytest

from compoundry.llm import tree_matching
from compoundry.llm.tree_matching import Forest, best_alignment


def plain(a: tuple, b: tuple) -> int:
    """Simple tree matching as defined: (label, children) against (label, children)."""
    if a[0] != b[0]:
        return 0
    best = [[0] * (len(b[1]) + 1) for _ in range(len(a[1]) + 1)]
    for i, x in enumerate(a[1], 1):
        for j, y in enumerate(b[1], 1):
            best[i][j] = max(best[i - 1][j], best[i][j - 1], best[i - 1][j - 1] + plain(x, y))
    return 1 + best[-1][-1]


def grown(rng: random.Random, depth: int) -> tuple:
    return rng.choice("ab"), [grown(rng, depth - 1) for _ in range(rng.randrange(4) if depth else 0)]


def listed(tree: tuple) -> tuple[list[str], list[int]]:
    labels, parents = [], []

    def walk(node: tuple, parent: int) -> None:
        labels.append(node[0])
        parents.append(parent)
        at = len(labels) - 1
        for kid in node[1]:
            walk(kid, at)

    walk(tree, 0)
    return labels, parents


def pairs_below(forest: Forest, a, b) -> int:
    return sum(n for _, _, n in forest.aligned(a, b))


@pytest.mark.parametrize("seed", range(200))
def test_alignments_are_as_large_as_the_definition_says(seed):
    rng, forest = random.Random(seed), Forest()
    x, y = (("a", grown(rng, 4)[1]) for _ in range(2))
    a, b = (forest.tree(*listed(t), {}) for t in (x, y))
    assert forest.weight(a.shape[0], b.shape[0]) == plain(x, y) == pairs_below(forest, a, b)


def test_halved_lists_give_the_same_sum(monkeypatch):
    rng = np.random.default_rng(3)
    for _ in range(30):
        w = rng.integers(0, 4, (rng.integers(1, 12), rng.integers(1, 12)))
        row = lambda i, columns: w[i][columns.start : columns.stop]
        sums = []
        for cells in (1 << 20, 8):
            monkeypatch.setattr(tree_matching, "TABLE_CELLS", cells)
            pairs = best_alignment(row, range(w.shape[0]), range(w.shape[1]))
            assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
            sums.append(sum(w[p] for p in pairs))
        assert sums[0] == sums[1]


def test_very_deep_trees():
    forest = Forest()
    a, b = (forest.tree(["div"] * n, [0, *range(n - 1)], {n - 1: str(n)}) for n in (3000, 4000))
    assert forest.weight(a.shape[0], b.shape[0]) == 3000
