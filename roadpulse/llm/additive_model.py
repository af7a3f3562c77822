"""Generalised additive model with pairwise interactions, of lookup tables.

Each feature is cut into bins and has a table of one value per bin; chosen pairs of features have a
table each over coarser bins. A score is the sum of the looked-up values. Training boosts shallow
trees of one feature, or one pair, at a time in a fixed cycle and adds their leaf values to the tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np

BINS, PAIR_BINS, PAIRS = 64, 8, 6
ROUNDS, RATE, LEAVES = 150, 0.1, 3
PENALTY = 1.0


@dataclass
class AdditiveModel:
    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(features), self.intercept)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, features[:, i])]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.pair_edges[i], features[:, i]),
                           np.searchsorted(self.pair_edges[j], features[:, j])]
        return 1 / (1 + np.exp(-total))


def quantile_edges(values: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(values, np.arange(1, bins) / bins))


def gain(gradient, weight):
    return gradient ** 2 / (weight + PENALTY)


def grow_tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf value of each bin of a tree with up to three leaves, split where it gains most."""
    leaves = [(0, len(gradient))]
    while len(leaves) < LEAVES:
        best = (1e-9, None, None)
        for low, high in leaves:
            g, w = np.cumsum(gradient[low:high]), np.cumsum(weight[low:high])
            if high - low > 1:
                gains = gain(g[:-1], w[:-1]) + gain(g[-1] - g[:-1], w[-1] - w[:-1]) - gain(g[-1], w[-1])
                at = int(np.argmax(gains))
                best = max(best, (gains[at], (low, high), low + at + 1), key=lambda x: x[0])
        if best[1] is None:
            break
        leaves.remove(best[1])
        leaves += [(best[1][0], best[2]), (best[2], best[1][1])]
    values = np.zeros(len(gradient))
    for low, high in leaves:
        values[low:high] = gradient[low:high].sum() / (weight[low:high].sum() + PENALTY)
    return values


def grow_pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts both features once: four leaves over a grid of bins."""
    best, values = 0.0, np.zeros_like(gradient)
    for a in range(1, gradient.shape[0]):
        for b in range(1, gradient.shape[1]):
            quarters = [(slice(0, a), slice(0, b)), (slice(0, a), slice(b, None)), (slice(a, None), slice(0, b)), (slice(a, None), slice(b, None))]
            sums = [(gradient[q].sum(), weight[q].sum()) for q in quarters]
            total = sum(gain(*x) for x in sums)
            if total > best:
                best = total
                for q, (g, w) in zip(quarters, sums):
                    values[q] = g / (w + PENALTY)
    return best, values


def train(features: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """Fits the model to labels 0 and 1. Without both labels it gives every row their smoothed mean."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = AdditiveModel(intercept=float(np.log(share / (1 - share))))
    if not len(labels) or labels.min() == labels.max():
        return model
    columns = features.T
    model.edges = [quantile_edges(x, BINS) for x in columns]
    model.tables = [np.zeros(len(x) + 1) for x in model.edges]
    model.pair_edges = [quantile_edges(x, PAIR_BINS) for x in columns]
    bins = [np.searchsorted(edges, x) for edges, x in zip(model.edges, columns)]
    total = np.full(len(labels), model.intercept)

    def pulls() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for table, at in zip(model.tables, bins):
            gradient, weight = pulls()
            step = RATE * grow_tree(np.bincount(at, gradient, len(table)), np.bincount(at, weight, len(table)))
            table += step
            total += step[at]

    coarse = [np.searchsorted(edges, x) for edges, x in zip(model.pair_edges, columns)]

    def on_grid(i: int, j: int, values: np.ndarray) -> np.ndarray:
        shape = len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1
        return np.bincount(coarse[i] * shape[1] + coarse[j], values, shape[0] * shape[1]).reshape(shape)

    gradient, weight = pulls()
    ranked = sorted(combinations(range(len(columns)), 2), reverse=True, key=lambda x: grow_pair_tree(
        on_grid(*x, gradient), on_grid(*x, weight))[0])
    model.pairs = {pair: np.zeros([len(model.pair_edges[i]) + 1 for i in pair]) for pair in ranked[:PAIRS]}
    for _ in range(ROUNDS // 3):
        for (i, j), table in model.pairs.items():
            gradient, weight = pulls()
            step = RATE * grow_pair_tree(on_grid(i, j, gradient), on_grid(i, j, weight))[1]
            table += step
            total += step[coarse[i], coarse[j]]
    return model
