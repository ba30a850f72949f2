"""Gradient-boosted trees for a yes-or-no label, on a table that fits one machine."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """Complete trees: in heap order, ``feature`` and ``limit`` of each fork, then ``value`` of each leaf."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def score(self, table: np.ndarray) -> np.ndarray:
        """Log odds of yes for each row."""
        total, rows = np.zeros(len(table)), np.arange(len(table))
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            at = np.zeros(len(table), dtype=np.int64)
            for _ in range(int(np.log2(len(value)))):
                at = 2 * at + 1 + (table[rows, feature[at]] > limit[at])
            total += value[at - len(feature)]
        return total


def fit(table: np.ndarray, label: np.ndarray, weight: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.3,
        cuts: int = 8, smooth: float = 1.0) -> Trees:
    """Newton boosting; candidate limits are quantiles of each column."""
    limits = [(column, cut) for column in range(table.shape[1])
              for cut in np.unique(np.quantile(table[:, column], np.linspace(0, 1, cuts + 2)[:-1], method="lower"))]
    limits = [(c, (cut + table[table[:, c] > cut, c].min()) / 2) for c, cut in limits if (table[:, c] > cut).any()]
    columns, values = np.array([c for c, _ in limits]), np.array([v for _, v in limits])
    above = (table[:, columns] > values).astype(np.float64)
    score, forks = np.zeros(len(table)), 2 ** depth - 1
    trees = Trees(np.zeros((rounds, forks), dtype=np.int64), np.full((rounds, forks), np.inf), np.zeros((rounds, forks + 1)))
    gain = lambda g, h: g * g / (h + smooth)
    for tree in range(rounds):
        chance = 1 / (1 + np.exp(-score))
        slope, bend = weight * (label - chance), weight * chance * (1 - chance)
        at = np.zeros(len(table), dtype=np.int64)
        for fork in range(forks):
            here = np.flatnonzero(at == fork)
            g, h = slope[here] @ above[here], bend[here] @ above[here]
            all_g, all_h = slope[here].sum(), bend[here].sum()
            gains = gain(g, h) + gain(all_g - g, all_h - h) - gain(all_g, all_h)
            best = int(gains.argmax())
            if gains[best] > 1e-9:
                trees.feature[tree, fork], trees.limit[tree, fork] = columns[best], values[best]
                at[here] = 2 * fork + 1 + above[here, best].astype(np.int64)
            else:
                at[here] = 2 * fork + 1
        for leaf in range(forks + 1):
            here = at == leaf + forks
            trees.value[tree, leaf] = rate * slope[here].sum() / (bend[here].sum() + smooth)
        score += trees.value[tree, at - forks]
    return trees
