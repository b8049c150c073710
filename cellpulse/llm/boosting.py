"""Gradient-boosted decision trees for yes-or-no questions, in numpy."""

import numpy as np

from .recurrent import sigmoid


class BoostedTrees:
    """Trees of ``depth`` questions, each fitted to what the earlier ones got wrong (log loss, Newton steps)."""

    def __init__(self, rounds: int = 60, depth: int = 3, rate: float = 0.3, bins: int = 16, smoothing: float = 1.0):
        self.rounds, self.depth, self.rate, self.bins, self.smoothing = rounds, depth, rate, bins, smoothing
        self.questions, self.limits, self.leaves, self.prior = [], [], [], 0.0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> "BoostedTrees":
        n, width = features.shape
        cuts = np.quantile(features, np.linspace(0, 1, self.bins + 1)[1:-1], axis=0).T
        binned = np.stack([np.searchsorted(cuts[f], features[:, f]) for f in range(width)], axis=1)
        self.prior = float(np.log((labels.sum() + 1) / (n - labels.sum() + 1)))
        margins = np.full(n, self.prior)
        for _ in range(self.rounds):
            chance = sigmoid(margins)
            slope, bend = chance - labels, chance * (1 - chance)
            question, limit = np.zeros(2**self.depth - 1, int), np.full(2**self.depth - 1, np.inf)
            node = np.zeros(n, int)
            for level in range(self.depth):
                first, nodes = 2**level - 1, 2**level
                cell = ((node - first)[:, None] * width + np.arange(width)) * self.bins + binned
                slopes, bends = (
                    np.bincount(cell.ravel(), np.repeat(x, width), nodes * width * self.bins).reshape(nodes, width, self.bins)
                    for x in (slope, bend)
                )
                gain = self._gain(slopes, bends).reshape(nodes, -1)
                best = gain.argmax(1)
                for k in np.flatnonzero(gain.max(1) > 1e-6):
                    question[first + k], at = divmod(best[k], self.bins - 1)
                    limit[first + k] = cuts[question[first + k], at]
                node = 2 * node + 1 + (features[np.arange(n), question[node]] > limit[node])
            leaf = node - (2**self.depth - 1)
            total = lambda x: np.bincount(leaf, x, 2**self.depth)
            leaves = -self.rate * total(slope) / (total(bend) + self.smoothing)
            margins += leaves[leaf]
            self.questions.append(question)
            self.limits.append(limit)
            self.leaves.append(leaves)
        return self

    def _gain(self, slopes: np.ndarray, bends: np.ndarray) -> np.ndarray:
        """How much each cut lowers the loss; cuts lie between neighbouring bins."""
        worth = lambda s, b: s * s / (b + self.smoothing)
        left, below = slopes.cumsum(2)[:, :, :-1], bends.cumsum(2)[:, :, :-1]
        whole, all_bends = slopes.sum(2, keepdims=True), bends.sum(2, keepdims=True)
        return worth(left, below) + worth(whole - left, all_bends - below) - worth(whole, all_bends)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The probability of yes for each row."""
        margins, rows = np.full(len(features), self.prior), np.arange(len(features))
        for question, limit, leaves in zip(self.questions, self.limits, self.leaves, strict=True):
            node = np.zeros(len(features), int)
            for _ in range(self.depth):
                node = 2 * node + 1 + (features[rows, question[node]] > limit[node])
            margins += leaves[node - len(question)]
        return sigmoid(margins)
