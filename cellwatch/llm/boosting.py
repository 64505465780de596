"""Small gradient-boosted tree classifier with monotonic constraints."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of equal depth as flat node arrays, one row per tree.

    Node ``n`` has the children ``2n + 1`` (value at most the threshold) and
    ``2n + 2``; ``leaves`` holds the scores of the last level.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    base: float

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``values``."""
        total = np.full(len(values), self.base)
        rows = np.arange(len(values))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(values), dtype=np.int64)
            while len(node) and node[0] < inner:  # all rows are on one level
                node = 2 * node + 1 + (values[rows, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_boosted_trees(values: np.ndarray, labels: np.ndarray, monotone: np.ndarray, trees: int = 60, depth: int = 3,
                      rate: float = 0.2, bins: int = 64, smoothing: float = 1.0) -> BoostedTrees:
    """Fit on logistic loss.

    ``monotone`` has a number per feature: the score may only rise with it
    (1), only fall (-1), or either (0). A split that would break this is not
    taken, and the scores below a split stay on their side of its middle.
    """
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in values.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, values.T)], axis=1)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    total = np.full(len(values), base)
    inner = 2 ** depth - 1
    all_features, all_thresholds, all_leaves = [], [], []
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        features, thresholds = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        rows = {0: np.arange(len(values))}
        bounds = {0: (-np.inf, np.inf)}
        for node in range(inner):
            here, (low, high) = rows[node], bounds[node]
            left_bounds = right_bounds = (low, high)
            best = _best_split(binned[here], slope[here], curve[here], monotone, edges, (low, high), smoothing)
            goes_right = np.zeros(len(here), dtype=bool)
            if best:
                feature, cut, middle = best
                features[node], thresholds[node] = feature, edges[feature][cut]
                goes_right = binned[here, feature] > cut
                if monotone[feature] > 0:
                    left_bounds, right_bounds = (low, middle), (middle, high)
                elif monotone[feature] < 0:
                    left_bounds, right_bounds = (middle, high), (low, middle)
            rows[2 * node + 1], rows[2 * node + 2] = here[~goes_right], here[goes_right]
            bounds[2 * node + 1], bounds[2 * node + 2] = left_bounds, right_bounds
        leaves = np.zeros(inner + 1)
        for leaf in range(inner + 1):
            here = rows[inner + leaf]
            weight = np.clip(slope[here].sum() / (curve[here].sum() + smoothing), *bounds[inner + leaf])
            leaves[leaf] = rate * weight
            total[here] += leaves[leaf]
        all_features.append(features)
        all_thresholds.append(thresholds)
        all_leaves.append(leaves)
    return BoostedTrees(np.array(all_features), np.array(all_thresholds), np.array(all_leaves), base)


def _best_split(binned, slope, curve, monotone, edges, bounds, smoothing) -> tuple[int, int, float] | None:
    """Feature, cut and middle score of the split that gains most."""
    best, most = None, 1e-6
    whole_slope, whole_curve = slope.sum(), curve.sum()
    for feature, cuts in enumerate(edges):
        if not len(cuts):
            continue
        slopes = np.cumsum(np.bincount(binned[:, feature], slope, len(cuts) + 1))[:-1]
        curves = np.cumsum(np.bincount(binned[:, feature], curve, len(cuts) + 1))[:-1]
        left = np.clip(slopes / (curves + smoothing), *bounds)
        right = np.clip((whole_slope - slopes) / (whole_curve - curves + smoothing), *bounds)
        gain = (slopes ** 2 / (curves + smoothing) + (whole_slope - slopes) ** 2 / (whole_curve - curves + smoothing)
                - whole_slope ** 2 / (whole_curve + smoothing))
        gain[monotone[feature] * (right - left) < 0] = 0
        cut = int(gain.argmax())
        if gain[cut] > most:
            best, most = (feature, cut, float(left[cut] + right[cut]) / 2), gain[cut]
    return best
