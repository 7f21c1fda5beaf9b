"""Gradient-boosted trees of depth two for small sets of labelled rows."""

from __future__ import annotations

import numpy as np

CUTS = 16


def _split(x, gradient, hessian):
    """The feature and cut with the largest gain, as (gain, feature, cut)."""
    best = (0.0, None, None)
    for feature in range(x.shape[1]):
        for cut in np.unique(np.quantile(x[:, feature], np.linspace(0, 1, CUTS), method="lower"))[:-1]:
            left = x[:, feature] <= cut
            sides = [(gradient[s].sum() ** 2) / (hessian[s].sum() + 1.0) for s in (left, ~left)]
            gain = sum(sides) - gradient.sum() ** 2 / (hessian.sum() + 1.0)
            if gain > best[0] + 1e-9:
                best = (gain, feature, float(cut))
    return best


def _grow(x, gradient, hessian, depth, rate):
    _, feature, cut = _split(x, gradient, hessian) if depth else (0.0, None, None)
    if feature is None:
        return rate * gradient.sum() / (hessian.sum() + 1.0)
    left = x[:, feature] <= cut
    return feature, cut, *(_grow(x[s], gradient[s], hessian[s], depth - 1, rate) for s in (left, ~left))


def _value(tree, x):
    if not isinstance(tree, tuple):
        return tree
    feature, cut, low, high = tree
    return np.where(x[:, feature] <= cut, _value(low, x), _value(high, x))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 2, rate: float = 0.3) -> list:
    """Trees whose summed values are the log-odds of ``y``."""
    model, margin = [], np.zeros(len(y))
    for _ in range(trees):
        p = 1 / (1 + np.exp(-margin))
        model.append(_grow(x, y - p, p * (1 - p), depth, rate))
        margin += _value(model[-1], x)
    return model


def probability(model: list, x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-sum(_value(tree, x) for tree in model) - np.zeros(len(x))))
