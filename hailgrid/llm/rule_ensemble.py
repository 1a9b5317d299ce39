"""Sparse rule ensemble for binary classification that scores rows with a single Spark expression.

Based on Friedman and Popescu, "Predictive learning via rule ensembles" (2008). Each root-to-node
path in a boosted tree is a candidate rule, and lasso logistic regression selects a sparse subset.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, exp, lit, when

_LEARNING_RATE = 0.3
_MIN_LEAF_ROWS = 3

# Fraction of rows and features sampled for each tree, to diversify the rules.
_SUBSAMPLE_FRACTION = 0.6

_NEWTON_STEPS, _SWEEPS, _TOLERANCE = 30, 30, 1e-3


class Condition(NamedTuple):
    statistic: str
    is_above: bool
    threshold: float

    def holds(self, value):
        """Evaluate the condition on a NumPy array or a Spark column."""
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Model whose log-odds for class 1 are `intercept` plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def statistics(self) -> set[str]:
        """Return the names of the feature columns that `probability` requires."""
        return {condition.statistic for rule in self.weights for condition in rule}

    def probability(self) -> Column:
        terms = (
            when(
                reduce(and_, (c.holds(col(c.statistic)) for c in rule)), weight
            ).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def __str__(self) -> str:
        sorted_weights = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rules = (
            f"{w:+.3f} if {' and '.join(map(str, rule))}" for rule, w in sorted_weights
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])


def fit_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    num_trees: int = 40,
    max_depth: int = 3,
    penalty: float = 5e-4,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels. With fewer than two classes, use the smoothed base rate."""
    base_logit = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    if len(np.unique(labels)) < 2:
        return RuleEnsemble(base_logit, {})
    paths = _generate_boosted_rules(
        features, labels, base_logit, num_trees, max_depth, np.random.default_rng(seed)
    )
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_mask = {}
    for rule in sorted(set(paths), key=lambda rule: (len(rule), rule)):
        rules_by_mask.setdefault(_evaluate_rule(rule, features).tobytes(), rule)
    indicators = np.array(
        [np.frombuffer(mask, bool) for mask in rules_by_mask], np.float32
    )
    weights = dict(
        zip(rules_by_mask.values(), _fit_lasso(indicators, labels, penalty).tolist())
    )
    return RuleEnsemble(weights.pop(()), {rule: w for rule, w in weights.items() if w})


def _evaluate_rule(rule: Rule, features: Mapping[str, np.ndarray]) -> np.ndarray:
    all_rows_mask = np.ones(len(next(iter(features.values()))), bool)
    return reduce(and_, (c.holds(features[c.statistic]) for c in rule), all_rows_mask)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _generate_boosted_rules(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    base_logit: float,
    num_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Fit boosted trees with logistic loss and yield the path to each node, including the roots."""
    logits = np.full(len(labels), base_logit)
    for _ in range(num_trees):
        probs = _sigmoid(logits)
        residuals = labels - probs
        hessians = probs * (1 - probs)
        is_sampled = rng.random(len(labels)) < _SUBSAMPLE_FRACTION
        feature_names = rng.permutation(sorted(features))[
            : int(len(features) * _SUBSAMPLE_FRACTION) + 1
        ]
        stack = [()]
        while stack:
            path = stack.pop()
            yield tuple(sorted(path))
            in_node = _evaluate_rule(path, features)
            rows = np.flatnonzero(in_node & is_sampled)
            node_features = {str(name): features[name][rows] for name in feature_names}
            if len(path) < max_depth and (
                split := _find_best_split(node_features, residuals[rows])
            ):
                stack += [(*path, split), (*path, split._replace(is_above=False))]
            else:
                leaf_value = residuals[rows].sum() / (hessians[rows].sum() + 1)
                logits[in_node] += _LEARNING_RATE * leaf_value


def _find_best_split(
    features: Mapping[str, np.ndarray], residuals: np.ndarray
) -> Condition | None:
    """Return the midpoint split that most reduces the residual variance, if there is one."""
    left_sizes = np.arange(_MIN_LEAF_ROWS, len(residuals) - _MIN_LEAF_ROWS + 1)
    if not len(left_sizes):
        return None
    best_split, best_gain = None, 1e-9
    for name, values in features.items():
        order = np.argsort(values, kind="stable")
        lower = values[order[left_sizes - 1]]
        upper = values[order[left_sizes]]
        left_sums = np.cumsum(residuals[order] - residuals.mean())[left_sizes - 1]
        gains = (
            (lower < upper)
            * left_sums**2
            * (1 / left_sizes + 1 / (len(residuals) - left_sizes))
        )
        if gains.max() > best_gain:
            best_idx, best_gain = gains.argmax(), gains.max()
            best_split = Condition(
                name, True, float(lower[best_idx] + upper[best_idx]) / 2
            )
    return best_split


def _fit_lasso(
    indicators: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit one weight per row of `indicators`, solving each Newton step by coordinate descent.

    Minimises the mean logistic loss plus `penalty` times the L1 norm of the weights. The first
    row corresponds to the intercept and is not penalised.
    """
    weights = np.zeros(len(indicators))
    penalties = np.where(np.arange(len(indicators)) == 0, 0, penalty)
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(weights.astype(np.float32) @ indicators)
        prev_weights = weights.copy()
        curvatures = np.maximum(probs * (1 - probs), 1e-3)
        hessian = ((indicators * curvatures) @ indicators.T).astype(float) / len(labels)
        gradient = (indicators @ (probs - labels).astype(np.float32)).astype(
            float
        ) / len(labels)
        for _ in range(_SWEEPS):
            for j in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
                rho = weights[j] * hessian[j, j] - gradient[j]
                new_weight = (
                    np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
                )
                gradient += hessian[j] * (new_weight - weights[j])
                weights[j] = new_weight
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return np.where(np.abs(weights) < _TOLERANCE, 0, weights)
