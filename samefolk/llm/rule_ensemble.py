"""A sparse ensemble of rules extracted from boosted trees, weighted by lasso logistic regression.

Based on Friedman and Popescu, "Predictive Learning via Rule Ensembles" (2008). Training uses a
sample of bounded size. The fitted model is a column expression, so scoring needs no Python UDF.
"""

import json
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

CUTS_PER_FEATURE = 64
MIN_LEAF_SHARE = 0.002
LEARNING_RATE = 0.3
MAX_NEWTON_STEPS = 25
MAX_SWEEPS = 50
TOLERANCE = 1e-3

Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A split condition: ``feature > cut`` if ``above``, otherwise ``feature <= cut``."""

    feature: str
    above: bool
    cut: float

    def on(self, values: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on the feature's values."""
        return values > self.cut if self.above else values <= self.cut


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds are an intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    @classmethod
    def fit(
        cls,
        features: Features,
        labels: np.ndarray,
        num_trees: int = 30,
        max_depth: int = 3,
        penalty: float = 0.001,
        seed: int = 0,
    ) -> "RuleEnsemble":
        """Fit the model to binary (0 or 1) labels; a larger ``penalty`` selects fewer rules.

        If either class is missing, the model has no rules and predicts the smoothed positive rate.
        """
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if len(set(labels)) < 2:
            return cls(prior, {})
        paths = _iter_boosted_tree_paths(
            features, labels, prior, num_trees, max_depth, np.random.default_rng(seed)
        )
        # Deduplicate rules that match the same rows, keeping the shortest.
        rules_by_mask = {}
        for rule in sorted(dict.fromkeys(paths), key=len):
            mask = np.all([cond.on(features[cond.feature]) for cond in rule], axis=0)
            rules_by_mask.setdefault(mask.tobytes(), (rule, mask))
        design = np.array(
            [np.ones(len(labels), bool), *(mask for _, mask in rules_by_mask.values())]
        )
        intercept, *weights = _fit_lasso_logistic(
            design, labels, prior, penalty
        ).tolist()
        rules = (rule for rule, _ in rules_by_mask.values())
        return cls(
            intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
        )

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        """Deserialize a model produced by ``to_json``."""
        payload = json.loads(text)
        rules = ((entry["conditions"], entry["weight"]) for entry in payload["rules"])
        weights = {
            tuple(Condition(**cond) for cond in conditions): weight
            for conditions, weight in rules
        }
        return cls(payload["intercept"], weights)

    def to_json(self) -> str:
        """Serialize the model to human-readable JSON."""
        rules = [
            {"conditions": [cond._asdict() for cond in rule], "weight": weight}
            for rule, weight in self.weights.items()
        ]
        return json.dumps({"intercept": self.intercept, "rules": rules}, indent=1)

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 for a struct column of features."""
        log_odds = lit(self.intercept)
        for rule, weight in self.weights.items():
            matches = reduce(
                operator.and_, (cond.on(features[cond.feature]) for cond in rule)
            )
            log_odds += when(matches, weight).otherwise(0.0)
        return 1 / (1 + exp(-log_odds))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _iter_boosted_tree_paths(
    features: Features,
    labels: np.ndarray,
    prior: float,
    num_trees: int,
    max_depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Yield all node paths of gradient-boosted trees, each fit on a random half of the features."""
    quantiles = np.linspace(0, 1, CUTS_PER_FEATURE + 1)[1:-1]
    bins = {
        name: np.searchsorted(np.quantile(x, quantiles), x)
        for name, x in features.items()
    }
    log_odds = np.full(len(labels), prior)
    min_leaf = max(2, MIN_LEAF_SHARE * len(labels))
    for _ in range(num_trees):
        feature_subset = rng.permutation(sorted(features))[
            : (len(features) + 1) // 2
        ].tolist()
        predicted = _sigmoid(log_odds)
        residual, hessian = labels - predicted, predicted * (1 - predicted)
        nodes = [((), np.arange(len(labels)))]
        while nodes:
            path, rows = nodes.pop()
            splits = (
                (*_find_best_split(bins[name][rows], residual[rows], min_leaf), name)
                for name in (feature_subset if len(path) < max_depth else ())
            )
            gain, split_bin, name = max(splits, default=(0, 0, ""))
            if gain <= TOLERANCE:
                log_odds[rows] += (
                    LEARNING_RATE * residual[rows].sum() / (hessian[rows].sum() + 1)
                )
                continue
            values = features[name][rows]
            above = bins[name][rows] > split_bin
            threshold = float(values[~above].max() + values[above].min()) / 2
            for side in (False, True):
                nodes.append(
                    ((*path, Condition(name, side, threshold)), rows[above == side])
                )
                yield nodes[-1][0]


def _find_best_split(
    bins: np.ndarray, residual: np.ndarray, min_leaf: float
) -> tuple[float, int]:
    """Return the best split's reduction in squared error and the last bin of its left child."""
    left_counts = np.cumsum(np.bincount(bins))
    right_counts = len(bins) - left_counts
    centered_sums = np.cumsum(np.bincount(bins, residual - residual.mean()))
    is_valid = np.minimum(left_counts, right_counts) >= min_leaf
    gains = (
        is_valid
        * centered_sums**2
        * len(bins)
        / np.maximum(left_counts * right_counts, 1)
    )
    return float(gains.max()), int(gains.argmax())


def _fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, prior: float, penalty: float
) -> np.ndarray:
    """Fit one weight per row of ``design`` by proximal Newton steps; the first is unpenalised."""
    design, weights = design.astype(np.float32), np.zeros(len(design))
    weights[0], penalties = prior, penalty * (np.arange(len(design)) > 0)

    def compute_loss(candidate: np.ndarray) -> float:
        log_odds = (candidate.astype(np.float32) @ design).astype(float)
        return np.mean(
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ np.abs(candidate)

    for _ in range(MAX_NEWTON_STEPS):
        predicted = _sigmoid(weights.astype(np.float32) @ design)
        gradient = design @ (predicted - labels).astype(np.float32) / len(labels)
        hessian = (
            (design * np.maximum(predicted * (1 - predicted), 1e-4))
            @ design.T
            / len(labels)
        )
        target = _coordinate_descent(
            weights, gradient.astype(float), hessian.astype(float), penalties
        )
        candidates = [
            weights + 0.5**halvings * (target - weights) for halvings in range(6)
        ]
        best = min([weights, *candidates], key=compute_loss)
        if np.abs(best - weights).max() < TOLERANCE:
            return best
        weights = best
    return weights


def _coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise the quadratic approximation around ``initial_weights`` plus the lasso penalty."""
    weights = initial_weights.copy()
    for _ in range(MAX_SWEEPS):
        previous = weights.copy()
        for j in np.flatnonzero((weights != 0) | (np.abs(gradient) > penalties)):
            rho = hessian[j, j] * weights[j] - gradient[j]
            new_weight = np.sign(rho) * max(abs(rho) - penalties[j], 0) / hessian[j, j]
            gradient = gradient + hessian[j] * (new_weight - weights[j])
            weights[j] = new_weight
        if np.abs(weights - previous).max() < TOLERANCE:
            break
    return weights
