"""Decision lists, learned by sequential covering with incremental reduced-error pruning.

See Fürnkranz and Widmer, "Incremental Reduced Error Pruning" (1994).
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Features = Mapping[str, np.ndarray] | Mapping[str, Column]

# Stop training after this many consecutive grow/prune splits yield no acceptable rule.
_EARLY_STOPPING_ROUNDS = 3


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays, or build the equivalent Spark predicate."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, features: Features) -> np.ndarray | Column:
        """Evaluate the rule on NumPy arrays, or build the equivalent Spark predicate."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE WHEN expression that returns the text of the first matching rule, or null if none matches."""
    matched_rule = lit(None).cast("string")
    for rule in reversed(rules):
        matched_rule = when(rule.holds(features), str(rule)).otherwise(matched_rule)
    return matched_rule


def learn_rules(
    features: Mapping[str, np.ndarray],
    target: np.ndarray,
    max_conditions: int = 4,
    min_coverage: int = 5,
    seed: int = 0,
) -> list[Rule]:
    """Learn rules that cover the positive examples, those whose ``target`` is true.

    Each rule is grown on two thirds of the examples not covered by an earlier rule, and pruned on the remaining third.
    To avoid fitting label noise, a rule is accepted only if its precision on the pruning set exceeds 50% and it covers
    at least ``min_coverage`` new positives.
    """
    rng = np.random.default_rng(seed)
    uncovered = np.ones(len(target), bool)
    rules, failures = [], 0
    while (
        failures < _EARLY_STOPPING_ROUNDS and (uncovered & target).sum() >= min_coverage
    ):
        prune_mask = uncovered & (rng.random(len(target)) < 1 / 3)
        conditions = _grow_rule(
            features, target, uncovered & ~prune_mask, max_conditions
        )
        rule = _prune_rule(conditions, features, target, prune_mask)
        if rule and (rule.holds(features) & uncovered & target).sum() >= min_coverage:
            rules.append(rule)
            uncovered &= ~rule.holds(features)
            failures = 0
        else:
            failures += 1
    return rules


def _grow_rule(
    features: Features, target: np.ndarray, covered: np.ndarray, max_conditions: int
) -> list[Condition]:
    """Greedily add the highest-gain condition until only positives are covered, up to ``max_conditions``."""
    conditions = []
    while (
        len(conditions) < max_conditions and 0 < target[covered].sum() < covered.sum()
    ):
        splits = [
            _find_best_split(name, values[covered], target[covered])
            for name, values in features.items()
        ]
        gain, condition = max(splits, key=operator.itemgetter(0))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return conditions


def _find_best_split(
    feature: str, values: np.ndarray, target: np.ndarray
) -> tuple[float, Condition | None]:
    """Return the highest FOIL gain over all thresholds of a feature, in both directions, and its condition."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return 0.0, None
    n_below, n_pos_below = (
        np.cumsum(np.bincount(inverse, weights))[:-1] for weights in (None, target)
    )
    n_rows = np.stack([len(target) - n_below, n_below])
    n_pos = np.stack([target.sum() - n_pos_below, n_pos_below])
    gains = n_pos * np.log2(np.maximum(n_pos, 1) / n_rows / target.mean())
    side, split = np.unravel_index(gains.argmax(), gains.shape)
    return gains[side, split], Condition(
        feature, bool(side == 0), float(unique_values[split : split + 2].mean())
    )


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    target: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule | None:
    """Return the shortest rule prefix with the best pruning-set accuracy, or None if none beats having no rule."""
    best_rule, best_margin = None, 0
    for length in range(1, len(conditions) + 1):
        rule = Rule(tuple(conditions[:length]))
        labels = target[rule.holds(features) & prune_mask]
        if (margin := 2 * labels.sum() - len(labels)) > best_margin:
            best_rule, best_margin = rule, margin
    return best_rule
