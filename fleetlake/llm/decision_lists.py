"""Decision lists of threshold rules, learned by sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995)."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Every third example of each class is held out of the growing set and used for pruning.
_PRUNING_STRIDE = 3


class Condition(NamedTuple):
    """A predicate of the form ``feature > threshold`` or ``feature <= threshold``."""

    feature: str
    is_above: bool
    threshold: float

    def holds(
        self, features: Mapping[str, np.ndarray] | Mapping[str, Column]
    ) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays, or build the equivalent Spark expression from columns."""
        value = features[self.feature]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold!r}"


# A conjunction of one or more conditions.
Rule = tuple[Condition, ...]


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE WHEN`` expression that returns the first matching rule as a string, or null."""
    cases = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        cases = cases.when(_coverage_mask(rule, features), " AND ".join(map(str, rule)))
    return cases


def learn_rules(
    features: Mapping[str, np.ndarray],
    is_target: np.ndarray,
    min_precision: float = 0.75,
    min_covered: int = 2,
) -> list[Rule]:
    """Learn rules that identify the target examples, and return them in the order they were learned.

    Each rule is grown on two thirds of the uncovered examples and pruned on the rest. Learning stops
    at the first rule that covers fewer targets than ``min_covered`` or 0.1% of all examples, or whose
    precision is below ``min_precision``, either overall or on the pruning set.
    """
    rules = []
    remaining = np.ones(len(is_target), dtype=bool)
    while (remaining & is_target).any():
        pruning_mask = np.zeros_like(remaining)
        for class_mask in (remaining & is_target, remaining & ~is_target):
            pruning_mask[
                np.flatnonzero(class_mask)[_PRUNING_STRIDE - 1 :: _PRUNING_STRIDE]
            ] = True
        grown_rule = _grow_rule(features, is_target, remaining & ~pruning_mask)
        if not grown_rule:
            break
        rule = _prune_rule(grown_rule, features, is_target, pruning_mask)
        covered = remaining & _coverage_mask(rule, features)
        is_precise = all(
            is_target[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & pruning_mask)
        )
        if not is_precise or is_target[covered].sum() < max(
            min_covered, len(is_target) / 1000
        ):
            break
        rules.append(rule)
        remaining &= ~covered
    return rules


def _coverage_mask(
    rule: Rule, features: Mapping[str, np.ndarray] | Mapping[str, Column]
) -> np.ndarray | Column:
    return reduce(and_, (condition.holds(features) for condition in rule))


def _grow_rule(
    features: Mapping[str, np.ndarray], is_target: np.ndarray, covered: np.ndarray
) -> Rule:
    """Greedily add the highest-gain condition until only targets are covered or no condition has positive gain."""
    rule = ()
    while not is_target[covered].all():
        candidates = [
            _find_best_condition(name, values[covered], is_target[covered])
            for name, values in features.items()
        ]
        (gain, _), condition = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        rule += (condition,)
        covered = covered & condition.holds(features)
    return rule


def _find_best_condition(
    feature: str, values: np.ndarray, is_target: np.ndarray
) -> tuple[tuple[float, float], Condition | None]:
    """Return ``((gain, margin), condition)`` for the feature's split with the highest FOIL gain. The margin breaks ties."""
    order = np.argsort(values, stable=True)
    values = values[order]
    cumulative_targets = np.cumsum(is_target[order])
    splits = np.flatnonzero(values[1:] > values[:-1])
    if not splits.size:
        return (0.0, 0.0), None
    target_counts = np.stack(
        [
            cumulative_targets[splits],
            cumulative_targets[-1] - cumulative_targets[splits],
        ]
    )
    sizes = np.stack([splits + 1, len(values) - splits - 1])
    gains = target_counts * np.log2(
        np.maximum(target_counts, 1) / sizes / (cumulative_targets[-1] / len(values))
    )
    is_above, best = np.unravel_index(gains.argmax(), gains.shape)
    low, high = values[splits[best] : splits[best] + 2].tolist()
    return (float(gains.max()), (high - low) / values.std()), Condition(
        feature, bool(is_above), _choose_threshold(low, high)
    )


def _choose_threshold(low: float, high: float) -> float:
    """Choose a threshold with few decimal places in the middle half of the interval, to keep rules readable."""
    midpoint = (low + high) / 2
    candidates = (round(midpoint, digits) for digits in range(17))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _prune_rule(
    rule: Rule,
    features: Mapping[str, np.ndarray],
    is_target: np.ndarray,
    pruning_mask: np.ndarray,
) -> Rule:
    """Return the shortest prefix with the best accuracy on the pruning set, or the full rule if that set has no targets."""
    if not is_target[pruning_mask].any():
        return rule

    def score_prefix(prefix: Rule) -> int:
        labels = is_target[pruning_mask & _coverage_mask(prefix, features)]
        return 2 * labels.sum() - len(labels)

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)
