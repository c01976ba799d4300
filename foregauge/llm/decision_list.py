"""Decision lists over numeric statistics, learned by sequential covering.

Each rule is grown on two thirds of the remaining examples and pruned on the other third. The
examples it covers are then removed. See Cohen, "Fast Effective Rule Induction" (ICML 1995).
"""

import functools
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a struct column or a mapping of arrays."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that flags a document as bad."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics):
        return functools.reduce(
            operator.and_, [cond.holds(statistics) for cond in self.conditions]
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(rules: Sequence[Rule], statistics: Column) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null."""
    if not rules:
        return F.lit(None).cast("string")
    case_expr = F.when(rules[0].holds(statistics), str(rules[0]))
    for rule in rules[1:]:
        case_expr = case_expr.when(rule.holds(statistics), str(rule))
    return case_expr


def learn_rules(
    examples: Examples,
    is_bad: np.ndarray,
    min_precision: float = 0.7,
    min_covered: int = 3,
) -> list[Rule]:
    """Learn rules that cover the bad examples and return them in the order learned.

    Stops at the first rule that covers fewer than ``min_covered`` bad examples, or whose
    precision on the pruning set is below ``min_precision``.
    """
    rules = []
    remaining = np.ones(len(is_bad), bool)
    while True:
        rank_in_class = np.where(
            is_bad, np.cumsum(remaining & is_bad), np.cumsum(remaining & ~is_bad)
        )
        prune_mask = remaining & (rank_in_class % 3 == 0)
        conditions = _grow_rule(examples, is_bad, remaining & ~prune_mask)
        if not conditions:
            return rules
        rule = _prune_rule(conditions, examples, is_bad, prune_mask)
        covered = rule.holds(examples) & remaining
        y_prune = is_bad[covered & prune_mask]
        if (
            is_bad[covered].sum() < min_covered
            or not y_prune.size
            or y_prune.mean() < min_precision
        ):
            return rules
        rules.append(rule)
        remaining &= ~covered


def _grow_rule(
    examples: Examples, is_bad: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add conditions until no good example is covered or no split has positive gain."""
    conditions = []
    while 0 < is_bad[covered].sum() < covered.sum():
        candidate_splits = [
            _best_split(statistic, above, values[covered], is_bad[covered])
            for statistic, values in examples.items()
            for above in (True, False)
            if np.ptp(values[covered]) > 0
        ]
        gain, condition = max(
            candidate_splits, key=operator.itemgetter(0), default=(0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(examples)
    return conditions


def _best_split(
    statistic: str, above: bool, values: np.ndarray, is_bad: np.ndarray
) -> tuple[float, Condition]:
    """Find the split with the highest FOIL gain, using midpoints between values as thresholds."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    cumulative_bad = np.cumsum(is_bad[order])
    split_indices = np.flatnonzero(values[1:] != values[:-1])
    bad_counts = cumulative_bad[split_indices]
    gains = bad_counts * np.log2(
        np.maximum(bad_counts, 1) / (split_indices + 1) / is_bad.mean()
    )
    best_idx = split_indices[gains.argmax()]
    return gains.max(), Condition(
        statistic, above, float(values[best_idx : best_idx + 2].mean())
    )


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    is_bad: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Return the shortest rule prefix that minimizes errors on the pruning set."""

    def score(rule: Rule) -> int:
        covered_labels = is_bad[rule.holds(examples) & prune_mask]
        return covered_labels.sum() - (~covered_labels).sum()

    return max(
        (Rule(tuple(conditions[: end + 1])) for end in range(len(conditions))),
        key=score,
    )
