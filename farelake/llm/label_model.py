"""Estimate the accuracy of labelling rules from their agreement, without ground-truth labels.

Implements the two-class Dawid-Skene (1979) model. Each rule has separate accuracies on good and bad items, because
a rule that targets one kind of low-quality text is correct on nearly all good text but misses the other kinds.
Abstentions contribute no evidence. Expectation-maximization needs only the count of each vote pattern.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

GOOD, ABSTAIN, BAD = 1, 0, -1

# Prior probabilities, and their strength as a pseudo-count.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ON_GOOD = 0.98
PRIOR_ON_BAD = 0.3
PRIOR_ITEMS = 20
# Rules are not truly independent. Clipping probabilities keeps a single vote from overriding all the others.
MAX_PROBABILITY = 0.99

_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9

Votes = tuple[int, ...]


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good items, and each rule's accuracy on good and bad items."""

    good_share: float
    accuracy_on_good: Sequence[float]
    accuracy_on_bad: Sequence[float]

    def prior_log_odds(self) -> float:
        """Return the log-odds that an item with no votes is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self) -> list[dict[int, float]]:
        """Return, for each rule, the log-likelihood ratio (good vs. bad) of each possible vote."""
        return [
            {
                GOOD: math.log(on_good / (1 - on_bad)),
                ABSTAIN: 0.0,
                BAD: math.log((1 - on_good) / on_bad),
            }
            for on_good, on_bad in zip(self.accuracy_on_good, self.accuracy_on_bad)
        ]

    def posteriors(self, patterns: Sequence[Votes]) -> list[float]:
        """Return the posterior probability that an item is good for each vote pattern."""
        prior = self.prior_log_odds()
        evidence = self.evidence()
        log_odds = (
            prior + sum(log_ratios[vote] for log_ratios, vote in zip(evidence, votes))
            for votes in patterns
        )
        return [1 / (1 + math.exp(-value)) for value in log_odds]


def fit_label_model(counts: Mapping[Votes, int], num_rules: int) -> LabelModel:
    """Fit the model to vote pattern counts using expectation-maximization. Empty input returns the priors."""
    patterns = sorted(counts)
    model = LabelModel(
        PRIOR_GOOD_SHARE, [PRIOR_ON_GOOD] * num_rules, [PRIOR_ON_BAD] * num_rules
    )
    posteriors = model.posteriors(patterns)
    for _ in range(_MAX_ITERATIONS):
        good = {
            votes: counts[votes] * posterior
            for votes, posterior in zip(patterns, posteriors)
        }
        bad = {votes: counts[votes] - good[votes] for votes in patterns}
        model = _maximization_step(good, bad, num_rules)
        prev_posteriors, posteriors = posteriors, model.posteriors(patterns)
        if math.dist(prev_posteriors, posteriors) < _TOLERANCE:
            break
    return model


def _maximization_step(
    good: Mapping[Votes, float], bad: Mapping[Votes, float], num_rules: int
) -> LabelModel:
    """Re-estimate the model from the expected counts of good and bad items.

    Accuracies are bounded so that a rule is at worst uninformative, never inverted.
    """
    on_good = [
        _estimate_accuracy(good, rule, GOOD, PRIOR_ON_GOOD) for rule in range(num_rules)
    ]
    on_bad = [
        max(_estimate_accuracy(bad, rule, BAD, PRIOR_ON_BAD), 1 - on_good[rule])
        for rule in range(num_rules)
    ]
    return LabelModel(
        _smoothed_proportion(sum(good.values()), sum(bad.values()), PRIOR_GOOD_SHARE),
        on_good,
        on_bad,
    )


def _estimate_accuracy(
    counts: Mapping[Votes, float], rule: int, true_label: int, prior: float
) -> float:
    correct = sum(count for votes, count in counts.items() if votes[rule] == true_label)
    incorrect = sum(
        count for votes, count in counts.items() if votes[rule] == -true_label
    )
    return _smoothed_proportion(correct, incorrect, prior)


def _smoothed_proportion(successes: float, failures: float, prior: float) -> float:
    estimate = (successes + prior * PRIOR_ITEMS) / (successes + failures + PRIOR_ITEMS)
    return min(max(estimate, 1 - MAX_PROBABILITY), MAX_PROBABILITY)
