"""Weak supervision: estimate the accuracy of labelling rules without ground-truth labels.

Dawid and Skene, "Maximum likelihood estimation of observer error-rates using the EM algorithm"
(1979). Each row has a latent class, good or bad, and non-abstaining votes are conditionally
independent given that class. Each rule has two accuracies: sensitivity (how often it keeps a good
row) and specificity (how often it rejects a bad one).

The model cannot distinguish rows with the same votes. Spark counts the rows per vote pattern, and
expectation-maximisation (EM) runs on those counts, of which there are at most 3 ** num_rules.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

KEEP, ABSTAIN, REJECT = 1, 0, -1
MAX_RULES = 12

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class _Prior:
    """A prior rate and its strength, expressed as a pseudo-count of rows."""

    rate: float
    rows: float

    def updated(self, successes: float, trials: float) -> float:
        return (successes + self.rate * self.rows) / (trials + self.rows)


# A rule rarely rejects a good row, but detects only some kinds of bad rows. These priors break the
# symmetry between the two classes, and dominate when data is sparse.
_GOOD_ROW_PRIOR = _Prior(0.85, 10)
_KEEP_GOOD_PRIOR = _Prior(0.99, 50)
_REJECT_BAD_PRIOR = _Prior(0.35, 10)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good rows, and each rule's sensitivity and specificity."""

    good_share: float
    keeps_good: tuple[float, ...]
    rejects_bad: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Return the posterior probability that a row is good, given its array of votes."""
        log_odds = lit(self._prior_odds())
        for rule, weights in enumerate(self._evidence()):
            log_odds += array(*(lit(weights[v]) for v in (REJECT, ABSTAIN, KEEP)))[
                votes[rule] + 1
            ]
        return 1 / (1 + F.exp(-log_odds))

    def _improved(self, pattern_counts: Mapping[Sequence[int], int]) -> "LabelModel":
        """Run one EM iteration and return the updated model."""
        prior_log_odds = self._prior_odds()
        rule_weights = self._evidence()
        good_counts, bad_counts = (
            [dict.fromkeys(weights, 0.0) for weights in rule_weights] for _ in range(2)
        )
        total_good = 0.0
        for votes, row_count in pattern_counts.items():
            log_odds = prior_log_odds + sum(
                weights[vote] for weights, vote in zip(rule_weights, votes)
            )
            expected_good = row_count / (1 + exp(-log_odds))
            total_good += expected_good
            for rule, vote in enumerate(votes):
                good_counts[rule][vote] += expected_good
                bad_counts[rule][vote] += row_count - expected_good
        sensitivities = [
            _KEEP_GOOD_PRIOR.updated(n[KEEP], n[KEEP] + n[REJECT]) for n in good_counts
        ]
        specificities = [
            _REJECT_BAD_PRIOR.updated(n[REJECT], n[KEEP] + n[REJECT])
            for n in bad_counts
        ]
        # A rule that performs worse than chance is ignored rather than inverted.
        specificities = [
            max(spec, 1 - sens) for sens, spec in zip(sensitivities, specificities)
        ]
        good_share = _GOOD_ROW_PRIOR.updated(total_good, sum(pattern_counts.values()))
        return LabelModel(good_share, tuple(sensitivities), tuple(specificities))

    def _prior_odds(self) -> float:
        return log(self.good_share / (1 - self.good_share))

    def _evidence(self) -> list[dict[int, float]]:
        """Return the log-likelihood ratio (good versus bad) of each vote, per rule."""
        return [
            {KEEP: log(sens / (1 - spec)), ABSTAIN: 0.0, REJECT: log((1 - sens) / spec)}
            for sens, spec in zip(self.keeps_good, self.rejects_bad)
        ]

    def _rates(self) -> tuple[float, ...]:
        return self.good_share, *self.keeps_good, *self.rejects_bad


def fit_label_model(df: DataFrame, votes: Column, num_rules: int) -> LabelModel:
    """Estimate the accuracies of ``num_rules`` rules from the ``votes`` array of every row."""
    if num_rules > MAX_RULES:
        raise ValueError(
            f"at most {MAX_RULES} rules, which bounds the patterns of votes"
        )
    patterns = df.groupBy(votes).count().collect()
    pattern_counts = dict(
        sorted((tuple(pattern), count) for pattern, count in patterns)
    )
    model = LabelModel(
        _GOOD_ROW_PRIOR.rate,
        (_KEEP_GOOD_PRIOR.rate,) * num_rules,
        (_REJECT_BAD_PRIOR.rate,) * num_rules,
    )
    for _ in range(_MAX_ITERATIONS):
        model, previous = model._improved(pattern_counts), model
        if (
            max(abs(new - old) for new, old in zip(model._rates(), previous._rates()))
            < _TOLERANCE
        ):
            break
    return model
