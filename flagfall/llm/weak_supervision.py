"""Train a classifier from noisy labeler votes, without manual labels.

Expectation-maximisation estimates each labeler's reliability from the agreement between labelers (Dawid
and Skene, 1979). It needs only the frequency of each vote pattern, which Spark counts over all
candidates. The resulting probabilities are the soft labels for a logistic regression that also uses
hashed features, so it can accept a candidate even when every labeler abstains.

Candidates have ``votes``, an array of -1, 0 and 1, and ``features``, an array of feature buckets.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    exp,
    from_json,
    lit,
    pmod,
    transform,
    xxhash64,
    zip_with,
)

FEATURE_BUCKETS = 1 << 13

# The prior on each labeler's reliability, and its strength as a pseudo-count of votes.
PRIOR_RELIABILITY = 0.85
PRIOR_VOTES = 20

# Most candidates with no votes are negatives, but that is only weak evidence for any one of them.
_UNVOTED_LABEL = 0.1
_UNVOTED_WEIGHT = 0.1
_EM_STEPS = 100
_GRADIENT_STEPS = 150
_REGULARIZATION = 0.5


def hash_features(*features: Column, within: Column) -> Column:
    """Cross each feature with ``within`` and hash the results into an array of bucket indices."""
    hashes = (
        F.hash(lit(index), within, feature) for index, feature in enumerate(features)
    )
    return array(*[pmod(value, lit(FEATURE_BUCKETS)) for value in hashes])


def estimate_reliabilities(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it doesn't abstain, given the count of each vote pattern."""
    reliabilities = np.full(patterns.shape[1], PRIOR_RELIABILITY)
    for _ in range(_EM_STEPS):
        positive_prob = _sigmoid(patterns @ _logit(reliabilities))[:, None]
        expected_correct = counts @ (
            (patterns > 0) * positive_prob + (patterns < 0) * (1 - positive_prob)
        )
        reliabilities = (expected_correct + PRIOR_VOTES * PRIOR_RELIABILITY) / (
            counts @ (patterns != 0) + PRIOR_VOTES
        )
    return reliabilities


@dataclass(frozen=True)
class WeaklySupervisedClassifier:
    reliabilities: dict[str, float]
    vote_weights: np.ndarray
    feature_weights: np.ndarray

    @classmethod
    def fit(
        cls, candidates: DataFrame, labelers: Sequence[str], max_examples: int
    ) -> "WeaklySupervisedClassifier":
        """Fit on up to ``3 ** len(labelers)`` vote pattern counts and ``max_examples`` hash-sampled examples."""
        pattern_counts = sorted(candidates.groupBy("votes").count().collect())
        patterns = np.array([votes for votes, _ in pattern_counts], float).reshape(
            -1, len(labelers)
        )
        reliabilities = estimate_reliabilities(
            patterns, np.array([count for _, count in pattern_counts], float)
        )
        weights = _logit(reliabilities), np.zeros(FEATURE_BUCKETS)
        if pattern_counts:
            examples = candidates.select("votes", "features").distinct()
            examples = (
                examples.orderBy(xxhash64("votes", "features"))
                .limit(max_examples)
                .collect()
            )
            weights = _fit_logistic_regression(
                *map(np.array, zip(*examples)), _logit(reliabilities)
            )
        return cls(dict(zip(labelers, reliabilities.tolist())), *weights)

    def probability(self) -> Column:
        vote_terms = zip_with(
            "votes",
            _array_literal(self.vote_weights),
            lambda vote, weight: vote * weight,
        )
        feature_terms = transform(
            "features", lambda bucket: _array_literal(self.feature_weights)[bucket]
        )
        log_odds = aggregate(
            concat(vote_terms, feature_terms), lit(0.0), lambda acc, term: acc + term
        )
        return 1 / (1 + exp(-log_odds))


def _fit_logistic_regression(
    votes: np.ndarray, features: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a logistic regression on soft labels with Adagrad, regularizing vote weights towards the labelers' log odds.

    Each example is also used with its votes masked. Otherwise the votes would fully explain the labels
    and the feature weights would get no training signal.
    """
    has_votes = votes.any(axis=1)
    labels = np.where(has_votes, _sigmoid(votes @ log_odds), _UNVOTED_LABEL)
    sample_weights = np.where(has_votes, 1.0, _UNVOTED_WEIGHT)
    prior = np.concatenate([log_odds, np.zeros(FEATURE_BUCKETS)])
    weights = prior.copy()
    squared_gradient_sum = np.full(len(prior), 1e-6)
    vote_weights = weights[: len(log_odds)]
    feature_weights = weights[len(log_odds) :]
    for _ in range(_GRADIENT_STEPS):
        feature_logits = feature_weights[features].sum(axis=1)
        residuals = sample_weights * (
            _sigmoid(feature_logits + votes @ vote_weights) - labels
        )
        masked_residuals = sample_weights * (_sigmoid(feature_logits) - labels)
        feature_gradient = np.bincount(
            features.ravel(),
            np.repeat(residuals + masked_residuals, features.shape[1]),
            FEATURE_BUCKETS,
        )
        gradient = np.concatenate(
            [residuals @ votes, feature_gradient]
        ) + _REGULARIZATION * (weights - prior)
        squared_gradient_sum += gradient**2
        weights -= 0.3 * gradient / np.sqrt(squared_gradient_sum)
    return vote_weights, feature_weights


def _array_literal(values: np.ndarray) -> Column:
    """Build an array that the optimizer folds into one constant, avoiding an expression per element."""
    return from_json(lit(json.dumps(values.round(4).tolist())), "array<double>")


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _sigmoid(score: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-score))
