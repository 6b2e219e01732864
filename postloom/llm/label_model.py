"""Estimate labelling function accuracies from their agreement alone (Dawid and Skene, 1979)."""

from typing import NamedTuple

import numpy as np

from postloom.llm.linear import sigmoid

GOOD, ABSTAIN, JUNK = 1, 0, -1

MAX_ITERATIONS = 500
TOLERANCE = 1e-9

# Priors, with a pseudo-count of two documents: most text is good, and a labelling function
# rarely flags good text but detects only some kinds of junk.
_PRIOR_DOCUMENTS = 2.0
_PRIOR_GOOD_SHARE = 0.75
_PRIOR_ACCURACY_ON_GOOD = 0.99
_PRIOR_ACCURACY_ON_JUNK = 0.4


class LabelModel(NamedTuple):
    """The fraction of good documents, and each labelling function's per-class accuracy excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good, for each row of votes."""
        good_log_ratio = np.log(self.accuracy_on_good / (1 - self.accuracy_on_junk))
        junk_log_ratio = np.log(self.accuracy_on_junk / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_log_ratio
            - (votes == JUNK) @ junk_log_ratio
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model by expectation-maximisation over distinct vote patterns and their document counts."""

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + prior * _PRIOR_DOCUMENTS) / (trials + _PRIOR_DOCUMENTS)

    def run_m_step(n_good: np.ndarray, n_junk: np.ndarray) -> LabelModel:
        return LabelModel(
            float(
                estimate_rate(
                    n_good.sum(), n_good.sum() + n_junk.sum(), _PRIOR_GOOD_SHARE
                )
            ),
            estimate_rate(
                n_good @ (votes == GOOD),
                n_good @ (votes != ABSTAIN),
                _PRIOR_ACCURACY_ON_GOOD,
            ),
            estimate_rate(
                n_junk @ (votes == JUNK),
                n_junk @ (votes != ABSTAIN),
                _PRIOR_ACCURACY_ON_JUNK,
            ),
        )

    model = run_m_step(np.zeros(len(counts)), np.zeros(len(counts)))
    for _ in range(MAX_ITERATIONS):
        posterior = model.posterior(votes)
        model = run_m_step(counts * posterior, counts * (1 - posterior))
        if np.allclose(model.posterior(votes), posterior, rtol=0, atol=TOLERANCE):
            break
    return model
