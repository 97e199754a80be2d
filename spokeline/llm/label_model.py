"""Estimate labeler reliability without ground truth, using expectation-maximisation.

Implements the Dawid-Skene model (1979) with abstention as a third outcome. Labelers are
conditionally independent given an item's true class, and each has its own confusion matrix.
"""

from dataclasses import dataclass

import numpy as np

from spokeline.llm.training import sigmoid

AGAINST, ABSTAIN, FOR = range(3)

# Prior vote distribution shared by all labelers, for negative and positive items respectively.
# With such a low positive rate, an item needs a margin of two votes to be likely positive.
_PRIOR_VOTE_PROBABILITIES = np.array([[0.37, 0.60, 0.03], [0.03, 0.60, 0.37]])
_PRIOR_POSITIVE_RATE = 0.04
_PRIOR_WEIGHT = 0.1
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LabelModel:
    """The positive rate (`share`) and vote probabilities (`answers[labeler, is_true, vote]`)."""

    share: float
    answers: np.ndarray

    def log_chances(self, votes: np.ndarray) -> np.ndarray:
        """Return each vote row's joint log probability with the negative and positive class."""
        log_likelihood = np.log(self.answers)[
            np.arange(len(self.answers)), :, votes
        ].sum(axis=1)
        return log_likelihood + np.log([1 - self.share, self.share])

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        log_negative, log_positive = self.log_chances(votes).T
        return sigmoid(log_positive - log_negative)

    def reliabilities(self) -> np.ndarray:
        """Return each labeler's estimated accuracy when it does not abstain."""
        joint = self.answers * np.array([1 - self.share, self.share])[:, None]
        correct = joint[:, 0, AGAINST] + joint[:, 1, FOR]
        return correct / (correct + joint[:, 0, FOR] + joint[:, 1, AGAINST])


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Fit the model to distinct rows of `votes` (one column per labeler), weighted by `counts`.

    The classes may not be identifiable from votes alone, e.g. when only one labeler ever varies.
    The confusion matrices therefore have a weak Dirichlet prior, centred on the values they would
    take if all labelers were equally accurate.
    """
    one_hot_votes = np.eye(3)[votes]

    def compute_expected_counts(model: LabelModel) -> tuple[np.ndarray, np.ndarray]:
        posterior = model.posterior(votes)
        expected = np.column_stack([1 - posterior, posterior]) * counts[:, None]
        return expected.sum(axis=0), np.einsum("rc,rlv->lcv", expected, one_hot_votes)

    model = LabelModel(
        _PRIOR_POSITIVE_RATE, np.tile(_PRIOR_VOTE_PROBABILITIES, (votes.shape[1], 1, 1))
    )
    class_counts, vote_counts = compute_expected_counts(model)
    # Smooth with one pseudo-observation so that unseen votes keep a nonzero probability.
    pseudo_counts = (class_counts + [1 - model.share, model.share]) / (
        class_counts.sum() + 1
    )
    prior_class_counts = _PRIOR_WEIGHT * class_counts + pseudo_counts
    prior_vote_counts = (
        _PRIOR_WEIGHT * vote_counts + pseudo_counts[:, None] * _PRIOR_VOTE_PROBABILITIES
    )
    prev_objective = -np.inf
    while True:
        objective = counts @ np.logaddexp.reduce(model.log_chances(votes), axis=1)
        objective += (prior_vote_counts * np.log(model.answers)).sum()
        objective += prior_class_counts @ np.log([1 - model.share, model.share])
        if objective - prev_objective <= _TOLERANCE * abs(objective):
            return model
        class_counts, vote_counts = map(
            np.add,
            compute_expected_counts(model),
            (prior_class_counts, prior_vote_counts),
        )
        model, prev_objective = (
            LabelModel(
                class_counts[1] / class_counts.sum(),
                vote_counts / class_counts[:, None],
            ),
            objective,
        )
