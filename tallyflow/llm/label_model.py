"""Generative label model that estimates the accuracy of noisy voters from mostly unlabelled data.

Each text has a latent class. Given the class, each vote may depend on one other voter's vote. Dependencies follow a
maximum spanning tree of voter correlations (after Chow and Liu, 1968), so redundant voters are not double-counted.
Expectation-maximisation (EM) jointly estimates the tree, the vote probabilities and the class priors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyflow.llm.voters import STRONG

_VOTE_LEVELS = STRONG + 1
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 1e-4

# Weaker edges are pruned. Otherwise the tree could explain away the voter agreement that identifies the class.
_MIN_CORRELATION = 0.3


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model. Class 1 is the positive class, which voters vote for.

    Attributes:
        balance: Prior probability of each class.
        parents: Parent in the dependency tree, indexed by [class, voter]. An independent voter is its own parent.
        tables: Conditional vote probabilities, indexed by [class, voter, parent's vote, vote].
        accuracies: Per-voter probability that a strong vote is correct.
        correlations: Pairwise within-class voter correlations, taking the minimum over both classes.
    """

    balance: np.ndarray
    parents: np.ndarray
    tables: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> LabelModel:
        """Fit the model with EM, given rows of votes, each row's text count, and its label (NaN if unlabelled).

        Labelled rows get at least as much total weight as unlabelled rows, so they anchor the classes at any corpus
        size. Their labels also propagate to texts with identical votes, with the posterior counting as one extra label.
        """
        is_unlabelled = np.isnan(labels)
        unlabelled_ratio = (
            counts[is_unlabelled].sum() / counts[~is_unlabelled].sum()
            if not is_unlabelled.all()
            else 1
        )
        weights = counts / np.where(is_unlabelled, max(unlabelled_ratio, 1), 1)
        probs = np.where(
            is_unlabelled, np.where(votes.sum(1) >= STRONG, 0.9, 0.01), labels
        )
        pattern_ids = np.unique(votes, axis=0, return_inverse=True)[1].ravel()
        n_labelled, n_positive = (
            np.bincount(pattern_ids, np.where(is_unlabelled, 0, x))[pattern_ids]
            for x in (counts, counts * labels)
        )
        for _ in range(_MAX_ITERATIONS):
            model = cls._estimate(votes, np.stack([1 - probs, probs]) * weights)
            probs, prev_probs = (
                np.where(
                    is_unlabelled,
                    (n_positive + model.posterior(votes)) / (n_labelled + 1),
                    labels,
                ),
                probs,
            )
            if np.abs(probs - prev_probs).max(initial=0) < _CONVERGENCE_TOLERANCE:
                break
        return model

    @classmethod
    def _estimate(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        voters = np.arange(votes.shape[1])
        one_hot = np.eye(_VOTE_LEVELS)[votes].reshape(
            len(votes), len(voters) * _VOTE_LEVELS
        )
        # Smooth each class with one pseudo-count from the overall vote distribution, keeping abstaining voters neutral.
        vote_prior = (weights.sum(0) @ one_hot + 1) / (weights.sum() + _VOTE_LEVELS)
        marginal = (weights @ one_hot + vote_prior).reshape(
            2, len(voters), _VOTE_LEVELS
        )
        joint = np.stack([one_hot.T * w @ one_hot for w in weights]) + np.outer(
            vote_prior, vote_prior
        )
        joint = joint.reshape(
            2, len(voters), _VOTE_LEVELS, len(voters), _VOTE_LEVELS
        ).transpose(0, 1, 3, 2, 4)
        totals = weights.sum(1) + 1

        levels = np.arange(_VOTE_LEVELS)
        means = marginal @ levels / totals[:, None]
        std_devs = np.sqrt(marginal @ levels**2 / totals[:, None] - means**2)
        covariances = (
            joint @ levels @ levels / totals[:, None, None]
            - means[:, :, None] * means[:, None]
        )
        class_corr = covariances / std_devs[:, :, None] / std_devs[:, None]
        # Class 0 links only redundant voters: those positively correlated in both classes. Class 1 also links mutually
        # exclusive voters, so that one language's voter abstaining is not treated as evidence against another's vote.
        correlations = class_corr.min(0)
        parents = np.stack(
            [
                _maximum_spanning_forest(correlations),
                _maximum_spanning_forest(np.abs(class_corr[1])),
            ]
        )
        # Add a pseudo-count per parent vote too, or unseen combinations would get near-zero probability.
        edge_counts = joint[
            np.arange(2)[:, None], parents, voters
        ] + vote_prior.reshape(len(voters), 1, _VOTE_LEVELS)
        tables = np.where(
            (parents == voters)[:, :, None, None], marginal[:, :, None], edge_counts
        )
        accuracies = marginal[1, :, STRONG] / marginal[:, :, STRONG].sum(0)
        return cls(
            totals / totals.sum(),
            parents,
            tables / tables.sum(3, keepdims=True),
            accuracies,
            correlations,
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        voters = np.arange(votes.shape[1])
        vote_probs = [
            table[voters, votes[:, parents], votes]
            for table, parents in zip(self.tables, self.parents)
        ]
        log_joint = np.log(vote_probs).sum(2) + np.log(self.balance)[:, None]
        return np.exp(log_joint[1] - np.logaddexp(*log_joint))


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, or itself if that edge is below `_MIN_CORRELATION`."""
    parents = np.zeros(len(weights), np.int64)
    visited = np.arange(len(weights)) == 0
    while not visited.all():
        parent, child = divmod(
            np.where(np.outer(visited, ~visited), weights, -np.inf).argmax(),
            len(weights),
        )
        parents[child], visited[child] = (
            parent if weights[parent, child] >= _MIN_CORRELATION else child
        ), True
    return parents
