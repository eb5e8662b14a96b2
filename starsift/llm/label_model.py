"""Generative label model for weak supervision, based on Ratner et al., "Data Programming", 2016.

The probability that a labeling function (LF) fires depends on the text's latent class. LFs that remain correlated
given the class are linked in a dependency forest. A child's firing rate is also conditioned on its parent's vote,
so correlated votes are not counted as independent evidence. The model is fitted by EM on counts of distinct vote
patterns; `n` LFs produce at most 2^n patterns, regardless of corpus size.
"""

from dataclasses import dataclass

import numpy as np

MIN_CORRELATION = 0.3

_ITERATIONS = 40
# Smooth each rate with one pseudo-observation: an LF fires rarely on negatives and half the time on positives.
_PRIOR_RATES = np.array([0.01, 0.5])


@dataclass(frozen=True)
class LabelModel:
    """Model parameters. `rates[class, parent vote, LF]` is the firing probability. Root LFs have parent -1."""

    prior: float
    parents: np.ndarray
    rates: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of a boolean matrix with one column per LF."""
        firing_rates = self.rates[
            :, _parent_votes(votes, self.parents).astype(int), np.arange(votes.shape[1])
        ]
        negative_loglik, positive_loglik = np.log(
            np.where(votes, firing_rates, 1 - firing_rates)
        ).sum(axis=2)
        return sigmoid(
            positive_loglik - negative_loglik + np.log(self.prior / (1 - self.prior))
        )


@dataclass(frozen=True)
class LabelFit:
    """A fitted model with per-pattern posteriors, per-LF precision and class-conditional LF correlations."""

    model: LabelModel
    posteriors: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, gold_labels: np.ndarray
) -> LabelFit:
    """Fit the model to distinct vote patterns and their counts.

    `gold_labels` holds manual labels, with NaN for unlabeled patterns. Dependencies are added greedily, strongest
    first, and the model is refitted after each.
    """
    n_lfs = votes.shape[1]
    parents = np.full(n_lfs, -1)
    tree_ids = np.arange(n_lfs)
    while True:
        posteriors = np.where(
            np.isnan(gold_labels), np.where(votes.any(axis=1), 0.9, 0.01), gold_labels
        )
        for _ in range(_ITERATIONS):
            model = _m_step(votes, counts, posteriors, parents)
            posteriors = np.where(
                np.isnan(gold_labels), model.posterior(votes), gold_labels
            )
        correlations = _pooled_correlations(votes, counts, posteriors)
        cross_tree_corr = np.where(tree_ids[:, None] != tree_ids, correlations, 0)
        if cross_tree_corr.max(initial=0) < MIN_CORRELATION:
            accuracies = ((counts * posteriors) @ votes + 0.5) / (counts @ votes + 1)
            return LabelFit(model, posteriors, accuracies, correlations)
        parent, child = np.unravel_index(
            cross_tree_corr.argmax(), cross_tree_corr.shape
        )
        tree_ids = np.where(tree_ids == tree_ids[child], tree_ids[parent], tree_ids)
        parents = _attach_subtree(parents, parent, child)


def _attach_subtree(parents: np.ndarray, parent: int, child: int) -> np.ndarray:
    """Attach the child's tree to `parent`, reversing the edges on the path from `child` to its old root."""
    new_parents = parents.copy()
    while child >= 0:
        new_parents[child] = parent
        parent, child = child, parents[child]
    return new_parents


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] & (parents >= 0)


def _class_weights(counts: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
    return np.stack([counts * (1 - posteriors), counts * posteriors])


def _m_step(
    votes: np.ndarray, counts: np.ndarray, posteriors: np.ndarray, parents: np.ndarray
) -> LabelModel:
    weights = _class_weights(counts, posteriors)
    parent_fired = _parent_votes(votes, parents)
    rates = [
        (weights @ (votes & parent_mask) + _PRIOR_RATES[:, None])
        / (weights @ parent_mask + 1)
        for parent_mask in (~parent_fired, parent_fired)
    ]
    return LabelModel(
        (weights[1].sum() + 0.1) / (counts.sum() + 1), parents, np.stack(rates, axis=1)
    )


def _pooled_correlations(
    votes: np.ndarray, counts: np.ndarray, posteriors: np.ndarray
) -> np.ndarray:
    """Return the pooled within-class correlation matrix of the votes."""
    scatter = np.eye(votes.shape[1])
    for weights in _class_weights(counts, posteriors):
        centred = votes - weights @ votes / max(weights.sum(), 1e-9)
        scatter += (centred.T * weights) @ centred
    scale = np.sqrt(scatter.diagonal())
    return scatter / np.outer(scale, scale)
