"""A linear-chain conditional random field (CRF) for BIO (begin, inside, outside) span tagging.

Sequences are concatenated into one token array, with offsets in `bounds`. Each sequence has an implicit OUTSIDE token
at both ends. `features` has one row per feature template, holding each token's feature id.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from shelfcast.llm.words import ranges, prefix_sums

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


@dataclass(frozen=True)
class ChainModel:
    """CRF parameters: per-tag feature weights and tag-to-tag transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Sequence[np.ndarray]) -> np.ndarray:
        """Compute the emission score for each token and tag."""
        scores = self.weights.take(features[0], axis=0)
        for feature_ids in features[1:]:
            scores += self.weights.take(feature_ids, axis=0)
        return scores

    def viterbi(self, emissions: np.ndarray) -> list[int]:
        """Return the most probable tags for one sequence."""
        best_scores = self.transitions[OUTSIDE] + emissions[0]
        backpointers = []
        for token_scores in emissions[1:]:
            path_scores = best_scores[:, None] + self.transitions
            backpointers.append(path_scores.argmax(axis=0))
            best_scores = path_scores.max(axis=0) + token_scores
        tags = [(best_scores + self.transitions[:, OUTSIDE]).argmax()]
        for previous_tags in reversed(backpointers):
            tags.append(previous_tags[tags[-1]])
        return tags[::-1]

    def decode(self, features: Sequence[np.ndarray], bounds: np.ndarray) -> np.ndarray:
        """Return the most probable tags for all sequences.

        Tokens that are OUTSIDE on every optimal path split the chain, so Viterbi runs only on the remaining segments.
        """
        emissions = self.emissions(features)
        candidates = np.flatnonzero(self._may_be_in_span(emissions))
        is_boundary = (np.diff(candidates) > 1) | (
            np.diff(np.searchsorted(bounds, candidates, side="right")) > 0
        )
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        for segment in filter(
            len, np.split(candidates, np.flatnonzero(is_boundary) + 1)
        ):
            tags[segment] = self.viterbi(emissions[segment])
        return tags

    def _may_be_in_span(self, emissions: np.ndarray) -> np.ndarray:
        """Flag tokens in any segment whose upper-bound score as spans is at least its all-OUTSIDE score."""
        transition_gains = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        in_span_gain = transition_gains[BEGIN:, BEGIN:].max()
        boundary_gain = (
            transition_gains[OUTSIDE, BEGIN:].max()
            + transition_gains[BEGIN:, OUTSIDE].max()
        )
        gains = (
            np.maximum(emissions[:, BEGIN], emissions[:, INSIDE])
            - emissions[:, OUTSIDE]
            + in_span_gain
        )
        gain_sums = prefix_sums(gains.astype(np.float64))
        best_gain = np.maximum.accumulate(gain_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(gain_sums[:-1])
        return best_gain - in_span_gain + boundary_gain > -1e-3


def _forward_backward(
    potentials: np.ndarray, transition_potentials: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute tag marginals and expected transition counts from potentials indexed by (position, sequence, tag)."""
    forward = potentials.copy()
    scales = np.ones((*potentials.shape[:2], 1))
    for t in range(1, len(potentials)):
        forward[t] *= forward[t - 1] @ transition_potentials
        scales[t] = forward[t] @ np.ones((len(TAGS), 1))
        forward[t] /= scales[t]
    backward = np.ones_like(potentials)
    transitions = np.zeros_like(transition_potentials)
    for t in reversed(range(1, len(potentials))):
        weighted_backward = potentials[t] * backward[t] / scales[t]
        backward[t - 1] = weighted_backward @ transition_potentials.T
        transitions += forward[t - 1].T @ weighted_backward
    return forward * backward, transitions * transition_potentials


def gradient(
    model: ChainModel,
    features: Sequence[np.ndarray],
    tags: np.ndarray,
    bounds: np.ndarray,
) -> np.ndarray:
    """Compute the gradient of the negative log-likelihood of `tags`: weight rows first, then transition rows."""
    lengths = np.diff(bounds)
    # Batch the sequences, padding them with tokens constrained to OUTSIDE.
    token_indices = ranges(np.ones_like(lengths), lengths), np.repeat(
        np.arange(len(lengths)), lengths
    )
    padded_tags = np.full((lengths.max() + 2, len(lengths)), OUTSIDE)
    padded_tags[token_indices] = tags
    one_hot = np.eye(len(TAGS))[padded_tags]
    potentials = one_hot.copy()
    emissions = model.emissions(features)
    potentials[token_indices] = np.exp(emissions - emissions[:, :1])
    marginals, expected = _forward_backward(potentials, np.exp(model.transitions))
    errors = (marginals - one_hot)[token_indices].T.copy()
    weight_grads = [
        sum(np.bincount(ids, error, len(model.weights)) for ids in features)
        for error in errors
    ]
    observed = np.tensordot(one_hot[:-1], one_hot[1:], axes=([0, 1], [0, 1]))
    return np.vstack([np.column_stack(weight_grads), expected - observed])


def fit_chain(
    features: Sequence[np.ndarray],
    tags: np.ndarray,
    bounds: np.ndarray,
    n_features: int,
    steps: int = 60,
    l2_penalty: float = 0.1,
) -> ChainModel:
    """Fit a CRF by maximising the L2-regularised likelihood of `tags` with `steps` iterations of full-batch Adam."""
    parameters = np.zeros((n_features + len(TAGS), len(TAGS)))
    model = ChainModel(parameters[:n_features], parameters[n_features:])
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        grad = gradient(model, features, tags, bounds) + l2_penalty * parameters
        first_moment += 0.2 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        learning_rate = 0.4 * (1 - (step - 1) / steps)
        parameters -= (
            learning_rate
            * first_moment
            / (1 - 0.8**step)
            / (np.sqrt(second_moment / (1 - 0.9**step)) + 1e-8)
        )
    return ChainModel(model.weights.astype(np.float32), model.transitions.copy())
