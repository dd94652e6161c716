"""A binary linear-chain conditional random field (CRF), vectorised over batches of sequences."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from candlemill.llm.arrays import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with transition scores and emission scores of ``features @ weights`` for label 1.

    Sequences are concatenated: ``features`` has a row per position, ``lengths`` one per sequence.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 at each position, given its sequence."""
        # Unlike matmul, einsum sums each row the same way regardless of its position in the block.
        scores = np.einsum("ij,j->i", features, self.weights)
        forward, backward = self._messages(scores, lengths)
        return _softmax(forward + backward)[:, 1]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        penalty: float = 1.0,
    ) -> ChainCrf:
        """Maximise the conditional log-likelihood of ``labels`` with L2 regularisation."""
        last_idx = lengths_to_offsets(lengths)[1:] - 1
        next_idx = np.flatnonzero(concat_ranges(0, lengths))
        transition_counts = np.bincount(
            2 * labels[next_idx - 1] + labels[next_idx], minlength=4
        )
        observed = np.concatenate((labels @ features, transition_counts))

        def build_model(parameters: np.ndarray) -> ChainCrf:
            return cls(parameters[:-4], parameters[-4:].reshape(2, 2))

        def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            model = build_model(parameters)
            scores = features @ model.weights
            forward, backward = model._messages(scores, lengths)
            suffix = backward[next_idx] + np.outer(scores[next_idx], (0, 1))
            pair_scores = (
                forward[next_idx - 1, :, None] + model.transitions + suffix[:, None, :]
            )
            expected = np.concatenate(
                (
                    _softmax(forward + backward)[:, 1] @ features,
                    _softmax(pair_scores.reshape(-1, 4)).sum(axis=0),
                )
            )
            neg_log_likelihood = (
                np.logaddexp(*forward[last_idx].T).sum() - observed @ parameters
            )
            return (
                neg_log_likelihood + penalty * (parameters @ parameters) / 2,
                expected - observed + penalty * parameters,
            )

        return build_model(_minimise_lbfgs(loss_and_gradient, np.zeros(len(observed))))

    def _messages(
        self, scores: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward-backward algorithm in log space, vectorised across sequences."""
        emissions = np.outer(scores, (0, 1))
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        longest_first = np.argsort(-lengths)
        offsets = lengths_to_offsets(lengths)
        first_idx = offsets[:-1][longest_first]
        last_idx = offsets[1:][longest_first] - 1
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))
        for step in range(1, lengths.max(initial=0)):
            idx = first_idx[: n_active[step]] + step
            path_scores = forward[idx - 1, :, None] + self.transitions
            forward[idx] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
            idx = last_idx[: n_active[step]] - step
            path_scores = (backward[idx + 1] + emissions[idx + 1])[
                :, :, None
            ] + self.transitions.T
            backward[idx] = np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        return forward, backward


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 60,
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS. ``objective`` returns (value, gradient)."""
    value, gradient = objective(x)
    history = deque(maxlen=20)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
        else:
            direction /= max(np.linalg.norm(gradient), 1)
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - delta_grad @ direction / (delta_x @ delta_grad)
            ) * delta_x
        if -(gradient @ direction) <= 1e-6 * max(value, 1):
            break
        while (trial := objective(x + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x
