"""A binary linear-chain conditional random field (CRF), vectorised across sequences."""

from dataclasses import dataclass

import numpy as np

from feedmart.llm.training import minimise_with_adam, sigmoid


class ChainLayout:
    """Indices for sequences of the given lengths, concatenated into one flat array."""

    def __init__(self, lengths: np.ndarray):
        self.owner = np.repeat(np.arange(len(lengths)), lengths)
        positions = (
            np.arange(len(self.owner)) - (np.cumsum(lengths) - lengths)[self.owner]
        )
        self.is_first = positions == 0
        self.is_last = positions == lengths[self.owner] - 1
        # Item indices grouped by time step, starting from the second item of each sequence.
        self.steps = np.split(np.argsort(positions), np.cumsum(np.bincount(positions)))[
            1:-1
        ]


@dataclass(frozen=True)
class ChainField:
    """A binary CRF with emission ``weights`` for label 1 and ``transitions[a, b]`` scores."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        chains: ChainLayout,
        steps: int = 120,
        l2_penalty: float = 1.0,
    ) -> "ChainField":
        """Maximise the L2-regularised conditional likelihood. Empty input gives zero weights."""
        crf = cls(np.zeros(features.shape[1]), np.zeros((2, 2)))
        next_idx = np.flatnonzero(~chains.is_first)
        observed = np.bincount(
            2 * labels[next_idx - 1] + labels[next_idx], minlength=4
        ).reshape(2, 2)

        def compute_gradients() -> list[np.ndarray]:
            marginals, expected = crf.posterior(features, chains)
            return [
                (marginals - labels) @ features + l2_penalty * crf.weights,
                expected - observed + l2_penalty * crf.transitions,
            ]

        minimise_with_adam(
            [crf.weights, crf.transitions], compute_gradients, steps, rate=0.2
        )
        return crf

    def posterior(
        self, features: np.ndarray, chains: ChainLayout
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's marginal probability of label 1 and the expected transition counts.

        With two labels, each forward-backward message is a scalar: the log-odds of label 1.
        """
        emissions = features @ self.weights
        forward = emissions.copy()
        backward = emissions.copy()
        for indices in chains.steps:
            forward[indices] += _compute_message(forward[indices - 1], self.transitions)
        for indices in reversed(chains.steps):
            backward[indices - 1] += _compute_message(
                backward[indices], self.transitions.T
            )

        next_idx = np.flatnonzero(~chains.is_first)
        joint = np.repeat(self.transitions[:, :, None], len(next_idx), axis=2)
        joint[1] += forward[next_idx - 1]
        joint[:, 1] += backward[next_idx]
        joint = np.exp(joint - joint.max(axis=(0, 1)))
        return sigmoid(forward + backward - emissions), (
            joint / joint.sum(axis=(0, 1))
        ).sum(axis=2)


def _compute_message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the sum-product message from each item to its neighbour, as log-odds."""
    positive_score = np.logaddexp(transitions[0, 1], log_odds + transitions[1, 1])
    return positive_score - np.logaddexp(
        transitions[0, 0], log_odds + transitions[1, 0]
    )
