"""Discrete hidden Markov model with the scaled forward-backward algorithm, vectorized across sequences."""

from dataclasses import dataclass

import numpy as np

from reelrank.llm.lockstep import TimeMajorLayout
from reelrank.llm.text import run_sums


@dataclass(frozen=True)
class HiddenMarkov:
    """HMM probabilities or expected counts, stored in a single ``table`` with one row per state.

    Each row holds the state's start value, followed by its transition values and its emission values.
    """

    table: np.ndarray

    @property
    def start(self) -> np.ndarray:
        return self.table[:, :1]

    @property
    def transitions(self) -> np.ndarray:
        return self.table[:, 1 : 1 + len(self.table)]

    @property
    def emissions(self) -> np.ndarray:
        return self.table[:, 1 + len(self.table) :]

    def normalised(self) -> "HiddenMarkov":
        """Return a model with these counts normalised to probabilities."""
        parts = (self.start, 0), (self.transitions, 1), (self.emissions, 1)
        return HiddenMarkov(
            np.hstack(
                [counts / counts.sum(axis, keepdims=True) for counts, axis in parts]
            )
        )

    def log10_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        layout = TimeMajorLayout(lengths)
        _, scales = self._forward(self._emitted(layout.by_step(symbols)), layout)
        return run_sums(np.log10(layout.by_sequence(scales)), lengths)

    def add_expected_counts(
        self, symbols: np.ndarray, lengths: np.ndarray, counts: "HiddenMarkov"
    ) -> None:
        """Run the Baum-Welch E-step, adding expected start, transition and emission counts to ``counts`` in place."""
        layout = TimeMajorLayout(lengths)
        symbols = layout.by_step(symbols).astype(np.intp)
        emission_probs = self._emitted(symbols)
        state_probs, scales = self._forward(emission_probs, layout)
        emission_probs /= scales

        transitions = self.transitions.copy()
        transition_weights = np.zeros_like(self.transitions)
        beta = np.ones((len(state_probs), len(lengths)))
        next_weighted_beta = emission_probs[:, :0]
        for step in reversed(layout.steps):
            step_probs = state_probs[:, step]
            transition_weights += (
                step_probs[:, : next_weighted_beta.shape[1]] @ next_weighted_beta.T
            )
            np.matmul(
                transitions,
                next_weighted_beta,
                out=beta[:, : next_weighted_beta.shape[1]],
            )
            step_beta = beta[:, : step_probs.shape[1]]
            step_probs *= step_beta
            next_weighted_beta = emission_probs[:, step] * step_beta

        counts.start[:, 0] += state_probs[:, layout.steps[0]].sum(axis=1)
        counts.transitions[:] += transition_weights * transitions
        for emission_counts, weights in zip(counts.emissions, state_probs):
            emission_counts += np.bincount(symbols, weights, len(emission_counts))

    def _emitted(self, symbols: np.ndarray) -> np.ndarray:
        return self.table.take(symbols.astype(np.intp) + 1 + len(self.table), axis=1)

    def _forward(
        self, emission_probs: np.ndarray, layout: TimeMajorLayout
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return P(state | symbols so far) and the scaling factor P(symbol | previous symbols) at each position."""
        state_probs = np.empty_like(emission_probs)
        scales = np.empty(emission_probs.shape[1])
        transitions_t = self.transitions.T.copy()
        ones = np.ones(len(state_probs))
        prior = self.start
        for step in layout.steps:
            alpha = emission_probs[:, step] * prior[:, : step.stop - step.start]
            scales[step] = scale = ones @ alpha
            prior = transitions_t @ np.divide(alpha, scale, out=state_probs[:, step])
        return state_probs, scales
