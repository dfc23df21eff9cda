"""A hidden Markov model over integer symbols, using the scaled forward-backward algorithm.

The recursions follow Rabiner, "A Tutorial on Hidden Markov Models" (1989). Sequences are batched
in descending order of length, so each time step is one small matrix multiplication.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from candlemill.llm.arrays import parts, index_in_run

# Training splits long texts into segments of this length to bound the backward pass's memory use.
STRETCH = 256
_SYMBOLS_PER_BATCH = 1 << 18
_FEW_SEQUENCES, _SHORTEST_HEAD = 8, 1024
_PRIOR_COUNT = 1.0
_UNIGRAM_WEIGHT = 0.02


@dataclass(frozen=True)
class Hmm:
    """HMM probabilities or expected counts, stored in one matrix with a column per state.

    Row 0 holds the initial state distribution for a text's first segment, and row 1 for its later
    segments. Transition rows (one per previous state) follow, then emission rows (one per symbol).
    """

    table: np.ndarray

    @property
    def start(self) -> np.ndarray:
        """The initial state distributions for first and continuation segments."""
        return self.table[:2]

    @property
    def transition(self) -> np.ndarray:
        """The transition matrix, indexed by [previous state, next state]."""
        return self.table[2 : 2 + self.table.shape[1]]

    @property
    def emission(self) -> np.ndarray:
        """The emission matrix, indexed by [symbol, state]."""
        return self.table[2 + self.table.shape[1] :]

    @classmethod
    def initial(cls, symbol_counts: np.ndarray, states: int, seed: int) -> Hmm:
        """Initialize a model with strong self-transitions and noisy unigram emissions."""
        noise = np.random.default_rng(seed).lognormal(
            0.0, 0.5, (len(symbol_counts), states)
        )
        transition = 10.0 * states * np.eye(states)
        counts = np.vstack(
            [np.zeros((2, states)), transition, symbol_counts[:, None] * noise]
        )
        return cls(counts).normalized()

    def normalized(self) -> Hmm:
        """Normalize counts to probabilities, with smoothing to avoid zero probabilities."""
        state_counts = np.vstack([self.start, self.transition]) + _PRIOR_COUNT
        unigram = self.emission.sum(axis=1, keepdims=True) + _PRIOR_COUNT
        unigram /= unigram.sum()
        emission = (self.emission + unigram) / (self.emission.sum(axis=0) + 1.0)
        emission += _UNIGRAM_WEIGHT * (unigram - emission)
        return Hmm(
            np.vstack(
                [state_counts / state_counts.sum(axis=1, keepdims=True), emission]
            )
        )

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each full sequence's exact log10 likelihood, marginalized over all state paths."""
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        # Beyond this length, too few sequences remain to amortize the per-step overhead.
        cutoff = lengths[_FEW_SEQUENCES:].max(initial=_SHORTEST_HEAD)
        prior = np.tile(self.start[0], (len(order), 1))
        log_probs = self._forward(
            _iter_time_steps(symbols, starts, np.minimum(lengths, cutoff)), prior
        )
        for row in np.flatnonzero(lengths > cutoff):
            tail = symbols[starts[row] + cutoff : starts[row] + lengths[row]]
            log_probs[row] += self._forward_in_stretches(tail, prior[row])
        return log_probs[np.argsort(order)]

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> Hmm:
        """Compute Baum-Welch expected counts for the sequences delimited by ``offsets``."""
        sequence_idx = np.repeat(
            np.arange(len(offsets) - 1), -(-np.diff(offsets) // STRETCH)
        )
        segment_idx = index_in_run(sequence_idx)
        starts = offsets[sequence_idx] + segment_idx * STRETCH
        lengths = np.diff(starts, append=len(symbols))
        order = np.argsort(-lengths, kind="stable")
        counts = Hmm(np.zeros_like(self.table))
        for batch_slice in parts(lengths[order], _SYMBOLS_PER_BATCH):
            batch = order[batch_slice]
            steps = list(_iter_time_steps(symbols, starts[batch], lengths[batch]))
            self._forward_backward(steps, np.minimum(segment_idx[batch], 1), counts)
        return counts

    def _forward(self, steps: Iterable[np.ndarray], prior: np.ndarray) -> np.ndarray:
        """Run the forward pass and return each sequence's log10 likelihood.

        Each row of ``prior`` is updated in place to the state distribution after its sequence.
        """
        emission = self.emission
        transition = self.transition
        log_probs = np.zeros(len(prior))
        ones = np.ones(len(transition))
        for observed in steps:
            active_prior = prior[: len(observed)]
            joint = emission.take(observed, axis=0)
            joint *= active_prior
            scale = joint @ ones
            joint /= scale[:, None]
            log_probs[: len(observed)] += np.log10(scale)
            np.matmul(joint, transition, out=active_prior)
        return log_probs

    def _forward_in_stretches(self, symbols: np.ndarray, prior: np.ndarray) -> float:
        """Return the log10 likelihood of one long sequence of n symbols in about 2 * sqrt(n) steps.

        Its segments run as one batch, each once per start state. The recursion is linear, so
        weighting those runs by the state distribution after the previous segment is exact.
        """
        states = len(prior)
        stride = math.isqrt(len(symbols))
        starts = np.repeat(np.arange(0, len(symbols), stride), states)
        lengths = np.minimum(stride, len(symbols) - starts)
        state_probs = np.tile(np.eye(states), (len(starts) // states, 1))
        log_probs = self._forward(
            _iter_time_steps(symbols, starts, lengths), state_probs
        ).reshape(-1, states)
        log_max = log_probs.max(axis=1, keepdims=True)
        log_likelihood = log_max.sum()
        for likelihoods, end_probs in zip(
            10 ** (log_probs - log_max), state_probs.reshape(-1, states, states)
        ):
            joint = prior * likelihoods
            log_likelihood += math.log10(joint.sum())
            prior = joint @ end_probs / joint.sum()
        return log_likelihood

    def _forward_backward(
        self, steps: list[np.ndarray], start_rows: np.ndarray, counts: Hmm
    ) -> None:
        """Accumulate expected counts into ``counts``. Working arrays are (states, segments)."""
        emission = np.ascontiguousarray(self.emission.T, np.float32)
        transition = self.transition.astype(np.float32)
        prior = np.ascontiguousarray(self.start[start_rows].T, np.float32)
        beliefs, likelihoods = [], []
        for observed in steps:
            likelihood = emission.take(observed, axis=1)
            belief = prior[:, : len(observed)] * likelihood
            inv_scale = 1 / belief.sum(axis=0)
            belief *= inv_scale
            likelihood *= inv_scale
            beliefs.append(belief)
            likelihoods.append(likelihood)
            prior = transition.T @ belief

        transition_weights = np.zeros(transition.shape)
        weighted_beta = likelihoods[-1]
        for belief, likelihood in zip(beliefs[-2::-1], likelihoods[-2::-1]):
            num_active = weighted_beta.shape[1]
            beta = transition @ weighted_beta
            transition_weights += belief[:, :num_active] @ weighted_beta.T
            belief[:, :num_active] *= beta
            likelihood[:, :num_active] *= beta
            weighted_beta = likelihood

        counts.transition[:] += transition_weights * self.transition
        np.add.at(counts.start, start_rows, beliefs[0].T)
        observed = np.concatenate(steps).astype(np.intp)
        for state, posterior in enumerate(np.concatenate(beliefs, axis=1)):
            counts.emission[:, state] += np.bincount(
                observed, posterior, emission.shape[1]
            )


def _iter_time_steps(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the active sequences' symbols at each time step. ``lengths`` must be descending."""
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return (symbols[starts[:count] + step] for step, count in enumerate(active_counts))
