"""A hidden Markov model with forward-backward recursions vectorised over a batch of sequences.

Based on Rabiner, "A tutorial on hidden Markov models" (1989).
"""

from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from ranktide.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# Additive smoothing for expected counts, so that no sequence has zero probability.
PSEUDO_COUNT = 0.01
FAMILY_STATES = 3
# Longer sequences are split into chunks and batched, to avoid one slow iteration per symbol.
MAX_STEPS = 2**15
PIECE_STEPS = 2**10
# Orders of magnitude that probabilities may shrink before rescaling; float64 allows about 308.
DIGITS_UNSCALED = 150
# Small enough that a batch's probabilities stay in the CPU cache while they are summed.
_POSITIONS_PER_BATCH = 2**11


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=-1, keepdims=True)


class _Batch:
    """Sequences packed in time-major order, longest first, so each step is a contiguous slice."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        segment_ids = offsets_to_segment_ids(offsets)
        self.order = np.argsort(-lengths, kind="stable")
        ranks = np.argsort(self.order)
        starts = lengths_to_offsets(len(lengths) - np.cumsum(np.bincount(lengths))[:-1])
        self.steps = list(pairwise(starts.tolist()))
        self.places = (
            starts[np.arange(len(symbols)) - offsets[segment_ids]] + ranks[segment_ids]
        )
        self.symbols = np.empty(len(symbols), np.intp)
        self.symbols[self.places] = symbols


class Hmm(NamedTuple):
    """HMM with ``start[state]``, ``transition[from, to]`` and ``emission[symbol, state]`` probabilities.

    Sequences are passed as concatenated symbols plus offsets, and must be non-empty.
    """

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "Hmm":
        """Estimate the parameters (M-step) from counts in the ``expected_counts`` layout."""
        counts = counts + PSEUDO_COUNT
        start, transition, emission = np.split(counts, [1, 1 + counts.shape[1]])
        return cls(
            _normalize_rows(start[0]),
            _normalize_rows(transition),
            emission / emission.sum(axis=0),
        )

    @classmethod
    def initial(cls, symbol_counts: np.ndarray, n_states: int, seed: int) -> "Hmm":
        """Randomly initialise a model with state families and rare transitions between families.

        Each family can then specialise in a language or topic while its states learn word order.
        """
        rng = np.random.default_rng(seed)
        family = np.arange(n_states) // FAMILY_STATES
        state_noise, family_noise = rng.exponential(
            size=(2, len(symbol_counts), n_states)
        )
        transition_counts = rng.exponential(1 + 100 * (family[:, None] == family))
        emission_counts = symbol_counts[:, None] * state_noise * family_noise[:, family]
        return cls.from_counts(
            np.vstack([np.ones(n_states), transition_counts, emission_counts])
        )

    def _piece_contexts(self, symbols: np.ndarray) -> tuple[list, list]:
        """Return each chunk's initial state prior and final backward probabilities.

        Priors are conditioned on all preceding symbols. Each chunk is reduced to a single transfer
        matrix from its entry states to its exit states.
        """
        ones = np.ones(len(self.start))
        emission = np.vstack([self.emission, ones])
        padded = np.pad(symbols, (0, -len(symbols) % PIECE_STEPS), constant_values=-1)
        transfer = np.diag(ones)
        for step in padded.reshape(-1, PIECE_STEPS).T:
            transfer = np.tensordot(transfer * emission[step, None], self.transition, 1)
            transfer /= transfer.sum(axis=(1, 2), keepdims=True)
        priors = accumulate(
            transfer[:-1], lambda row, m: _normalize_rows(row @ m), initial=self.start
        )
        backward = accumulate(
            transfer[:0:-1], lambda row, m: _normalize_rows(m @ row), initial=ones
        )
        return list(priors), [self.transition @ row for row in backward][::-1]

    def _pieces(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return chunk offsets and boundary probabilities. Most sequences are a single chunk."""
        lengths = np.diff(offsets)
        counts = np.where(lengths > MAX_STEPS, -(-lengths // PIECE_STEPS), 1)
        starts = np.repeat(offsets[:-1], counts) + PIECE_STEPS * concat_ranges(
            0 * counts, counts
        )
        priors = np.tile(self.start, (len(starts), 1))
        final_beta = np.ones_like(priors)
        for begin, end in zip(offsets[:-1][counts > 1], offsets[1:][counts > 1]):
            chunks = slice(*np.searchsorted(starts, [begin, end]))
            priors[chunks], final_beta[chunks] = self._piece_contexts(
                symbols[begin:end]
            )
        return np.append(starts, offsets[-1]), priors, final_beta

    def _scaling_interval(self) -> int:
        """Return the number of steps between rescalings, assuming worst-case emission probabilities."""
        min_prob = np.clip(self.emission.min(), 10.0**-DIGITS_UNSCALED, 0.1)
        return max(1, int(DIGITS_UNSCALED / -np.log10(min_prob)))

    def _forward(
        self, batch: _Batch, priors: np.ndarray
    ) -> tuple[np.ndarray, dict[int, np.ndarray]]:
        """Return the forward probabilities at each position, along with their scaling factors.

        Only some steps are rescaled; their per-sequence factors are keyed by the step's start offset.
        """
        alpha = np.empty((len(batch.symbols), len(self.start)))
        scales = {}
        prior = priors[batch.order]
        interval = self._scaling_interval()
        for step, (begin, end) in enumerate(batch.steps, 1):
            emission_probs = self.emission.take(batch.symbols[begin:end], axis=0)
            step_alpha = np.multiply(
                emission_probs, prior[: end - begin], out=alpha[begin:end]
            )
            if step % interval == 0:
                scales[begin] = step_alpha.sum(axis=1, keepdims=True)
                step_alpha /= scales[begin]
            prior = step_alpha.dot(self.transition)
        return alpha, scales

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalised over all state paths."""
        chunk_offsets, priors, _ = self._pieces(symbols, offsets)
        batch = _Batch(symbols, chunk_offsets)
        alpha, scales = self._forward(batch, priors)
        log_probs = np.log10(alpha[batch.places[chunk_offsets[1:] - 1]].sum(axis=1))
        for scale in scales.values():
            log_probs[batch.order[: len(scale)]] += np.log10(scale.ravel())
        return np.add.reduceat(log_probs, np.searchsorted(chunk_offsets, offsets[:-1]))

    def _sums_by_symbol(
        self, symbols: np.ndarray, state_probs: np.ndarray
    ) -> np.ndarray:
        """Sum the rows of ``state_probs`` grouped by symbol, in a single pass."""
        sums = np.zeros(self.emission.size)
        flat_idx = np.arange(sums.size).reshape(self.emission.shape)
        for begin in range(0, len(symbols), _POSITIONS_PER_BATCH):
            batch = slice(begin, begin + _POSITIONS_PER_BATCH)
            np.add.at(
                sums,
                flat_idx.take(symbols[batch], axis=0).ravel(),
                state_probs[batch].ravel(),
            )
        return sums.reshape(self.emission.shape)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return expected counts (E-step): one start row, then transition rows, then emission rows."""
        chunk_offsets, priors, final_beta = self._pieces(symbols, offsets)
        batch = _Batch(symbols, chunk_offsets)
        state_probs, scales = self._forward(batch, priors)
        first_positions = batch.places[chunk_offsets[:-1]]
        final_alpha = state_probs[batch.places[chunk_offsets[1:] - 1]]
        beta = (final_beta / (final_alpha * final_beta).sum(axis=1, keepdims=True))[
            batch.order
        ]

        pair_sums = np.zeros_like(self.transition)
        transition_transposed = self.transition.T.copy()
        # The backward pass converts forward probabilities to state posteriors in place.
        for (begin, end), (prev_begin, _) in pairwise(reversed(batch.steps)):
            step_probs = state_probs[begin:end]
            step_beta = beta[: end - begin]
            step_probs *= step_beta
            weighted_beta = self.emission.take(batch.symbols[begin:end], axis=0)
            weighted_beta *= step_beta
            if begin in scales:
                weighted_beta /= scales[begin]
            pair_sums += state_probs[prev_begin : prev_begin + end - begin].T.dot(
                weighted_beta
            )
            weighted_beta.dot(transition_transposed, out=step_beta)
        state_probs[: len(beta)] *= beta
        is_first_chunk = np.isin(chunk_offsets[:-1], offsets)
        prev_alpha = _normalize_rows(final_alpha[np.flatnonzero(~is_first_chunk) - 1])
        pair_sums += prev_alpha.T.dot(
            state_probs[first_positions[~is_first_chunk]] / priors[~is_first_chunk]
        )

        emission_counts = self._sums_by_symbol(batch.symbols, state_probs)
        return np.vstack(
            [
                state_probs[first_positions[is_first_chunk]].sum(axis=0),
                pair_sums * self.transition,
                emission_counts,
            ]
        )
