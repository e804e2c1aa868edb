"""A hidden Markov model over integer symbols, using Rabiner's scaled forward-backward recursions.

Sequences are split into segments, which are processed in vectorized batches, one position per step.
Segments are sorted by descending length, so the active ones at any step always form a prefix.
Splitting does not affect results: each segment gets exact boundary probabilities computed from the
symbols before and after it.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ferryline.llm.texts import offsets_from_sizes, concat_ranges, spans

# Limits memory to a few values per state for this many symbols, regardless of sequence length.
_SYMBOL_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class _Stretches:
    """Ordered segments of a batch of sequences. ``goes_on`` flags all but each sequence's last."""

    sequence: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    opens: np.ndarray
    goes_on: np.ndarray

    @classmethod
    def of(cls, offsets: np.ndarray, max_length: int) -> "_Stretches":
        counts = -(-np.diff(offsets) // max_length)
        sequence_ids = np.repeat(np.arange(len(counts)), counts)
        segment_indices = concat_ranges(np.zeros_like(counts), counts)
        starts = offsets[sequence_ids] + max_length * segment_indices
        remaining = offsets[sequence_ids + 1] - starts
        return cls(
            sequence_ids,
            starts,
            np.minimum(remaining, max_length),
            segment_indices == 0,
            remaining > max_length,
        )

    def longest_first(self) -> np.ndarray:
        return np.argsort(-self.lengths, kind="stable")


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by its initial, transition and emission probabilities.

    ``start`` is indexed by state, ``moves`` by (source state, target state) and ``emissions`` by
    (symbol, state). ``stretch`` is the maximum segment length: it caps the number of steps per
    recursion and affects performance only.
    """

    start: np.ndarray
    moves: np.ndarray
    emissions: np.ndarray
    stretch: int = 4096

    @classmethod
    def first_guess(
        cls, symbol_probs: np.ndarray, num_states: int, seed: int
    ) -> "HiddenMarkovModel":
        """Initialize with likely self-transitions and randomly perturbed ``symbol_probs`` per state."""
        noise = np.random.default_rng(seed).lognormal(
            size=(len(symbol_probs), num_states)
        )
        emissions = symbol_probs[:, None] * noise
        transitions = 0.9 * np.eye(num_states) + 0.1 / num_states
        return cls(
            np.full(num_states, 1 / num_states),
            transitions,
            emissions / emissions.sum(axis=0),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, symbol_probs: np.ndarray
    ) -> "HiddenMarkovModel":
        """Run the M-step on :meth:`expected_counts` summed over all sequences.

        Emissions use Witten-Bell smoothing towards the overall ``symbol_probs``: the more distinct
        symbols a state has emitted, the more likely it is to emit an unseen one.
        """
        num_states = counts.shape[1]
        transitions = counts[: num_states + 1] + 0.01
        emission_counts = counts[num_states + 1 :]
        emissions = emission_counts + np.outer(
            symbol_probs, 1 + np.minimum(emission_counts, 1).sum(axis=0)
        )
        transitions /= transitions.sum(axis=1, keepdims=True)
        return cls(transitions[0], transitions[1:], emissions / emissions.sum(axis=0))

    def log10_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        segments = _Stretches.of(offsets, self.stretch)
        order = segments.longest_first()
        starts = segments.starts[order]
        priors = self._surroundings(symbols, segments)[0][order]
        log_likelihoods = np.zeros(len(order))
        ones = np.ones(len(self.start))
        for position, num_active in enumerate(
            _count_active_sequences(segments.lengths[order]).tolist()
        ):
            forward = self.emissions.take(
                symbols.take(starts[:num_active] + position), axis=0
            )
            forward *= priors[:num_active]
            scale = forward @ ones
            log_likelihoods[:num_active] += np.log10(scale)
            priors = forward @ self.moves
            priors /= scale[:, None]
        return np.bincount(segments.sequence[order], log_likelihoods, len(offsets) - 1)

    def expected_counts(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Run the E-step and return stacked initial-state, transition and emission counts."""
        num_states = len(self.start)
        counts = np.zeros((1 + num_states + len(self.emissions), num_states))
        segments = _Stretches.of(offsets, self.stretch)
        entry_priors, exit_likelihoods = self._surroundings(symbols, segments)
        order = segments.longest_first()
        for span in spans(segments.lengths[order], _SYMBOL_BATCH_SIZE):
            batch_indices = order[span]
            counts += self._forward_backward(
                symbols,
                segments,
                batch_indices,
                entry_priors[batch_indices],
                exit_likelihoods[batch_indices],
            )
        return counts

    def _surroundings(
        self, symbols: np.ndarray, segments: _Stretches
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the forward and backward boundary probabilities of each segment.

        Returns the distribution of its first state given all earlier symbols, and the relative
        likelihood of all later symbols given each state that could follow the segment.
        """
        entry_priors = np.tile(self.start, (len(segments.starts), 1))
        exit_likelihoods = np.ones_like(entry_priors)
        order = segments.longest_first()
        split_indices = order[(segments.goes_on | ~segments.opens)[order]]
        transfer_matrices = self._crossings(
            symbols, segments.starts[split_indices], segments.lengths[split_indices]
        )
        transfer_matrices = dict(
            zip(split_indices.tolist(), transfer_matrices, strict=True)
        )
        non_final_indices = np.flatnonzero(segments.goes_on).tolist()
        for index in non_final_indices:
            forward = entry_priors[index] @ transfer_matrices[index]
            entry_priors[index + 1] = forward / forward.sum()
        for index in reversed(non_final_indices):
            backward = transfer_matrices[index + 1] @ exit_likelihoods[index + 1]
            exit_likelihoods[index] = backward / backward.sum()
        return entry_priors, exit_likelihoods

    def _crossings(
        self, symbols: np.ndarray, starts: np.ndarray, descending_lengths: np.ndarray
    ) -> np.ndarray:
        """Return each segment's transfer matrix.

        Entries are the segment's relative likelihood, by its first state and the state after it.
        """
        num_states = len(self.start)
        transfer_matrices = np.tile(np.eye(num_states), (len(starts), 1, 1))
        ones = np.ones(num_states**2)
        for position, num_active in enumerate(
            _count_active_sequences(descending_lengths).tolist()
        ):
            active_matrices = transfer_matrices[:num_active]
            emission_probs = self.emissions.take(
                symbols.take(starts[:num_active] + position), axis=0
            )
            emission_probs /= (active_matrices.reshape(num_active, -1) @ ones)[:, None]
            weighted = (active_matrices * emission_probs[:, None]).reshape(
                -1, num_states
            )
            np.dot(weighted, self.moves, out=active_matrices.reshape(-1, num_states))
        return transfer_matrices

    def _forward_backward(
        self,
        symbols: np.ndarray,
        segments: _Stretches,
        batch_indices: np.ndarray,
        entry_priors: np.ndarray,
        exit_likelihoods: np.ndarray,
    ) -> np.ndarray:
        """Return expected counts for the segments in ``batch_indices``, given longest first."""
        lengths = segments.lengths[batch_indices]
        active_counts = _count_active_sequences(lengths)
        positions = np.repeat(np.arange(len(active_counts)), active_counts)
        symbols = symbols[
            segments.starts[batch_indices][
                concat_ranges(0 * active_counts, active_counts)
            ]
            + positions
        ]
        steps = [
            slice(*bounds)
            for bounds in pairwise(offsets_from_sizes(active_counts).tolist())
        ]
        transitions = self.moves.astype(np.float32)
        ones = np.ones(len(self.start), np.float32)
        # `priors` is the state distribution given earlier symbols. `evidence` starts as the scaled
        # emission probability, and the backward pass multiplies in the likelihood of later symbols.
        evidence = self.emissions.astype(np.float32).take(symbols, axis=0)
        priors = np.empty_like(evidence)
        priors[steps[0]] = entry_priors
        for step, next_step in zip(steps, [*steps[1:], slice(0, 0)], strict=True):
            step_evidence = evidence[step]
            prior = priors[step]
            next_prior = priors[next_step]
            step_evidence /= ((prior * step_evidence) @ ones)[:, None]
            np.dot(
                (prior * step_evidence)[: len(next_prior)], transitions, out=next_prior
            )

        last_indices = offsets_from_sizes(active_counts)[lengths - 1] + np.arange(
            len(batch_indices)
        )
        exit_forward = priors[last_indices] * evidence[last_indices]
        exit_backward = exit_likelihoods / (
            (exit_forward @ self.moves) * exit_likelihoods
        ).sum(axis=1, keepdims=True)
        transition_weights = (
            exit_forward * segments.goes_on[batch_indices, None]
        ).T @ exit_backward
        evidence[last_indices] *= exit_backward @ self.moves.T
        for next_step, step in pairwise(reversed(steps)):
            next_evidence = evidence[next_step]
            continuing = slice(step.start, step.start + len(next_evidence))
            step_evidence = evidence[continuing]
            transition_weights += (priors[continuing] * step_evidence).T @ next_evidence
            step_evidence *= next_evidence @ transitions.T

        posterior = np.multiply(priors, evidence, out=priors)
        emission_counts = [
            np.bincount(symbols, weights, len(self.emissions))
            for weights in posterior.T
        ]
        start_counts = posterior[steps[0]][segments.opens[batch_indices]].sum(
            axis=0, dtype=float
        )
        return np.vstack(
            [
                start_counts,
                transition_weights * self.moves,
                np.column_stack(emission_counts),
            ]
        )


def _count_active_sequences(descending_lengths: np.ndarray) -> np.ndarray:
    """Count the sequences still active at each position."""
    return len(descending_lengths) - np.cumsum(np.bincount(descending_lengths))[:-1]
