"""A linear-chain conditional random field with named binary features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise, repeat

import numpy as np

from tidemill.llm.fitting import descend

# The active feature names at each position of one sequence.
Observations = Sequence[Sequence[str]]

_STEPS, _RATE = 120, 0.25


class _SequenceBatch:
    """Concatenated sequences, indexed so that each time step is vectorized across the batch."""

    def __init__(self, sequences: Sequence[Observations], numbers: Mapping[str, int]):
        observations = list(chain.from_iterable(sequences))
        self.size = len(observations)
        feature_names = chain.from_iterable(observations)
        feature_ids = np.fromiter(map(numbers.get, feature_names, repeat(-1)), np.intp)
        position_ids = np.repeat(
            np.arange(self.size), [len(names) for names in observations]
        )
        self.features = feature_ids[feature_ids >= 0]
        self.holders = position_ids[feature_ids >= 0]

        lengths = np.array([len(sequence) for sequence in sequences], np.intp)
        self.ends = np.cumsum(lengths)
        self.lasts = self.ends[lengths > 0] - 1
        time_steps = np.arange(self.size) - np.repeat(self.ends - lengths, lengths)
        step_order = np.argsort(time_steps, kind="stable")
        # For each time step t >= 1, the flat index of position t in every sequence longer than t.
        self.steps = [
            step_order[start:end]
            for start, end in pairwise(np.cumsum(np.bincount(time_steps)))
        ]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return emission scores: the sum of active feature weights for each position and state."""
        state_scores = (
            np.bincount(self.holders, row[self.features], self.size) for row in weights
        )
        return np.column_stack(list(state_scores)).astype(float)


@dataclass(frozen=True)
class LinearChainCRF:
    """A fitted linear-chain CRF.

    ``numbers`` maps feature names to IDs. ``weights`` is indexed by (state, feature ID) and
    ``transitions`` by (state, next state).
    """

    numbers: Mapping[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, sequences: Sequence[Observations]) -> list[np.ndarray]:
        """Return each sequence's most likely states using Viterbi. Unknown features are ignored."""
        batch = _SequenceBatch(sequences, self.numbers)
        best_scores = batch.scores(self.weights)
        backpointers = np.zeros(best_scores.shape, np.intp)
        for step in batch.steps:
            path_scores = best_scores[step - 1, :, None] + self.transitions
            backpointers[step] = path_scores.argmax(axis=1)
            best_scores[step] += path_scores.max(axis=1)

        states = np.zeros(batch.size, np.intp)
        states[batch.lasts] = best_scores[batch.lasts].argmax(axis=1)
        for step in reversed(batch.steps):
            states[step - 1] = backpointers[step, states[step]]
        return np.split(states, batch.ends[:-1])


def fit_crf(
    sequences: Sequence[Observations],
    states: Sequence[Sequence[int]],
    n_states: int,
    l2_penalty: float,
) -> LinearChainCRF:
    """Fit a CRF by maximising the conditional likelihood of ``states``.

    ``l2_penalty`` applies to both the feature and transition weights.
    """
    feature_names = sorted(
        {
            name
            for sequence in sequences
            for observation in sequence
            for name in observation
        }
    )
    feature_index = {name: i for i, name in enumerate(feature_names)}
    batch = _SequenceBatch(sequences, feature_index)
    observed = np.eye(n_states)[np.fromiter(chain.from_iterable(states), np.intp)]
    observed_transitions = sum(
        observed[step - 1].T @ observed[step] for step in batch.steps
    )

    def gradient(params: np.ndarray) -> np.ndarray:
        transitions, weights = np.hsplit(params, [n_states])
        expected, expected_transitions = _marginals(
            batch, batch.scores(weights), transitions
        )
        residuals = (expected - observed).T
        weight_grads = [
            np.bincount(batch.features, row[batch.holders], len(feature_names))
            for row in residuals
        ]
        return (
            np.hstack([expected_transitions - observed_transitions, weight_grads])
            + l2_penalty * params
        )

    fitted_params = descend(
        gradient, np.zeros((n_states, n_states + len(feature_names))), _STEPS, _RATE
    )
    transitions, weights = np.hsplit(fitted_params, [n_states])
    return LinearChainCRF(feature_index, weights, transitions)


def _marginals(
    batch: _SequenceBatch, scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position state marginals and expected transition counts by forward-backward."""
    emissions = _normalise_rows(np.exp(scores - scores.max(axis=1, keepdims=True)))
    exp_transitions = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for step in batch.steps:
        forward[step] = _normalise_rows(
            forward[step - 1] @ exp_transitions * emissions[step]
        )

    expected_transitions = np.zeros_like(exp_transitions)
    for step in reversed(batch.steps):
        weighted_backward = emissions[step] * backward[step]
        prev_backward = weighted_backward @ exp_transitions.T
        normalisers = (forward[step - 1] * prev_backward).sum(axis=1, keepdims=True)
        expected_transitions += (
            (forward[step - 1] / normalisers).T @ weighted_backward * exp_transitions
        )
        backward[step - 1] = _normalise_rows(prev_backward)
    return _normalise_rows(forward * backward), expected_transitions


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
