"""A linear-chain conditional random field over batches of sequences (Lafferty et al., 2001).

Tokens are concatenated into a flat array. Each token has one feature ID per row of the `features`
matrix, and a sequence is a run of tokens where `mask` is true. State 0 is the start and end state.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from chronomart.llm.arrays import find_true_runs

FORBIDDEN_SCORE = -1e4
TOKENS_PER_BATCH = 8192


@dataclass(frozen=True)
class LinearChain:
    """A linear-chain CRF with per-state feature weights and state transition weights."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Compute the emission score for each token and state."""
        scores = self.weights.take(features[0], axis=0)
        for row in features[1:]:
            scores += self.weights.take(row, axis=0)
        return scores

    def decode(
        self, get_features: Callable[[np.ndarray], np.ndarray], mask: np.ndarray
    ) -> np.ndarray:
        """Return each token's state on the Viterbi path of its sequence.

        `get_features` maps token indices to features, to avoid materializing them all for a long text.
        """
        batches = np.array_split(
            np.arange(len(mask)), 1 + len(mask) // TOKENS_PER_BATCH
        )
        max_gain = np.concatenate(
            [self._most_gain(get_features(batch)) for batch in batches]
        )
        is_candidate = mask & self._may_leave_zero(max_gain)
        # Keep the token after each candidate span as a separator from the next span.
        tokens = np.flatnonzero(is_candidate | np.roll(is_candidate, 1))
        states = np.zeros(len(mask), np.int64)
        states[tokens] = viterbi(
            self.emissions(get_features(tokens)), self.transitions, is_candidate[tokens]
        )
        return states

    def _most_gain(self, features: np.ndarray) -> np.ndarray:
        """Return an upper bound on the path score each token can gain by taking a nonzero state."""
        emissions = self.emissions(features)
        entry_scores = np.ascontiguousarray(
            (emissions + self.transitions.max(axis=0)).T[1:]
        )
        return (
            entry_scores.max(axis=0, initial=FORBIDDEN_SCORE)
            - emissions[:, 0]
            - self.transitions[0, 0]
        )

    def _may_leave_zero(self, max_gain: np.ndarray) -> np.ndarray:
        """Mask out tokens that are provably in state 0, splitting long lines into short sequences.

        An optimal path leaves state 0 only for a span that improves its score. Given an upper bound on
        each token's gain, this reduces to finding the maximum subarray sum that includes the token.
        """
        prefix_sums = np.concatenate([[0], np.cumsum(max_gain, dtype=np.float64)])
        span_gain = np.maximum.accumulate(prefix_sums[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(prefix_sums[:-1])
        return (
            span_gain
            + self.transitions[1:, 0].max(initial=FORBIDDEN_SCORE)
            - self.transitions[0, 0]
            > -0.01
        )


def _tokens_by_timestep(starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Group token indices by timestep, longest sequence first so active sequences always form a prefix."""
    order = np.argsort(starts - ends, kind="stable")
    starts, lengths = starts[order], (ends - starts)[order]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Decode the best state paths, vectorized across sequences. Tokens outside `mask` get state 0."""
    steps = _tokens_by_timestep(*find_true_runs(mask))
    scores = []
    for tokens in steps:
        incoming_scores = transitions[0]
        if scores:
            incoming_scores = (scores[-1][: len(tokens), :, None] + transitions).max(
                axis=1
            )
        scores.append(incoming_scores + emissions[tokens])
    states = np.zeros(len(emissions) + 1, np.int64)
    for tokens, score in zip(reversed(steps), reversed(scores), strict=True):
        states[tokens] = (score + transitions.T[states[tokens + 1]]).argmax(axis=1)
    return states[:-1]


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token state marginals and expected transition counts using forward-backward."""
    likelihood = np.exp(
        (emissions - emissions.max(axis=1, keepdims=True)).astype(np.float64)
    )
    potentials = np.exp(transitions.astype(np.float64))
    steps = _tokens_by_timestep(*find_true_runs(mask))
    # The last row is a sentinel for state 0 before the first token and after the last.
    forward = np.zeros((len(emissions) + 1, len(potentials)))
    forward[:, 0] = 1
    backward = forward.copy()
    for tokens in steps:
        forward[tokens] = _normalise_rows(
            forward[tokens - 1] @ potentials * likelihood[tokens]
        )
    for tokens in reversed(steps):
        backward[tokens] = _normalise_rows(
            backward[tokens + 1] @ potentials.T * likelihood[tokens]
        )

    targets = _transition_targets(mask)
    alpha = forward[targets - 1]
    beta = backward[targets]
    norm = (alpha @ potentials * beta).sum(axis=1, keepdims=True)
    return (
        _normalise_rows(forward[:-1] * (backward[1:] @ potentials.T)),
        (alpha / norm).T @ beta * potentials,
    )


def _transition_targets(mask: np.ndarray) -> np.ndarray:
    """Return the indices where transitions end: each token of a sequence and one past its last token."""
    return np.flatnonzero(np.append(mask, False) | np.insert(mask, 0, False))


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def fit(
    batches: list[tuple[np.ndarray, np.ndarray, np.ndarray]],
    feature_count: int,
    allowed: np.ndarray,
    epochs: int = 6,
    learning_rate: float = 0.4,
    l2: float = 0.002,
    margin: float = 2.0,
) -> LinearChain:
    """Maximise the L2-penalised likelihood of (features, mask, states) batches with AdaGrad.

    `allowed` marks the valid state transitions. Softmax-margin training adds `margin` to every incorrect
    state's score (Gimpel and Smith, 2010). Without it, spans could extend over non-entity tokens at no cost.
    """
    model = LinearChain(
        np.zeros((feature_count, len(allowed))), np.where(allowed, 0.0, FORBIDDEN_SCORE)
    )
    parameters = model.weights, model.transitions
    accumulators = list(map(np.ones_like, parameters))
    for features, mask, states in batches * epochs:
        is_gold = states[:, None] == np.arange(len(allowed))
        error, transition_grad = forward_backward(
            model.emissions(features) - margin * is_gold, model.transitions, mask
        )
        error -= is_gold
        targets = _transition_targets(mask)
        gold_path = np.append(states, 0)
        np.subtract.at(transition_grad, (gold_path[targets - 1], gold_path[targets]), 1)
        feature_ids, error = features[:, mask].reshape(-1), np.tile(
            error[mask].T, len(features)
        )
        weight_grad = np.column_stack(
            [np.bincount(feature_ids, column, feature_count) for column in error]
        )

        gradients = (
            weight_grad + l2 * model.weights,
            (transition_grad + l2 * model.transitions) * allowed,
        )
        for parameter, gradient, accumulator in zip(
            parameters, gradients, accumulators, strict=True
        ):
            accumulator += gradient**2
            parameter -= learning_rate * gradient / np.sqrt(accumulator)
    return LinearChain(
        model.weights.astype(np.float32), model.transitions.astype(np.float32)
    )
