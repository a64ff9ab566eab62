"""Test Viterbi decoding and forward-backward against brute-force enumeration of all paths."""

from itertools import pairwise, product

import numpy as np
import pytest

from chronomart.llm.arrays import find_true_runs
from chronomart.llm.crf import LinearChain, forward_backward, fit, viterbi

TOKEN_MASK = np.array([1, 1, 1, 1, 0, 1, 0, 0, 1, 1, 1, 1, 1, 0, 1, 1], bool)


def score_all_paths(
    emissions: np.ndarray, transitions: np.ndarray
) -> dict[tuple, float]:
    return {
        path: emissions[range(len(path)), path].sum()
        + sum(transitions[step] for step in pairwise((0, *path, 0)))
        for path in product(range(len(transitions)), repeat=len(emissions))
    }


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_and_forward_backward_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    emissions = rng.normal(size=(len(TOKEN_MASK), 3))
    transitions = rng.normal(size=(3, 3))
    best_path = np.zeros(len(TOKEN_MASK), int)
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for start, end in zip(*find_true_runs(TOKEN_MASK), strict=True):
        scores = score_all_paths(emissions[start:end], transitions)
        best_path[start:end] = max(scores, key=scores.get)
        normalizer = np.exp(list(scores.values())).sum()
        for path, score in scores.items():
            marginals[range(start, end), path] += np.exp(score) / normalizer
            np.add.at(
                transition_counts, ((0, *path), (*path, 0)), np.exp(score) / normalizer
            )

    assert viterbi(emissions, transitions, TOKEN_MASK).tolist() == best_path.tolist()
    actual_marginals, actual_transition_counts = forward_backward(
        emissions, transitions, TOKEN_MASK
    )
    assert actual_marginals[TOKEN_MASK] == pytest.approx(marginals[TOKEN_MASK])
    assert actual_transition_counts == pytest.approx(transition_counts)


@pytest.mark.parametrize("lead", [0, 3, 6])
def test_token_pruning_preserves_decoded_path(lead):
    rng = np.random.default_rng(lead)
    # Give each token distinct emission scores so that no two paths tie.
    model = LinearChain(
        2 * rng.normal(size=(20_000, 5)) + [lead, 0, 0, 0, 0], rng.normal(size=(5, 5))
    )
    features = np.arange(20_000)[None]
    mask = rng.random(20_000) > 0.01
    unpruned_path = viterbi(model.emissions(features), model.transitions, mask)
    assert (
        unpruned_path.any()
        and (
            model.decode(lambda tokens: features[:, tokens], mask) == unpruned_path
        ).all()
    )


def test_fit_learns_transition_dependent_states():
    cue, plain = 0, 1
    features = np.array([[plain, plain, cue, plain, plain, plain, cue, plain, plain]])
    states = np.array([0, 0, 1, 2, 0, 0, 1, 2, 0])
    mask = np.ones(9, bool)
    model = fit([(features, mask, states)], 2, np.ones((3, 3), bool), epochs=40)
    assert (
        model.decode(lambda tokens: features[:, tokens], mask).tolist()
        == states.tolist()
    )
