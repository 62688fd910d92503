"""Test message passing and Viterbi decoding against brute-force enumeration of all labellings."""

from itertools import product

import numpy as np
import pytest

from bordereau.llm.crf import Crf, Forest


def score_all_labellings(model: Crf, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    labels = np.array(list(product([False, True], repeat=len(forest.depths))))
    parent_labels = np.where(forest.depths > 0, labels[:, forest.parents], labels)
    transition_scores = (labels & ~parent_labels) @ model.enter[forest.edge_kinds] + (
        ~labels & parent_labels
    ) @ model.leave[forest.edge_kinds]
    return labels, labels @ forest.features @ model.node_weights + transition_scores


@pytest.mark.parametrize("seed", range(5))
def test_forest_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    parents = np.array([0, 0, 0, 1, 1, 3, 6, 6, 6])
    depths = np.array([0, 1, 1, 2, 2, 3, 0, 1, 1])
    forest = Forest(rng.normal(size=(9, 3)), parents, depths, rng.integers(2, size=9))
    model = Crf(rng.normal(size=3), 2 * rng.normal(size=2), 2 * rng.normal(size=2))
    (labels, scores), beliefs = score_all_labellings(model, forest), model.sum_product(
        forest
    )
    assert beliefs.log_partition == pytest.approx(np.logaddexp.reduce(scores))
    assert beliefs.content == pytest.approx(
        np.exp(scores - beliefs.log_partition) @ labels
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_brute_force_on_chains(seed):
    rng = np.random.default_rng(seed)
    offsets = np.array([0, 6, 6, 7, 10])
    features = rng.normal(size=(10, 2))
    model = Crf(rng.normal(size=2), rng.normal(size=1), rng.normal(size=1))
    labels, scores = score_all_labellings(model, Forest.of_chains(features, offsets))
    assert model.viterbi(features, offsets).tolist() == labels[scores.argmax()].tolist()


def test_fit_recovers_true_weights():
    rng, num_chains = np.random.default_rng(1), 4000
    true_model = Crf(np.array([1.0, -0.5]), np.array([-1.5]), np.array([-0.5]))
    features = rng.normal(size=(6, 2))
    labels, scores = score_all_labellings(
        true_model, Forest.of_chains(features, np.array([0, 6]))
    )
    sampled_labels = rng.choice(
        labels, num_chains, p=np.exp(scores - np.logaddexp.reduce(scores))
    )
    fitted_model = Crf.fit(
        Forest.of_chains(
            np.tile(features, (num_chains, 1)), 6 * np.arange(num_chains + 1)
        ),
        sampled_labels.ravel(),
    )
    assert [
        *fitted_model.node_weights,
        *fitted_model.enter,
        *fitted_model.leave,
    ] == pytest.approx([1, -0.5, -1.5, -0.5], abs=0.15)
