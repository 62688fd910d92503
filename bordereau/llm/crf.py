"""A conditional random field over forests whose nodes are content (1) or boilerplate (0).

A labelling scores `features @ node_weights` for each content node. An edge adds its kind's `enter` weight if a
content node has a boilerplate parent, and its `leave` weight in the opposite case. A linear chain is the special
case in which each node's parent is the previous node.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from bordereau.llm.arrays import lengths_to_offsets, owners
from bordereau.llm.fitting import minimize, sigmoid


@dataclass(frozen=True)
class Forest:
    """Per-node arrays of features, parent index (arbitrary for a root), depth and parent edge kind."""

    features: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    edge_kinds: np.ndarray

    @classmethod
    def of_chains(cls, features: np.ndarray, offsets: np.ndarray) -> Forest:
        nodes = np.arange(len(features))
        return cls(
            features, nodes - 1, nodes - offsets[owners(offsets)], np.zeros_like(nodes)
        )

    def pruned(self, mask: np.ndarray) -> Forest:
        """Return the subforest selected by `mask`, which must include the parent of every selected node."""
        parents = (np.cumsum(mask) - 1)[self.parents[mask]]
        return Forest(
            self.features[mask], parents, self.depths[mask], self.edge_kinds[mask]
        )

    def levels(self) -> list[np.ndarray]:
        """Group node indices by depth, starting at 1, so each level's messages can be batched across all trees."""
        return np.split(
            np.argsort(self.depths, kind="stable"),
            lengths_to_offsets(np.bincount(self.depths))[1:-1],
        )[1:]


@dataclass(frozen=True)
class Marginals:
    """Per-node probabilities of content and of transitions into and out of it, plus the log partition function."""

    content: np.ndarray
    entered: np.ndarray
    left: np.ndarray
    log_partition: float


@dataclass(frozen=True)
class Crf:
    """A conditional random field, defined by its node and transition weights."""

    node_weights: np.ndarray
    enter: np.ndarray
    leave: np.ndarray

    @classmethod
    def fit(
        cls,
        forest: Forest,
        labels: np.ndarray,
        n_edge_kinds: int = 1,
        ridge: float = 1.0,
        loose: Sequence[int] = (),
    ) -> Crf:
        """Fit the weights to `labels` by L2-regularized maximum likelihood.

        Edge kinds in `loose` have `leave` fixed at 0, so any number of boilerplate children won't penalize a parent.
        """
        n_features = forest.features.shape[1]
        parent_labels = np.where(forest.depths > 0, labels[forest.parents], labels)

        def build_model(weights: np.ndarray) -> Crf:
            return cls(*np.split(weights, [n_features, n_features + n_edge_kinds]))

        def sufficient_statistics(
            content: np.ndarray, *edges: np.ndarray
        ) -> np.ndarray:
            by_kind = (
                np.bincount(forest.edge_kinds, edge, n_edge_kinds) for edge in edges
            )
            return np.concatenate(
                [np.einsum("n,nf->f", content, forest.features), *by_kind]
            )

        observed = sufficient_statistics(
            labels.astype(float), labels & ~parent_labels, ~labels & parent_labels
        )
        trainable = ~np.isin(
            np.arange(len(observed)) - n_features - n_edge_kinds, loose
        )

        def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
            marginals = build_model(weights).sum_product(forest)
            expected = sufficient_statistics(
                marginals.content, marginals.entered, marginals.left
            )
            return marginals.log_partition - weights @ observed, trainable * (
                expected - observed
            )

        return build_model(minimize(loss, len(observed), ridge))

    def sum_product(self, forest: Forest) -> Marginals:
        """Compute exact marginals by passing messages up to the roots and then down to the leaves."""
        has_parent = forest.depths > 0
        levels = forest.levels()
        enter = self.enter[forest.edge_kinds] * has_parent
        leave = self.leave[forest.edge_kinds] * has_parent
        beliefs = self._log_odds(forest.features)
        for nodes in reversed(levels):
            message = np.logaddexp(leave[nodes], beliefs[nodes]) - np.logaddexp(
                0, enter[nodes] + beliefs[nodes]
            )
            np.add.at(beliefs, forest.parents[nodes], message)

        p_given_content = sigmoid(beliefs - leave)
        p_given_boilerplate = sigmoid(beliefs + enter)
        p_content = p_given_boilerplate.copy()
        p_parent = np.zeros(len(beliefs))
        for nodes in levels:
            p_parent[nodes] = p_content[forest.parents[nodes]]
            p_content[nodes] += p_parent[nodes] * (
                p_given_content[nodes] - p_given_boilerplate[nodes]
            )
        p_enter = has_parent * (1 - p_parent) * p_given_boilerplate
        p_leave = p_parent * (1 - p_given_content)
        return Marginals(
            p_content, p_enter, p_leave, np.logaddexp(0, enter + beliefs).sum()
        )

    def viterbi(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for the linear chains delimited by `offsets`. Ties resolve to content."""
        enter = float(self.enter[0])
        leave = float(self.leave[0])
        # With two labels, only the score margin between the best paths to content and to boilerplate matters.
        margins = self._log_odds(features).tolist()
        non_roots = np.flatnonzero(Forest.of_chains(features, offsets).depths).tolist()
        for node in non_roots:
            margins[node] += max(margins[node - 1], enter) - max(
                margins[node - 1] + leave, 0
            )
        labels = [margin >= 0 for margin in margins]
        for node in reversed(non_roots):
            labels[node - 1] = margins[node - 1] >= (enter if labels[node] else -leave)
        return np.array(labels, bool)

    def _log_odds(self, features: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, einsum starts no threads that would compete with Spark tasks.
        return np.einsum("nf,f->n", features, self.node_weights)
