"""A tree-structured conditional random field (CRF), with exact marginals by sum-product message passing.

A node's unary potential is linear in its features, and a table of pairwise potentials links its state to
its parent's. Each node ``kind`` has its own weights. Trees are processed in batches, level by level.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np


@dataclass(frozen=True)
class Forest:
    """A batch of trees, stored as each node's parent index and depth. A root is its own parent."""

    parents: np.ndarray
    depths: np.ndarray

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting with the roots."""
        return np.split(
            np.argsort(self.depths, kind="stable"),
            np.cumsum(np.bincount(self.depths))[:-1],
        )

    def gathered(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate ``values`` bottom-up over each node's subtree."""
        values = values.copy()
        for nodes in self.levels[:0:-1]:
            combine.at(values, self.parents[nodes], values[nodes])
        return values

    def inherited(
        self, values: np.ndarray, combine: np.ufunc = np.bitwise_or
    ) -> np.ndarray:
        """Aggregate ``values`` top-down along the path from the root to each node."""
        values = values.copy()
        for nodes in self.levels[1:]:
            values[nodes] = combine(values[self.parents[nodes]], values[nodes])
        return values


@dataclass(frozen=True)
class FeaturizedForest:
    """A forest with a kind and a feature vector for each node."""

    forest: Forest
    kinds: np.ndarray
    features: np.ndarray


@dataclass(frozen=True)
class TreeField:
    """A tree-structured CRF.

    ``weights`` holds the unary weights, indexed by (kind, feature, state). ``links`` holds the pairwise
    log-potentials, indexed by (kind, parent state, child state).
    """

    weights: np.ndarray
    links: np.ndarray

    def marginals(self, trees: FeaturizedForest) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's state marginals and its pairwise (parent state, node state) marginals."""
        parents, (roots, *levels) = trees.forest.parents, trees.forest.levels
        inside_scores = (trees.features @ self.weights)[
            trees.kinds, np.arange(len(parents))
        ].astype(np.float64)
        pairwise = np.zeros((len(parents), *self.links.shape[1:]))
        for nodes in reversed(levels):
            pairwise[nodes], messages = _normalize_log_potentials(
                self.links[trees.kinds[nodes]] + inside_scores[nodes, None]
            )
            np.add.at(inside_scores, parents[nodes], messages)
        beliefs = np.zeros_like(inside_scores)
        beliefs[roots], _ = _normalize_log_potentials(inside_scores[roots])
        for nodes in levels:
            pairwise[nodes] *= beliefs[parents[nodes], :, None]
            beliefs[nodes] = pairwise[nodes].sum(axis=1)
        return beliefs, pairwise

    def gradients(
        self, trees: FeaturizedForest, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return negative log-likelihood gradients for the true ``states``: expected minus observed counts."""
        beliefs, pairwise = self.marginals(trees)
        children = np.flatnonzero(trees.forest.depths)
        beliefs[np.arange(len(states)), states] -= 1
        pairwise[
            children, states[trees.forest.parents[children]], states[children]
        ] -= 1
        kind_masks = (trees.kinds == np.arange(len(self.links))[:, None]).astype(
            np.float64
        )
        errors = (kind_masks[..., None] * beliefs).astype(trees.features.dtype)
        return trees.features.T @ errors, np.tensordot(kind_masks, pairwise, 1)

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[FeaturizedForest, np.ndarray]],
        n_kinds: int,
        n_states: int,
        n_steps: int = 400,
        learning_rate: float = 0.15,
        l2_penalty: float = 1e-5,
    ) -> "TreeField":
        """Maximise the L2-regularised likelihood with Adam, cycling through ``(trees, states)`` batches."""
        n_features = batches[0][0].features.shape[1]
        model = cls(
            np.zeros((n_kinds, n_features, n_states), np.float32),
            np.zeros((n_kinds, n_states, n_states)),
        )
        adam_state = [
            (params, np.zeros_like(params), np.zeros_like(params))
            for params in (model.weights, model.links)
        ]
        for step in range(n_steps):
            trees, states = batches[step % len(batches)]
            for (params, first_moment, second_moment), gradient_sum in zip(
                adam_state, model.gradients(trees, states)
            ):
                gradient = gradient_sum / len(states) + l2_penalty * params
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                params -= (
                    learning_rate
                    * (1 - step / n_steps)
                    * first_moment
                    / (np.sqrt(second_moment) + 1e-8)
                )
        return model


def _normalize_log_potentials(
    log_potentials: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp of ``log_potentials`` over the last axis."""
    log_max = log_potentials.max(axis=-1, keepdims=True)
    unnormalized = np.exp(log_potentials - log_max)
    total = unnormalized.sum(axis=-1, keepdims=True)
    return unnormalized / total, (log_max + np.log(total))[..., 0]
