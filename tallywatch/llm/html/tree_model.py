"""A tree-structured conditional random field with two states per node: content and boilerplate.

A labelling's score is the sum of its content nodes' feature weights, plus one potential per edge,
indexed by the parent and child states and the child's kind. Upward and downward sum-product passes
give exact marginals. All trees in a batch are processed together, one depth level at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# Indexed by the child's kind (element, text), the parent's state and the child's state.
POTENTIALS_SHAPE = (2, 2, 2)


class Forest:
    """A batch of trees stored as arrays. Parents precede their children; roots have parent -1."""

    def __init__(self, parents: Sequence[int], kinds: Sequence[int]) -> None:
        self.parents = np.array(parents, np.int64)
        self.kinds = np.array(kinds, np.int64)
        depths = []
        for parent in parents:
            depths.append(0 if parent < 0 else depths[parent] + 1)
        depths = np.array(depths, np.int64)
        by_depth = np.argsort(depths, kind="stable")
        self.roots, *self.levels = np.split(
            by_depth, np.cumsum(np.bincount(depths))[:-1]
        )


@dataclass(frozen=True)
class Beliefs:
    """Per-node content probabilities, the expected count of each potential, and log Z."""

    content: np.ndarray
    pair_counts: np.ndarray
    log_partition: float


def sum_product(forest: Forest, scores: np.ndarray, potentials: np.ndarray) -> Beliefs:
    """Compute exact marginals from each node's content score.

    With two states, each message is stored as a scalar: the log ratio of its two values.
    """
    inside_scores = scores.astype(float)
    log_partition = 0.0
    # P(node is content | parent state), for each node and parent state.
    conditional_probs = np.zeros((len(scores), 2))
    for level in reversed(forest.levels):
        edge_potentials = potentials[forest.kinds[level]]
        content_scores = edge_potentials[:, :, 1] + inside_scores[level, None]
        message = np.logaddexp(edge_potentials[:, :, 0], content_scores)
        conditional_probs[level] = np.exp(content_scores - message)
        np.add.at(inside_scores, forest.parents[level], message[:, 1] - message[:, 0])
        log_partition += message[:, 0].sum()

    marginals = np.zeros(len(scores))
    pair_counts = np.zeros(POTENTIALS_SHAPE)
    root_log_norms = np.logaddexp(0, inside_scores[forest.roots])
    marginals[forest.roots] = np.exp(inside_scores[forest.roots] - root_log_norms)
    for level in forest.levels:
        parent_marginals = marginals[forest.parents[level]]
        parent_state_probs = np.column_stack([1 - parent_marginals, parent_marginals])
        joint_probs = parent_state_probs * conditional_probs[level]
        marginals[level] = joint_probs.sum(axis=1)
        one_hot_kinds = np.eye(2)[:, forest.kinds[level]]
        pair_counts[:, :, 0] += one_hot_kinds @ (parent_state_probs - joint_probs)
        pair_counts[:, :, 1] += one_hot_kinds @ joint_probs
    return Beliefs(marginals, pair_counts, log_partition + root_log_norms.sum())


def fit_weights(
    forest: Forest,
    labels: np.ndarray,
    node_ids: np.ndarray,
    feature_ids: np.ndarray,
    l2_penalty: float,
    max_iterations: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit feature weights and potentials by maximising L2-regularised conditional likelihood.

    Args:
        node_ids, feature_ids: parallel index arrays with one entry per active (node, feature) pair.
    """
    n_features = int(feature_ids.max(initial=-1)) + 1
    children = np.flatnonzero(forest.parents >= 0)
    observed_pairs = np.zeros(POTENTIALS_SHAPE)
    states = labels[forest.parents[children]], labels[children]
    np.add.at(observed_pairs, (forest.kinds[children], *states), 1)
    observed = np.concatenate(
        [np.bincount(feature_ids, labels[node_ids], n_features), observed_pairs.ravel()]
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = np.bincount(node_ids, params[feature_ids], len(labels))
        beliefs = sum_product(
            forest, scores, params[n_features:].reshape(POTENTIALS_SHAPE)
        )
        expected = (
            np.bincount(feature_ids, beliefs.content[node_ids], n_features),
            beliefs.pair_counts.ravel(),
        )
        loss = (
            beliefs.log_partition
            - observed @ params
            + l2_penalty * (params @ params) / 2
        )
        return loss, np.concatenate(expected) - observed + l2_penalty * params

    solution = _minimise_lbfgs(
        loss_and_gradient, np.zeros(len(observed)), max_iterations
    )
    return solution[:n_features], solution[n_features:].reshape(POTENTIALS_SHAPE)


def _minimise_lbfgs(
    objective: Callable, params: np.ndarray, max_iterations: int
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with backtracking line search.

    ``objective`` must return the loss and its gradient.
    """
    (loss, gradient), history = objective(params), []
    for _ in range(max_iterations):
        if np.abs(gradient).max() < 1e-3:
            break
        step, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append((s @ step) / (s @ y))
            step = step - alphas[-1] * y
        s, y = history[-1] if history else (gradient / np.abs(gradient).max(), gradient)
        step = step * (s @ y) / (y @ y)
        for (s, y), alpha in zip(history, reversed(alphas)):
            step = step + s * (alpha - (y @ step) / (s @ y))

        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step = step / 2
        if trial[0] >= loss:
            break
        history = [*history[-19:], (step, trial[1] - gradient)]
        params, (loss, gradient) = params + step, trial
    return params
