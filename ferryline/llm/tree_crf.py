"""A tree-structured conditional random field with exact inference by sum-product message passing.

Each node has a potential for every (parent state, node state) pair, log-linear in the node's
features. Roots are treated as having a virtual parent in state 0.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from ferryline.llm.texts import offsets_from_sizes

# Log-potential for states that contradict a label.
_FORBIDDEN_SCORE = -1000.0
# Fraction of training that treats the initial guesses as labels, to anchor each state's meaning.
_WARMUP_FRACTION = 0.3
# Limits how much whitening amplifies directions with variance below this value.
_MIN_VARIANCE = 0.03


@dataclass(frozen=True)
class NodeFeatures:
    """Dense features (``measures``) per node, followed by ``flag_count`` sparse binary features.

    ``set_flags`` holds one (node index, flag index) row per nonzero binary feature.
    """

    measures: np.ndarray
    set_flags: np.ndarray
    flag_count: int

    @property
    def width(self) -> int:
        return self.measures.shape[1] + self.flag_count

    def sum_by_node(self, feature_tables: np.ndarray) -> np.ndarray:
        """Sum the per-feature tables for each node, weighted by feature value."""
        dense_tables, sparse_tables = np.split(feature_tables, [self.measures.shape[1]])
        sums = np.tensordot(self.measures, dense_tables.astype(self.measures.dtype), 1)
        return sums + _sum_by(
            self.set_flags[:, 0], sparse_tables[self.set_flags[:, 1]], len(sums)
        )

    def sum_by_feature(self, node_tables: np.ndarray) -> np.ndarray:
        """Sum the per-node tables for each feature, weighted by feature value."""
        dense_sums = np.tensordot(
            self.measures.T, node_tables.astype(self.measures.dtype), 1
        )
        sparse_sums = _sum_by(
            self.set_flags[:, 1], node_tables[self.set_flags[:, 0]], self.flag_count
        )
        return np.concatenate([dense_sums, sparse_sums])


@dataclass(frozen=True)
class TreeCrf:
    """A CRF with (feature, parent state, state) ``weights`` and an ``allowed`` transition mask."""

    weights: np.ndarray
    allowed: np.ndarray

    def pair_marginals(
        self,
        features: NodeFeatures,
        parent: np.ndarray,
        depth: np.ndarray,
        evidence: np.ndarray | float = 0.0,
    ) -> np.ndarray:
        """Compute each node's marginal distribution over (parent state, node state) pairs.

        ``evidence`` adds a log-potential per node and state. Each step is vectorized over all nodes
        at the same depth, across all trees.
        """
        # Sort by depth and move the node axis last so each step works on a few contiguous slices.
        order = np.argsort(depth, kind="stable")
        offsets = offsets_from_sizes(np.bincount(depth))
        inverse_order = np.empty_like(order)
        levels = [slice(*bounds) for bounds in pairwise(offsets)]
        inverse_order[order] = np.arange(len(order))
        parent = inverse_order[parent[order]]
        pairs = np.moveaxis(
            features.sum_by_node(self.weights).take(order, axis=0), 0, -1
        ).copy()
        pairs[~self.allowed] = -np.inf

        # Upward pass: each node sends its subtree's log weight for each parent state, and its table
        # is normalized to P(state | parent state).
        child_messages = (np.zeros((len(depth), len(self.allowed))) + evidence).T.take(
            order, axis=1
        )
        for level, parent_level in pairwise([*reversed(levels), levels[0]]):
            joint = pairs[..., level] + child_messages[:, level]
            max_score = joint.max(axis=1)
            joint = np.exp(joint - max_score[:, None])
            total = joint.sum(axis=1)
            pairs[..., level] = joint / total[:, None]
            messages = (max_score + np.log(total)).T
            num_parents = parent_level.stop - parent_level.start
            child_messages[:, parent_level] += _sum_by(
                parent[level] - parent_level.start, messages, num_parents
            ).T

        # Downward pass: propagate each parent's marginal to its children.
        pairs[1:, :, levels[0]] = 0
        for parent_level, level in pairwise(levels):
            marginals = pairs[..., parent_level].sum(axis=0)
            pairs[..., level] *= marginals.take(
                parent[level] - parent_level.start, axis=1
            )[:, None]
        return np.moveaxis(pairs.take(inverse_order, axis=-1), -1, 0)


def fit_tree_crf(
    features: NodeFeatures,
    parent: np.ndarray,
    depth: np.ndarray,
    states: np.ndarray,
    is_labelled: np.ndarray,
    allowed: np.ndarray,
    num_steps: int = 80,
    learning_rate: float = 0.5,
    l2_penalty: float = 0.3,
) -> TreeCrf:
    """Fit a CRF with Adam, maximising the L2-regularized log-likelihood of the labelled states.

    The ``states`` of unlabelled nodes are initial guesses, marginalized out after warm-up.
    """
    # Unused sparse features are excluded from training and keep a weight of zero.
    weights = np.zeros((features.width, *allowed.shape), np.float32)
    nodes, flags = features.set_flags.T
    used_flags, flags = np.unique(flags, return_inverse=True)
    features = NodeFeatures(
        features.measures, np.column_stack([nodes, flags]), len(used_flags)
    )
    model = TreeCrf(np.zeros((features.width, *allowed.shape)), allowed)
    target_marginals = np.zeros((len(states), *allowed.shape))
    target_marginals[
        np.arange(len(states)), np.where(depth > 0, states[parent], 0), states
    ] = 1
    evidence = _FORBIDDEN_SCORE * (
        is_labelled[:, None] & (states[:, None] != np.arange(len(allowed)))
    )
    whitening = _whitening_matrix(features.measures.astype(float))

    def whiten(feature_tables: np.ndarray) -> np.ndarray:
        dense_tables, sparse_tables = np.split(feature_tables, [len(whitening)])
        return np.concatenate([np.tensordot(whitening, dense_tables, 1), sparse_tables])

    grad_avg = grad_sq_avg = np.zeros_like(model.weights)
    for step in range(1, num_steps + 1):
        if step > _WARMUP_FRACTION * num_steps:
            target_marginals = model.pair_marginals(features, parent, depth, evidence)
        residuals = model.pair_marginals(features, parent, depth) - target_marginals
        grad = whiten(features.sum_by_feature(residuals) + l2_penalty * model.weights)
        grad_avg = 0.8 * grad_avg + 0.2 * grad
        grad_sq_avg = 0.9 * grad_sq_avg + 0.1 * grad**2
        direction = (
            grad_avg / (1 - 0.8**step) / (np.sqrt(grad_sq_avg / (1 - 0.9**step)) + 1e-8)
        )
        model.weights[:] -= (
            learning_rate * (1 - step / (num_steps + 1)) * whiten(direction)
        )
    weights[np.append(np.arange(len(whitening)), len(whitening) + used_flags)] = (
        model.weights
    )
    return TreeCrf(weights, allowed)


def _sum_by(group_ids: np.ndarray, tables: np.ndarray, count: int) -> np.ndarray:
    """Sum ``tables`` by group id into ``count`` groups."""
    sums = [
        np.bincount(group_ids, tables[:, *index], count)
        for index in np.ndindex(tables.shape[1:])
    ]
    return np.array(sums, float).T.reshape(count, *tables.shape[1:])


def _whitening_matrix(dense_features: np.ndarray) -> np.ndarray:
    """Compute a transform that decorrelates the dense features to speed up convergence."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        dense_features.T @ dense_features / len(dense_features)
    )
    return (eigenvectors / np.sqrt(1 + eigenvalues / _MIN_VARIANCE)) @ eigenvectors.T
