"""Hierarchical navigable small-world graphs (Malkov and Yashunin) over one shard's unit vectors.

All operations are vectorized: a batch of queries traverses the graph in lockstep, and a batch of
new nodes is linked both to its search results and to other nodes in the same batch.

A cluster of near-duplicate vectors would saturate the beam and trap any search that reaches it, so
only its first few nodes get incoming links. The rest are *leaves*, which link to an anchor node but
are unreachable. A search that comes close to an anchor is flagged as possibly incomplete.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

NO_NODE = -1

_QUERY_BATCH_SIZE = 256
_EXPANSION_BATCH_SIZE = 4
_MAX_LINKS_PER_CLUSTER = 4


@dataclass(frozen=True)
class SmallWorld:
    """HNSW index. ``layers[0]`` has an adjacency row per node; higher layers cover a prefix.

    Nodes must be in random order, because a node's index determines its top layer.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def unlinked(cls, vectors: np.ndarray, max_links: int) -> "SmallWorld":
        """Allocate a graph with no links, each layer ``max_links`` times smaller than the last."""
        layers = [np.full((len(vectors), 2 * max_links), NO_NODE, np.int32)]
        while (size := len(layers[-1]) // max_links) > 1:
            layers.append(np.full((size, max_links), NO_NODE, np.int32))
        return cls(vectors.astype(np.float32), layers)

    @classmethod
    def build(
        cls,
        vectors: np.ndarray,
        max_links: int,
        beam_width: int,
        cluster_threshold: float,
    ) -> "SmallWorld":
        """Build the index, picking up to ``max_links`` of ``beam_width`` candidates per node and layer.

        Nodes with a cosine similarity of at least ``cluster_threshold`` count as near-duplicates.
        """
        graph = cls.unlinked(vectors, max_links)
        layer_weights = [
            np.full(layer.shape, -np.inf, np.float32) for layer in graph.layers
        ]
        n_inserted = 1
        while n_inserted < len(vectors):
            new_nodes = np.arange(
                n_inserted,
                min(2 * n_inserted, n_inserted + _QUERY_BATCH_SIZE, len(vectors)),
            )
            nearest = np.zeros((len(new_nodes), 1), np.int32)
            for layer, weights in zip(
                graph.layers[::-1], layer_weights[::-1], strict=True
            ):
                in_layer = new_nodes < len(layer)
                width = (
                    beam_width if in_layer.any() else _transit_beam_width(beam_width)
                )
                nearest, cosines = graph._search_layer(
                    layer, graph.vectors[new_nodes], nearest, width
                )
                if in_layer.any():
                    candidates = (
                        new_nodes[in_layer],
                        nearest[in_layer],
                        cosines[in_layer],
                    )
                    _add_links(
                        layer,
                        weights,
                        *graph._choose(*candidates, max_links, cluster_threshold),
                    )
            n_inserted += len(new_nodes)
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's ``beam_width`` approximate nearest neighbours and float32 cosines."""
        nearest = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self.layers):
            width = (
                beam_width
                if layer is self.layers[0]
                else _transit_beam_width(beam_width)
            )
            nearest, cosines = self._search_layer(
                layer, queries.astype(np.float32), nearest, width
            )
        return nearest, cosines

    def may_miss(
        self, nodes: np.ndarray, cosines: np.ndarray, min_cosine: float
    ) -> np.ndarray:
        """Flag searches that may miss matches: the beam is saturated or a leaf may be in range."""
        min_leaf_angle = _angle(cosines) - self._leaf_reach[nodes]
        return (cosines[:, -1] >= min_cosine) | (
            min_leaf_angle <= _angle(min_cosine)
        ).any(axis=1)

    @cached_property
    def _leaf_reach(self) -> np.ndarray:
        """Maximum angle from each node to a leaf anchored to it, or ``-inf`` if it has none."""
        is_leaf = np.ones(len(self.vectors) + 1, bool)
        is_leaf[self.layers[0]] = is_leaf[[0, NO_NODE]] = False
        leaves = np.flatnonzero(is_leaf)
        max_angles = np.full(len(is_leaf), -np.inf)
        anchors = self.layers[0][leaves, 0]
        np.maximum.at(
            max_angles,
            anchors,
            _angle(np.vecdot(self.vectors[leaves], self.vectors[anchors])),
        )
        return max_angles

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first beam search on one layer until every node in each beam is expanded."""
        nodes = np.full((len(queries), beam_width), NO_NODE, np.int32)
        cosines = np.full(nodes.shape, -np.inf, np.float32)
        is_pending = np.zeros(nodes.shape, bool)
        # One flag per (query, node). A visit sets it to NO_NODE (all bits), so OR masks the node out.
        visited = np.zeros(len(queries) * (len(layer) + 1), np.int8)
        query_offsets = np.arange(1, len(visited), len(layer) + 1)[:, None]
        active = np.arange(len(queries))
        candidates = entry_points
        while len(active):
            candidates = _deduplicate_per_row(
                candidates | visited.take(query_offsets[active] + candidates)
            )
            visited[query_offsets[active] + candidates] = NO_NODE
            candidate_cosines = (
                self.vectors.take(candidates, axis=0) @ queries[active, :, None]
            )[:, :, 0]
            candidate_cosines[candidates == NO_NODE] = -np.inf
            cosines[active], nodes[active], is_pending[active] = _top_k(
                beam_width,
                np.hstack([cosines[active], candidate_cosines]),
                np.hstack([nodes[active], candidates]),
                np.hstack([is_pending[active], candidates != NO_NODE]),
            )
            active = active[is_pending[active].any(axis=1)]
            best_pending = np.argsort(~is_pending[active], axis=1, kind="stable")[
                :, :_EXPANSION_BATCH_SIZE
            ]
            to_expand = active[:, None], best_pending
            candidates = layer.take(nodes[to_expand], axis=0)
            candidates[~is_pending[to_expand]] = NO_NODE
            candidates = candidates.reshape(
                len(active), candidates.shape[1] * candidates.shape[2]
            )
            is_pending[to_expand] = False
        return nodes, cosines

    def _choose(
        self,
        new_nodes: np.ndarray,
        nearest: np.ndarray,
        cosines: np.ndarray,
        max_links: int,
        cluster_threshold: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Select links for new nodes, pruning candidates closer to an already selected neighbour."""
        batch_cosines = self.vectors[new_nodes] @ self.vectors[new_nodes].T
        batch_cosines[np.triu_indices(len(new_nodes))] = -np.inf
        is_leaf = (np.hstack([cosines, batch_cosines]) >= cluster_threshold).sum(
            axis=1
        ) >= _MAX_LINKS_PER_CLUSTER
        batch_cosines[:, is_leaf] = -np.inf
        candidates = np.hstack(
            [nearest, np.broadcast_to(new_nodes, batch_cosines.shape)]
        )
        cosines, candidates = _top_k(
            nearest.shape[1], np.hstack([cosines, batch_cosines]), candidates
        )
        vectors = self.vectors.take(candidates, axis=0)
        is_diverse = vectors @ vectors.swapaxes(1, 2) <= cosines[:, None, :]

        rows = np.arange(len(new_nodes))
        is_eligible = cosines > -np.inf
        is_selected = np.zeros_like(is_eligible)
        for _ in range(max_links):
            best = rows, is_eligible.argmax(axis=1)
            is_selected[best] |= is_eligible[best]
            is_eligible[best] = False
            is_eligible &= is_diverse[best]
        source_rows, targets, cosines = (
            np.nonzero(is_selected)[0],
            candidates[is_selected],
            cosines[is_selected],
        )
        forward_links = (new_nodes[source_rows], targets, cosines)
        is_bidirectional = ~is_leaf[source_rows]
        reverse_links = (
            values[is_bidirectional]
            for values in (targets, new_nodes[source_rows], cosines)
        )
        return tuple(map(np.append, forward_links, reverse_links))


def _transit_beam_width(beam_width: int) -> int:
    """Return the beam width for a layer searched only to find entry points into the next."""
    return -(-beam_width // 4)


def _add_links(layer: np.ndarray, weights: np.ndarray, *links: np.ndarray) -> None:
    """Add links in place, keeping the highest-weight ones when an adjacency row overflows."""
    sources, targets, cosines = links
    order = np.argsort(sources, kind="stable")
    nodes, group_starts, rows = np.unique(
        sources[order], return_index=True, return_inverse=True
    )
    columns = np.arange(len(order)) - group_starts[rows]
    new_links = np.full((len(nodes), columns.max() + 1), NO_NODE, np.int32)
    new_weights = np.full(new_links.shape, -np.inf, np.float32)
    new_links[rows, columns], new_weights[rows, columns] = (
        targets[order],
        cosines[order],
    )
    weights[nodes], layer[nodes] = _top_k(
        layer.shape[1],
        np.hstack([weights[nodes], new_weights]),
        np.hstack([layer[nodes], new_links]),
    )


def _top_k(
    count: int, cosines: np.ndarray, *aligned_arrays: np.ndarray
) -> list[np.ndarray]:
    """Return each row's top ``count`` cosines, descending, and their ``aligned_arrays`` entries."""
    order = np.argsort(-cosines, axis=1)[:, :count]
    flat_indices = order + cosines.shape[1] * np.arange(len(cosines))[:, None]
    return [values.take(flat_indices) for values in (cosines, *aligned_arrays)]


def _deduplicate_per_row(nodes: np.ndarray) -> np.ndarray:
    """Sort each row, replace duplicates with ``NO_NODE`` and drop columns that are left empty."""
    nodes = np.sort(nodes, axis=1)
    nodes[:, :-1][nodes[:, :-1] == nodes[:, 1:]] = NO_NODE
    return nodes.compress((nodes != NO_NODE).any(axis=0), axis=1)


def _angle(cosines: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
