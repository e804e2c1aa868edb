"""A coarse (IVF-style) index for inner product search, with an upper bound per k-means cell.

For a query ``q``, the inner product with any vector in a cell is bounded by both
``dot(q, centroid) + norm(q) * radius`` and ``norm(q) * max_norm``, where ``max_norm`` is the cell's
largest vector norm. These bounds always hold, so pruning with them does not reduce recall.

Cells map to consecutive intervals of [0, 1], each as wide as its fraction of the vectors.
Equal-width range partitions are therefore balanced, even if one cell holds most of the vectors.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from ferryline.llm.texts import offsets_from_sizes

PLACEMENT_FIELDS = "cell bigint, radius double, length double"
SPANS_TYPE = "array<struct<start: double, end: double>>"

_LLOYD_ITERATIONS = 6
_DOT_PRODUCT_BATCH_SIZE = 2**22
# Relative tolerance on the bounds, so rounding error never prunes a cell that ties the threshold.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Cells:
    """The centroid, vector count, radius and maximum vector norm of each cell."""

    centroids: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    lengths: np.ndarray

    @classmethod
    def around(cls, centroids: np.ndarray) -> "Cells":
        """Create cells from centroids alone, with infinite bounds so that none is pruned."""
        unbounded = np.full(len(centroids), np.inf)
        return cls(centroids, np.ones(len(centroids)), unbounded, unbounded)

    @classmethod
    def fitted(cls, sample: np.ndarray, count: int) -> "Cells":
        """Fit up to ``count`` cells with Lloyd's k-means. ``sample`` must be in random order."""
        cells = cls.around(sample[:count])
        for _ in range(_LLOYD_ITERATIONS):
            assignments = np.unique_all(cells.place(sample)["cell"])
            sums = np.zeros((len(assignments.counts), sample.shape[1]))
            np.add.at(sums, assignments.inverse_indices, sample)
            cells = cls.around(sums / assignments.counts[:, None])
        return cells

    def place(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """Return each vector's nearest ``cell``, centroid distance (``radius``) and ``length``."""
        half_sq_norms = np.vecdot(self.centroids, self.centroids) / 2
        batches = np.array_split(
            vectors, 1 + len(vectors) * len(half_sq_norms) // _DOT_PRODUCT_BATCH_SIZE
        )
        cell_ids = np.concatenate(
            [
                (batch @ self.centroids.T - half_sq_norms).argmax(axis=1)
                for batch in batches
            ]
        )
        distances = np.linalg.norm(vectors - self.centroids[cell_ids], axis=1)
        return {
            "cell": cell_ids,
            "radius": distances,
            "length": np.linalg.norm(vectors, axis=1),
        }

    def measured(self, stats: pa.Table) -> "Cells":
        """Return a copy with each non-empty cell's ``size`` and max ``radius`` and ``length``."""
        cell_stats = np.zeros((3, len(self.centroids)))
        cell_stats[:, stats["cell"].to_numpy()] = (
            stats["size"],
            stats["radius"],
            stats["length"],
        )
        return Cells(self.centroids, *cell_stats)

    def edges(self) -> np.ndarray:
        """Return the cell boundaries in [0, 1], including both endpoints."""
        return np.append(0, np.cumsum(self.sizes)) / self.sizes.sum()

    def likeliest(
        self, queries: np.ndarray, share: float, min_vectors: int
    ) -> np.ndarray:
        """Select each query's top cells by centroid score to cover ``share`` and ``min_vectors``."""
        order = np.argsort(-queries @ self.centroids.T, axis=1)
        preceding_counts = np.empty(order.shape)
        np.put_along_axis(
            preceding_counts,
            order,
            self.sizes[order].cumsum(axis=1) - self.sizes[order],
            1,
        )
        return preceding_counts < max(share * self.sizes.sum(), min_vectors)

    def may_reach(self, queries: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return a mask of the cells whose upper bound meets each query's threshold."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        upper_bounds = np.minimum(
            queries @ self.centroids.T + norms * self.radii, norms * self.lengths
        )
        return ~(
            upper_bounds + _ROUNDING_TOLERANCE * norms * (self.radii + self.lengths)
            < thresholds[:, None]
        )

    def spans(self, cell_mask: np.ndarray) -> pa.ListArray:
        """Return the merged intervals of [0, 1] covered by each query's selected cells."""
        query_indices, edge_indices = np.nonzero(
            np.diff(cell_mask, axis=1, prepend=False, append=False)
        )
        endpoints = self.edges()[edge_indices]
        spans = pa.StructArray.from_arrays(
            [endpoints[::2], endpoints[1::2]], ["start", "end"]
        )
        counts = np.bincount(query_indices[::2], minlength=len(cell_mask))
        return pa.ListArray.from_arrays(
            offsets_from_sizes(counts).astype(np.int32), spans
        )
