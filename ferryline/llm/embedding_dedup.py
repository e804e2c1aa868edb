"""Find near-duplicate embeddings: same-label vectors whose cosine similarity meets a threshold.

Identical vectors are deduplicated into one node. Each label's nodes are hash-partitioned into
shards of bounded size, each shard is indexed with an HNSW graph, and every node is queried against
every shard of its label. A task loads two shards and searches in both directions, so a link counts
for both endpoints if either one finds it.

Before a graph is searched, its recall is audited against brute force, and the beam width is doubled
until the audit passes. A query in a dense region may have more neighbours than fit in the beam, so
it falls back to a full scan of the shard. Links are verified in double precision and never leave
the task: it returns link counts and a spanning forest, and the forests are merged into connected
components.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferryline.errors import ConfigurationError, require_at_least
from ferryline.functions.basics import exact_col
from ferryline.functions.values import fingerprint
from ferryline.llm.hnsw import SmallWorld
from ferryline.llm.vectors import to_matrix, is_valid_vector
from ferryline.operators.graphs import connected_components
from ferryline.operators.skew import skew_safe_join
from ferryline.sources.scratch import materialize

# Output of a shard-pair search: node rows use the first three columns, audit rows use the rest.
_SEARCH_RESULT_SCHEMA = (
    "node binary, n_links bigint, parent binary, "
    "shard_rows bigint, audited_links bigint, beam bigint, recall double"
)
# Upper bound on the rounding error of a single-precision cosine similarity.
_ROUNDING_TOLERANCE = 1e-4
_COSINE_BATCH_SIZE = 2**21
_QUERY_BATCH_SIZE = 256

_IndexPairs = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class GraphSettings:
    """Graph build and recall audit settings. A shard holds about ``shard_values`` vector elements.

    An audit runs ``audit_queries`` real queries. Real matches may be rare, so it also runs as many
    synthetic probes, each exactly at the similarity threshold from a vector in the shard.
    """

    links: int = 16
    build_beam: int = 40
    first_beam: int = 16
    least_recall: float = 0.98
    audit_queries: int = 256
    shard_values: int = 2**22


@dataclass(frozen=True)
class NearDuplicateResult:
    """Per-vector results (``rows``) and the passing recall audit per shard search (``audits``)."""

    rows: DataFrame
    audits: DataFrame


def find_near_duplicate_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.93,
    settings: GraphSettings = GraphSettings(),
    vec_id: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> NearDuplicateResult:
    """Return one row per vector with ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag.

    Only vectors with the same dimension and label are compared. If ``label`` is None, labels are
    ignored. ``n_links`` counts the other directly linked rows. A component is identified by its
    smallest id, and rows with that id are kept. A row has no links if its label is null, or if its
    vector is null, zero, or contains a null or non-finite element. Duplicate rows are all returned
    and link to each other. A component's id is null only if all its ids are null. Other columns are
    ignored, and empty input returns an empty result.
    """
    require_at_least(2, links=settings.links, build_beam=settings.build_beam)
    require_at_least(
        1, first_beam=settings.first_beam, audit_queries=settings.audit_queries
    )
    if not -1 <= least_cosine <= 1:
        raise ConfigurationError(
            f"least_cosine must be from -1 to 1, not {least_cosine}"
        )
    input_df = vectors.select(
        exact_col(vec_id).alias("vec_id"),
        (exact_col(label) if label else F.lit(0)).alias("label"),
        exact_col(vector).alias("vector"),
    )
    is_valid = F.col("label").isNotNull() & is_valid_vector(F.col("vector"))
    keyed_df = materialize(
        input_df.withColumn("node", F.when(is_valid, fingerprint("label", "vector")))
    )
    valid_df = keyed_df.filter("node IS NOT NULL")

    graphs_df = _build_graphs(valid_df, least_cosine, settings)
    search_results_df = materialize(
        _search_shard_pairs(graphs_df, least_cosine, settings)
    )
    link_counts_df = (
        search_results_df.filter("n_links > 0")
        .groupBy("node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    components_df = connected_components(search_results_df.filter("parent <> node"))
    linked_df = link_counts_df.join(components_df, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    assigned_df = skew_safe_join(
        keyed_df.select("vec_id", "node"), materialize(linked_df), ["node"], ["vec_id"]
    )
    component_ids_df = materialize(
        assigned_df.groupBy("component").agg(F.min("vec_id").alias("least"))
    )
    result_df = skew_safe_join(
        assigned_df, component_ids_df, ["component"], ["vec_id"]
    ).selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "coalesce(least, vec_id) AS component_id",
        "coalesce(least, vec_id) <=> vec_id AS kept",
    )
    return NearDuplicateResult(
        result_df,
        search_results_df.filter("node IS NULL").select(search_results_df.columns[3:]),
    )


def _build_graphs(
    valid_df: DataFrame, least_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Build a graph per shard and return one row per node with its ``shard`` and ``links``."""
    nodes_df = materialize(
        valid_df.withColumn("dimensions", F.size("vector"))
        .groupBy(fingerprint("label", "dimensions").alias("family"), "node", "vector")
        .agg(F.count("*").alias("copies"))
    )
    num_shards = F.ceil(F.sum(F.size("vector")) / settings.shard_values).alias("shards")
    sharded_df = skew_safe_join(
        nodes_df,
        materialize(nodes_df.groupBy("family").agg(num_shards)),
        ["family"],
        ["node"],
    )
    sharded_df = sharded_df.withColumn("shard", F.pmod(F.xxhash64("node"), "shards"))

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        unit_vectors = _unit_vectors(shard := shard.sort_by("node"))
        graph = SmallWorld.build(
            unit_vectors, settings.links, settings.build_beam, least_cosine
        )
        return shard.append_column("links", _links_by_node(graph))

    schema = sharded_df.withColumn("links", F.lit(None).cast("array<int>")).schema
    return materialize(
        sharded_df.groupBy("family", "shard").applyInArrow(build_shard_graph, schema)
    )


def _search_shard_pairs(
    graphs_df: DataFrame, least_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Search every shard pair within a ``family``, including self-pairs, in one task per pair."""
    replicated_df = graphs_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    pairs_df = replicated_df.withColumns(
        {"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}
    )

    def search_pair(nodes: pa.Table) -> pa.Table:
        shard_ids = sorted(pc.unique(nodes["shard"]).to_pylist())
        shards = [
            _Shard.of(nodes.filter(pc.field("shard") == shard_id), settings)
            for shard_id in shard_ids
        ]
        has_both_shards = shard_ids == sorted(
            {nodes["low"][0].as_py(), nodes["high"][0].as_py()}
        )
        result = _search_shard_pair(shards[0], shards[-1], least_cosine, settings)
        # Hash partitioning can leave a very small shard empty, in which case the pair has no results.
        return result if has_both_shards else result[:0]

    return pairs_df.groupBy("family", "low", "high").applyInArrow(
        search_pair, _SEARCH_RESULT_SCHEMA
    )


@dataclass(frozen=True)
class _Shard:
    nodes: pa.Array
    copies: np.ndarray
    directions: np.ndarray
    graph: SmallWorld

    @classmethod
    def of(cls, table: pa.Table, settings: GraphSettings) -> "_Shard":
        table = table.sort_by("node")
        unit_vectors = _unit_vectors(table)
        links = table["links"].combine_chunks()
        graph = SmallWorld.unlinked(unit_vectors, settings.links)
        starts = links.offsets.to_numpy()[:-1]
        for layer in graph.layers:
            size, width = layer.shape
            layer[:] = links.values.to_numpy()[starts[:size, None] + np.arange(width)]
            starts = starts + width
        return cls(
            table["node"].combine_chunks(),
            table["copies"].to_numpy(),
            unit_vectors,
            graph,
        )

    def search(
        self, queries: np.ndarray, beam: int, least_cosine: float
    ) -> list[np.ndarray]:
        """Return candidate query and node indices, and a mask of queries that need a full scan."""
        if beam >= len(self.nodes):
            return [np.empty(0, int), np.empty(0, int), np.ones(len(queries), bool)]
        results = []
        threshold = least_cosine - _ROUNDING_TOLERANCE
        for start in range(0, len(queries), _QUERY_BATCH_SIZE):
            node_indices, cosines = self.graph.search(
                queries[start : start + _QUERY_BATCH_SIZE], beam
            )
            needs_scan = self.graph.may_miss(node_indices, cosines, threshold)
            results.append(
                (
                    start + np.nonzero(cosines >= threshold)[0],
                    node_indices[cosines >= threshold],
                    needs_scan,
                )
            )
        return list(map(np.concatenate, zip(*results, strict=True)))

    def exact_pairs(
        self, queries: np.ndarray, least_cosine: float
    ) -> Iterator[_IndexPairs]:
        """Yield batches of all (query, node) index pairs that meet the threshold, by brute force."""
        batch_size = max(1, _COSINE_BATCH_SIZE // len(self.nodes))
        for start in range(0, len(queries), batch_size):
            cosines = queries[start : start + batch_size] @ self.directions.T
            query_indices, node_indices = np.nonzero(cosines >= least_cosine)
            yield start + query_indices, node_indices

    def audit(
        self, queries: np.ndarray, least_cosine: float, settings: GraphSettings
    ) -> dict:
        """Find the narrowest beam that meets the recall target for both real queries and probes."""
        size = len(self.nodes)
        real_queries = queries[-settings.audit_queries :]
        query_indices = (
            indices for indices, _ in self.exact_pairs(real_queries, least_cosine)
        )
        true_counts = sum(
            np.bincount(indices, minlength=len(real_queries))
            for indices in query_indices
        )
        targets, probes = _make_probe_vectors(
            self.directions, least_cosine, settings.audit_queries
        )
        audit = {
            "shard_rows": size,
            "audited_links": int(true_counts.sum()) + len(probes),
        }
        beam = settings.first_beam
        while True:
            query_indices, _, is_exact = self.search(real_queries, beam, least_cosine)
            missed_counts = np.maximum(
                true_counts - np.bincount(query_indices, minlength=len(real_queries)), 0
            )
            query_indices, node_indices, is_probe_hit = self.search(
                probes, beam, least_cosine
            )
            is_probe_hit[query_indices[node_indices == targets[query_indices]]] = True
            real_recall = 1 - missed_counts[~is_exact].sum() / max(
                true_counts[~is_exact].sum(), 1
            )
            if (recall := min(real_recall, is_probe_hit.mean())) >= min(
                settings.least_recall, 1
            ):
                return {**audit, "beam": min(beam, size), "recall": float(recall)}
            beam *= 2


def _search_shard_pair(
    left: _Shard, right: _Shard, cosine: float, settings: GraphSettings
) -> pa.Table:
    """Return one row per node with links between the two shards, plus one row per audit."""
    searches = [(left, right)] if left is right else [(left, right), (right, left)]
    audits = [
        index_shard.audit(query_shard.directions, cosine, settings)
        for query_shard, index_shard in searches
    ]
    nodes = pa.concat_arrays([shard.nodes for shard, _ in searches])
    copies = np.concatenate([shard.copies for shard, _ in searches])
    link_counts = copies - 1 if left is right else np.zeros_like(copies)
    roots = np.arange(len(nodes))
    right_offset = len(nodes) - len(right.nodes)
    for left_indices, right_indices in _iter_verified_links(
        left, right, cosine, audits[0]["beam"], audits[-1]["beam"]
    ):
        endpoints = np.stack([left_indices, right_indices + right_offset])[
            :, left_indices < right_indices + right_offset
        ]
        link_counts += np.bincount(
            endpoints.ravel(), copies[endpoints[::-1].ravel()], len(nodes)
        ).astype(int)
        roots = _union_components(roots, endpoints)

    linked_indices = np.flatnonzero(link_counts)
    node_columns = {
        "node": nodes.take(linked_indices),
        "n_links": link_counts[linked_indices],
        "parent": nodes.take(roots[linked_indices]),
    }
    tables = [pa.table(node_columns), pa.Table.from_pylist(audits)]
    return pa.concat_tables(tables, promote_options="default")


def _iter_verified_links(
    left: _Shard,
    right: _Shard,
    least_cosine: float,
    forward_beam: int,
    reverse_beam: int,
) -> Iterator[_IndexPairs]:
    """Yield batches of verified (left, right) index pairs, emitting each pair exactly once."""
    forward = right.search(left.directions, forward_beam, least_cosine)
    reverse = (
        forward
        if left is right
        else left.search(right.directions, reverse_beam, least_cosine)
    )
    is_left_exact = forward[2]
    is_right_exact = reverse[2]
    for query_indices, right_indices in right.exact_pairs(
        left.directions[is_left_exact], least_cosine
    ):
        yield np.flatnonzero(is_left_exact)[query_indices], right_indices
    for query_indices, left_indices in left.exact_pairs(
        right.directions[is_right_exact], least_cosine
    ):
        is_new = ~is_left_exact[left_indices]
        yield left_indices[is_new], np.flatnonzero(is_right_exact)[
            query_indices[is_new]
        ]

    pairs = np.unique(np.hstack([forward[:2], reverse[1::-1]]), axis=1)
    pairs = pairs[:, ~is_left_exact[pairs[0]] & ~is_right_exact[pairs[1]]]
    num_batches = 1 + pairs.shape[1] * left.directions.shape[1] // _COSINE_BATCH_SIZE
    for left_indices, right_indices in np.array_split(pairs, num_batches, axis=1):
        is_link = (
            np.vecdot(left.directions[left_indices], right.directions[right_indices])
            >= least_cosine
        )
        yield left_indices[is_link], right_indices[is_link]


def _make_probe_vectors(
    unit_vectors: np.ndarray, cosine: float, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sampled target indices and a unit probe at the given cosine similarity to each."""
    rng = np.random.default_rng(0)
    targets = rng.permutation(len(unit_vectors))[:count]
    target_vectors = unit_vectors[targets]
    orthogonal = rng.normal(size=target_vectors.shape)
    orthogonal -= target_vectors * np.vecdot(target_vectors, orthogonal)[:, None]
    orthogonal /= np.maximum(
        np.linalg.norm(orthogonal, axis=1, keepdims=True), np.finfo(float).tiny
    )
    return targets, cosine * target_vectors + np.sqrt(1 - cosine**2) * orthogonal


def _union_components(roots: np.ndarray, links: np.ndarray) -> np.ndarray:
    """Merge linked components and return the smallest node index in each node's component."""
    while ((endpoint_roots := roots[links])[0] != endpoint_roots[1]).any():
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _unit_vectors(shard: pa.Table) -> np.ndarray:
    vectors = to_matrix(shard["vector"], len(shard["vector"][0]))
    # Scale first to avoid overflow or underflow when squaring very large or very small elements.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _links_by_node(graph: SmallWorld) -> pa.ListArray:
    """Return each node's adjacency lists, concatenated across all layers."""
    source_nodes = np.concatenate(
        [np.indices(layer.shape)[0].ravel() for layer in graph.layers]
    )
    links = np.concatenate([layer.ravel() for layer in graph.layers])
    offsets = np.append(0, np.cumsum(np.bincount(source_nodes))).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, links[np.argsort(source_nodes, kind="stable")]
    )
