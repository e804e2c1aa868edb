"""Inner-product nearest neighbour search with randomly rotated 1-bit codes (Gao and Long, RaBitQ).

Each vector's residual from the centroid is randomly rotated and quantized to its sign bits. With
three correction scalars, those bits give an unbiased inner product estimate and an error bound.

The index is ordered by coarse cell and split into shards of bounded size. Each task loads one shard
and streams blocks of queries against it, in two passes. The first pass reads only the codes in each
query's likeliest cells and reranks the best estimates to set a score threshold (column ``bar``).
The second routes each query only to cells that may reach its threshold, and computes exact products
only where a code's upper bound does. The index is therefore never replicated, and adding shards
does not increase the number of exact products.
"""

import json
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ferryline.errors import require_at_least
from ferryline.functions.basics import exact_col
from ferryline.llm.samples import sample_by_hash, hash_fraction
from ferryline.llm.texts import offsets_from_sizes
from ferryline.llm.vector_cells import PLACEMENT_FIELDS, SPANS_TYPE, Cells
from ferryline.llm.vectors import to_matrix, is_valid_vector
from ferryline.operators.skew import skew_safe_join, top_n_per_group
from ferryline.session import get_shuffle_partitions
from ferryline.sources.scratch import materialize

_CODE_FIELDS = "bits binary, scale double, error double, with_centre double"
_SHARD_KEY = ["dimensions", "shard"]
_ESTIMATE_BATCH_SIZE = 2**20
_INITIAL_RERANK_FACTOR = 3
# Relative tolerance on bounds, so rounding never prunes a vector that ties the threshold.
_ROUNDING_TOLERANCE = 1e-9

# Query indices within a block, vector indices within a shard, and the score of each pair.
_ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QuantizationSettings:
    """Codes use one bit per dimension and at least ``least_bits``; more bits tighten the bounds.

    Each dimensionality's centroid is the mean of its vectors in a hash-based sample of
    ``centre_sample`` rows. One coarse cell is fitted per ``sample_per_cell`` of those vectors.
    """

    least_bits: int = 256
    centre_sample: int = 4096
    seed: int = 0
    sample_per_cell: int = 16


@dataclass(frozen=True)
class SearchSettings:
    """``confidence`` is the width of the error bound in standard deviations.

    Each task loads about ``shard_values`` vector components. A query's threshold comes from cells
    covering ``first_share`` of the vectors; a smaller fraction lowers it without reducing recall.
    """

    confidence: float = 2.5
    shard_values: int = 2**22
    first_share: float = 0.125


@dataclass(frozen=True)
class Quantizer:
    """RaBitQ quantizer. ``rotation`` has an orthonormal row per dimension and a column per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    def encode(self, vectors: np.ndarray) -> dict[str, pa.Array]:
        """Return the packed sign bits and three correction scalars for each vector."""
        residuals = vectors - self.centre
        rotated = residuals @ self.rotation
        norms = np.linalg.norm(residuals, axis=1)
        bits = rotated.shape[1]
        l1_norms = np.abs(rotated).sum(axis=1)
        # Cosine similarity of the signs and the residual; a vector at the centroid is exact.
        cosine = np.divide(
            l1_norms, norms * bits**0.5, np.ones(len(vectors)), where=norms > 0
        )
        packed = pa.py_buffer(np.packbits(rotated > 0, axis=1))
        signs = pa.Array.from_buffers(
            pa.binary(bits // 8), len(vectors), [None, packed]
        )
        return {
            "bits": signs.cast(pa.binary()),
            "scale": norms / (cosine * bits**0.5),
            "error": norms * np.sqrt(np.maximum(cosine**-2 - 1, 0) / (bits - 1)),
            "with_centre": residuals @ self.centre,
        }

    def terms(self, codes: pa.Table) -> np.ndarray:
        """Return one row per code; its product with a query's :meth:`factors` is an upper bound.

        Inverting the rotation once is cheaper than comparing against every query bit by bit.
        """

        def decode_batch(batch: pa.RecordBatch) -> np.ndarray:
            packed = np.frombuffer(b"".join(batch["bits"].to_pylist()), np.uint8)
            signs = np.unpackbits(packed).reshape(len(batch), -1) * 2.0 - 1
            residuals = signs @ self.rotation.T * batch["scale"].to_numpy()[:, None]
            scalars = batch["error"], batch["with_centre"], np.ones(len(batch))
            return np.column_stack([residuals, *scalars])

        return np.vstack(
            [decode_batch(batch) for batch in codes.to_batches(4096) if len(batch)]
        )

    def factors(self, queries: np.ndarray, confidence: float) -> np.ndarray:
        """Return one row per query, for bounds ``confidence`` deviations above the estimate."""
        residuals = queries - self.centre
        ones = np.ones(len(queries))
        margins = confidence * np.linalg.norm(residuals, axis=1)
        return np.column_stack([residuals, margins, ones, queries @ self.centre])


@dataclass(frozen=True)
class CodeBook:
    """Quantizer parameters and coarse cells for each vector dimensionality."""

    settings: QuantizationSettings
    centres: dict[int, np.ndarray]
    cells: dict[int, Cells]

    def cells_of(self, dimensions: int) -> Cells:
        return self.cells.get(dimensions) or Cells.around(np.zeros((1, dimensions)))

    def quantizer(self, dimensions: int) -> Quantizer:
        bits = 64 * math.ceil(max(dimensions, self.settings.least_bits) / 64)
        gaussian = np.random.default_rng(self.settings.seed).normal(
            size=(bits, dimensions)
        )
        centroid = self.centres.get(dimensions, np.zeros(dimensions))
        return Quantizer(centroid, np.linalg.qr(gaussian).Q.T)


@dataclass(frozen=True)
class VectorIndex:
    """``codes`` holds each row's ``vec_id``, ``dimensions``, code and, for reranking, ``vector``.

    It also holds the row's ``cell`` and ``spot``, its position in that cell's subrange of [0, 1].
    """

    book: CodeBook
    codes: DataFrame


def build_index(
    vectors: DataFrame,
    settings: QuantizationSettings = QuantizationSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Build an index by encoding every valid vector.

    Rows are dropped if the id is null, or the vector is null, zero, or has a null or non-finite
    component. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored, and empty input produces an empty index.
    """
    require_at_least(
        1, least_bits=settings.least_bits, centre_sample=settings.centre_sample
    )
    require_at_least(1, sample_per_cell=settings.sample_per_cell)
    valid_df = materialize(_select_valid_vectors(vectors, id_col, vector_col))
    sample = sample_by_hash(valid_df, settings.centre_sample, F.col("vec_id")).toArrow()
    book = CodeBook(settings, {}, {})
    for dimensions, group in _group_by_dimensions(sample):
        sampled = to_matrix(group["vector"], dimensions)
        book.centres[dimensions] = sampled.mean(axis=0)
        book.cells[dimensions] = Cells.fitted(
            sampled, -(-len(group) // settings.sample_per_cell)
        )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_quantizer = cache(book.quantizer)
        for batch in batches:
            for dims, group in _group_by_dimensions(batch):
                matrix = to_matrix(group["vector"], dims)
                code = get_quantizer(dims).encode(matrix) | book.cells_of(dims).place(
                    matrix
                )
                yield pa.record_batch(
                    {name: group[name] for name in group.schema.names} | code
                )

    schema = StructType(
        [*valid_df.schema, *StructType.fromDDL(f"{_CODE_FIELDS}, {PLACEMENT_FIELDS}")]
    )
    codes = materialize(valid_df.mapInArrow(encode_partition, schema))
    cells = _compute_cell_stats(book.cells, codes)
    positioned_df = codes.drop("radius", "length").withColumn(
        "spot", _partition_position(cells)
    )
    return VectorIndex(CodeBook(settings, book.centres, cells), positioned_df)


def search(
    index: VectorIndex,
    queries: DataFrame,
    count: int,
    settings: SearchSettings = SearchSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours per query, or all candidates if fewer exist.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact inner product in
    double precision. Ties go to the smaller id. The row with the query's own id is excluded.
    Queries are validated as in :func:`build_index`; invalid ones produce no rows. Each query is
    compared only with vectors of the same dimensionality.
    """
    require_at_least(1, count=count)
    query_df = materialize(
        _select_valid_vectors(queries, id_col, vector_col).toDF(
            "query_id", "query", "dimensions"
        )
    )
    # Split even a small index into enough shards to use every core.
    min_shards = F.lit(queries.sparkSession.sparkContext.defaultParallelism)
    num_shards = F.greatest(
        F.ceil(F.sum("dimensions") / settings.shard_values), min_shards
    )
    shards = materialize(
        index.codes.groupBy("dimensions").agg(num_shards.alias("shards"))
    )
    rank_order = [F.desc("score"), F.asc("vec_id")]
    rerank_count = _INITIAL_RERANK_FACTOR * count
    search_shards = partial(_search_shards, index.book, shards)

    initial_route = partial(
        _route_to_likeliest_cells, share=settings.first_share, count=rerank_count + 1
    )
    estimate = partial(_top_k_estimates, route=initial_route, count=rerank_count + 1)
    estimates_df = search_shards(
        index.codes.drop("vector"), query_df, initial_route, estimate
    )
    candidates_df = materialize(
        top_n_per_group(estimates_df, ["query_id"], rank_order, rerank_count)
    )
    first_pass_df = materialize(
        skew_safe_join(
            candidates_df,
            index.codes.select("vec_id", "vector"),
            ["vec_id"],
            ["query_id"],
        )
        .join(query_df, "query_id")
        .select(
            "query_id",
            "vec_id",
            F.arrow_udf(_pairwise_dot_products, "double")("query", "vector"),
        )
        .toDF("query_id", "vec_id", "score")
    )
    threshold = F.get(
        F.sort_array(F.collect_list("score"), asc=False), count - 1
    ).alias("bar")
    threshold_df = query_df.join(
        first_pass_df.groupBy("query_id").agg(threshold), "query_id", "left"
    )
    threshold_df = threshold_df.fillna(-math.inf, "bar")

    rerank = partial(_rerank, count=count + 1, confidence=settings.confidence)
    matches_df = first_pass_df.union(
        search_shards(index.codes, threshold_df, _route_by_threshold, rerank)
    )
    deduped_df = matches_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    ranked_df = top_n_per_group(deduped_df, ["query_id"], rank_order, count)
    return ranked_df.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _compute_cell_stats(
    fitted_cells: dict[int, Cells], codes: DataFrame
) -> dict[int, Cells]:
    """Return the cells with statistics over all their vectors; collects at most a row per cell."""
    stats_df = (
        codes.filter(F.col("dimensions").isin(*fitted_cells))
        .groupBy("dimensions", "cell")
        .agg(
            F.count("*").alias("size"),
            *[F.max(col).alias(col) for col in ("radius", "length")],
        )
    )
    return {
        dims: fitted_cells[dims].measured(group)
        for dims, group in _group_by_dimensions(stats_df.toArrow())
    }


def _partition_position(cells: dict[int, Cells]) -> Column:
    """Return each code's position in [0, 1]. Unsampled dimensionalities use the full range."""
    edges_json = json.dumps(
        {dims: dim_cells.edges().tolist() for dims, dim_cells in cells.items()}
    )
    edges_by_dims = F.from_json(F.lit(edges_json), "map<string, array<double>>")
    edges = F.coalesce(
        edges_by_dims[F.col("dimensions").cast("string")], F.lit([0.0, 1.0])
    )
    start = edges[F.col("cell")]
    end = edges[F.col("cell") + 1]
    return F.least(start + (end - start) * hash_fraction(F.col("vec_id")), end)


@dataclass(frozen=True)
class _Shard:
    quantizer: Quantizer
    cells: Cells
    ids: pa.Array
    cell_of: np.ndarray
    terms: np.ndarray
    vectors: np.ndarray | None

    @classmethod
    def of(
        cls, book: CodeBook, dimensions: int, batches: Iterable[pa.RecordBatch]
    ) -> "_Shard":
        table = pa.Table.from_batches(batches).sort_by("vec_id")
        quantizer = book.quantizer(dimensions)
        cells = book.cells_of(dimensions)
        vectors = (
            to_matrix(table["vector"], dimensions)
            if "vector" in table.column_names
            else None
        )
        ids = table["vec_id"].combine_chunks()
        cell_ids = table["cell"].to_numpy()
        return cls(quantizer, cells, ids, cell_ids, quantizer.terms(table), vectors)

    def meet(self, asked: pa.RecordBatch, score: Callable) -> Iterator[pa.RecordBatch]:
        for queries, block in _iter_query_blocks(
            asked, len(self.quantizer.centre), len(self.ids)
        ):
            query_indices, vec_indices, scores = score(self, queries, block)
            columns = [
                block["query_id"].take(query_indices),
                self.ids.take(vec_indices),
                scores,
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])


def _search_shards(
    book: CodeBook,
    shards: DataFrame,
    codes: DataFrame,
    asked: DataFrame,
    route: Callable,
    score: Callable,
) -> DataFrame:
    """Apply ``score`` to each query on the shards selected by ``route``, excluding self-matches."""
    index_df = skew_safe_join(codes, shards, ["dimensions"], ["vec_id"]).withColumns(
        {"shard": _shard_for_position(F.col("spot")), "is_query": F.lit(False)}
    )
    query_df = skew_safe_join(asked, shards, ["dimensions"], ["query_id"], "inner")
    shard_ids = F.transform(
        "spans",
        lambda span: F.sequence(*map(_shard_for_position, (span.start, span.end))),
    )
    routed_df = _route_queries(book, query_df, route).withColumns(
        {
            "shard": F.explode(F.array_distinct(F.flatten(shard_ids))),
            "is_query": F.lit(True),
        }
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_key = shard = None
        for (*key, is_query), runs in groupby(
            _split_at_shard_boundaries(batches), itemgetter(0)
        ):
            if not is_query:
                loaded_key = key
                shard = _Shard.of(book, key[0], map(itemgetter(1), runs))
            elif key == loaded_key:
                for _, queries in runs:
                    yield from shard.meet(queries, score)

    schema = StructType([asked.schema["query_id"], codes.schema["vec_id"]]).add(
        "score", "double"
    )
    return (
        index_df.unionByName(routed_df, allowMissingColumns=True)
        .drop("shards", "spot", "spans")
        .repartitionById(
            get_shuffle_partitions(codes.sparkSession), F.col("shard").cast("int")
        )
        .sortWithinPartitions(*_SHARD_KEY, "is_query")
        .mapInArrow(search_partition, schema)
        .filter("query_id <> vec_id")
    )


def _shard_for_position(spot: Column) -> Column:
    return F.least(F.floor(spot * F.col("shards")), F.col("shards") - 1)


def _route_queries(book: CodeBook, asked: DataFrame, route: Callable) -> DataFrame:
    """Add ``spans``, the position ranges of the cells that ``route`` selects for each query."""

    def add_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions, group in _group_by_dimensions(batch):
                cells = book.cells_of(dimensions)
                for queries, block in _iter_query_blocks(
                    group, dimensions, len(cells.sizes)
                ):
                    yield block.append_column(
                        "spans", cells.spans(route(cells, queries, block))
                    )

    return asked.mapInArrow(
        add_spans, f"{asked.schema.toNullable().toDDL()}, spans {SPANS_TYPE}"
    )


def _iter_query_blocks(
    asked: pa.RecordBatch, dimensions: int, num_targets: int
) -> Iterator[tuple]:
    """Yield (matrix, batch) query blocks small enough to score against ``num_targets`` items."""
    block_size = 1 + _ESTIMATE_BATCH_SIZE // num_targets
    for start in range(0, len(asked), block_size):
        block = asked[start : start + block_size]
        yield to_matrix(block["query"], dimensions), block


def _split_at_shard_boundaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split batches wherever the shard key or ``is_query`` changes, yielding (key, slice) pairs."""
    for batch in batches:
        keys = np.column_stack(
            [np.asarray(batch[name], int) for name in (*_SHARD_KEY, "is_query")]
        )
        starts = np.flatnonzero(np.diff(keys, axis=0, prepend=-1).any(axis=1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)], strict=True):
            yield keys[start].tolist(), batch[start:end]


def _route_to_likeliest_cells(
    cells: Cells, queries: np.ndarray, _: pa.RecordBatch, share: float, count: int
) -> np.ndarray:
    return cells.likeliest(queries, share, count)


def _route_by_threshold(
    cells: Cells, queries: np.ndarray, block: pa.RecordBatch
) -> np.ndarray:
    return cells.may_reach(queries, block["bar"].to_numpy())


def _top_k_estimates(
    shard: _Shard,
    queries: np.ndarray,
    block: pa.RecordBatch,
    route: Callable,
    count: int,
) -> _ScoredPairs:
    estimates = shard.quantizer.factors(queries, 0) @ shard.terms.T
    matches = []
    for scores, cell_mask in zip(
        estimates, route(shard.cells, queries, block), strict=True
    ):
        vec_indices = np.flatnonzero(cell_mask.take(shard.cell_of))
        if len(vec_indices) > count:
            vec_indices = vec_indices[
                np.argpartition(scores[vec_indices], -count)[-count:]
            ]
        matches.append(vec_indices)
    query_indices = np.arange(len(queries)).repeat(list(map(len, matches)))
    vec_indices = np.concatenate(matches)
    return query_indices, vec_indices, estimates[query_indices, vec_indices]


def _rerank(
    shard: _Shard,
    queries: np.ndarray,
    block: pa.RecordBatch,
    count: int,
    confidence: float,
) -> _ScoredPairs:
    thresholds = block["bar"].to_numpy()
    factors = shard.quantizer.factors(queries, confidence)
    tolerance = _ROUNDING_TOLERANCE * (np.abs(thresholds) + np.abs(factors[:, -1]))
    matches = []
    for query_idx, mask in enumerate(
        factors @ shard.terms.T >= (thresholds - tolerance)[:, None]
    ):
        vec_indices = np.flatnonzero(mask)
        products = shard.vectors[vec_indices] * queries[query_idx]
        scores = _segment_sums(
            products.ravel(), np.full(len(vec_indices), queries.shape[1])
        )
        top_k = np.argsort(-scores, kind="stable")[:count]
        top_k = top_k[scores[top_k] >= thresholds[query_idx]]
        matches.append(
            (np.full(len(top_k), query_idx), vec_indices[top_k], scores[top_k])
        )
    return tuple(map(np.concatenate, zip(*matches, strict=True)))


def _pairwise_dot_products(queries: pa.Array, vectors: pa.Array) -> pa.Array:
    products = to_matrix(queries, 1) * to_matrix(vectors, 1)
    return pa.array(
        _segment_sums(products.ravel(), pc.list_value_length(queries).to_numpy())
    )


def _segment_sums(products: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    # Unlike a matrix product, this sums every row in the same order, so equal vectors tie exactly.
    return np.add.reduceat(products, offsets_from_sizes(lengths)[:-1])


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    return (
        df.select(
            exact_col(id_col).alias("vec_id"), exact_col(vector_col).alias("vector")
        )
        .filter(F.col("vec_id").isNotNull() & is_valid_vector(F.col("vector")))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )


def _group_by_dimensions(table: pa.Table | pa.RecordBatch) -> Iterator[tuple]:
    for dimensions in pc.unique(table["dimensions"]).to_pylist():
        yield dimensions, table.filter(pc.equal(table["dimensions"], dimensions))
