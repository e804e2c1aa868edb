"""SimHash near-duplicate detection, using deletion-variant signatures to find candidate pairs.

If two fingerprints within Hamming distance d are split into d // 2 + 1 segments, some segment
differs by at most one bit. These segments are long, so few unrelated fingerprints share one. Each
segment is indexed once per bit with that bit as a wildcard. Joining on these variants produces
candidate pairs, which are verified by comparing their full fingerprints.

The pairs in a large group are never all materialized: identical fingerprints are deduplicated,
fingerprints that share a segment are shuffled as lists of bounded length, and each task emits only
a spanning forest of the edges it verifies.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferryline.errors import ConfigurationError, require_at_least
from ferryline.functions.basics import exact_col
from ferryline.llm.texts import (
    BLOCK_BYTES,
    offsets_from_sizes,
    map_text_blocks,
    concat_ranges,
    raw_bytes,
    spans,
    split_into_words,
)
from ferryline.operators.graphs import connected_components
from ferryline.operators.skew import skew_safe_join, top_n_per_group
from ferryline.sources.scratch import materialize

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)
_COMPARISON_BATCH_SIZE = 2**20
_BITMAP_WORDS = 2**20


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters.

    ``list_size`` is the target number of fingerprints per row for a segment value. It affects
    performance only.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    list_size: int = 512


def find_near_duplicates(
    docs_df: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids
    are null. Null or empty text has fingerprint zero and is matched like any other. Duplicate rows
    are preserved and other columns are ignored. Empty input produces empty output.
    """
    fingerprints_df = materialize(
        docs_df.select(
            exact_col(id_col).alias("doc_id"), fingerprint(text_col, settings)
        )
    )
    min_ids_df = _min_id_per_component(fingerprints_df, F.col("doc_id"), settings)
    labelled_df = skew_safe_join(
        fingerprints_df, min_ids_df, ["fingerprint"], ["doc_id"], "inner"
    )
    return labelled_df.select(
        "doc_id", "fingerprint", F.col("least").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id per component, preserving all columns regardless of name.

    Exactly one row is kept even if ids or entire rows are duplicated. Null ids sort last.
    A fixed-size bitmap filter lets most rows without a near-duplicate skip the shuffle.
    """
    row_key = F.struct(
        exact_col(id_col).isNull().alias("nameless"),
        exact_col(id_col).alias("id"),
        F.xxhash64(exact_col(text_col)).alias("text"),
    ).alias("identity")
    fingerprints_df = materialize(
        docs_df.select(row_key, fingerprint(text_col, settings))
    )
    min_ids_df = _min_id_per_component(fingerprints_df, F.col("identity"), settings)
    members_df = materialize(
        skew_safe_join(
            fingerprints_df, min_ids_df, ["fingerprint"], ["identity"], "inner"
        )
    )
    canonical_keys_df = materialize(
        members_df.groupBy(F.col("least").alias("identity")).count()
    )
    duplicate_keys_df = members_df.filter("identity <> least").unionByName(
        canonical_keys_df.filter("count > 1"), allowMissingColumns=True
    )
    word_index = F.pmod(F.xxhash64("identity"), F.lit(_BITMAP_WORDS)).alias("word")
    bit_mask = F.expr("shiftleft(1L, hash(identity))")
    bitmap_df = F.broadcast(
        duplicate_keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    )

    # Cast the key to the exact materialized type so the top-N and the join share one shuffle.
    join_key = row_key.cast(canonical_keys_df.schema["identity"].dataType).alias(
        "identity"
    )
    keyed_df = docs_df.select(join_key, F.struct("*").alias("row")).select(
        "*", word_index
    )
    keyed_df = keyed_df.join(bitmap_df, "word", "left")
    is_known_unique = F.zeroifnull("bits").bitwiseAND(bit_mask) == 0
    deduplicated_df = top_n_per_group(
        keyed_df.filter(~is_known_unique), ["identity"], [F.col("identity")], 1
    )
    canonical_df = deduplicated_df.join(canonical_keys_df, "identity").select("row.*")
    return keyed_df.filter(is_known_unique).select("row.*").union(canonical_df)


def fingerprint(text_col: str, settings: SimHashSettings = SimHashSettings()) -> Column:
    """Return the SimHash of each full text as a signed 64-bit integer.

    ASCII letters are lowercased, and words are split on ASCII whitespace. Every shingle, including
    repeats, is hashed with XXH64; a text with fewer than ``shingle_words`` words forms one shingle.
    A fingerprint bit is set if it is set in a majority of the shingle hashes.
    """
    require_at_least(1, shingle_words=settings.shingle_words)
    fingerprint_block = partial(_compute_fingerprints, settings=settings)
    return map_text_blocks(
        fingerprint_block, "bigint", text_col, BLOCK_BYTES // 4
    ).alias("fingerprint")


def link_fingerprints(distinct_df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return enough edges (``node``, ``parent``) to connect all near-duplicate fingerprints."""
    require_at_least(1, list_size=settings.list_size)
    if not 0 <= settings.max_distance < 64:
        raise ConfigurationError(
            f"max_distance must be from 0 to 63, not {settings.max_distance}"
        )
    groups_df = materialize(_group_by_segment(distinct_df, settings))

    # When two different segments share a variant, exactly one has the wildcard bit set.
    variants_df = groups_df.select(
        "segment",
        "members",
        F.explode(F.expr("sequence(low_bit, high_bit)")).alias("wildcard"),
    ).selectExpr(
        "tinyint(wildcard) AS wildcard",
        "segment & ~shiftleft(1L, wildcard) AS variant",
        "bit_get(segment, wildcard) = 1 AS is_set",
        "members",
    )
    # Force a sort-merge join: the optimizer ignores explode's fan-out and would broadcast this.
    bit_unset_df = (
        variants_df.filter("NOT is_set")
        .withColumnRenamed("members", "others")
        .hint("merge")
    )
    one_bit_apart_df = variants_df.filter("is_set").join(
        bit_unset_df, ["wildcard", "variant"]
    )
    # Identical segments share every variant, so join them separately to compare them only once.
    shared_segments_df = groups_df.filter("parts > 1 OR size(members) > 1")
    replicated_df = shared_segments_df.select(
        "low_bit", "segment", F.col("members").alias("others"), "part"
    )
    replicated_df = replicated_df.withColumn(
        "part", F.explode(F.expr("sequence(0, part)"))
    )
    same_segment_df = shared_segments_df.join(
        replicated_df.hint("merge"), ["low_bit", "segment", "part"]
    )

    candidates_df = one_bit_apart_df.select("members", "others").union(
        same_segment_df.select("members", "others")
    )
    verify = partial(_iter_verified_links, max_distance=settings.max_distance)
    return candidates_df.mapInArrow(verify, "node bigint, parent bigint")


def _min_id_per_component(
    fingerprints_df: DataFrame, id_expr: Column, settings: SimHashSettings
) -> DataFrame:
    """Return each distinct ``fingerprint`` with the minimum id in its component as ``least``."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min(id_expr).alias("least"))
    )
    components_df = connected_components(
        link_fingerprints(distinct_df.select("fingerprint"), settings)
    )
    linked_df = materialize(
        distinct_df.join(components_df.toDF("fingerprint", "component"), "fingerprint")
    )
    min_ids_df = materialize(
        linked_df.groupBy("component").agg(F.min("least").alias("linked_least"))
    )
    labelled_df = skew_safe_join(
        linked_df.drop("least"), min_ids_df, ["component"], ["fingerprint"], "inner"
    )
    return distinct_df.join(labelled_df, "fingerprint", "left").select(
        "fingerprint", F.coalesce("linked_least", "least").alias("least")
    )


def _group_by_segment(distinct_df: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Collect ``members`` per segment value, salting hot keys into ``parts`` to limit list size."""
    num_segments = settings.max_distance // 2 + 1
    segment_structs = [
        F.struct(
            F.lit(low).alias("low_bit"),
            F.lit(high - 1).alias("high_bit"),
            F.col("fingerprint")
            .bitwiseAND(_bit_range_mask(low, high))
            .alias("segment"),
        )
        for low, high in pairwise(
            64 * i // num_segments for i in range(num_segments + 1)
        )
    ]
    key_cols = ["low_bit", "high_bit", "segment"]
    segments_df = distinct_df.select("fingerprint", F.inline(F.array(*segment_structs)))
    num_parts = F.ceil(F.count("*") / settings.list_size).alias("parts")
    hot_keys_df = materialize(
        segments_df.groupBy(*key_cols).agg(num_parts).filter("parts > 1")
    )
    return (
        skew_safe_join(segments_df, hot_keys_df, key_cols, ["fingerprint"])
        .fillna({"parts": 1})
        .groupBy(
            *key_cols, "parts", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part")
        )
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _bit_range_mask(low: int, high: int) -> Column:
    return F.shiftleft(
        F.shiftrightunsigned(F.lit(-1).cast("bigint"), 64 - high + low), low
    )


def _compute_fingerprints(texts: pa.StringArray, settings: SimHashSettings) -> pa.Array:
    word_lists = split_into_words(pc.ascii_lower(texts))
    data, word_offsets = raw_bytes(
        pc.binary_join_element_wise(word_lists.values, "", " ")
    )
    text_offsets = word_lists.offsets.to_numpy()
    word_counts = np.diff(text_offsets) - 1
    widths = np.minimum(word_counts, settings.shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)

    first_words = concat_ranges(text_offsets[:-1], shingle_counts)
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    shingles = map(
        data.tobytes().__getitem__, map(slice, starts.tolist(), ends.tolist())
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed)), "<u8"
    )

    # Per-text histograms of byte values take an eighth of the passes needed to count each bit.
    bin_offsets = np.repeat(256 * np.arange(len(texts)), shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())


def _iter_verified_links(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left_sizes, right_sizes = (
            pc.list_value_length(column).to_numpy() for column in batch.columns
        )
        for span in spans(
            left_sizes.astype(np.int64) * right_sizes, _COMPARISON_BATCH_SIZE
        ):
            left, right = (
                column.flatten().to_numpy() for column in batch[span].columns
            )
            pair_counts = np.repeat(right_sizes[span], left_sizes[span])
            right_starts = np.repeat(
                offsets_from_sizes(right_sizes[span])[:-1], left_sizes[span]
            )
            left = np.repeat(left, pair_counts)
            right = right[concat_ranges(right_starts, pair_counts)]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            yield _spanning_forest(left[is_match], right[is_match])


def _spanning_forest(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, edge_indices = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while ((edge_roots := roots[edge_indices])[0] != edge_roots[1]).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    has_parent = nodes != nodes[roots]
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots][has_parent]}
    )
