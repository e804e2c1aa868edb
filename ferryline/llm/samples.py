"""Evaluation folds and size-limited samples of labelled texts for training classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferryline.errors import require_at_least
from ferryline.functions.basics import exact_col
from ferryline.llm.texts import sanitized_text_col
from ferryline.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class SampleLimits:
    """Limits on a training sample's row count and total bytes. Texts are never truncated.

    Texts longer than ``longest_bytes`` are excluded from training but are still scored.
    """

    rows: int = 8000
    text_bytes: int = 24 * 2**20
    longest_bytes: int = 2**19


def in_fold(num_folds: int, fold: int, id_col: str = "doc_id") -> Column:
    """Check whether the CRC-32 of the id string modulo ``num_folds`` equals ``fold``.

    A null id belongs to no fold.
    """
    return (F.crc32(exact_col(id_col).cast("string")) % num_folds).eqNullSafe(fold)


def sample_by_hash(df: DataFrame, count: int, key: Column) -> DataFrame:
    """Return a deterministic sample of at most ``count`` rows, selected by the hash of ``key``."""
    return (
        df.filter(sample_prefilter(key, count, F.lit(df.count())))
        .orderBy(hash_fraction(key))
        .limit(count)
    )


def hash_fraction(key: Column) -> Column:
    """Hash the key to a value from 0 to 1. Sampling selects the lowest values."""
    return F.xxhash64(key) / 2.0**64 + 0.5


def sample_prefilter(key: Column, count: int, total_rows: Column) -> Column:
    """Return a predicate that reduces ``total_rows`` to a small multiple of ``count``.

    This avoids every task sending its own top ``count`` rows to the final sort.
    """
    return hash_fraction(key) * total_rows <= 3 * count + 100


def collect_within_limits(
    df: DataFrame, text_col: str, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect rows in text hash order, up to ``max_rows`` rows and ``max_bytes`` of text."""
    ranked_df = materialize(
        df.select(
            F.xxhash64(exact_col(text_col)).alias("rank"),
            F.octet_length(exact_col(text_col)).alias("size"),
            F.struct("*").alias("row"),
        ).filter(F.col("size") <= max_bytes)
    )
    sizes = ranked_df.select("rank", "size").orderBy("rank").limit(max_rows).toArrow()
    ranks = sizes["rank"].filter(
        np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) <= max_bytes
    )
    selected_df = ranked_df.filter(F.col("rank") <= max(ranks.to_pylist(), default=0))
    return selected_df.orderBy("rank").limit(len(ranks)).select("row.*").toArrow()


def collect_labelled_sample(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    limits: SampleLimits,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[pa.StringArray, np.ndarray]:
    """Collect a deterministic, hash-based sample of distinct full texts and their labels.

    Labels other than 0 and 1, and labels without a matching document, are ignored. An id or text
    with conflicting labels gets label 1.
    """
    require_at_least(1, rows=limits.rows, text_bytes=limits.text_bytes)
    texts_df = docs_df.select(
        exact_col(id_col).alias("id"), sanitized_text_col(text_col).alias("text")
    )
    valid_labels_df = (
        labels_df.select(
            exact_col(id_col).alias("id"),
            exact_col(label_col).try_cast("int").alias("label"),
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
        .join(texts_df.select("id").distinct(), "id", "left_semi")
    )
    with scratch_scope(docs_df.sparkSession):
        sampled_labels_df = sample_by_hash(
            materialize(valid_labels_df), limits.rows, F.col("id")
        )
        sampled_texts_df = (
            texts_df.join(F.broadcast(sampled_labels_df), "id")
            .groupBy("text")
            .agg(F.max("label").alias("label"))
            .filter(F.octet_length("text") <= limits.longest_bytes)
        )
        sample = collect_within_limits(
            sampled_texts_df, "text", limits.rows, limits.text_bytes
        )
    return sample["text"].combine_chunks().cast(pa.string()), sample["label"].to_numpy()
