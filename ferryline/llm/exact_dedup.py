"""Skew-resistant exact deduplication that stays parallel when one text dominates the corpus.

Duplicates are merged in three stages: within each batch of a task, then by digest and salt, then by
digest. A text therefore reaches the second stage at most once per batch, and the third at most once
per salt. The digest is only a partitioning key; every stage compares the full texts.

Texts are compared byte for byte, with null treated as empty. The row with the largest id is kept,
and null ids rank lowest. If several duplicates share that id, exactly one is kept. Texts may have
any length, and empty input returns an empty result.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ferryline.errors import require_at_least
from ferryline.functions.basics import exact_col
from ferryline.llm.texts import offsets_from_sizes
from ferryline.sources.scratch import materialize

# About the square root of the number of tasks that read a very large corpus.
DEFAULT_NUM_SALTS = 1024


def sha256_digest(content: Column) -> Column:
    """Return the 32-byte SHA-256 digest of ``content``."""
    return F.unhex(F.sha2(content, 256))


def find_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    salts: int = DEFAULT_NUM_SALTS,
    digest: Callable[[Column], Column] = sha256_digest,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for each document.

    Other columns are ignored, regardless of their names.
    """
    local_df = _combine_locally(docs, doc_id, text, salts, digest)
    # Texts are dropped after comparison, so the materialized table is small.
    combined_df = materialize(_merge_across_salts(_merge_salted(local_df)))
    join_keys = ["digest", "salt", "variant"]
    members_df = combined_df.filter("members IS NOT NULL").select(
        *join_keys, "members", "leads"
    )
    group_results_df = combined_df.filter("members IS NULL").select(
        *join_keys, "keep_id", "group_size", "wins"
    )
    return (
        members_df.join(group_results_df, join_keys)
        .select("*", F.posexplode("members").alias("place", "doc_id"))
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "wins AND leads AND place = 0 AS kept",
            "digest",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    salts: int = DEFAULT_NUM_SALTS,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return one unchanged row per distinct text, preserving all columns regardless of name."""
    other_cols = [name for name in docs.columns if name != text]
    payload = F.struct(
        exact_col(text).isNull().alias("text_is_null"),
        *[
            exact_col(name).alias(f"column_{index}")
            for index, name in enumerate(other_cols)
        ],
    )
    deduped_df = _combine_locally(
        docs, doc_id, text, salts, digest, payload.alias("payload")
    )
    deduped_df = deduped_df.drop("members")
    for partition_cols in (["digest", "salt"], ["digest"]):
        row_number = F.row_number().over(
            _winner_desc_window(*partition_cols, "content")
        )
        deduped_df = (
            deduped_df.repartition(*partition_cols)
            .withColumn("place", row_number)
            .filter("place = 1")
        )
    restored_cols = {
        name: F.col(f"payload.column_{index}") for index, name in enumerate(other_cols)
    }
    restored_cols[text] = F.when(
        ~F.col("payload.text_is_null"), F.col("content").cast("string")
    )
    return deduped_df.select(
        *[restored_cols[name].alias(name) for name in docs.columns]
    )


def _combine_locally(
    docs: DataFrame,
    doc_id: str,
    text: str,
    salts: int,
    digest: Callable[[Column], Column],
    *passthrough_cols: Column,
) -> DataFrame:
    """Deduplicate each batch by text, collecting each group's ids in ``members``."""
    require_at_least(1, salts=salts)
    content = F.coalesce(exact_col(text).cast("string"), F.lit("")).cast("binary")
    input_df = docs.select(
        exact_col(doc_id).alias("winner"), content.alias("content"), *passthrough_cols
    )
    schema = input_df.withColumn("members", F.array("winner")).schema.toNullable()
    # Unlike a random salt, the partition id is stable across task retries.
    salt = F.spark_partition_id() % salts
    return input_df.mapInArrow(_deduplicate_batches, schema).withColumns(
        {"digest": digest(F.col("content")), "salt": salt}
    )


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        group_ids = batch["content"].dictionary_encode().indices
        sort_keys = pa.table({"group": group_ids, "id": batch["winner"]})
        order = pc.sort_indices(
            sort_keys, [("group", "ascending"), ("id", "descending")]
        )
        offsets = offsets_from_sizes(np.bincount(group_ids.to_numpy())).astype(np.int32)
        members = pa.ListArray.from_arrays(offsets, batch["winner"].take(order))
        yield batch.take(order.take(offsets[:-1])).append_column("members", members)


def _merge_salted(local_df: DataFrame) -> DataFrame:
    """Merge the per-batch results by digest, salt and text.

    Member lists are emitted without their text, and one extra row per merged group holds the text.
    ``variant`` distinguishes different texts whose digests collide.
    """
    text_window = Window.partitionBy("digest", "salt", "content")
    variant_window = Window.partitionBy("digest", "salt").orderBy("content")
    merged_df = local_df.repartition("digest", "salt").select(
        "*",
        F.dense_rank().over(variant_window).alias("variant"),
        (
            F.row_number().over(_winner_desc_window("digest", "salt", "content")) == 1
        ).alias("leads"),
        F.sum(F.size("members")).over(text_window).alias("copies"),
    )
    is_candidate = F.explode(F.expr("IF(leads, array(true, false), array(false))"))
    return merged_df.withColumn("competes", is_candidate).withColumns(
        {
            "content": F.when(F.col("competes"), F.col("content")),
            "members": F.when(~F.col("competes"), F.col("members")),
            "lane": F.when(~F.col("competes"), F.col("salt")),
        }
    )


def _merge_across_salts(merged_df: DataFrame) -> DataFrame:
    """Merge each text's candidates across salts. Member lists pass through, salted by ``lane``."""
    text_window = Window.partitionBy("digest", "lane", "content")
    return merged_df.repartition("digest", "lane").select(
        "digest",
        "salt",
        "variant",
        "members",
        "leads",
        (
            F.row_number().over(_winner_desc_window("digest", "lane", "content")) == 1
        ).alias("wins"),
        F.max("winner").over(text_window).alias("keep_id"),
        F.sum("copies").over(text_window).alias("group_size"),
    )


def _winner_desc_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(F.desc("winner"), "salt")
