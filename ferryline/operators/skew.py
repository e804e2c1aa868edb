"""Joins and rankings that stay parallel when keys are heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferryline.functions.basics import exact_col
from ferryline.session import get_shuffle_partitions
from ferryline.sources.scratch import estimate_size_bytes, materialize

_MAX_SALTS = 1024
# A minimum; adaptive query execution splits large output partitions further.
_WRITERS_PER_PARTITION = 16
# A key is hot if it would fill a shuffle partition by itself; that share is clamped to this range.
_HOT_SHARE_LIMITS = (0.0001, 0.02)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def measured(df: DataFrame) -> DataFrame:
    """Materialize a likely small DataFrame to get its actual size, unless already broadcastable."""
    return df if fits_broadcast(df) else materialize(df)


def is_frequent_key(df: DataFrame, keys: Sequence[str], share: float) -> Column:
    """Return a predicate matching all keys with over ``share`` of the rows, with few false positives.

    A single pass without a shuffle finds at most ``1 / share`` candidates (Karp, Shenker and
    Papadimitriou's frequent-items algorithm).
    """
    key_hash = F.xxhash64(*map(exact_col, keys))
    candidates = df.select(key_hash.alias("hash")).freqItems(["hash"], share).first()[0]
    return key_hash.isin(candidates)


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate matching all keys too large for one task, with few false positives."""
    min_share, max_share = _HOT_SHARE_LIMITS
    share = min(max(1 / get_shuffle_partitions(df.sparkSession), min_share), max_share)
    return is_frequent_key(df, keys, share)


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Equi-join ``df``, whose join keys may be skewed, to ``lookup_df``.

    The lookup is broadcast if it fits the threshold. Otherwise, hot keys are salted by input
    partition and ``salt_cols``, and only the lookup rows for those keys are replicated across
    salts. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)

    # Key frequencies of a stream are unknown in advance, so treat every key as hot.
    is_hot = F.lit(True) if df.isStreaming else is_hot_key(df, keys)
    return salted_join(df, lookup_df, keys, is_hot, salt_cols, how).drop("_salt")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    is_hot: Column,
    salt_cols: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Equi-join on ``keys`` and a ``_salt`` column that distributes hot keys across tasks.

    The salt is kept so that a later step on the same keys and salt can reuse the join's shuffle.
    """
    num_salts = min(4 * get_shuffle_partitions(df.sparkSession), _MAX_SALTS)
    # The partition ID also spreads identical rows and, unlike a random salt, is stable on retry.
    row_salt = F.pmod(
        F.hash(F.spark_partition_id(), *map(exact_col, salt_cols)), F.lit(num_salts)
    )
    all_salts = F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))
    # Equal keys produce the same hash only if they have the same type.
    cast_keys = {key: exact_col(key).try_cast(df.schema[key].dataType) for key in keys}
    salted_df = df.withColumn("_salt", F.when(is_hot, row_salt).otherwise(0))
    salted_lookup_df = lookup_df.withColumns(cast_keys).withColumn(
        "_salt", F.explode(all_salts)
    )
    return salted_df.join(salted_lookup_df, [*keys, "_salt"], how)


def null_safe_semi_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key exists in ``other_df``, using null-safe equality."""
    return skew_safe_join(
        *_with_struct_key(df, other_df, keys), ["_key"], how="left_semi"
    ).drop("_key")


def null_safe_anti_join(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key does not exist in ``other_df``, using null-safe equality."""
    return skew_safe_join(
        *_with_struct_key(df, other_df, keys), ["_key"], how="left_anti"
    ).drop("_key")


def anti_join_unique(
    unique_df: DataFrame, existing_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`null_safe_anti_join`, for rows with unique ``keys`` that need no skew handling."""
    keyed_df, existing_keys_df = _with_struct_key(unique_df, existing_df, keys)
    return keyed_df.join(existing_keys_df, "_key", "left_anti").drop("_key")


def repartition_for_write(
    df: DataFrame, partition_col: str, salt_cols: Sequence[str]
) -> DataFrame:
    """Rebalance so a partitioned write produces few files but spreads large partitions over tasks."""
    salt = F.pmod(F.hash(*map(exact_col, salt_cols)), F.lit(_WRITERS_PER_PARTITION))
    return (
        df.withColumn("_lane", salt)
        .hint("rebalance", partition_col, "_lane")
        .drop("_lane")
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the rank limit before the shuffle, so each task sends at most ``n`` rows per
    group. Above the threshold for that optimization, a partial top-N runs per hash bucket first.
    """

    def keep_top_n(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn("place", rank).filter(F.col("place") <= n)

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        bucket = F.pmod(
            F.hash(*map(exact_col, df.columns)), F.lit(get_shuffle_partitions(spark))
        )
        df = keep_top_n(df, *group_cols, bucket)
    return keep_top_n(df, *group_cols)


def _with_struct_key(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> list[DataFrame]:
    """Return ``df`` with a null-safe struct join key, and the distinct keys of ``other_df``."""
    key = F.struct(*[exact_col(name).alias(name) for name in keys]).alias("_key")
    return [df.select("*", key), other_df.select(key).distinct()]
