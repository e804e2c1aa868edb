"""Generate synthetic data for load tests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferryline.errors import require_at_least
from ferryline.functions.times import format_timestamp_seconds

_SECONDS_PER_YEAR = 365 * 24 * 60 * 60


def generate_random_rows(
    spark: SparkSession, count: int, seed: int, end_time: str
) -> DataFrame:
    """Generate rows numbered from 1, each with a UUID, an integer below 256 and two timestamps.

    Timestamps fall in the year before ``end_time``. Values are derived by hashing the seed and the
    row number, so they are deterministic regardless of partitioning or task retries.
    """
    require_at_least(0, count=count)

    def random_int(upper_bound: int, name: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(f"{seed}:{name}"), "id"), F.lit(upper_bound))

    def random_timestamp(name: str) -> Column:
        offset_seconds = -1 - random_int(_SECONDS_PER_YEAR, name)
        end = F.lit(end_time).cast("timestamp_ntz")
        return format_timestamp_seconds(
            F.timestamp_add("SECOND", offset_seconds, end)
        ).alias(name)

    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")))
    uuid_v4 = F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
    )
    return spark.range(1, count + 1).select(
        F.col("id").alias("row_no"),
        uuid_v4.alias("row_uuid"),
        random_int(256, "small_number").cast("int").alias("small_number"),
        random_timestamp("first_time"),
        random_timestamp("second_time"),
    )
