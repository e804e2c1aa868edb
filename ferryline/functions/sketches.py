"""Fixed-size approximate aggregates that support partial aggregation before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PERCENTILES = (50, 95, 99)

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_PRECISION_BITS = 14
# A percentile's rank error is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 2000


def estimate_distinct(value_hash: Column) -> Column:
    """Estimate the number of distinct non-null 64-bit hashes in a group using HyperLogLog."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value_hash, _HLL_PRECISION_BITS))


def latency_aggregates(latency_col: str) -> list[Column]:
    """Return aggregates for exact ``max_ms`` and approximate ``p50_ms``, ``p95_ms``, ``p99_ms``."""
    values = F.percentile_approx(
        latency_col, [percent / 100 for percent in PERCENTILES], _PERCENTILE_ACCURACY
    )
    percentiles = [
        values[i].alias(f"p{percent}_ms") for i, percent in enumerate(PERCENTILES)
    ]
    return [F.max(latency_col).alias("max_ms"), *percentiles]
