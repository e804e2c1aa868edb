"""A hot key holding a third of the rows is distributed across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ferryline.operators.skew import skew_safe_join, top_n_per_group
from tests.support.rows import assert_same_rows, get_physical_plan


@pytest.fixture
def skewed(spark):
    key_expr = "CASE id % 3 WHEN 0 THEN 4 ELSE nullif(id % 5000, 1) END AS key"
    return spark.range(30_000).selectExpr(key_expr, "id")


@pytest.fixture
def lookup(spark):
    return spark.range(0, 5000, 2).selectExpr("int(id) AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, no_broadcast, how):
    joined_df = skew_safe_join(skewed, lookup, ["key"], ["id"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, skewed.join(lookup, "key", how))


def test_salted_join_distributes_hot_key(skewed, lookup, no_broadcast, many_partitions):
    joined_df = skew_safe_join(skewed, lookup, ["key"], ["id"])
    max_partition_size = (
        joined_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_size < skewed.count() / 5


def test_small_lookup_is_broadcast(skewed, lookup):
    assert "BroadcastHashJoin" in get_physical_plan(
        skew_safe_join(skewed, lookup, ["key"], ["id"])
    )


@pytest.mark.parametrize("size", [3, 1500])
def test_top_n_per_group_matches_row_number_filter(skewed, size):
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id")))
    expected_df = skewed.withColumn("place", row_number).filter(F.col("place") <= size)
    assert_same_rows(
        top_n_per_group(skewed, ["key"], [F.desc("id")], size), expected_df
    )


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    plan = get_physical_plan(top_n_per_group(skewed, ["key"], [F.desc("id")], 100))
    assert "row_number(), 100, Partial" in plan.partition("Exchange")[2]
