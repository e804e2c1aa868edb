"""Distributed row numbering and keyed windows match their single-task equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ferryline.errors import ConfigurationError
from ferryline.operators import numbering
from ferryline.operators.numbering import (
    Page,
    take_first_rows,
    number_rows,
    page_by_offset,
    assign_chunks,
)
from ferryline.operators.rows import create_report_df
from ferryline.operators.sequences import KeyedSequence, apply_bounded_window
from tests.support.rows import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def shuffled(spark):
    """Return a DataFrame of ids 0-2999 in random order and the expected numbered rows.

    The shop column is skewed: about a third of the values are null and another third are 7.
    """
    rng = random.Random(1)
    ids = rng.sample(range(3000), 3000)
    rows = [(rng.choice([None, 7, rng.randrange(99)]), id_) for id_ in ids]
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0], row[1]))
    numbered_rows = [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, 1)
    ]
    return (
        create_report_df(spark, rows, "shop int, id bigint").repartition(5),
        numbered_rows,
    )


def test_row_numbers_follow_sort_order_across_range_partitions(
    shuffled, many_partitions
):
    df, expected = shuffled
    numbered_df, row_count = number_rows(df, ["shop", "id"])
    assert row_count == len(expected)
    assert_same_rows(numbered_df, expected)


@pytest.mark.parametrize("limit", [0, 1, 50, 700, 2500, 4000])
def test_take_first_rows_with_sampled_bound(shuffled, no_broadcast, limit):
    df, expected = shuffled
    assert_same_rows(take_first_rows(df, ["shop", "id"], limit), expected[:limit])


def test_take_first_rows_recovers_from_underestimated_bound(
    shuffled, no_broadcast, monkeypatch
):
    monkeypatch.setattr(numbering, "_BOUNDING_RANK", 1)
    df, expected = shuffled
    assert_same_rows(take_first_rows(df, ["shop", "id"], 1500), expected[:1500])


def test_take_first_rows_sorts_few_rows_when_leading_sort_key_is_skewed(
    spark, no_broadcast
):
    df = spark.range(50_000).withColumn("shop", F.lit(7))
    first_rows_df = take_first_rows(df, ["shop", "id"], 500)
    assert_same_rows(first_rows_df, [(id_, 7, id_ + 1) for id_ in range(500)])
    assert spark.read.parquet(*first_rows_df.inputFiles()).count() < 1500


def test_consecutive_pages_neither_overlap_nor_leave_gaps(shuffled):
    df, expected = shuffled
    pages = [
        page_by_offset(df, ["shop", "id"], offset, 1100) for offset in (0, 1100, 2200)
    ]
    assert_same_rows([row for page in pages for row in page.collect()], expected)


def test_trailing_chunks_may_be_partial_or_empty(spark):
    chunk_counts_df = (
        assign_chunks(spark.range(11), ["id"], 10).groupBy("chunk_no").count()
    )
    assert_same_rows(chunk_counts_df, [(0, 2), (1, 2), (2, 2), (3, 2), (4, 2), (5, 1)])


def test_invalid_page_requests_fall_back_to_defaults():
    assert Page.numbered(0, 0) == Page(0, 10)
    assert Page.numbered(3, -1) == Page(20, 10)
    assert Page.at_index(-5, 3) == Page(0, 3)


def test_numbering_rejects_empty_sort_keys_and_zero_chunks(spark):
    with pytest.raises(ConfigurationError):
        number_rows(spark.range(3), [])
    with pytest.raises(ConfigurationError):
        assign_chunks(spark.range(3), ["id"], 0)


@pytest.mark.parametrize("block_rows", [1, 2, 7, 10_000])
def test_keyed_sequence_matches_native_window_functions(spark, block_rows):
    rng = random.Random(2)
    df = create_report_df(
        spark,
        [
            (
                rng.choice([None, "hot", "hot", str(rng.randrange(30))]),
                position,
                rng.choice([None, position % 17]),
            )
            for position in rng.sample(range(-200, 400), 450)
        ],
        "key string, at bigint, value bigint",
    )
    value = F.col("value")
    window = Window.partitionBy("key").orderBy("at")
    sequence = (
        KeyedSequence.of(df, ["key"], "at", block_rows)
        .with_previous("previous", value)
        .with_running_sum("total", F.zeroifnull(value))
        .with_next("following", value)
        .with_running_max("peak", value)
    )
    native_exprs = [
        F.lag(value),
        F.sum(F.zeroifnull(value)),
        F.lead(value),
        F.max(value),
    ]
    assert_same_rows(
        sequence.rows(), df.select("*", *[expr.over(window) for expr in native_exprs])
    )


def test_hot_key_with_sparse_offsets_is_distributed_across_partitions(
    spark, many_partitions
):
    df = spark.range(120_000).selectExpr(
        "IF(id % 4 = 0, id, -1) AS key", "id * 5000 AS at"
    )
    sequence = KeyedSequence.of(df, ["key"], "at").with_running_sum("place", F.lit(1))
    hot_key_df = (
        sequence.with_previous("previous", F.col("place")).rows().filter("key = -1")
    )
    assert get_physical_plan(hot_key_df).count("Exchange hashpartitioning") == 1
    counts_df = hot_key_df.groupBy(F.spark_partition_id()).agg(
        F.expr("sum(place - zeroifnull(previous))")
    )
    partition_sizes = [row_count for _, row_count in counts_df.collect()]
    assert sum(partition_sizes) == 90_000
    assert len(partition_sizes) >= 3 and max(partition_sizes) < 60_000


def test_bounded_window_spans_time_block_boundaries(spark):
    def count_neighbours(df, window):
        return df.withColumn(
            "near", F.count("*").over(window.orderBy("id").rangeBetween(-3, 3))
        )

    df = spark.range(-400, 400).filter("hash(id) % 3 <> 0").withColumn("key", F.lit(1))
    expected_df = count_neighbours(df, Window.partitionBy("key"))
    assert_same_rows(
        apply_bounded_window(df, ["key"], "id", 3, count_neighbours), expected_df
    )


@pytest.mark.parametrize("count", [0, 1, 500])
def test_preceding_sum_accumulates_across_range_partitions(
    spark, many_partitions, count
):
    sizes = random.Random(count).choices(range(-5, 2**40), k=count)
    df = create_report_df(spark, list(enumerate(sizes))[::-1], "id bigint, size bigint")
    expected = [(index, size, sum(sizes[:index])) for index, size in enumerate(sizes)]
    assert_same_rows(
        numbering.with_preceding_sum(df, ["id"], "size", "earlier"), expected
    )
